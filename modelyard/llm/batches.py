"""Utilities for running NumPy code on executors over text batches with a bounded byte size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.llm.rows import text_or_empty
from modelyard.sources import files
from modelyard.sources.scratch import new_scratch_path

MAX_BATCH_BYTES = 2**20

# Added to each row's text size so that batches of empty strings are also bounded.
_ROW_OVERHEAD_BYTES = 64

_ARCHIVE = "modelyard-sources.zip"
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application, unless it already runs from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE}"
        )
        files.create_file_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with at most ``MAX_BATCH_BYTES`` of ``column``, not counting each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        split_indices = np.flatnonzero(
            np.diff(end_offsets // MAX_BATCH_BYTES, prepend=-1)
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*split_indices, len(batch)])
        )


def sanitize_text(df: DataFrame) -> DataFrame:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return df.withColumn("text", F.make_valid_utf8(text_or_empty()))


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Sequence[Any]], result_ddl: str
) -> DataFrame:
    """Apply ``batch_fn`` to each size-bounded batch, replacing ``text`` with the columns declared in ``result_ddl``."""
    distribute_library(df.sparkSession)
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(batch_fn(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results],
                [*passthrough_schema.names, *result_schema.names],
            )

    return sanitize_text(df).mapInArrow(
        process_batches, StructType([*passthrough_schema, *result_schema])
    )


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets for an array of non-null strings."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of ``to_raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all ``(start, size)`` pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
