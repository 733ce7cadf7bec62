"""Token ids in raw binary shards, with a minimal perfect hash index for lookups by key.

A store is a directory containing:

``shard-*.ids``
    Raw little-endian token ids, so a trainer can memory-map a shard. Shards, and the documents
    within them, are sorted by ascending ``doc_id``.
``index-*.mph``
    One index partition: the pilots of a minimal perfect hash function, then one ``RECORD_DTYPE``
    record per slot. Record fingerprints detect unknown keys, so the keys need not be stored.
``contents``
    A Parquet table of keys and their locations, used to list the stored documents.
``manifest.json``
    Lists the committed files and is written last. Each task attempt writes to a unique file name,
    so orphaned files from failed or speculative attempts are never read.

The key is (``doc_id``, ``copy``), where ``copy`` is a zero-based ordinal among rows with the same id.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import (
    MAX_BATCH_BYTES,
    split_batches_by_size,
    from_raw_bytes,
    sizes_to_offsets,
    distribute_library,
    sanitize_text,
)
from modelyard.llm.hashing import mix64
from modelyard.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from modelyard.llm.rows import text_or_empty
from modelyard.llm.tokenizing import encoder_for
from modelyard.operators.ordered import with_group_ordinal
from modelyard.sources import files

RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)

# Limits a task's memory use while it builds or searches an index partition.
KEYS_PER_PARTITION = 2**20

_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_PLACE_COLUMNS = "shard bigint, offset bigint, n_tokens bigint"


@lru_cache(maxsize=8)
def _file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def _open_output_stream(folder: str, filename: str) -> pa.NativeFile:
    file_system, path = _file_system(folder)
    return file_system.open_output_stream(f"{path}/{filename}")


def _open(folder: str, filename: str) -> pa.NativeFile:
    file_system, path = _file_system(folder)
    return file_system.open_input_file(f"{path}/{filename}")


def _hash_keys(doc_ids: pa.Array, copy_numbers: pa.Array) -> list[np.ndarray]:
    """Compute three independent hashes per key: the index partition hash, bucket hash and fingerprint."""
    salts = 2 * copy_numbers.fill_null(0).to_numpy() + doc_ids.is_null().to_numpy(
        zero_copy_only=False
    )
    return [
        mix64(doc_ids.fill_null(0).to_numpy(), mix64(salts, seed)) for seed in (1, 2, 3)
    ]


def _index_partition_id(n_partitions: int) -> Column:
    @F.arrow_udf("int")
    def compute_partition_id(doc_ids: pa.Array, copy_numbers: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(doc_ids, copy_numbers)[0] % n_partitions, pa.int32())

    return compute_partition_id("doc_id", "copy")


def _split_batch_by_labels(
    batch: pa.RecordBatch, *labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever any label changes between consecutive rows."""
    boundaries = np.flatnonzero((np.diff(labels) != 0).any(axis=0)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(batch)])
        if end > start
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shards`` holds (file, global token offset) and ``parts`` holds (file, key count)."""

    folder: str
    id_type: str
    shards: list[tuple[str, int]]
    parts: list[tuple[str, int]]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        """Open a store written to ``path`` by ``write_token_store``."""
        return cls(
            files.qualify_path(spark, path),
            **json.loads(files.read_text(spark, f"{path}/manifest.json")),
        )

    def _read_ids(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        bytes_per_id = np.dtype(self.id_type).itemsize
        with _open(self.folder, self.shards[shard][0]) as file:
            return np.frombuffer(
                file.read_at(n_tokens * bytes_per_id, offset * bytes_per_id),
                self.id_type,
                n_tokens,
            )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Takes three reads and does not need Spark."""
        partition_hash, bucket_hash, fingerprint = _hash_keys(
            pa.array([doc_id], pa.int64()), pa.array([copy])
        )
        filename, n_keys = self.parts[int(partition_hash[0]) % len(self.parts)]
        if not n_keys:
            return None
        with _open(self.folder, filename) as file:
            pilot = np.frombuffer(
                file.read_at(
                    PILOT_DTYPE.itemsize,
                    PILOT_DTYPE.itemsize * compute_buckets(bucket_hash, n_keys)[0],
                ),
                PILOT_DTYPE,
            )
            record_offset = (
                PILOT_DTYPE.itemsize * bucket_count(n_keys)
                + RECORD_DTYPE.itemsize * compute_slots(fingerprint, pilot, n_keys)[0]
            )
            record = np.frombuffer(
                file.read_at(RECORD_DTYPE.itemsize, record_offset), RECORD_DTYPE
            )[0]
        if record["fingerprint"] != fingerprint[0]:
            return None
        return self._read_ids(*(int(record[field]) for field in _LOCATION_COLUMNS))

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_index_partition(
            filename: str, n_keys: int
        ) -> tuple[np.ndarray, np.ndarray]:
            with _open(self.folder, filename) as file:
                pilots = np.frombuffer(
                    file.read(PILOT_DTYPE.itemsize * bucket_count(n_keys)), PILOT_DTYPE
                )
                return pilots, np.frombuffer(file.read(), RECORD_DTYPE, n_keys)

        for keys in chain.from_iterable(
            _split_batch_by_labels(batch, batch["part"].to_numpy()) for batch in batches
        ):
            filename, n_keys = self.parts[keys["part"][0].as_py()]
            if n_keys:
                pilots, records = load_index_partition(filename, n_keys)
                _, bucket_hashes, fingerprints = _hash_keys(
                    keys["doc_id"], keys["copy"]
                )
                candidates = records[
                    compute_slots(
                        fingerprints,
                        pilots[compute_buckets(bucket_hashes, n_keys)],
                        n_keys,
                    )
                ]
                locations = {
                    field: candidates[field].astype(np.int64)
                    for field in _LOCATION_COLUMNS
                }
                location_batch = pa.record_batch(
                    {"doc_id": keys["doc_id"], "copy": keys["copy"], **locations}
                )
                yield location_batch.filter(candidates["fingerprint"] == fingerprints)

    def _read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets, token_counts = (
                batch[field].to_numpy() for field in _LOCATION_COLUMNS
            )
            batch_offsets = sizes_to_offsets(token_counts)[:-1]
            # Coalesce reads of documents that are contiguous within a shard.
            for run in _split_batch_by_labels(
                batch, shards, offsets - batch_offsets, batch_offsets // MAX_BATCH_BYTES
            ):
                shard = run["shard"][0].as_py()
                run_offsets = sizes_to_offsets(run["n_tokens"].to_numpy())
                ids = self._read_ids(
                    shard, run["offset"][0].as_py(), run_offsets[-1]
                ).astype("<u4")
                global_offsets = run["offset"].to_numpy() + self.shards[shard][1]
                packed_ids = from_raw_bytes(ids, run_offsets * ids.itemsize).cast(
                    pa.binary()
                )
                columns = {
                    "doc_id": run["doc_id"],
                    "copy": run["copy"],
                    "start": global_offsets,
                    "n_tokens": run["n_tokens"],
                }
                yield pa.record_batch({**columns, "ids": packed_ids})

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/contents").select("doc_id", "copy")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each (``doc_id``, ``copy``) key in the index and read its token ids. Unknown keys are dropped.

        Adds ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` packed as
        little-endian unsigned 32-bit integers.
        """
        distribute_library(keys.sparkSession)
        return (
            keys.select(F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint"))
            .withColumn("part", _index_partition_id(len(self.parts)))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._locate, f"doc_id bigint, copy bigint, {_PLACE_COLUMNS}")
            .repartitionById(max(len(self.shards), 1), F.col("shard").cast("int"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read,
                "doc_id bigint, copy bigint, start bigint, n_tokens bigint, ids binary",
            )
        )


def _write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return each document's location and shard ``file``."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounded_batches = split_batches_by_size(batches)
        if (first_batch := next(bounded_batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.ids"
        with _open_output_stream(folder, filename) as file:
            for batch in chain([first_batch], bounded_batches):
                ids, offsets = encoder_for(broadcast_tokenizer.value).encode(
                    batch["text"]
                )
                file.write(np.insert(ids, offsets[1:], end_id))
                offsets = offsets + np.arange(len(offsets))
                locations = dict(
                    zip(
                        _LOCATION_COLUMNS,
                        (
                            np.full(len(batch), shard),
                            tokens_written + offsets[:-1],
                            np.diff(offsets),
                        ),
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **locations,
                        "file": pa.repeat(filename, len(batch)),
                    }
                )
                tokens_written += offsets[-1]

    # Salt to avoid skew: the text hash spreads a hot id across shards, and the input partition id spreads exact duplicates.
    salt_columns = {
        "text_hash": F.xxhash64(text_or_empty()),
        "origin": F.spark_partition_id(),
    }
    salted_docs = docs.select(F.col("doc_id").cast("bigint"), "text").withColumns(
        salt_columns
    )
    sorted_docs = (
        salted_docs.repartitionByRange("doc_id", *salt_columns)
        .sortWithinPartitions("doc_id", *salt_columns)
        .drop(*salt_columns)
    )
    return sanitize_text(sorted_docs).mapInArrow(
        write_shard, f"doc_id bigint, {_PLACE_COLUMNS}, file string"
    )


def _with_copy_numbers(locations: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` number per ``doc_id``, in storage order. Null ids form a single group."""
    numbered = with_group_ordinal(
        locations.withColumn("id", F.struct("doc_id")),
        ["id"],
        ["shard", "offset"],
        "ordinal",
    )
    return numbered.select(
        "doc_id", (F.col("ordinal") - 1).alias("copy"), *_LOCATION_COLUMNS, "file"
    )


def _write_index_partitions(
    contents: DataFrame, folder: str, n_partitions: int
) -> list[tuple[str, int]]:
    def write_partition(entries: pa.Table) -> pa.Table:
        _, bucket_hashes, fingerprints = _hash_keys(entries["doc_id"], entries["copy"])
        partition_id = entries["part"][0].as_py()
        n_keys = len(entries)
        pilots = find_pilots(bucket_hashes, fingerprints)
        slots = compute_slots(
            fingerprints, pilots[compute_buckets(bucket_hashes, n_keys)], n_keys
        )
        records = np.empty(n_keys, RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for field in _LOCATION_COLUMNS:
            records[field][slots] = entries[field].to_numpy()
        filename = f"index-{partition_id:06d}-{uuid.uuid4().hex}.mph"
        with _open_output_stream(folder, filename) as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": [partition_id], "file": [filename], "size": [n_keys]})

    by_partition = (
        contents.drop("file")
        .withColumn("part", _index_partition_id(n_partitions))
        .groupBy("part")
    )
    write_results = by_partition.applyInArrow(
        write_partition, "part bigint, file string, size bigint"
    ).collect()
    partitions_by_id = {
        partition_id: (filename, n_keys)
        for partition_id, filename, n_keys in write_results
    }
    return [
        partitions_by_id.get(partition_id, ("", 0))
        for partition_id in range(n_partitions)
    ]


def write_token_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a token store to ``path``, which must not exist.

    A null or empty text is stored as just ``end_id``. Null ids sort first. Rows with duplicate ids are
    all stored, ordered by text hash, and may span shards. The shard count depends on the session's
    shuffle partitions. ``path`` may be on any file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = encoder_for(tokenizer_json).id_type
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise InvalidInput(
            f"the end id {end_id} does not fit the tokenizer's {8 * id_type.itemsize}-bit ids"
        )
    if files.exists(spark, path):
        raise InvalidInput(f"{path} already exists")
    distribute_library(spark)
    files.make_folder(spark, path)
    folder = files.qualify_path(spark, path)
    _with_copy_numbers(
        _write_shards(docs, folder, tokenizer_json, end_id)
    ).write.parquet(f"{path}/contents")

    contents = spark.read.parquet(f"{path}/contents")
    shard_stats = (
        contents.groupBy("shard", "file").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    shards_by_id = {
        shard: (filename, n_tokens) for shard, filename, n_tokens, _ in shard_stats
    }
    shard_sizes = [
        shards_by_id.get(shard, ("", 0))
        for shard in range(max(shards_by_id, default=-1) + 1)
    ]
    shard_offsets = sizes_to_offsets([n_tokens for _, n_tokens in shard_sizes]).tolist()
    n_partitions = max(
        len(shard_stats),
        math.ceil(sum(n_docs for *_, n_docs in shard_stats) / KEYS_PER_PARTITION),
        1,
    )
    shards = [
        (filename, offset) for (filename, _), offset in zip(shard_sizes, shard_offsets)
    ]
    store = TokenStore(
        folder,
        id_type.str,
        shards,
        _write_index_partitions(contents, folder, n_partitions),
    )
    manifest = {
        field: value for field, value in asdict(store).items() if field != "folder"
    }
    files.create_text(spark, f"{path}/manifest.json", json.dumps(manifest))
    return store
