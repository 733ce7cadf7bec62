"""Read tables from a data folder.

A table ``name`` is stored as the file or directory ``name.parquet``, or as ``name.json`` with one record
per line, as listed by the tracking and job services. If a job has written a newer version of the table
to the same folder (``output_dir`` equal to ``data_dir``), that version is read instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.errors import InvalidInput
from modelyard.functions.names import quote_identifier
from modelyard.operators.sets import union_all
from modelyard.sources import files
from modelyard.sources.folders import TableFolder
from modelyard.sources.schemas import SCHEMAS
from modelyard.sources.scratch import materialize

FORMATS = ("parquet", "json")

_SPOOLED_ROWS = 20_000


class TableLocation(NamedTuple):
    """A table's path and file format, which is one of ``FORMATS``."""

    path: str
    file_format: str = "parquet"


def table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the tables in a data folder."""
    entries = (entry.rpartition(".") for entry in files.list_names(spark, data_dir))
    return sorted({name for name, _, suffix in entries if suffix in FORMATS})


def _find_exported_table(
    spark: SparkSession, data_dir: str, name: str
) -> TableLocation:
    for file_format in FORMATS:
        if files.exists(spark, path := f"{data_dir}/{name}.{file_format}"):
            return TableLocation(path, file_format)
    raise InvalidInput(f"{data_dir} has no table {name!r}")


def table_location(spark: SparkSession, data_dir: str, name: str) -> TableLocation:
    """Return the location of a table's current version."""
    committed_paths = TableFolder(spark, f"{data_dir}/{name}").locations(name)
    if len(committed_paths) > 1:
        raise InvalidInput(
            f"{data_dir}/{name} is written in parts and must be read as a TableFolder"
        )
    return (
        TableLocation(*committed_paths)
        if committed_paths
        else _find_exported_table(spark, data_dir, name)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a workspace table with its declared schema. Malformed JSON fails the read instead of producing nulls."""
    return spark.read.load(
        *table_location(spark, data_dir, name), schema=SCHEMAS[name], mode="FAILFAST"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple workspace tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table with its actual schema. Qualified names are looked up in the catalog.

    JSON has no embedded schema, so workspace tables stored as JSON use their declared schema.
    """
    try:
        if "." in name:
            return spark.table(quote_identifier(*name.split(".")))
        location = table_location(spark, data_dir, name)
        declared_schema = SCHEMAS.get(name) if location.file_format == "json" else None
        return spark.read.load(*location, schema=declared_schema, mode="FAILFAST")
    except AnalysisException as error:
        raise InvalidInput(
            f"table {name!r} cannot be read: {error.getCondition()}"
        ) from error


def file_path() -> Column:
    """Return the path of each row's source file."""
    return F.col("_metadata.file_path")


def file_modification_time() -> Column:
    """Return the source file's modification time in epoch milliseconds. Filtering on it skips entire files."""
    return F.unix_millis("_metadata.file_modification_time")


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's files without reading their contents."""
    files_df = spark.read.load(
        _find_exported_table(spark, data_dir, name).path, "binaryFile"
    )
    return files_df.select(
        file_path().alias("path"), "length", file_modification_time().alias("modified")
    )


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a workspace table's files as a stream, using its declared schema."""
    file_format = _find_exported_table(spark, data_dir, name).file_format
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        mode="FAILFAST", maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory that receives new files.
    return reader.load(f"{data_dir}/{{{name}.{file_format}}}", file_format)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from metadata rows. It has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )


def spool_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from any number of rows, spilling them to storage in batches to bound memory use."""
    materialized_dfs, pending_batch = [], ()
    for batch in batched(rows, _SPOOLED_ROWS):
        if pending_batch:
            materialized_dfs.append(
                materialize(literal_table(spark, pending_batch, schema))
            )
        pending_batch = batch
    return union_all([*materialized_dfs, literal_table(spark, pending_batch, schema)])
