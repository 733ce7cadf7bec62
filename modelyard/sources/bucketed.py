"""Catalog tables bucketed and sorted by key for efficient lookups.

A join on the key shuffles only the other side, and a filter on the key is pruned to one bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column, quote_identifier
from modelyard.sources import files
from modelyard.sources.catalog import Namespace, create_schema, describe_table

_OWNERSHIP_PROPERTY = "modelyard.feature_table"
_LAYOUT_FIELDS = ("columns", "num_buckets", "bucket_columns", "sort_columns")


def _is_modelyard_table(spark: SparkSession, identifier: str) -> bool:
    return _OWNERSHIP_PROPERTY in describe_table(spark, identifier).get(
        "table_properties", {}
    )


def get_published_table(spark: SparkSession, table_name: str) -> DataFrame | None:
    """Return the table created by ``publish_bucketed`` under this three-level name, or None if there is none."""
    identifier = quote_identifier(*table_name.split("."))
    try:
        return (
            spark.table(identifier)
            if table_name.count(".") == 2 and _is_modelyard_table(spark, identifier)
            else None
        )
    except AnalysisException:
        return None


def _check_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Reject null or duplicate keys. The table is already bucketed by key, so counting them needs no shuffle."""
    key = F.struct(*map(column, keys))
    has_null = F.array_contains(F.array(*(column(k).isNull() for k in keys)), True)
    invalid_df = (
        df.groupBy(*map(column, keys))
        .agg(F.count("*").alias("_rows"))
        .filter(has_null | (F.col("_rows") > 1))
    )
    if invalid_key := invalid_df.agg(F.min(key)).first()[0]:
        raise InvalidInput(
            f"{table_name} would have a null or repeated key: {invalid_key.asDict()}"
        )


def publish_bucketed(
    df: DataFrame,
    table_name: str,
    keys: Sequence[str],
    base_dir: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Publish ``df`` as the bucketed table ``catalog.schema.name`` and return it as read from the catalog.

    Keys must be unique and non-null. One file per bucket is written to a new subdirectory of ``base_dir``;
    ``num_buckets`` defaults to the session's shuffle partition count. Readers switch to the new version
    only after the write completes and the keys are validated. Previous files are retained. An existing
    table that is not managed by modelyard raises ``InvalidInput``.
    """
    spark, (schema, _, name) = df.sparkSession, table_name.rpartition(".")
    namespace = Namespace.parse(schema)
    version = uuid.uuid4().hex
    target = namespace.identifier(name)
    staging = namespace.identifier(f"{name}_draft_{version}")
    num_buckets = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if num_buckets is None
        else num_buckets
    )
    if num_buckets < 1 or not keys:
        raise InvalidInput(f"{table_name} needs a key and at least one bucket")
    create_schema(spark, namespace)
    if (exists := spark.catalog.tableExists(target)) and not _is_modelyard_table(
        spark, target
    ):
        raise InvalidInput(f"{table_name} is someone else's table; choose another name")

    path = files.qualify_path(spark, f"{base_dir}/{version}")
    writer = (
        df.repartition(num_buckets, *map(column, keys))
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(staging, format="parquet", path=path)
    try:
        _check_keys(spark.table(staging), keys, table_name)
        layouts = (
            [describe_table(spark, table).get(field) for field in _LAYOUT_FIELDS]
            for table in (staging, target)
        )
        if exists and next(layouts) == next(layouts):
            spark.sql(f"ALTER TABLE {target} SET LOCATION :path", args={"path": path})
        else:
            # Schema and bucketing cannot be altered in place, so the table is briefly absent between DROP and RENAME.
            spark.sql(
                f"ALTER TABLE {staging} SET TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')"
            )
            spark.sql(f"DROP TABLE IF EXISTS {target}")
            spark.sql(
                f"ALTER TABLE {staging} RENAME TO {quote_identifier(namespace.schema, name)}"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return spark.table(target)
