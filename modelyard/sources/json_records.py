"""Read JSON Lines with schema drift, casting known fields and preserving unknown ones.

Spark's JSON reader coerces numbers in string fields and drops fields that are not in the schema.
To avoid that, each line is parsed once as a VARIANT and validated against the schema field by field.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

LOADED = "loaded"
BAD_TYPE = "bad_type"
MALFORMED = "malformed"

_OBJECT_TYPE = "map<string, variant>"
_ENTRIES_TYPE = "array<struct<key: string, value: variant>>"

# Patterns that a value's JSON text must match for each Spark type. All other types are read from JSON strings.
_JSON_TYPE_PATTERNS = {
    (StructType, MapType): r"\A\{",
    ArrayType: r"\A\[",
    BooleanType: r"\A[tf]",
    IntegralType: r"\A-?[0-9]+\z",
    FractionalType: r"\A[-0-9]",
}


class _CastResult(NamedTuple):
    """A value, the path of its first part that has another type, and the entries of its unknown parts."""

    value: Column
    fault: Column
    unknown: Column


def _entry(path: Column, value: Column) -> Column:
    return F.struct(path.alias("key"), value.alias("value"))


def _extract_members(value: Column, path: Column) -> Column:
    """Return an object's fields or an array's elements as entries keyed by path, or null for other values."""
    fields = F.map_entries(value.try_cast(_OBJECT_TYPE))
    return F.coalesce(
        F.transform(
            fields,
            lambda field: _entry(F.concat_ws(".", path, field["key"]), field["value"]),
        ),
        F.transform(
            value.try_cast("array<variant>"),
            lambda item, index: _entry(F.format_string("%s[%d]", path, index), item),
        ),
    )


def _cast_variant(value: Column, dtype: DataType, path: Column) -> _CastResult:
    pattern = next(
        (
            pattern
            for types, pattern in _JSON_TYPE_PATTERNS.items()
            if isinstance(dtype, types)
        ),
        r'\A"',
    )
    matches_type = F.to_json(value).rlike(pattern)
    error_paths = []
    unknown = []
    if isinstance(dtype, StructType):
        fields = value.try_cast(_OBJECT_TYPE)
        results = {
            f.name: _cast_variant(
                fields[f.name], f.dataType, F.concat_ws(".", path, F.lit(f.name))
            )
            for f in dtype
        }
        typed_value = F.when(
            fields.isNotNull(),
            F.struct(*(result.value.alias(name) for name, result in results.items())),
        )
        extra_fields = F.map_entries(
            F.map_filter(fields, lambda name, _: ~name.isin(dtype.names))
        )
        unknown = [
            F.transform(
                extra_fields,
                lambda field: _entry(
                    F.concat_ws(".", path, field["key"]), field["value"]
                ),
            )
        ]
        unknown += [
            results[f.name].unknown
            for f in dtype
            if "struct<" in f.dataType.simpleString()
        ]
        error_paths = [result.fault for result in results.values()]
    elif isinstance(dtype, (MapType, ArrayType)):
        typed_value = value.try_cast(dtype)
        member_type = (
            dtype.valueType if isinstance(dtype, MapType) else dtype.elementType
        )

        def get_member_results(attr: str) -> Column:
            members = _extract_members(value, path)
            return F.transform(
                members,
                lambda member: getattr(
                    _cast_variant(member["value"], member_type, member["key"]), attr
                ),
            )

        error_paths = [F.array_min(get_member_results("fault"))]
        unknown = [F.flatten(get_member_results("unknown"))]
    else:
        typed_value = value.try_cast(dtype)
        matches_type &= typed_value.isNotNull()
    empty_entries = F.array().cast(_ENTRIES_TYPE)
    error_path = F.coalesce(
        F.when(value.isNotNull() & ~F.is_variant_null(value) & ~matches_type, path),
        *error_paths,
    )
    return _CastResult(
        typed_value,
        error_path,
        F.coalesce(F.concat(empty_entries, *unknown), empty_entries),
    )


def _parse_json_object(line: Column) -> Column:
    """Parse a line as a VARIANT, returning null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped
    in an array ending in a sentinel: the line's own hash, which the line cannot contain.
    """
    sentinel = F.xxhash64(line)
    items = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    ).try_cast("array<variant>")
    is_single_value = (F.size(items) == 2) & (
        F.get(items, 1).try_cast("bigint") == sentinel
    )
    return F.when(
        F.is_valid_utf8(line) & line.rlike(r"\A\s*\{") & is_single_value,
        F.get(items, 0),
    )


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line``, adding its ``status``, typed ``record``, ``unknown`` fields and any failure ``reason``.

    The status is ``malformed`` unless the line is a single UTF-8 JSON object with no duplicate keys,
    and ``bad_type`` if a known field at any depth has the wrong type or is out of range.
    Null and missing fields both become null. ``unknown`` maps paths such as ``settings.queue`` to VARIANTs.
    """
    parsed = F.col("parsed")
    record, error_path, unknown = _cast_variant(
        parsed, schema, F.lit(None).cast("string")
    )
    # A dotted key can collide with a nested field's path. Keep both by appending the index to the later one.
    paths = F.col("entries.key")
    unique_paths = F.transform(
        paths,
        lambda path, index: F.concat_ws(
            "#", path, F.when(F.array_position(paths, path) <= index, index)
        ),
    )
    return (
        lines_df.withColumn("parsed", _parse_json_object(F.col("line")))
        .withColumns({"record": record, "fault": error_path, "entries": unknown})
        .select(
            *lines_df.columns,
            F.when(parsed.isNull(), MALFORMED)
            .when(F.isnotnull("fault"), BAD_TYPE)
            .otherwise(LOADED)
            .alias("status"),
            "record",
            F.map_from_arrays(unique_paths, "entries.value").alias("unknown"),
            F.when(parsed.isNull(), "not one JSON object")
            .otherwise(F.concat("fault", F.lit(" has another type")))
            .alias("reason"),
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder, compressed or not, into ``file`` and ``line`` columns."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return lines_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def flatten_scalars(variant_map: Column) -> Column:
    """Flatten a map of VARIANTs into sorted ``path=value`` strings, one per scalar. Array elements use ``path[0]``."""

    def flatten_level(entries: Column, _: Column) -> Column:
        return F.flatten(
            F.transform(
                entries,
                lambda entry: F.coalesce(
                    _extract_members(entry["value"], entry["key"]), F.array(entry)
                ),
            )
        )

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(
            "=", entry["key"], F.coalesce(entry["value"].cast("string"), F.lit("null"))
        )

    # Each pass flattens one level. The number of opening brackets is an upper bound on the nesting depth.
    levels = F.regexp_extract_all(
        F.to_json(F.map_values(variant_map)), F.lit(r"[\[{]"), 0
    )
    return F.sort_array(
        F.transform(
            F.aggregate(
                levels, F.map_entries(variant_map).cast(_ENTRIES_TYPE), flatten_level
            ),
            format_entry,
        )
    )
