"""Audit what each filter removes in every ordering of a filter chain, given the ids that fail each filter.

A step's outcome depends on which filters ran before it, but not on their order. The 600 steps across
all permutations of five filters therefore reduce to 80 distinct cases, each a ``prefix`` set and a
``filter``, both stored as bitmasks. Anti and semi joins with the failed ids evaluate all cases at once.
The ids are partitioned once and only then exploded by case, within each task; no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.llm.rows import row_key
from modelyard.operators.joins import join_large_to_small
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import literal_table

# The permutations of seven filters have 35,280 steps, which are broadcast. Longer chains must be audited in groups.
MAX_FILTERS = 7


def build_audit_rows(
    docs: DataFrame,
    part_column: str,
    labels: DataFrame,
    loss_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count ``documents`` per ``row_key`` and ``part``, and flag in ``marks`` the metrics their removal counts toward.

    Every row is flagged for ``removed``, and for each of the ``loss_conditions`` that it meets. These
    are evaluated on ``labels`` and hold for an id if any of its label rows matches. A document without
    an id or without labels never counts as a loss. A null part is treated as an empty string.
    """
    part = F.coalesce(column(part_column).cast("string"), F.lit("")).alias("part")
    doc_counts = materialize(
        docs.groupBy(row_key(), part).agg(F.count("*").alias("documents"))
    )
    loss_columns = [
        condition.alias(f"loss_{i}")
        for i, condition in enumerate(loss_conditions.values())
    ]
    label_flags = labels.filter(F.isnotnull("doc_id")).select("doc_id", *loss_columns)
    flags = label_flags.columns[1:]
    # Wrapping the id in a struct makes null an ordinary join key, which is split like any other hot key.
    flags_by_id = label_flags.groupBy(F.struct("doc_id").alias("id")).agg(
        F.count("*").alias("labels"), *(F.bool_or(flag).alias(flag) for flag in flags)
    )
    joined = join_large_to_small(
        doc_counts.withColumn("id", F.struct("row_key.doc_id")), flags_by_id, ["id"]
    )
    metric_flags = F.struct(
        F.lit(True).alias("removed"),
        *(F.col(flag).alias(name) for flag, name in zip(flags, loss_conditions)),
    )
    return joined.select("row_key", "part", "documents", metric_flags.alias("marks"))


def _explode_literals(values: Iterable[int]) -> Column:
    return F.explode(F.lit(list(values)))


def _bitmasks_overlap(left_column: str, right_column: str) -> Column:
    return F.col(left_column).bitwiseAND(F.col(right_column)) != 0


def _count_filter_outcomes(
    audit_rows: DataFrame, failures: DataFrame, filter_bits: Sequence[int]
) -> DataFrame:
    """Count ``kept`` and ``redundant`` documents, and removals for each ``marks`` flag, per part, prefix and filter."""
    audit_rows, subset_masks = audit_rows.repartition("row_key"), range(
        sum(filter_bits) + 1
    )
    failures = failures.withColumnRenamed("row_key", "failing_key").hint("shuffle_hash")

    def join_failures(df: DataFrame, mask_column: str, how: str) -> DataFrame:
        return df.join(
            failures,
            (F.col("row_key") == F.col("failing_key"))
            & _bitmasks_overlap("failed", mask_column),
            how,
        )

    def explode_prefixes(df: DataFrame) -> DataFrame:
        return df.withColumn("prefix", _explode_literals(subset_masks)).filter(
            ~_bitmasks_overlap("prefix", "filter")
        )

    group_keys = ("part", "prefix", "filter")
    doc_count = F.col("documents")
    passing_rows = join_failures(
        audit_rows.withColumn("applied", _explode_literals(subset_masks)),
        "applied",
        "left_anti",
    )
    passing_counts = passing_rows.groupBy("part", "applied").agg(
        F.sum(doc_count).alias("kept")
    )
    # Any filter in a subset can be the last one applied. All documents pass the empty subset, so every case gets a row.
    is_empty_subset = F.col("applied") == 0
    completes_subset = F.col("applied") == F.col("prefix") + F.col("filter")
    steps = explode_prefixes(
        passing_counts.withColumn("filter", _explode_literals(filter_bits))
    ).filter(is_empty_subset | completes_subset)
    kept_counts = steps.select(
        *group_keys, F.when(completes_subset, F.col("kept")).alias("kept")
    )

    failing_rows = explode_prefixes(
        join_failures(
            audit_rows.withColumn("filter", _explode_literals(filter_bits)),
            "filter",
            "left_semi",
        )
    )
    metric_aggs = (
        F.sum(F.when(F.col("marks")[metric], doc_count)).alias(metric)
        for metric in audit_rows.select("marks.*").columns
    )
    removed_counts = (
        join_failures(failing_rows, "prefix", "left_anti")
        .groupBy(*group_keys)
        .agg(*metric_aggs)
    )
    redundant_counts = (
        join_failures(failing_rows, "prefix", "left_semi")
        .groupBy(*group_keys)
        .agg(F.sum(doc_count).alias("redundant"))
    )

    counts = union_all([kept_counts, removed_counts, redundant_counts])
    return counts.groupBy(*group_keys).agg(
        *(F.zeroifnull(F.sum(column(name))).alias(name) for name in counts.columns[3:])
    )


def _build_filter_steps(
    spark: SparkSession, filter_bits: Mapping[str, int], separator: str
) -> DataFrame:
    steps = (
        (separator.join(order), step, prefix, filter_bits[name])
        for order in permutations(filter_bits)
        for step, (name, prefix) in enumerate(
            zip(order, accumulate(map(filter_bits.get, order), initial=0)), 1
        )
    )
    return literal_table(
        spark, steps, "filter_order STRING, step INT, prefix INT, filter INT"
    )


def audit_filter_orders(
    audit_rows: DataFrame, failures: Mapping[str, DataFrame], separator: str = ""
) -> DataFrame:
    """Return one row of audit metrics per ``part``, ``filter_order`` and ``step``.

    ``audit_rows`` comes from ``build_audit_rows``, and ``failures`` holds each filter's failed ids
    from ``write_failed_ids``.

    The metrics count documents within the part, zeros included: ``kept`` after the step; ``removed``
    by it; ``redundant``, failing its filter but removed earlier; ``unique_fails``, failing only this
    filter; one count of removed documents per loss condition; and ``shapley``, the filter's removals
    summed over all orderings, which is its Shapley value times the number of orderings.

    Duplicate rows are counted separately. An empty input has no parts and yields no rows.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise InvalidInput(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failures)}"
        )
    filter_bits = {name: 1 << i for i, name in enumerate(failures)}
    tagged_failures = union_all(
        ids.select("row_key", F.lit(filter_bits[name]).alias("failed"))
        for name, ids in failures.items()
    )
    outcomes = _count_filter_outcomes(
        materialize(audit_rows), tagged_failures, list(filter_bits.values())
    )

    prefix_size = F.bit_count("prefix")
    filter_window = Window.partitionBy("part", "filter")
    permutation_counts = F.lit(
        [
            math.factorial(size) * math.factorial(len(filter_bits) - 1 - size)
            for size in range(len(filter_bits))
        ]
    )
    filter_metrics = {
        "unique_fails": F.max(
            F.when(prefix_size == len(filter_bits) - 1, F.col("removed"))
        ).over(filter_window),
        "shapley": F.sum(F.col("removed") * permutation_counts[prefix_size]).over(
            filter_window
        ),
    }
    steps = F.broadcast(
        _build_filter_steps(audit_rows.sparkSession, filter_bits, separator)
    )
    loss_columns = map(column, audit_rows.select("marks.*").columns[1:])
    return (
        outcomes.withColumns(filter_metrics)
        .join(steps, ["prefix", "filter"])
        .select(
            "part",
            "filter_order",
            "step",
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *loss_columns,
            "shapley",
        )
    )
