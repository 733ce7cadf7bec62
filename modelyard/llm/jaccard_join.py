"""Group near-duplicate documents using an exact Jaccard similarity join on their word shingles.

Identical shingle sets are deduplicated before the join. ``islands`` assigns the sets to initial regions,
and ``metric_join`` finds every similar pair within each region. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import map_texts, sanitize_text
from modelyard.llm.components import connected_components
from modelyard.llm.hashing import GOLDEN_RATIO_64, TokenizedTexts
from modelyard.llm.islands import find_candidate_clusters
from modelyard.llm.metric_join import TARGET_TASK_LOAD, MetricJoin, unpack_sets
from modelyard.llm.rows import filter_kept_rows, select_keyed_texts
from modelyard.llm.voronoi import MAX_CANDIDATE_FRACTION
from modelyard.operators.joins import (
    join_many_to_one,
    join_large_to_small,
    with_group_totals,
)
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

SHINGLE_SIZE = 5
MIN_SIMILARITY_PERCENT = 80

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    # Pad each text with zeros so that shingles never span two texts and a short text yields one shingle.
    padding = shingle_words - 1
    word_hashes = np.insert(words.hashes(), words.offsets[1:].repeat(padding), 0)
    shingles = word_hashes[: len(word_hashes) - padding].copy()
    for offset in range(1, shingle_words):
        shingles *= GOLDEN_RATIO_64
        shingles += word_hashes[offset : offset + len(shingles)]
    starts = words.offsets[:-1] + padding * np.arange(len(texts))
    word_counts = np.diff(words.offsets)
    sets = []
    for start, count in zip(
        starts.tolist(), np.maximum(word_counts - padding, word_counts > 0).tolist()
    ):
        text_shingles = shingles[start : start + count]
        text_shingles.sort()
        is_duplicate = text_shingles[1:] == text_shingles[:-1]
        sets.append(
            np.append(text_shingles[:-1][~is_duplicate], text_shingles[-1])
            if is_duplicate.any()
            else text_shingles
        )
    return sets


def _shingle_documents(
    docs_df: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Compute each row's shingle set ``size`` and ``fingerprint``, plus ``island`` and ``shingles`` for match candidates."""
    extract_sets = partial(shingle_sets, shingle_words=shingle_words)
    texts_df = select_keyed_texts(docs_df).withColumn(
        "owner", F.col("row_key.text_hash")
    )

    def compute_shingle_columns(batch: pa.RecordBatch) -> list[list]:
        sets = extract_sets(batch["text"])
        candidate_mask = batch["island"].is_valid().to_pylist()
        return [
            [len(shingles) for shingles in sets],
            [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            [
                shingles.tobytes() if is_candidate else None
                for shingles, is_candidate in zip(sets, candidate_mask)
            ],
        ]

    clusters_df = find_candidate_clusters(
        sanitize_text(texts_df).select("owner", "text"),
        extract_sets,
        threshold_percent,
        seed=0,
    )
    clustered_df = join_large_to_small(texts_df, clusters_df, ["owner"]).drop("owner")
    shingled_df = map_texts(
        clustered_df,
        compute_shingle_columns,
        "size bigint, fingerprint binary, shingles binary",
    )
    return materialize(
        shingled_df.withColumn("serial", F.monotonically_increasing_id())
    )


def _find_similarity_edges(members_df: DataFrame, metric_join: MetricJoin) -> DataFrame:
    """Split large clusters with reseeded signatures until their load stops shrinking enough, then run the join.

    Shared boilerplate puts a small fraction of the unrelated texts containing it in one cluster by chance.
    Rehashing with a different seed removes most of these false positives.
    """
    small_region_dfs, previous_load = [], math.inf
    for seed in itertools.count(1):
        large_regions_df = metric_join.large_regions(members_df)
        total_load = large_regions_df.agg(F.sum("load")).first()[0]
        if total_load is None or total_load > MAX_CANDIDATE_FRACTION * previous_load:
            return metric_join.links(
                union_all([*small_region_dfs, members_df]), large_regions_df
            )
        with_load_df = metric_join.with_load(members_df, large_regions_df)
        small_region_dfs.append(
            with_load_df.filter(F.col("load").isNull()).drop("load")
        )
        oversized_df = with_load_df.filter(F.col("load").isNotNull())
        clusters_df = find_candidate_clusters(
            oversized_df.select("set_id", "shingles"),
            unpack_sets,
            metric_join.percent,
            seed,
        )
        reclustered_df = oversized_df.join(
            clusters_df.withColumnRenamed("owner", "set_id"), "set_id"
        )
        members_df = materialize(
            reclustered_df.withColumn("region", F.xxhash64("region", "island")).select(
                *members_df.columns
            )
        )
        previous_load = total_load


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
    task_load: int = TARGET_TASK_LOAD,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold_percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words has one shingle; a null, empty or blank text has none and matches nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    connected component, nulls last), ``n_links`` (the number of other rows it matches directly, including
    identical rows), ``kept`` (true for exactly one row per component), and ``row_key``. ``task_load``
    limits the number of shingles per task and affects only performance.
    """
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise InvalidInput(
            f"need shingles of 1 word or more and a percentage above 0, not {shingle_words} and {threshold_percent}"
        )
    shingled_df = _shingle_documents(docs_df, shingle_words, threshold_percent)
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        doc_id.isNull().alias("nameless"), doc_id, "row_key.text_hash", "serial"
    )
    sets_df = materialize(
        shingled_df.filter(F.col("size") > 0)
        .groupBy("fingerprint", "size")
        .agg(
            F.min(sort_key).alias("first"),
            F.count("*").alias("copies"),
            F.first("island").alias("region"),
            F.first("shingles").alias("shingles"),
        )
        .filter((F.col("copies") > 1) | F.col("region").isNotNull())
        .withColumn("set_id", F.col("first.serial"))
    )
    members_df = sets_df.filter(F.col("region").isNotNull()).drop(
        "fingerprint", "first"
    )
    edges_df = materialize(
        _find_similarity_edges(
            members_df, MetricJoin.balanced(members_df, threshold_percent, task_load)
        )
    )
    components_df = connected_components(
        edges_df.select("set_id", "anchor")
    ).withColumnRenamed("node", "set_id")
    linked_sets_df = materialize(
        sets_df.join(
            edges_df.groupBy("set_id").agg(F.sum("linked").alias("linked")),
            "set_id",
            "left",
        )
        .join(components_df, "set_id", "left")
        .select(
            "fingerprint",
            "first",
            F.coalesce("linked", "copies").alias("linked"),
            F.coalesce("component", "set_id").alias("component"),
        )
    )
    representatives_df = with_group_totals(
        linked_sets_df, ["component"], F.min("first").alias("leader")
    )
    key_counts_df = sets_df.select("fingerprint", F.col("copies").alias("count"))
    representative = F.coalesce("leader", sort_key)
    return join_many_to_one(
        shingled_df.drop("shingles"),
        representatives_df,
        ["fingerprint"],
        key_counts=key_counts_df,
    ).select(
        doc_id,
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (F.coalesce("linked", F.lit(1)) - 1).alias("n_links"),
        (representative["serial"] == F.col("serial")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    threshold_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the one row per component that ``find_near_duplicates`` keeps, with all its columns."""
    return filter_kept_rows(
        docs_df, find_near_duplicates(docs_df, shingle_words, threshold_percent)
    )
