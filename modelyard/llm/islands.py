"""Group shingle sets into candidate clusters (``island``) so that similar sets always share a cluster.

Nearly all unrelated texts are at Jaccard distance 1 from any pivot, so pivots cannot separate them.
This module uses the pigeonhole principle instead. Shingles are hashed into buckets, and two sets that
differ in at most k shingles differ in at most k buckets. If each emits a signature for each of its
k + 1 largest buckets, at least one signature matches. Sets that share a signature are connected, and
the connected components are the clusters. Pairs are never enumerated, and a hash collision can only
make a cluster larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.batches import (
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    distribute_library,
)
from modelyard.llm.components import connected_components
from modelyard.llm.hashing import mix64

_SIGNATURE_SCHEMA = "signature bigint, owner bigint"

# Two sets must use the same buckets, so the number of signatures is rounded up to one of these size classes.
_SIZE_CLASSES = np.unique(np.ceil(1.5 ** np.arange(80)).astype(np.int64))


def compute_signatures(
    sets: Sequence[np.ndarray], threshold_percent: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return signatures and their set indices. Non-empty sets at least ``threshold_percent`` similar share a signature."""
    sizes = np.array([len(shingles) for shingles in sets])
    # At threshold t, a similar pair differs in at most (100 - t) / t of its smaller set, and uses that set's size class.
    num_required, min_required = (
        size * (100 - threshold_percent) // threshold_percent + 1
        for size in (sizes, -(-sizes * threshold_percent // 100))
    )
    min_class, max_class = np.searchsorted(_SIZE_CLASSES, [min_required, num_required])
    class_counts = np.where(sizes > 0, max_class - min_class + 1, 0)
    set_indices = np.arange(len(sets)).repeat(class_counts)
    class_indices = concat_ranges(min_class, class_counts)
    # Extra buckets let a set skip its smallest ones, which would match by chance.
    bucket_counts = _SIZE_CLASSES[class_indices] * 5 // 4
    shingle_counts = sizes[set_indices]

    shingles = mix64(
        np.concatenate([sets[0][:0], *(sets[set_index] for set_index in set_indices)]),
        seed,
    )
    buckets = sizes_to_offsets(bucket_counts)[:-1].repeat(shingle_counts) + (
        (shingles >> 34).view(np.int64) * bucket_counts.repeat(shingle_counts) >> 30
    )
    bucket_hashes = np.zeros(bucket_counts.sum(), np.uint64)
    np.add.at(bucket_hashes, buckets, shingles)
    table_indices = np.arange(len(set_indices)).repeat(bucket_counts)
    bucket_indices = concat_ranges(np.zeros_like(bucket_counts), bucket_counts)
    largest_first = np.argsort(
        (table_indices << 32) - np.bincount(buckets, minlength=len(bucket_hashes)),
        kind="stable",
    )
    selected = largest_first[
        bucket_indices
        < np.minimum(num_required[set_indices], _SIZE_CLASSES[class_indices])[
            table_indices
        ]
    ]
    return (
        mix64(
            bucket_hashes[selected],
            bucket_indices[selected] * len(_SIZE_CLASSES)
            + class_indices[table_indices[selected]],
        ),
        set_indices[table_indices[selected]],
    )


def _build_signature_batch(
    sets: Sequence[np.ndarray], owner_ids: np.ndarray, threshold_percent: int, seed: int
) -> pa.RecordBatch:
    """Build (``signature``, ``owner``) rows that connect the owners of similar sets.

    Signatures are deduplicated within the batch so that a large group of duplicates does not skew the shuffle.
    The other owners of a signature are linked to its first owner by using that owner's id as their signature.
    """
    signatures, set_indices = compute_signatures(sets, threshold_percent, seed)
    signatures = signatures.view(np.int64)
    signature_owners = owner_ids[set_indices]
    codes = pa.array(signatures).dictionary_encode().indices.to_numpy()
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    packed_edges = np.unique(
        (set_indices[first_indices][codes] << 32 | set_indices)[
            signature_owners[first_indices][codes] != signature_owners
        ]
    )
    src_ids = owner_ids[packed_edges >> 32]
    dst_ids = owner_ids[packed_edges & (2**32 - 1)]
    distinct_src_ids = np.unique(src_ids)
    return pa.record_batch(
        {
            "signature": np.concatenate(
                [signatures[first_indices], src_ids, distinct_src_ids]
            ),
            "owner": np.concatenate(
                [signature_owners[first_indices], dst_ids, distinct_src_ids]
            ),
        }
    )


def find_candidate_clusters(
    content_df: DataFrame,
    extract_sets: Callable[[pa.Array], Sequence[np.ndarray]],
    threshold_percent: int,
    seed: int,
) -> DataFrame:
    """Return the cluster id (``island``) of each ``owner`` that shares a signature with another owner.

    ``content_df`` has two columns: the owner id, and the text or bytes that ``extract_sets`` converts to shingle sets.
    """

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content"):
            yield _build_signature_batch(
                extract_sets(batch["content"]),
                batch["owner"].to_numpy(),
                threshold_percent,
                seed,
            )

    distribute_library(content_df.sparkSession)
    # Sort so that a retried task forms the same batches and therefore produces the same rows.
    signatures_df = (
        content_df.toDF("owner", "content")
        .sortWithinPartitions("owner")
        .mapInArrow(generate_signatures, _SIGNATURE_SCHEMA)
    )
    edges_df = signatures_df.select(
        "owner", F.min("owner").over(Window.partitionBy("signature")).alias("first")
    )
    return connected_components(edges_df.filter("owner != first").distinct()).toDF(
        "owner", "island"
    )
