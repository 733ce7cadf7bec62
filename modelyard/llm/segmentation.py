"""Sampling of distinct SentencePiece segmentations using Gumbel top-k without replacement.

If Gumbel noise is added to the log-probability of every segmentation, the k highest are a sample
without replacement (Kool, van Hoof and Welling, 2019). An A-star search over the lattice finds them
without enumerating the others. The priority of a prefix is the highest perturbed score among its
completions, which can be sampled directly. That heuristic is exact, so a popped prefix leads straight
to its best completion, a random walk; the prefixes that branch off the walk are pushed onto the
priority queue with noise truncated at its score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import (
    split_batches_by_size,
    sizes_to_offsets,
    concat_ranges,
    distribute_library,
    sanitize_text,
)
from modelyard.llm.lattice import Lattice, Vocabulary, vocabulary_for

_SAMPLE_SCHEMA = (
    "doc_id bigint, sample bigint, ids array<int>, n_pieces bigint, log_prob double, perturbed double, "
    "log_inclusion double, round_trip boolean"
)

# A path's branches are expanded this many steps at a time; the rest are deferred with an upper bound on their score.
_STRETCH = 128

# Upper bound on a Gumbel variate generated from a 53-bit uniform variate.
_MAX_GUMBEL_NOISE = 37.0


class _Sample(NamedTuple):
    edges: np.ndarray
    perturbed: float


@dataclass
class _SearchEntry:
    """A prefix: the first ``depth`` edges of ``parent``, then ``turn``. A None ``turn`` defers all remaining branches."""

    priority: float
    parent: _Sample
    depth: int
    turn: np.ndarray | None

    def __lt__(self, other: _SearchEntry) -> bool:
        return self.priority > other.priority


class _SegmentationSearch:
    """Search state for one document. The caller runs the random walks, batched across documents."""

    def __init__(self, lattice: Lattice, roots: np.ndarray, n_samples: int, key: int):
        self._lattice = lattice
        self._roots = roots
        self._wanted = n_samples
        self._random = np.random.default_rng(key % 2**64)
        self._prefix = _Sample(roots[:0], self._random.gumbel())
        self._agenda = [
            _SearchEntry(self._prefix.perturbed, self._prefix, 0, roots[:0])
        ]
        self.samples: list[_Sample] = []

    def _open(self, sample: _Sample, depth: int) -> None:
        """Expand the next ``_STRETCH`` steps of a sample, queueing only branches that can still reach the top k."""
        lattice = self._lattice
        path = sample.edges[: depth + _STRETCH]
        step_log_probs = lattice.log_prob[path]
        cum_log_probs = step_log_probs.cumsum()
        nodes = lattice.source[path[depth:]]
        first_edges = lattice.first_edge[nodes]
        degrees = lattice.first_edge[nodes + 1] - first_edges
        edges = concat_ranges(first_edges, degrees)
        depths = np.arange(depth, len(path)).repeat(degrees)
        scores = (
            (cum_log_probs - step_log_probs)[depths]
            + lattice.log_prob[edges]
            + self._random.gumbel(size=len(edges))
        )
        branches = (edges != path[depths]).nonzero()[0]
        for branch in branches[
            scores[branches].argsort()[len(self.samples) - self._wanted - 1 :]
        ].tolist():
            truncated = -np.logaddexp(-sample.perturbed, -scores[branch])
            heapq.heappush(
                self._agenda,
                _SearchEntry(
                    truncated, sample, depths[branch], edges[branch : branch + 1]
                ),
            )
        if len(path) < len(sample.edges):
            heapq.heappush(
                self._agenda,
                _SearchEntry(
                    cum_log_probs[-1] + _MAX_GUMBEL_NOISE, sample, len(path), None
                ),
            )

    def best_left(self) -> float:
        """Return the highest perturbed score among unsampled segmentations, or negative infinity if none remain."""
        while self._agenda and self._agenda[0].turn is None:
            deferred = heapq.heappop(self._agenda)
            self._open(deferred.parent, deferred.depth)
        return self._agenda[0].priority if self._agenda else -math.inf

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the prefix found by ``best_left`` and return the start nodes and seeds of the walks that complete it."""
        best = heapq.heappop(self._agenda)
        self._prefix = _Sample(
            np.concatenate([best.parent.edges[: best.depth], best.turn]), best.priority
        )
        targets = self._lattice.target[self._prefix.edges]
        mid_word_node = targets[-1:][targets[-1:] != self._lattice.end]
        n_started_words = np.count_nonzero(targets == self._lattice.end) + len(
            mid_word_node
        )
        nodes = np.concatenate([mid_word_node, self._roots[n_started_words:]])
        return nodes, self._random.bit_generator.random_raw(len(nodes))

    def complete(self, edges: np.ndarray) -> None:
        """Record the popped prefix plus the edges of its walks as a sample, and expand its branches."""
        self.samples.append(
            _Sample(np.concatenate([self._prefix.edges, edges]), self._prefix.perturbed)
        )
        self._open(self.samples[-1], len(self._prefix.edges))


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, n_samples: int, alpha: float
) -> pa.RecordBatch:
    words, word_offsets = vocabulary.words(batch["text"])
    lattice = Lattice(vocabulary, words.dictionary, alpha)
    doc_roots = np.split(lattice.roots[words.indices.to_numpy()], word_offsets[1:-1])
    searches = [
        _SegmentationSearch(lattice, roots, n_samples, key)
        for roots, key in zip(doc_roots, batch["key"].to_pylist())
    ]
    for _ in range(n_samples):
        if not (
            active := [search for search in searches if search.best_left() > -math.inf]
        ):
            break
        nodes, seeds = zip(*(search.pop() for search in active))
        edges, offsets = lattice.walk(np.concatenate(nodes), np.concatenate(seeds))
        for search, (start, end) in zip(
            active, pairwise(offsets[sizes_to_offsets(list(map(len, nodes)))])
        ):
            search.complete(edges[start:end])

    counts = np.array([len(search.samples) for search in searches])
    paths, perturbed = zip(
        *(sample for search in searches for sample in search.samples)
    )
    source_rows = batch.take(np.arange(len(batch)).repeat(counts))
    ids = lattice.piece.take(np.concatenate(paths))
    offsets = sizes_to_offsets(list(map(len, paths)))
    log_probs = np.array([lattice.log_prob.take(path).sum() for path in paths])
    # Inclusion probability: P(perturbed score > best unsampled score) = 1 - exp(-exp(margin)), or exp(margin) if tiny.
    margins = log_probs - np.repeat([search.best_left() for search in searches], counts)
    log_inclusions = np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
    )
    decoded = pa.array(vocabulary.decode(ids, offsets), source_rows["text"].type)
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"],
            "sample": concat_ranges(np.zeros_like(counts), counts),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "n_pieces": np.diff(offsets),
            "log_prob": log_probs,
            "perturbed": np.array(perturbed),
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(decoded, source_rows["text"]),
        }
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    model = Path(model_path).read_bytes()
    vocabulary_for(model)
    distribute_library(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(model)


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text; a larger ``alpha`` favours the likelier ones.

    Returns one row per ``doc_id`` and ``sample`` index, in sampling order, with the piece ``ids``,
    ``n_pieces``, the segmentation's ``log_prob``, its ``perturbed`` score, ``log_inclusion`` (the log
    inclusion probability, for inverse probability weighting) and ``round_trip`` (whether the ids decode
    to the text). A text with fewer segmentations returns all of them; a null or empty text returns one
    empty segmentation. The noise depends only on ``seed`` and ``doc_id``, so duplicate rows and
    recomputed tasks produce the same samples.
    """
    if n_samples < 1 or not 0 <= alpha < math.inf:
        raise InvalidInput(
            f"need at least one sample and a finite alpha of 0 or more, not {n_samples} and {alpha}"
        )
    model = _broadcast_model(docs, model_path)

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sample_batch(batch, vocabulary_for(model.value), n_samples, alpha)
            for batch in split_batches_by_size(batches)
        )

    doc_id = F.col("doc_id").cast("bigint")
    keyed = docs.select(doc_id, F.xxhash64(F.lit(seed), doc_id).alias("key"), "text")
    return sanitize_text(keyed).mapInArrow(sample_partition, _SAMPLE_SCHEMA)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. Null ids and control ids are skipped; a null list gives empty text."""
    model = _broadcast_model(df, model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pa.array(
            vocabulary_for(model.value).decode(ids.flatten().to_numpy(), offsets),
            pa.string(),
        )

    return df.withColumn("text", decode(F.array_compact("ids")))
