"""Measure vocabulary divergence between the sources of a language and find each source's distinctive terms.

Each source has a smoothed frequency, in parts per billion, for every term in its language's vocabulary.
Frequencies ``p`` and ``q`` are compared by the triangular discrimination ``(p - q)² / (p + q)``, in
integer arithmetic. A merged stripe holds a term's counts across all sources, which together with the
source totals determine the term's full contribution. Stripes are processed in small blocks, so no join
between term tables is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import distribute_library
from modelyard.llm.stripes import SPILL_THRESHOLD_CELLS, filled, build_term_stripes
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.ordered import top_rows_per_group
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
STRIPES_PER_BLOCK = 512

# Added to every count, so that a term missing from a source still has a non-zero frequency.
_SMOOTHING_PSEUDOCOUNT = 2

_LANES = 4
_REPORT_GROUP_KEYS = ("lang", "source", "part")
_REPORT_SCHEMA = "lang STRING, source STRING, part STRING, item STRING, value BIGINT"


def compute_smoothed_frequencies(
    counts: np.ndarray, totals: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return ``1 + floor(10⁹ * (count + 2) / (total + 2 * vocab_size))``, using long division to avoid int64 overflow."""
    divisors = np.maximum(totals + _SMOOTHING_PSEUDOCOUNT * vocab_size, 1)
    quotients = 0
    remainders = counts + _SMOOTHING_PSEUDOCOUNT
    for _ in range(3):
        digits, remainders = np.divmod(1000 * remainders, divisors)
        quotients = 1000 * quotients + digits
    return 1 + quotients


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class _StripeBlock:
    """A block of one language's stripes as a sparse matrix. The null-term row lists all sources and their totals."""

    def __init__(self, table: pa.Table):
        totals = table.filter(table["term"].is_null())
        stripes = table.filter(table["term"].is_valid()).sort_by("term")
        self.sources, source_totals = (
            totals["uses"].combine_chunks().flatten().flatten()
        )
        self.terms = stripes["term"].combine_chunks()
        uses = stripes["uses"].combine_chunks()
        source_names, counts = uses.flatten().flatten()
        source_totals = source_totals.to_numpy()
        counts = counts.to_numpy()
        vocab_size = totals["vocabulary"][0].as_py()
        self._cell_terms = uses.value_parent_indices().to_numpy()
        self._cell_sources = pc.index_in(source_names, self.sources).to_numpy()
        self._cell_shares = compute_smoothed_frequencies(
            counts, source_totals[self._cell_sources], vocab_size
        )
        self._unused_shares = compute_smoothed_frequencies(
            np.zeros_like(source_totals), source_totals, vocab_size
        )
        term_totals = np.zeros(len(self.terms), np.int64)
        np.add.at(term_totals, self._cell_terms, counts)
        self._language_shares = compute_smoothed_frequencies(
            term_totals, source_totals.sum(), vocab_size
        )

    def _used_by(self, source_index: int) -> tuple[np.ndarray, np.ndarray]:
        mask = self._cell_sources == source_index
        return self._cell_terms[mask], self._cell_shares[mask]

    def distances(self, source_index: int) -> np.ndarray:
        """Return this block's contribution to the distance from the given source to every source.

        Starts from a baseline in which the other sources have zero counts, then corrects it for each
        non-zero cell. The cost therefore scales with the non-zero cells, not all term-source pairs.
        """
        term_indices, observed_freqs = self._used_by(source_index)
        source_freqs = np.full(len(self.terms), self._unused_shares[source_index])
        source_freqs[term_indices] = observed_freqs
        unique_freqs, freq_counts = np.unique(source_freqs, return_counts=True)
        sums = freq_counts @ _triangular_discrimination(
            unique_freqs[:, None], self._unused_shares
        )
        aligned_freqs = source_freqs[self._cell_terms]
        baseline_freqs = self._unused_shares[self._cell_sources]
        np.add.at(
            sums,
            self._cell_sources,
            _triangular_discrimination(aligned_freqs, self._cell_shares)
            - _triangular_discrimination(aligned_freqs, baseline_freqs),
        )
        return sums

    def overused(
        self, source_index: int, top_terms: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the source's most overrepresented terms relative to its language, with their scores."""
        term_indices, source_freqs = self._used_by(source_index)
        lang_freqs = self._language_shares[term_indices]
        term_indices = term_indices[source_freqs > lang_freqs]
        scores = _triangular_discrimination(source_freqs, lang_freqs)[
            source_freqs > lang_freqs
        ]
        top_indices = np.lexsort((term_indices, -scores))[:top_terms]
        return self.terms.take(term_indices[top_indices]), scores[top_indices]


def _compute_language_totals(stripes: DataFrame, lang_sources: DataFrame) -> DataFrame:
    """Return each language's stripe count as ``vocabulary`` and its total term count per source as ``uses``."""
    cells = stripes.select("lang", F.posexplode("uses"))
    cell_counts = cells.select(
        "lang", "col.*", (F.col("pos") == 0).cast("int").alias("vocabulary")
    )
    source_totals = (
        union_all([cell_counts, lang_sources.select("lang", "source")])
        .groupBy("lang", "source")
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("count", "vocabulary"))
        )
    )
    return source_totals.groupBy("lang").agg(
        F.sum("vocabulary").alias("vocabulary"),
        F.collect_list(F.struct("source", "count")).alias("uses"),
    )


def _assign_blocks(
    stripes: DataFrame, totals: DataFrame, stripes_per_block: int
) -> DataFrame:
    """Hash each language's stripes into blocks by term, and replicate its totals row to every block."""
    num_blocks = F.greatest(F.ceil(F.col("vocabulary") / stripes_per_block), F.lit(1))
    stripe_counts = totals.select("lang", F.col("vocabulary").alias("count"))
    with_vocab_size = join_many_to_one(
        stripes, totals.select("lang", "vocabulary"), ["lang"], key_counts=stripe_counts
    )
    with_block = with_vocab_size.select(
        "lang", "term", "uses", F.pmod(F.xxhash64("term"), num_blocks).alias("block")
    )
    return union_all(
        [
            with_block,
            totals.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1))),
        ]
    )


def compute_stripe_divergences(
    stripes: DataFrame,
    lang_sources: DataFrame,
    top_terms: int = TOP_TERMS,
    stripes_per_block: int = STRIPES_PER_BLOCK,
) -> DataFrame:
    """Build the ``compute_source_divergences`` report from the merged stripes of the retained terms.

    ``stripes`` is read twice. ``lang_sources`` lists every ``lang`` and ``source``, so that sources
    without any retained term are included too.
    """
    if top_terms < 1 or stripes_per_block < 1:
        raise InvalidInput(
            f"cannot list {top_terms} terms from blocks of {stripes_per_block} stripes"
        )

    def emit_divergences(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = _StripeBlock(pa.Table.from_batches(batches))
        for source_index, source in enumerate(block.sources):
            is_other_source = np.arange(len(block.sources)) != source_index
            pairs = (
                block.sources.filter(is_other_source),
                block.distances(source_index)[is_other_source],
            )
            for part, (items, values) in {
                "pair": pairs,
                "term": block.overused(source_index, top_terms),
            }.items():
                key_columns = (
                    pa.repeat(scalar, len(items))
                    for scalar in (key[0], source, pa.scalar(part, source.type))
                )
                yield pa.record_batch(
                    [*key_columns, items, values],
                    [*_REPORT_GROUP_KEYS, "item", "value"],
                )

    distribute_library(stripes.sparkSession)
    blocks = _assign_blocks(
        stripes,
        materialize(_compute_language_totals(stripes, lang_sources)),
        stripes_per_block,
    )
    block_scores = blocks.groupBy("lang", "block").applyInArrow(
        emit_divergences, _REPORT_SCHEMA
    )
    scores = materialize(
        block_scores.groupBy(*_REPORT_GROUP_KEYS, "item").agg(
            F.sum("value").alias("value")
        )
    )
    order = [F.desc("value"), "item"]
    is_pair = F.col("part") == "pair"
    pairs = scores.filter(is_pair).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*_REPORT_GROUP_KEYS).orderBy(*order)),
    )
    # Every block emits candidate terms for every source, so prune them with a salted top-k before the final ranking.
    salted_terms = scores.filter(~is_pair).withColumn(
        "lane", F.pmod(F.xxhash64("item"), F.lit(_LANES))
    )
    pruned_terms = top_rows_per_group(
        salted_terms, [*_REPORT_GROUP_KEYS, "lane"], order, top_terms, "rank"
    ).drop("lane", "rank")
    return pairs.unionByName(
        top_rows_per_group(pruned_terms, _REPORT_GROUP_KEYS, order, top_terms, "rank")
    )


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    spill_cells: int = SPILL_THRESHOLD_CELLS,
) -> DataFrame:
    """Compare the term distribution of each ``source`` with those of the other sources in its ``lang``.

    Only terms found in at least ``min_documents`` documents of the language are retained. Where
    ``part`` is ``pair``, ``item`` is another source and ``value`` is the divergence from it, summed
    over all retained terms. Where ``part`` is ``term``, the rows are the source's ``top_terms`` most
    overrepresented terms relative to the whole language. ``rank`` orders by descending value within
    a source and part, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as empty, and duplicate rows count as separate
    documents. A source without terms is still compared; if its language retains none, every distance
    is 0. A language with a single source has no pairs. Each task holds one block and its language's
    source list in memory.
    """
    frequent_stripes = materialize(
        build_term_stripes(docs, spill_cells).filter(
            F.col("documents") >= min_documents
        )
    )
    return compute_stripe_divergences(
        frequent_stripes, docs.select(filled("lang"), filled("source")), top_terms
    )
