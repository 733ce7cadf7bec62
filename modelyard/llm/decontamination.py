"""Detect and remove benchmark text in training documents, using only Spark SQL functions.

The benchmark's word n-grams are broadcast as a hash set. Each document n-gram is looked up by hash
during the scan, and matches are verified word by word to rule out collisions. Only matches are
shuffled and joined back to their benchmark items, so an n-gram that many items share, such as a
common instruction, is stored in the set only once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is
``ngram_size`` consecutive words of an item; a shorter item is one n-gram, and an item without words has none.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.rows import select_keyed_texts, let, text_or_empty, drop_rows_by_key
from modelyard.operators.joins import join_many_to_many, join_many_to_one
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 256 * 2**20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Broadcast overhead on top of the word characters: per n-gram (including its first-word entry) and per word.
_BYTES_PER_NGRAM = 144
_BYTES_PER_WORD = 24


def _split_words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{_SEPARATORS}]+"), lambda word: word != "")


def _tokenize(text: Column) -> Column:
    return _split_words(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per n-gram of each ``item_id``, with its words in the ``window`` column."""
    if ngram_size < 1:
        raise InvalidInput(f"a window needs at least one word, not {ngram_size}")
    items = benchmark.select(
        "item_id", _tokenize(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return items.withColumn("start", F.explode(starts)).select(
        "item_id", F.slice("words", F.col("start"), ngram_size).alias("window")
    )


def _deduplicate_ngrams(item_ngrams: DataFrame) -> DataFrame:
    """Return the distinct n-grams, each with its ``hash`` and a unique ``window_id``."""
    key_columns = {
        "hash": F.xxhash64("window"),
        "window_id": F.monotonically_increasing_id(),
    }
    return materialize(item_ngrams.select("window").distinct().withColumns(key_columns))


def _broadcast_match_ngrams(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Match ``ngrams``, which must be small enough to broadcast, at every word position of every document."""
    # Hash each position only at the lengths of n-grams that start with its word, so short items add little work.
    first_words = ngrams.select(
        F.xxhash64(F.col("window")[0]).alias("opening"),
        F.size("window").alias("length"),
    )
    # An inner explode would make the optimizer split every text a second time to filter out the empty ones.
    candidates = (
        select_keyed_texts(docs)
        .select("row_key", _tokenize(F.col("text")).alias("words"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(first_words.distinct()), F.xxhash64("word") == F.col("opening")
        )
    )
    same_hash = F.xxhash64(
        F.slice("words", F.col("start") + 1, F.col("length"))
    ) == F.col("hash")
    same_words = F.slice("words", F.col("start") + 1, F.size("window")) == F.col(
        "window"
    )
    return candidates.join(F.broadcast(ngrams), same_hash & same_words).select(
        "row_key", "window_id", "start", F.size("window").alias("length")
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the ``row_key``, ``window_id``, ``start`` and ``length`` of each n-gram match in the documents."""
    ngram_bytes = (
        _BYTES_PER_NGRAM
        + _BYTES_PER_WORD * F.size("window")
        + F.octet_length(F.array_join("window", ""))
    )
    num_shards = math.ceil(
        (ngrams.agg(F.sum(ngram_bytes)).first()[0] or 1) / broadcast_bytes
    )
    shards = (
        ngrams.filter(F.pmod("hash", F.lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    return union_all(
        [materialize(_broadcast_match_ngrams(docs, shard)) for shard in shards]
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans with exclusive ends."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _aggregate_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``n_hit``, ``spans`` and ``item_ids`` for each contaminated document, keyed by ``row_key``."""
    item_ngrams = _extract_benchmark_ngrams(benchmark, ngram_size)
    ngrams = _deduplicate_ngrams(item_ngrams)
    matches = _find_ngram_matches(docs, ngrams, broadcast_bytes)
    covered = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    positions = matches.groupBy("row_key").agg(
        F.sort_array(F.array_distinct(covered)).alias("covered")
    )
    item_lookup = (
        join_many_to_one(item_ngrams, ngrams, ["window"])
        .select("window_id", "item_id")
        .distinct()
    )
    item_matches = join_many_to_many(
        matches.select("row_key", "window_id").distinct(),
        materialize(item_lookup),
        ["window_id"],
    )
    item_ids = item_matches.groupBy("row_key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return materialize(
        positions.join(item_ids.hint("merge"), "row_key").select(
            "row_key",
            F.size("covered").alias("n_hit"),
            let(F.col("covered"), _positions_to_spans).alias("spans"),
            "item_ids",
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, and their trailing separators, from the text."""
    # Segment 0 is whatever precedes the first word, and segment n + 1 is word n with its trailing separators.
    segments = F.split(
        F.concat(F.lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )

    def select_outside_spans(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(parts)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(parts, start + 2, end - start)
            )
        )

    return F.substr(F.array_join(let(segments, select_outside_spans), ""), F.lit(2))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram of ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` (0-based
    word positions, end exclusive), the sorted matching ``item_ids``, and ``clean_text`` with the
    spans removed. A null text has no words. Items that share an id count once; an item with a null
    id flags words but is not listed. If the n-grams exceed ``broadcast_bytes`` in total, they are
    sharded by hash and the documents are scanned once per shard.
    """
    contamination = _aggregate_contamination(
        docs, benchmark, ngram_size, broadcast_bytes
    )
    docs_with_counts = select_keyed_texts(docs).withColumn(
        "n_words", F.size(_split_words(F.col("text"))).cast("bigint")
    )
    text, spans = F.col("text"), F.col("spans")
    return join_many_to_one(docs_with_counts, contamination, ["row_key"]).select(
        "row_key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.when(spans.isNull(), text)
        .otherwise(_remove_spans(text, spans))
        .alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_contamination`` would flag any word, preserving all columns."""
    matches = _find_ngram_matches(
        docs,
        _deduplicate_ngrams(_extract_benchmark_ngrams(benchmark, ngram_size)),
        broadcast_bytes,
    )
    return drop_rows_by_key(docs, materialize(matches.select("row_key").distinct()))
