"""Exact deduplication with content-defined chunking, using only Spark SQL functions.

Each text is split at content-defined boundaries. Distinct chunks are shuffled once to verify that
their truncated hashes have no collisions. Each document is then represented by its chunk recipe, the
ordered list of its chunk hashes, at about 1% of its original size. Equal recipes therefore guarantee
equal texts, with no false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.rows import filter_kept_rows, row_key, text_or_empty
from modelyard.operators.joins import with_group_totals
from modelyard.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK_LENGTH = 1024
MAX_CHUNK_LENGTH = 8192

_DIGEST_BYTES = 32
_NUM_CHARACTER_CLASSES = 4

# Code point ranges of major scripts outside Latin-1: Greek, Cyrillic, Arabic, Devanagari, kana, Han and Hangul.
_UNICODE_SCRIPT_RANGES = (
    (0x03B1, 0x03C9),
    (0x0430, 0x0450),
    (0x0627, 0x064B),
    (0x0915, 0x094D),
    (0x3041, 0x30FD),
    (0x4E00, 0xA000),
    (0xAC00, 0xD7A4),
)


def _character_class(number: int) -> str:
    """Build one of the ``_NUM_CHARACTER_CLASSES`` regex character classes that partition each script."""
    latin = [
        rf"\x{code_point:02x}"
        for code_point in range(number, 0x100, _NUM_CHARACTER_CLASSES)
    ]
    ranges = (
        (start, (end - start) // _NUM_CHARACTER_CLASSES)
        for start, end in _UNICODE_SCRIPT_RANGES
    )
    non_latin = [
        rf"\u{start + number * size:04x}-\u{start + (number + 1) * size - 1:04x}"
        for start, size in ranges
    ]
    return f"[{''.join(latin + non_latin)}]"


def remove_whitespace(text: Column) -> Column:
    """Remove all ``WHITESPACE`` characters from the text."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def content_defined_chunks(text: Column) -> Column:
    """Split text into content-defined chunks that concatenate to the original. Empty text has no chunks.

    The classes of the last three characters act as a six-bit rolling hash. A chunk ends at the first
    position after ``MIN_CHUNK_LENGTH`` characters where the hash matches a fixed value, so boundaries tend
    to resynchronize after an insertion. If there is no match, the chunk ends at ``MAX_CHUNK_LENGTH``.
    """
    boundary_pattern = "".join(map(_character_class, (1, 2, 0)))
    chunk_pattern = f".{{{MIN_CHUNK_LENGTH}}}+.{{0,{MAX_CHUNK_LENGTH - MIN_CHUNK_LENGTH - 3}}}?{boundary_pattern}"
    return F.regexp_extract_all(
        text, F.lit(f"(?s){chunk_pattern}|.{{1,{MAX_CHUNK_LENGTH}}}+"), 0
    )


def _hash_chunk(chunk: Column, width: int) -> Column:
    return F.substring(F.sha2(chunk, 256), 1, 2 * width)


def _find_collision_free_width(docs: DataFrame, width: int) -> int:
    """Double the hash ``width`` (in bytes) until no two distinct chunks in the corpus collide."""
    chunks_df = docs.select(
        F.explode(content_defined_chunks(remove_whitespace(text_or_empty()))).alias(
            "chunk"
        )
    )
    while True:
        hash_counts_df = (
            chunks_df.distinct()
            .groupBy(F.unhex(_hash_chunk(F.col("chunk"), width)))
            .count()
        )
        if hash_counts_df.filter(F.col("count") > 1).isEmpty():
            return width
        if width >= _DIGEST_BYTES:
            raise InvalidInput("two different chunks have the same SHA-256 digest")
        width *= 2


def find_exact_duplicates(docs: DataFrame, identifier_bytes: int = 12) -> DataFrame:
    """Group documents whose texts are identical after removing ``WHITESPACE``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the
    ``text_sha256`` of the normalized text, and ``row_key``. Exactly one row per group is kept: the one
    with the longest original text in code points, with ties broken by smallest id (nulls last).
    Duplicate rows are all counted, but at most one is kept. Null, empty and blank texts form one
    group. ``identifier_bytes`` affects only performance, since chunk hashes are widened on collision.
    """
    if identifier_bytes < 1:
        raise InvalidInput(
            f"a chunk identifier needs at least one byte, not {identifier_bytes}"
        )
    width = _find_collision_free_width(docs, identifier_bytes)
    normalized_df = docs.select(
        row_key(),
        F.length(text_or_empty()).alias("length"),
        remove_whitespace(text_or_empty()).alias("bare"),
    )
    chunk_hashes = F.transform(
        content_defined_chunks(F.col("bare")), lambda chunk: _hash_chunk(chunk, width)
    )
    recipes_df = materialize(
        normalized_df.select(
            "row_key",
            "length",
            F.unhex(F.array_join(chunk_hashes, "")).alias("recipe"),
            F.sha2("bare", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(
        -F.col("length"), doc_id.isNull(), doc_id, "row_key.text_hash", "serial"
    )
    grouped_df = with_group_totals(
        recipes_df,
        ["recipe"],
        F.min(sort_key).alias("first"),
        F.count("*").alias("group_size"),
    )
    return grouped_df.select(
        doc_id,
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("first.serial")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all input columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))
