"""Line deduplication with a fixed-depth log-template tree, using only Spark SQL functions.

As in the Drain log parser (He et al., 2017), obvious variable tokens are masked, and each line is
routed to a leaf by its token count and leading tokens. Drain then merges a leaf's lines sequentially.
This module uses token frequencies instead, which is order-independent and does not require a leaf to
fit in one task: a token is constant if it occurs at that position in the leaf about as often as the rest
of the line, and variable otherwise. Lines whose template recurs across documents are dropped. Boilerplate
is removed from every document, while a passage shared by only a few is kept in the first.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.bloom import build_bloom_filter
from modelyard.llm.rows import select_keyed_texts, let
from modelyard.operators.joins import (
    find_hot_keys,
    join_many_to_many,
    join_large_to_small,
)
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

WILDCARD = "<*>"

# A token containing a digit, an at sign or a URL scheme is a variable regardless of its position.
_VARIABLE_HINT = "[0-9@]|://"
_VARIABLE_TOKEN = rf"(?<!\S)(?=\S*?(?:{_VARIABLE_HINT}))\S++"

# Whitespace that can occur within a line, excluding the plain space.
_CONTROL_WHITESPACE = "\t\x0b\f\r"

# Leaves within these limits compare their variants pairwise. Larger leaves get the same counts by sorting tokens.
_SMALL_LEAF_MAX_VARIANTS = 8
_SMALL_LEAF_MAX_TOKENS = 500


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates.

    Lines are routed by their first ``depth`` tokens. At least a ``similarity`` fraction of a template's
    tokens must be constant. A template recurs if it appears in at least ``min_documents`` documents.
    With ``passage_words`` constant words, excluding masked variables, it is too long to repeat by chance,
    so two distinct texts are enough. A template that generalises a recurring template also recurs.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.7
    passage_words: int = 10

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.similarity <= 1:
            raise InvalidInput(
                f"need min_documents >= 2, depth >= 1 and a similarity in (0, 1]: {self}"
            )
        if self.passage_words < 1:
            raise InvalidInput(f"need passage_words >= 1: {self}")


def _mask_variables(line: Column) -> Column:
    """Normalise whitespace and mask variables. Skip masking if no letters would remain, as in a row of numbers."""
    masked = F.regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)
    normalised = F.regexp_replace(
        F.when(masked.rlike(r"\p{L}"), masked).otherwise(line), r"\s{2,}|[\t-\r]", " "
    )
    # Most lines have no variables and only single spaces. Java tests a character class without ranges in one lookup.
    needs_rewrite = (
        line.rlike(f"[0123456789@{_CONTROL_WHITESPACE}]")
        | line.contains("://")
        | line.contains("  ")
    )
    return F.trim(F.when(needs_rewrite, normalised).otherwise(line))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``row_key`` and ``line_number``."""
    lines = texts.select(
        "row_key", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(f" {_CONTROL_WHITESPACE}")) != "")


def _parse_lines(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each line's ``row_key``, ``line_number``, ``length`` in tokens, and ``wording`` and ``leaf`` hashes.

    Lines are not tokenised here because it is expensive and only needed for candidate leaves.
    """
    n_spaces = F.octet_length("masked") - F.octet_length(
        F.replace("masked", F.lit(" "))
    )
    lines = (
        _explode_lines(texts)
        .withColumn("masked", _mask_variables(F.col("line")))
        .withColumn("length", n_spaces + 1)
    )
    return lines.select(
        "row_key",
        "line_number",
        "length",
        F.xxhash64("masked").alias("wording"),
        F.xxhash64("length", F.substring_index("masked", " ", config.depth)).alias(
            "leaf"
        ),
    )


def _has_multiple_texts() -> Column:
    """Check whether a group's lines come from multiple distinct texts, not just exact duplicates of one document."""
    return F.min("row_key.text_hash") != F.max("row_key.text_hash")


def _hash_line_location() -> Column:
    """Hash a line's row key and line number."""
    return F.xxhash64("row_key", "line_number")


def _find_candidate_variants(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the distinct lines of each ``leaf`` where a template could recur, with a ``count`` and one ``place``."""
    may_share_passage = (
        F.max("length") >= config.passage_words
    ) & _has_multiple_texts()
    leaf_stats = lines.groupBy("leaf").agg(
        F.count("*").alias("count"), may_share_passage.alias("shared")
    )
    leaves = materialize(
        leaf_stats.filter(
            (F.col("count") >= config.min_documents) | F.col("shared")
        ).drop("shared")
    )
    with_location = lines.withColumn("place", _hash_line_location())
    candidates = join_large_to_small(
        with_location, leaves.select("leaf"), ["leaf"], "left_semi", key_counts=leaves
    )
    return candidates.groupBy("leaf", "wording", "length").agg(
        F.count("*").alias("count"), F.min("place").alias("place")
    )


def _attach_masked_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each variant's ``masked`` text, reparsing only the line identified by its ``place``."""
    lines = _explode_lines(texts).select(_hash_line_location().alias("place"), "line")
    if (bloom_filter := build_bloom_filter(variants, "place")) is not None:
        _, lines = bloom_filter.split(lines)
    joined = join_large_to_small(
        lines, variants, ["place"], "inner", variants.select("place", "count")
    )
    # Deduplicate because rows with the same id and text have the same location hashes.
    return (
        joined.distinct()
        .withColumn("masked", _mask_variables(F.col("line")))
        .drop("place", "line")
    )


def _explode_fields(variants: DataFrame) -> DataFrame:
    """Return a row per ``token``, with its position as ``number`` and a ``field`` hash of leaf, position and token."""
    tokens = variants.select(
        "*", F.posexplode(F.split("masked", " ")).alias("number", "token")
    ).drop("masked")
    return tokens.withColumns(
        {
            "field": F.xxhash64("leaf", "number", "token"),
            "is_word": F.col("token") != WILDCARD,
        }
    )


def _compare_small_leaf_fields(variants: DataFrame) -> DataFrame:
    """Compute field ``support`` and ``block`` for complete leaves of at most ``_SMALL_LEAF_MAX_VARIANTS`` variants."""
    variant = F.struct("count", "wording", F.split("masked", " ").alias("tokens"))
    with_peers = variants.withColumn(
        "peers", F.collect_list(variant).over(Window.partitionBy("leaf"))
    )
    peers = {f"peer_{i}": F.get("peers", i) for i in range(_SMALL_LEAF_MAX_VARIANTS)}

    def get_matching_peer_values(name: str) -> list[Column]:
        position, token = F.col("number"), F.col("token")
        return [
            F.when(peer["tokens"][position] == token, peer[name]).otherwise(0)
            for peer in map(F.col, peers)
        ]

    block = reduce(
        lambda acc, x: acc.bitwiseXOR(x), get_matching_peer_values("wording")
    )
    return _explode_fields(with_peers.withColumns(peers)).withColumns(
        {"support": sum(get_matching_peer_values("count")), "block": block}
    )


def _find_frequent_fields(
    variants: DataFrame, config: TemplateTreeConfig
) -> list[DataFrame]:
    """Find each variant's fields whose ``support`` (line count within the leaf) is high enough to recur.

    Fields that occur in exactly the same variants are constant or variable together, so they share a ``block``.
    Each leaf is counted in one task to avoid shuffling its tokens, except hot leaves, which are spread over all tasks.
    Each counting strategy returns a separate DataFrame to preserve its partitioning.
    """
    is_frequent = F.col("support") >= F.when(
        F.col("length") >= config.passage_words, 2
    ).otherwise(config.min_documents)
    aggs = {"support": F.sum("count"), "block": F.bit_xor("wording")}

    def count_by_leaf(df: DataFrame) -> list[DataFrame]:
        n_variants = F.count("*").over(Window.partitionBy("leaf"))
        flagged = df.withColumn(
            "is_small",
            (n_variants <= _SMALL_LEAF_MAX_VARIANTS)
            & (F.col("length") <= _SMALL_LEAF_MAX_TOKENS),
        )
        field_aggs = {
            name: agg.over(Window.partitionBy("field", "leaf"))
            for name, agg in aggs.items()
        }
        field_dfs = _compare_small_leaf_fields(
            flagged.filter("is_small")
        ), _explode_fields(flagged.filter("NOT is_small")).withColumns(field_aggs)
        return [fields.filter(is_frequent) for fields in field_dfs]

    def count_by_field(df: DataFrame) -> DataFrame:
        fields = _explode_fields(df)
        field_aggs = (agg.alias(name) for name, agg in aggs.items())
        field_stats = fields.groupBy("field", "length").agg(
            *field_aggs, F.count("*").alias("count")
        )
        frequent = materialize(field_stats.filter(is_frequent).drop("length"))
        occurrences = fields.drop("count")
        key_counts = frequent.select("field", "count")
        return join_large_to_small(
            occurrences,
            frequent.drop("count"),
            ["field"],
            "inner",
            key_counts=key_counts,
        )

    if (
        hot_leaves := find_hot_keys(
            variants.groupBy("leaf").agg(F.sum("length").alias("count"))
        )
    ) is None:
        return count_by_leaf(variants)
    regular_variants, hot_variants = (
        variants.join(F.broadcast(hot_leaves), "leaf", how)
        for how in ("left_anti", "left_semi")
    )
    return [*count_by_leaf(regular_variants), count_by_field(hot_variants)]


def _find_similar_variants(fields: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return variants with enough frequent ``fields``, with their ``known`` blocks sorted by descending support."""
    count_aggs = F.count("*").alias("n_tokens"), F.count_if("is_word").alias("n_words")
    blocks = fields.groupBy("wording", "leaf", "length", "block", "support").agg(
        *count_aggs
    )
    frequent_blocks = F.collect_list(
        F.struct("support", "block", "n_tokens", "n_words")
    ).alias("known")
    per_variant = blocks.groupBy("wording", "leaf", "length").agg(
        frequent_blocks, F.sum("n_tokens").alias("n_known")
    )
    similar = per_variant.filter(
        F.col("n_known") / F.col("length") >= config.similarity
    )
    return similar.select(
        "wording", "length", F.sort_array("known", asc=False).alias("known")
    )


def _support_at_threshold(
    blocks: Column, size_field: str, meets_threshold: Callable[[Column], Column]
) -> Column:
    """Return the support of the first block where the running total of ``size_field`` meets the threshold, or null."""

    def make_state(total: Column, support: Column) -> Column:
        return F.struct(
            total.cast("bigint").alias("total"), support.cast("bigint").alias("support")
        )

    def accumulate(acc: Column, block: Column) -> Column:
        total = acc["total"] + block[size_field]
        return make_state(
            total,
            F.coalesce(
                acc["support"], F.when(meets_threshold(total), block["support"])
            ),
        )

    return F.aggregate(blocks, make_state(F.lit(0), F.lit(None)), accumulate)["support"]


def _extract_templates(variants: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Extract each variant's ``template``, if any, with its constant ``blocks`` and the ``rarest`` of them."""
    frequent_blocks = F.col("known")
    similar = union_all(
        _find_similar_variants(fields, config)
        for fields in _find_frequent_fields(variants, config)
    )
    # The baseline is the support at the similarity threshold. Fields at most half as frequent are variable.
    baseline = _support_at_threshold(
        frequent_blocks,
        "n_tokens",
        lambda total: total / F.col("length") >= config.similarity,
    )
    # A template too rare to recur by count keeps enough constant words to recur as a passage, if possible.
    passage_support = _support_at_threshold(
        frequent_blocks, "n_words", lambda total: total >= config.passage_words
    )
    baseline = let(
        baseline,
        lambda support: F.when(
            support < config.min_documents, F.least(support, passage_support)
        ).otherwise(support),
    )

    def select_constant_blocks(support: Column) -> Column:
        # A value that a few lines happen to share must not split their template.
        min_support = F.greatest(
            F.floor(support / 2) + 1, F.least(support, F.lit(config.min_documents))
        )
        return F.filter(frequent_blocks, lambda block: block["support"] >= min_support)

    n_words = F.aggregate(
        "constant.n_words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return similar.withColumn("constant", let(baseline, select_constant_blocks)).select(
        "wording",
        F.xxhash64("constant.block").alias("template"),
        F.col("constant.block").alias("blocks"),
        F.element_at("constant", -1)["block"].alias("rarest"),
        (n_words >= config.passage_words).alias("is_passage"),
    )


def _find_generalisations(templates: DataFrame, recurring: DataFrame) -> DataFrame:
    """Find other templates whose constants are a subset of a ``recurring`` template's, so they also match its lines.

    Rare variants of a recurring line have such templates. Each is compared only with those containing its rarest block.
    """
    unique_templates = templates.select("template", "blocks", "rarest").dropDuplicates(
        ["template"]
    )
    unique_templates = materialize(
        unique_templates.join(
            recurring.select("template", F.lit(True).alias("common")),
            "template",
            "left",
        )
    )
    rare = unique_templates.filter(F.isnull("common"))
    specific = unique_templates.filter("common").select(
        F.col("template").alias("narrow"), F.col("blocks").alias("narrow_blocks")
    )
    block_index = specific.select("narrow", F.explode("narrow_blocks").alias("rarest"))
    pairs = materialize(
        join_many_to_many(
            block_index, rare.select("template", "rarest"), ["rarest"]
        ).drop("rarest")
    )
    key_counts = pairs.groupBy("narrow").count()
    joined = join_large_to_small(
        pairs, rare.select("template", "blocks"), ["template"], "inner"
    )
    joined = join_large_to_small(
        joined, specific, ["narrow"], "inner", key_counts=key_counts
    )
    return (
        joined.filter(F.size(F.array_except("blocks", "narrow_blocks")) == 0)
        .select("template")
        .distinct()
    )


class _MiningResult(NamedTuple):
    """Line variants, their templates, the matching line locations, and the recurring templates with their counts."""

    wordings: DataFrame
    templates: DataFrame
    matched: DataFrame
    recurring: DataFrame


def _mine_templates(texts: DataFrame, config: TemplateTreeConfig) -> _MiningResult:
    """Match lines to templates and find the recurring templates, with their ``n_documents`` and line ``count``."""
    lines = materialize(_parse_lines(texts, config))
    variants = materialize(
        _attach_masked_text(materialize(_find_candidate_variants(lines, config)), texts)
    )
    templates = materialize(_extract_templates(variants, config))
    locations = lines.select("wording", "row_key", "line_number")
    assignments = templates.select("wording", "template", "is_passage")
    key_counts = variants.select("wording", "count")
    matched = materialize(
        join_large_to_small(locations, assignments, ["wording"], "inner", key_counts)
    )
    n_documents = F.count_distinct("row_key")
    is_recurring = (n_documents >= config.min_documents) | (
        F.bool_or("is_passage") & _has_multiple_texts()
    )
    template_stats = materialize(
        matched.groupBy("template").agg(
            n_documents.alias("n_documents"),
            F.count("*").alias("count"),
            is_recurring.alias("recurs"),
            F.when(
                is_recurring & (n_documents < config.min_documents),
                F.struct(F.min("row_key.doc_id")),
            ).alias("keeper"),
        )
    )
    recurring = template_stats.filter("recurs")
    generalisations = template_stats.join(
        _find_generalisations(templates, recurring), "template", "left_semi"
    )
    return _MiningResult(
        variants,
        templates,
        matched,
        materialize(recurring.unionByName(generalisations)),
    )


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove every line whose template recurs across documents.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and
    the zero-based indices of the ``dropped_lines``. Text is split on line feeds; retained lines are
    unchanged, and blank lines are always kept. A null or empty text is one blank line. Rows with the
    same id and text count as one document, as do repeats of a line within a document. A passage in
    fewer than ``min_documents`` documents is kept in the one with the smallest id, or in all if none has an id.
    """
    texts = select_keyed_texts(docs)
    _, _, matched, recurring = _mine_templates(texts, config)
    key_counts = recurring.select("template", "count")
    recurring_lines = join_large_to_small(
        matched,
        recurring.select("template", "keeper"),
        ["template"],
        "inner",
        key_counts,
    )
    lines_to_drop = recurring_lines.filter(
        ~F.col("keeper").eqNullSafe(F.struct("row_key.doc_id"))
    )
    dropped_by_doc = materialize(
        lines_to_drop.groupBy("row_key").agg(
            F.sort_array(F.collect_set("line_number")).alias("dropped")
        )
    )
    dropped = F.coalesce("dropped", F.array())
    lines = F.split("text", "\n")

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped
        )
        return F.array_join(F.transform(retained_indices, lambda i: all_lines[i]), "\n")

    return join_large_to_small(texts, dropped_by_doc, ["row_key"]).select(
        "row_key.doc_id",
        F.when(F.isnull("dropped"), F.col("text"))
        .otherwise(let(lines, rebuild_text))
        .alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.size(dropped).cast("bigint").alias("n_dropped"),
        dropped.alias("dropped_lines"),
    )


def find_recurring_templates(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return each ``template`` that ``drop_recurring_lines`` removes, as text, with ``n_documents`` and ``n_lines``."""
    variants, templates, _, recurring = _mine_templates(
        select_keyed_texts(docs), config
    )
    unique_templates = templates.select("template", "wording", "blocks").dropDuplicates(
        ["template"]
    )
    constant_blocks = unique_templates.select(
        "template", "wording", F.explode("blocks").alias("block")
    )
    fields = union_all(
        df.select("wording", "block", "number")
        for df in _find_frequent_fields(variants, config)
    )
    constant_fields = fields.join(constant_blocks, ["wording", "block"])
    constant_positions = constant_fields.groupBy("template", "wording").agg(
        F.collect_list("number").alias("numbers")
    )
    examples = recurring.join(constant_positions, "template").join(
        variants.select("wording", "masked"), "wording"
    )

    def render_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("numbers", position), token).otherwise(WILDCARD)

    template_text = F.array_join(F.transform(F.split("masked", " "), render_token), " ")
    return examples.select(
        template_text.alias("template"), "n_documents", F.col("count").alias("n_lines")
    )
