"""Jobs that apply the corpus operators to the tables in a data directory and return row-level reports.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import secret_scan
from modelyard.llm.chunk_recipes import find_exact_duplicates
from modelyard.llm.decontamination import NGRAM_SIZE, find_contamination
from modelyard.llm.divergence import (
    MIN_DOCUMENTS,
    TOP_TERMS,
    compute_source_divergences,
)
from modelyard.llm.filter_audit import audit_filter_orders, build_audit_rows
from modelyard.llm.filter_failures import (
    write_failed_ids,
    has_symbols,
    repetitive,
    shouting,
    is_too_short,
)
from modelyard.llm.jaccard_join import find_near_duplicates
from modelyard.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from modelyard.llm.main_text import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    train_extractor,
)
from modelyard.llm.pii import MAX_EXAMPLES, find_pii, train_span_model
from modelyard.llm.pii_candidates import BASE_KINDS
from modelyard.llm.rows import text_or_empty
from modelyard.llm.segmentation import sample_segmentations
from modelyard.llm.sharding import shuffle_into_shards
from modelyard.llm.token_store import write_token_store
from modelyard.llm.tokenizing import resolve_tokenizer_path
from modelyard.llm.toxicity import (
    MAX_TRAINING_ROWS,
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from modelyard.sources.scratch import new_scratch_path
from modelyard.sources.tables import open_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def line_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    min_documents: int = TemplateTreeConfig.min_documents,
) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(
        open_table(spark, data_dir, "documents"), TemplateTreeConfig(min_documents)
    )


def benchmark_decontamination(
    spark: SparkSession, data_dir: str, *, window: int = NGRAM_SIZE
) -> DataFrame:
    """Report benchmark overlap per document: the matched word count, the spans and a digest of the matched item ids."""
    docs, benchmark = (
        open_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report which document is kept from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(open_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def uniform_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Report each document's shard and slot after a uniform shuffle into shards of equal row counts.

    ``size`` is the size of the text plus its id, in bytes. ``law`` indicates that shards are balanced by
    row count, so ``grown_shard`` (the document's assignment if a shard were added) is always null.
    """
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards, seed).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize all documents into a new token store, then read back each one's offset, token count and checksum."""
    docs = open_table(spark, data_dir, "documents")
    path = store_dir or new_scratch_path(spark, "tokens")
    store = write_token_store(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(
    spark: SparkSession, data_dir: str, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a deterministic quarter of it by ``doc_id``."""
    docs, labels = (
        open_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.filter(~_is_holdout()), max_training_rows)


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Score each document for toxicity and flag whether its label, if any, was held out from training."""
    model = toxicity_model(spark, data_dir, max_training_rows)
    return score_toxicity(open_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of direct matches."""
    return find_near_duplicates(
        open_table(spark, data_dir, "documents"), shingle_words, percent
    ).drop("row_key")


def sampled_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    samples: int = 2,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sample distinct SentencePiece encodings of every document, each with a round-trip decoding check."""
    docs = open_table(spark, data_dir, "documents")
    return sample_segmentations(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), samples, seed=seed
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def personal_data(
    spark: SparkSession, data_dir: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Report the PII in each document as ``kind:start:end`` spans, with counts and a digest of the base kinds."""
    docs = open_table(spark, data_dir, "documents")
    return _build_span_report(
        find_pii(docs, train_span_model(docs, max_examples)), BASE_KINDS
    )


def secret_spans(
    spark: SparkSession, data_dir: str, *, threshold: float = secret_scan.THRESHOLD
) -> DataFrame:
    """Report credentials in each document as ``kind:start:end`` spans, with counts and a digest of the base kinds."""
    detections = secret_scan.find_secrets(
        open_table(spark, data_dir, "documents"), threshold
    )
    return _build_span_report(detections, secret_scan.BASE_KINDS)


def source_divergence(
    spark: SparkSession,
    data_dir: str,
    *,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Report pairwise vocabulary divergence between sources in the same language, and their overrepresented terms."""
    return compute_source_divergences(
        open_table(spark, data_dir, "documents"), min_documents, top_terms
    )


def filter_interactions(
    spark: SparkSession, data_dir: str, *, ids_dir: str | None = None
) -> DataFrame:
    """Audit what every ordering of five filters removes per language, including the labelled documents lost.

    The filters target short texts (A), repetition (B), uppercase (C), symbols (D) and exact duplicates (E).
    The ids that fail each filter are saved to ``ids_dir``, if given.
    """
    docs, labels = (
        open_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    conditions = {
        "A": is_too_short(),
        "B": repetitive(),
        "C": shouting(),
        "D": has_symbols(),
    }
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return audit_filter_orders(
        build_audit_rows(docs, "lang", labels, losses),
        write_failed_ids(docs, conditions, "E", ids_dir),
    )


def page_texts(
    spark: SparkSession, data_dir: str, *, max_training_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = open_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_extractor(pages, max_training_pages))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


JOBS = (
    page_texts,
    personal_data,
    secret_spans,
    toxicity_scores,
    exact_dedup,
    jaccard_join,
    line_dedup,
    benchmark_decontamination,
    sampled_pieces,
    token_ids,
    uniform_shards,
    source_divergence,
    filter_interactions,
)
