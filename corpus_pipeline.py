"""Pipeline that turns raw documents into training token ids: filter, deduplicate, decontaminate and encode.

Every stage takes a session, the output of the previous stage, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages but the last return an unmodified subset of their input.
Texts are never truncated, and empty input produces empty output. Ties between duplicates go to the
smallest id, and exactly one copy of a duplicated row is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelyard.llm.chunk_recipes import drop_exact_duplicates
from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.jaccard_join import drop_near_duplicates
from modelyard.llm.queries import PIECE_MODEL, toxicity_model
from modelyard.llm.segmentation import sample_segmentations
from modelyard.llm.tokenizing import resolve_tokenizer_path
from modelyard.llm.toxicity import drop_toxic
from modelyard.sources.scratch import materialize_stages
from modelyard.sources.tables import open_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data. Keep all if there are no labels."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% Jaccard similarity of five-word shingles).

    Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null texts are kept.
    """
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per row and verify each with a round-trip decode.

    A text with only one possible segmentation gets one encoding. A null text gets an empty encoding.
    """
    return sample_segmentations(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage has written its own.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return materialize_stages(open_table(spark, sf_dir, "documents"), stages)
