"""Toxicity scoring with a factorization machine over hashed terms.

Terms are lowercased words and their four- to eight-byte prefixes, which act as language-independent
stems. Each term has a weight and a vector of latent factors, so the model can learn pairwise
interactions, such as an insult combined with the name of a group.

The model is trained on a bounded sample of labelled documents. Parameters stay zero for terms that
are not associated with the label, either alone or paired with another term. Scoring runs map-side
and needs no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import (
    split_batches_by_size,
    map_texts,
    sizes_to_offsets,
    distribute_library,
)
from modelyard.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from modelyard.llm.hashing import TokenizedTexts
from modelyard.llm.rows import text_or_empty
from modelyard.llm.term_pairs import (
    SIGNIFICANCE_THRESHOLD,
    ResidualSample,
    find_interacting_columns,
)
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import literal_table

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 2**27
MAX_PAIR_ROWS = 2_000

_PREFIX_SIZES = range(4, 9)
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"

# Term frequency is normalized to this many words. Shorter texts are treated as this long so no single word dominates.
_UNIT_WORDS = 150

# Critical values of the G statistic for p = 0.01 and p = 0.0001, with one degree of freedom.
_WEAK_G_THRESHOLD = 6.6
_SIGNIFICANT_G_THRESHOLD = 15.1


class _TermOccurrences(NamedTuple):
    """The row index and 32-bit hash of every term occurrence in a batch, plus each text's word count."""

    rows: np.ndarray
    hashes: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TermOccurrences:
        words = TokenizedTexts(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
            _TO_SPACES,
        )
        n_words = np.diff(words.offsets)
        row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
        hash_groups = [
            (slice(None), words.hashes()),
            *map(words.prefix_hashes, _PREFIX_SIZES),
        ]
        hashes = np.concatenate(
            [group_hashes.astype(np.int32) for _, group_hashes in hash_groups]
        )
        return cls(
            np.concatenate(
                [row_indices[word_indices] for word_indices, _ in hash_groups]
            ),
            hashes,
            n_words,
        )

    def counted(self) -> list[pa.ListArray]:
        """Return each text's distinct term hashes and their counts."""
        packed_keys, counts = np.unique(
            self.rows.astype(np.int64) << 32 | self.hashes.view(np.uint32),
            return_counts=True,
        )
        offsets = sizes_to_offsets(
            np.bincount(packed_keys >> 32, minlength=len(self.n_words))
        )
        return [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (packed_keys, counts)
        ]

    def features(self, vocabulary: np.ndarray) -> SparseRows:
        """Build two feature columns per ``vocabulary`` term: presence and log-scaled normalized term frequency."""
        columns = (
            pc.index_in(self.hashes, value_set=pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocabulary = np.flatnonzero(columns >= 0)
        packed_keys, counts = np.unique(
            self.rows[in_vocabulary].astype(np.int64) << 32 | columns[in_vocabulary],
            return_counts=True,
        )
        term_frequencies = (
            counts
            * _UNIT_WORDS
            / np.maximum(self.n_words[packed_keys >> 32], _UNIT_WORDS)
        )
        values = np.column_stack(
            [np.ones(len(packed_keys)), np.log1p(term_frequencies)]
        )
        columns = 2 * packed_keys.astype(np.int32)[:, None] + np.arange(
            2, dtype=np.int32
        )
        return SparseRows(
            len(self.n_words),
            (packed_keys >> 32).repeat(2),
            columns.ravel(),
            values.ravel(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of selected term hashes and a factorization machine with two features per term."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        return self.machine.predict(
            _TermOccurrences.of(texts).features(self.vocabulary)
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct labelled texts within both limits, each with a hash sort key (``lot``) and mean ``label``."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("toxic").cast("boolean").cast("double")).alias("label")
    )
    sampled_labels = mean_labels.orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    ).limit(max_rows)
    labelled_texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Deduplicate texts, or every word in a repeated text would appear correlated with its label.
    sample = materialize(
        labelled_texts.groupBy("text")
        .agg(F.avg("label").alias("label"))
        .withColumn("lot", F.xxhash64("text"))
    )
    # Many texts may share an id, so apply the limit to the texts as well.
    eligible_texts = sample.filter(F.octet_length("text") <= max_bytes)
    sort_keys, byte_sizes = (
        eligible_texts.select("lot", F.octet_length("text"))
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
        .columns
    )
    cutoff_key = pc.max(
        sort_keys.filter(np.cumsum(byte_sizes.to_numpy(), dtype=np.int64) <= max_bytes)
    ).as_py()
    return eligible_texts.filter(F.col("lot") <= F.lit(cutoff_key))


def _g_statistic_term(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 1e-6, 2 * observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0.0)


def _g_statistic(toxic_count: Column, total: Column, expected_rate: float) -> Column:
    """Compute the G statistic for ``toxic_count`` cases out of ``total``, given ``expected_rate``."""
    return _g_statistic_term(toxic_count, total * expected_rate) + _g_statistic_term(
        total - toxic_count, total * (1 - expected_rate)
    )


def _count_terms(sample: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``texts``) and log-scaled count (``uses``), total and label-weighted."""
    doc_term_counts = map_texts(
        sample.drop("lot"),
        lambda batch: _TermOccurrences.of(batch["text"]).counted(),
        "term array<int>, times array<int>",
    )
    # Words are bursty, so use sublinear term frequency to downweight repeats within a text.
    sublinear_tf = 1 + F.log("times")
    return materialize(
        doc_term_counts.select("label", F.inline(F.arrays_zip("term", "times")))
        .groupBy("term")
        .agg(
            F.count("*").alias("texts"),
            F.sum("label").alias("toxic_texts"),
            F.sum(sublinear_tf).alias("uses"),
            F.sum(sublinear_tf * F.col("label")).alias("toxic_uses"),
        )
    )


def _select_significant_terms(sample: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms with a significant positive or negative association with the label.

    The G-test on term presence can be sufficient alone. For languages with few labelled texts it
    gives only weak evidence, so the test on occurrence counts decides.
    """
    term_counts = _count_terms(sample)
    doc_freq = F.col("texts")
    toxic_doc_freq = F.col("toxic_texts")
    n_docs, toxic_rate = sample.agg(F.count("*"), F.zeroifnull(F.avg("label"))).first()
    toxic_occurrence_rate = term_counts.agg(
        F.zeroifnull(F.sum("toxic_uses") / F.sum("uses"))
    ).first()[0]
    presence_g = _g_statistic(toxic_doc_freq, doc_freq, toxic_rate) + _g_statistic(
        n_docs * toxic_rate - toxic_doc_freq, n_docs - doc_freq, toxic_rate
    )
    occurrence_g = _g_statistic(
        F.col("toxic_uses"), F.col("uses"), toxic_occurrence_rate
    )
    significant_terms = term_counts.filter(
        (presence_g > _WEAK_G_THRESHOLD)
        & (F.greatest(presence_g, occurrence_g) > _SIGNIFICANT_G_THRESHOLD)
    )
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())


def _encode_sample(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and sort keys, ordered by sort key (``lot``)."""

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        batch_features = _TermOccurrences.of(batch["text"]).features(vocabulary)
        offsets = sizes_to_offsets(
            np.bincount(batch_features.rows, minlength=batch_features.height)
        )
        return [
            pa.ListArray.from_arrays(offsets, array)
            for array in (batch_features.columns, batch_features.values)
        ]

    encoded = (
        map_texts(sample, encode_batch, "columns array<int>, values array<double>")
        .toArrow()
        .sort_by("lot")
    )
    columns, values = (encoded[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (pc.list_parent_indices(columns), columns.flatten(), values.flatten())
    features = SparseRows(encoded.num_rows, *(array.to_numpy() for array in coo_arrays))
    return features, encoded["label"].to_numpy(), encoded["lot"].to_numpy()


def _select_interaction_terms(
    sample: DataFrame, sort_keys: np.ndarray, residuals: ResidualSample
) -> np.ndarray:
    """Return the hashes of terms in a significant pair, pruning only terms whose score bound rules one out."""
    if residuals.potentials().sum() <= SIGNIFICANCE_THRESHOLD:
        return np.zeros(0, np.int32)
    row_bounds = zip(
        sort_keys[residuals.rows].tolist(), residuals.potentials().tolist()
    )
    subsample = sample.join(
        F.broadcast(
            literal_table(sample.sparkSession, row_bounds, "lot BIGINT, most DOUBLE")
        ),
        "lot",
    )
    doc_terms = map_texts(
        subsample,
        lambda batch: _TermOccurrences.of(batch["text"]).counted()[:1],
        "terms array<int>",
    )
    term_bounds = (
        doc_terms.select(F.explode("terms").alias("term"), "most")
        .groupBy("term")
        .agg(F.sum("most").alias("most"))
    )
    candidate_terms = (
        term_bounds.filter(F.col("most") > SIGNIFICANCE_THRESHOLD)
        .toArrow()["term"]
        .to_numpy()
    )
    features = _encode_sample(subsample, candidate_terms)[0]
    return candidate_terms[
        find_interacting_columns(
            features._replace(columns=features.columns // 2),
            len(candidate_terms),
            residuals,
        )
    ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    rank: int = 8,
    seed: int = 0,
    max_bytes: int = MAX_TRAINING_BYTES,
    max_pair_rows: int = MAX_PAIR_ROWS,
) -> ToxicityModel:
    """Train a model with ``rank`` factors on up to ``max_rows`` labelled texts totalling at most ``max_bytes``.

    Texts are sampled by id hash and never truncated. Up to ``max_pair_rows`` of them are searched for
    term interactions. ``labels`` has ``doc_id`` and ``toxic`` columns. Rows with a null in either are
    ignored, and labels for the same id or text are averaged. With no labels, the model classifies
    nothing as toxic. Text is the only model input, and the sample size bounds the model size.
    """
    if min(max_rows, max_bytes, max_pair_rows) < 1 or rank < 0:
        raise InvalidInput(
            "the bounds of the sample must be positive, and the rank 0 or more"
        )
    sample = _sample_training_data(docs, labels, max_rows, max_bytes, seed)

    def fit_model(
        vocabulary: np.ndarray,
    ) -> tuple[ToxicityModel, np.ndarray, ResidualSample]:
        features, targets, sort_keys = _encode_sample(sample, vocabulary)
        machine = fit_factorization_machine(
            features, targets, 2 * len(vocabulary), rank, seed
        )
        residuals = ResidualSample.drawn(
            targets - machine.predict(features), max_pair_rows, seed
        )
        return ToxicityModel(vocabulary, machine), sort_keys, residuals

    model, sort_keys, residuals = fit_model(_select_significant_terms(sample))
    vocabulary = np.union1d(
        model.vocabulary, _select_interaction_terms(sample, sort_keys, residuals)
    )
    return (
        model if len(vocabulary) == len(model.vocabulary) else fit_model(vocabulary)[0]
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return an expression for the toxicity score of the ``text`` column, between 0 and 1.

    Texts with no vocabulary terms, including null and empty texts, are scored from the model's bias alone.
    """
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(broadcast_model.value.scores(batch["text"]) for batch in batches),
                ]
            )
        )

    return score(F.make_valid_utf8(text_or_empty()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of every row."""
    return docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, keeping all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
