"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text from the text and link density of its
subtree, the words in its own and its ancestors' attributes, its depth and its siblings. Decoding then
selects the highest-scoring set of nodes under two constraints: no descendant of a dropped node is kept,
and no block is kept without some of its text. Extraction runs within each partition, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import map_texts
from modelyard.llm.boosting import BoostedTrees, fit_trees
from modelyard.llm.dom import DomTree, read_html
from modelyard.llm.dom_features import DomForest
from modelyard.llm.layouts import MAIN_TEXT_MARKER, generate_random_page

MAX_TRAINING_PAGES = 300
MAX_NODES_PER_PAGE = 100

_NUM_SYNTHETIC_LAYOUTS = 1200


def decode_tree(tree: DomTree, log_odds: Sequence[float]) -> list[bool]:
    """Return a mask of the valid node set with the highest total log-odds, breaking ties by the last child."""
    n_nodes = len(tree.parents)
    scores = list(log_odds)
    gains = [0.0] * n_nodes
    best_child = [0] * n_nodes
    for node in reversed(range(n_nodes)):
        # A selected block includes all children with a positive score, or its best child if there are none.
        if not tree.texts[node]:
            scores[node] += gains[node] or (
                scores[best_child[node]] if best_child[node] else -math.inf
            )
        if node:
            parent = tree.parents[node]
            gains[parent] += max(scores[node], 0.0)
            if not best_child[parent] or scores[node] > scores[best_child[parent]]:
                best_child[parent] = node
    keep_mask = [scores[0] > 0]
    for node, parent in enumerate(tree.parents[1:], 1):
        keep_mask.append(
            keep_mask[parent] and (scores[node] > 0 or best_child[parent] == node)
        )
    return keep_mask


def predict_main_texts(model: BoostedTrees, pages: Sequence[str]) -> list[str]:
    """Return each page's selected text blocks in document order, joined by blank lines."""
    trees = list(map(read_html, pages))
    forest = DomForest(trees)
    log_odds = np.split(model.log_odds(forest.features()), forest.offsets[1:-1])
    return [
        "\n\n".join(
            [
                text
                for text, keep in zip(
                    tree.texts, decode_tree(tree, page_log_odds.tolist())
                )
                if keep and text
            ]
        )
        for tree, page_log_odds in zip(trees, log_odds)
    ]


@lru_cache(maxsize=1)
def _generate_synthetic_examples() -> np.ndarray:
    """Build a matrix with one column per node of the synthetic layouts: its features followed by its label."""
    trees = [
        read_html(generate_random_page(seed)) for seed in range(_NUM_SYNTHETIC_LAYOUTS)
    ]
    forest = DomForest(trees)
    is_main_text = np.array(
        [text.startswith(MAIN_TEXT_MARKER) for tree in trees for text in tree.texts]
    )
    return np.vstack([forest.features(), forest.below(is_main_text) > 0])


def _extract_self_labelled_examples(html: str, max_nodes: int) -> np.ndarray:
    """Sample nodes from a page with exactly one ``article``, as features plus a label for containing article text."""
    forest = DomForest([read_html(html)])
    in_boilerplate = forest.in_boilerplate()
    is_article = forest.marked("article") & ~in_boilerplate
    if is_article.sum() != 1:
        return np.zeros(0, np.float32)
    in_headline = forest.above(forest.marked("h1", "title")) > 0
    is_main_text = (
        forest.marked("run")
        & (forest.above(is_article) > 0)
        & (in_headline | ~in_boilerplate)
    )
    examples = np.vstack([forest.features(), forest.below(is_main_text) > 0]).T[
        ~forest.in_doubt()
    ]
    return np.random.default_rng(0).permutation(examples)[:max_nodes].ravel()


def train_extractor(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    seed: int = 0,
    max_nodes: int = MAX_NODES_PER_PAGE,
) -> BoostedTrees:
    """Train the model on synthetic layouts and up to ``max_pages`` sampled pages, where their markup provides labels.

    Pages are sampled by a hash of ``page_id``, and each contributes at most ``max_nodes`` examples.
    If no page yields examples, the model is trained on the synthetic layouts alone.
    """
    if max_pages < 0:
        raise InvalidInput(f"the number of training pages cannot be {max_pages}")
    sample_hash = F.xxhash64(F.lit(seed), "page_id").alias("lot")
    hash_cutoff = (
        pages.select(sample_hash)
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled_pages = pages.select(sample_hash, F.col("html").alias("text")).filter(
        F.col("lot") <= F.lit(hash_cutoff)
    )

    def label_batch(batch: pa.RecordBatch) -> list[list]:
        return [
            [
                _extract_self_labelled_examples(html, max_nodes)
                for html in batch["text"].to_pylist()
            ]
        ]

    sample = (
        map_texts(sampled_pages, label_batch, "examples array<float>")
        .orderBy("lot", "examples")
        .limit(max_pages)
        .toArrow()
    )
    synthetic_examples = _generate_synthetic_examples()
    crawled_examples = (
        sample["examples"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(synthetic_examples))
    )
    examples = np.hstack([synthetic_examples, crawled_examples.T])
    return fit_trees(np.ascontiguousarray(examples[:-1]), examples[-1] > 0, seed=seed)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row in ``pages``.

    Scripts, styles and hidden elements are ignored. Unclosed and stray tags are tolerated, and line breaks
    are treated as whitespace. A null or empty page, or one without main text, yields an empty string.
    """
    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    return map_texts(
        html_df,
        lambda batch: [predict_main_texts(model, batch["text"].to_pylist())],
        "text string",
    )
