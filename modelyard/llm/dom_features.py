"""Vectorized feature extraction for the DOM nodes of a batch of pages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from modelyard.llm.batches import sizes_to_offsets
from modelyard.llm.dom import FLAG_BITS, NODE_FLAGS, DomTree

_BOILERPLATE_FLAGS = (
    "header",
    "furniture",
    "form",
    "advert",
    "notice",
    "comment",
    "extra",
)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class DomForest:
    """DOM trees flattened into one node sequence. The subtree of node ``n`` spans indices ``[n, ends[n])``."""

    def __init__(self, trees: Sequence[DomTree]):
        self.offsets = sizes_to_offsets([len(tree.parents) for tree in trees])
        self.numbers = np.arange(self.offsets[-1])
        self.roots = self.offsets[:-1].repeat(np.diff(self.offsets))
        self.parents = np.concatenate([tree.parents for tree in trees]) + self.roots
        self._marks = np.concatenate([tree.marks for tree in trees])
        texts = list(chain.from_iterable(tree.texts for tree in trees))
        self._characters = np.array(list(map(len, texts)))
        self._unlinked = self._characters - np.concatenate(
            [tree.linked for tree in trees]
        )
        self._is_sentence = np.array(
            [text.endswith((".", "!", "?", "。")) for text in texts]
        )
        ends = (self.numbers + 1).tolist()
        parents = self.parents.tolist()
        for node in reversed(range(len(ends))):
            ends[parents[node]] = max(ends[parents[node]], ends[node])
        self.ends = np.array(ends)

    def marked(self, *flags: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given flags."""
        return self._marks & sum(FLAG_BITS[flag] for flag in flags) != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by ``mask`` among each node and its ancestors."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def _before(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, values * (self.parents != self.numbers), len(values)
        )

    def _is_wrapper(self) -> np.ndarray:
        """Detect wrappers around the main content, whose names, such as "with-sidebar", don't describe their text."""
        non_link_chars = self.below(self._unlinked)
        has_content = (self.below(self.marked("article", "prose")) > 0) & (
            3 * non_link_chars > non_link_chars[self.roots]
        )
        return (self.below(self.marked("main")) > 0) | (
            has_content & (self.below(self.marked("h1")) > 0)
        )

    def _is_chapter(self) -> np.ndarray:
        """Detect article sections with their own heading and paragraphs, which may be named after their topic."""
        content_chars = self._of_children(
            self.below(self._unlinked)
            * self.marked("prose", "heading", "figure", "table")
        )
        has_section_layout = (self._of_children(self.marked("heading")) > 0) & (
            self._of_children(self.marked("prose")) > 0
        )
        in_article = (
            self.above(
                self.marked("article") | (self._of_children(self.marked("h1")) > 0)
            )[self.parents]
            > 0
        )
        return (
            has_section_layout
            & in_article
            & (2 * content_chars > self.below(self._characters))
            & ~self.marked("set apart")
        )

    def in_boilerplate(self) -> np.ndarray:
        """Return a mask of the nodes inside elements marked up as boilerplate, such as menus or ads."""
        return (
            self.above(
                self.marked(*_BOILERPLATE_FLAGS)
                & ~self._is_wrapper()
                & ~self._is_chapter()
            )
            > 0
        )

    def in_doubt(self) -> np.ndarray:
        """Return a mask of the nodes inside elements flagged as boilerplate but structured like article sections."""
        return (
            self.above(
                self.marked(*_BOILERPLATE_FLAGS)
                & ~self._is_wrapper()
                & self._is_chapter()
            )
            > 0
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parents, roots = self.parents, self.roots
        char_counts, non_link_chars, run_counts = map(
            self.below, (self._characters, self._unlinked, self.marked("run"))
        )
        is_wrapper = self._is_wrapper()
        in_boilerplate = self.in_boilerplate()
        content_chars = self._unlinked * ~in_boilerplate

        density_features = [
            char_counts,
            _ratio(non_link_chars, char_counts),
            _ratio(char_counts, run_counts),
            _ratio(char_counts, self.ends - self.numbers),
            _ratio(self.below(self._is_sentence), run_counts),
            _ratio(self.below(content_chars), self.below(content_chars)[roots]),
        ]
        # Map each text run to its parent block, so that both are described by the same context.
        blocks = np.where(self.marked("run"), parents, self.numbers)
        containers = parents[blocks]
        child_counts = self._of_children(np.ones(len(parents)))
        next_siblings = np.where(
            self.ends < self.ends[parents], self.ends, self.numbers
        )[blocks]
        context_features = [
            self.above(self.numbers != roots),
            child_counts[containers],
            _ratio(self._of_children(self.marked("prose")), child_counts)[containers],
            _ratio(char_counts, char_counts[containers]),
            _ratio(blocks - containers, self.ends[containers] - containers),
            *(
                density[node_indices]
                for node_indices in (containers, parents[containers], next_siblings)
                for density in density_features[1::2]
            ),
        ]

        # A page's main block is the one that directly contains the most non-link, non-boilerplate text.
        direct_chars = self._of_children(content_chars)
        direct_chars = (
            self._of_children(direct_chars * self.marked("prose"))
            + self._of_children(direct_chars)
            + direct_chars * ~self.marked("prose")
        )
        is_main_block = direct_chars == np.maximum.reduceat(
            direct_chars, self.offsets[:-1]
        ).repeat(np.diff(self.offsets))
        is_headline = self.marked("h1", "title") & (
            self.above(self.marked("furniture", "extra") & ~is_wrapper) == 0
        )
        is_headline_parent = self._of_children(is_headline & ~in_boilerplate) > 0
        landmarks = [
            is_main_block,
            self._of_children(is_main_block) > 0,
            is_headline,
            is_headline_parent,
        ]
        landmarks += [
            self.marked(flag) & ~in_boilerplate
            for flag in ("article", "main", "content")
        ]
        position_features = [
            feature
            for landmark in landmarks
            for feature in (
                self.above(landmark),
                self.below(landmark),
                self._before(landmark),
                self.below(landmark)[roots],
            )
        ]
        in_text_element = self.above(
            self.marked("prose", "h1", "heading", "list", "table", "figure")
        )
        markup_features = [in_boilerplate, self.in_doubt(), in_text_element]
        markup_features += [
            self.above(self.marked(flag) & ~is_wrapper) for flag in NODE_FLAGS
        ]
        return np.array(
            [
                *density_features,
                *context_features,
                *position_features,
                *markup_features,
            ],
            np.float32,
        )
