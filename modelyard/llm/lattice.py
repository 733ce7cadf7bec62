"""The lattice of all segmentations of words into SentencePiece pieces, stored as flat arrays."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from modelyard.errors import InvalidInput
from modelyard.llm.batches import from_raw_bytes, sizes_to_offsets, to_raw_bytes

SPACE_MARK = "▁"

# Knuth's 64-bit linear congruential generator. Only the top 53 bits are used.
_LCG_MULTIPLIER = np.uint64(6364136223846793005)
_LCG_INCREMENT = np.uint64(1442695040888963407)
_RANDOM_BITS = 53

# This string round-trips only if the model has byte fallback and does not normalise text.
_NORMALIZATION_PROBE = " A  ﬁ\t\U0010fffd "


class Vocabulary:
    """The pieces of a SentencePiece model as UTF-8 bytes, with their log-probabilities and a trie over them.

    Unigram scores are already log-probabilities. BPE scores are only merge ranks, so BPE pieces
    are assigned Zipf probabilities in id order.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        if (
            processor.decode(processor.encode(_NORMALIZATION_PROBE))
            != _NORMALIZATION_PROBE
        ):
            raise InvalidInput(
                "the SentencePiece model must have byte fallback and must not normalise text"
            )
        ids = range(len(processor))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_texts = {
            i: processor.id_to_piece(i).replace(SPACE_MARK, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self.prefix = (
            " " if processor.encode("a", out_type=str)[0].startswith(SPACE_MARK) else ""
        )
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        encoded_pieces = {i: text.encode() for i, text in piece_texts.items()}
        self.trie, self.piece_of_state = self._trie(encoded_pieces)
        # For each byte pair, whether every segmentation splits between them. Never splits inside a UTF-8 character.
        self._divides = np.tile(np.arange(256) >> 6 != 0b10, 256)
        self._divides[
            [
                256 * left + right
                for encoded in encoded_pieces.values()
                for left, right in pairwise(encoded)
            ]
        ] = False
        encoded_pieces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [encoded_pieces.get(i, b"") for i in ids], pa.large_binary()
        )
        self.sizes = pc.binary_length(self._spellings).to_numpy()
        self.is_character = np.array([len(piece_texts.get(i, "")) == 1 for i in ids])

        self.log_probs = np.array([processor.get_score(i) for i in ids])
        if np.all(self.log_probs == np.round(self.log_probs)):
            zipf_weights = 1 / np.arange(1, len(piece_texts) + 1)
            self.log_probs[list(piece_texts)] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        self.log_probs[self.byte_pieces] = self.log_probs[list(piece_texts)].min()

    @staticmethod
    def _trie(encoded_pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Build the transition table indexed by ``256 * state + byte`` (0 if none) and each state's piece id (-1 if none)."""
        transitions, terminals = {}, {}
        for piece, encoded in encoded_pieces.items():
            state = 0
            for byte in encoded:
                state = transitions.setdefault(256 * state + byte, len(transitions) + 1)
            terminals[state] = piece
        trie = np.zeros(256 * (len(transitions) + 1), np.int32)
        pieces = np.full(len(transitions) + 1, -1, np.int32)
        trie[list(transitions)], pieces[list(terminals)] = list(
            transitions.values()
        ), list(terminals.values())
        return trie, pieces

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words at boundaries that no piece can span. Return the words and per-text offsets."""
        content, text_offsets = to_raw_bytes(texts)
        if self.prefix:
            is_nonempty = np.diff(text_offsets) > 0
            content = np.insert(
                content, text_offsets[:-1][is_nonempty], ord(self.prefix)
            )
            text_offsets = text_offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._divides.take(
            256 * content[:-1].astype(np.uint16) + content[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return from_raw_bytes(
            content, word_offsets
        ).dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids to text. Control ids produce no output, and invalid UTF-8 becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.sizes):
            raise InvalidInput(f"piece ids must be between 0 and {len(self.sizes) - 1}")
        content, piece_offsets = to_raw_bytes(self._spellings.take(ids))
        encoded_texts = from_raw_bytes(content, piece_offsets[offsets]).to_pylist()
        return [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in encoded_texts
        ]


@lru_cache(maxsize=1)
def vocabulary_for(model: bytes) -> Vocabulary:
    """Return the vocabulary of a serialised model, built once per worker."""
    return Vocabulary(model)


class Lattice:
    """A segmentation lattice over distinct words, with a node per byte and an edge per piece that can start there.

    The edges of node ``n`` are those from ``first_edge[n]`` up to ``first_edge[n + 1]``. An edge has a
    ``source``, a ``piece``, a ``target`` (``end`` once the word is complete) and a ``log_prob`` conditional
    on its source. A segmentation's probability is proportional to the product of its pieces'
    probabilities raised to the power ``alpha``. ``roots`` holds the first node of each word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array, alpha: float):
        content, offsets = to_raw_bytes(words)
        self.end = len(content)
        # Nodes are ordered by the bytes remaining in their word, so every edge leads to a lower level.
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(self.end)
        byte_positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        level_offsets = sizes_to_offsets(np.bincount(bytes_left)[1:])
        node_by_position = np.full(self.end + 1, self.end)
        node_by_position[byte_positions] = np.arange(self.end)
        self.roots = node_by_position[offsets[:-1]]
        node_by_position[offsets] = self.end

        self.source, self.piece = self._match(
            vocabulary, content, byte_positions, level_offsets
        )
        self.target = node_by_position[
            byte_positions[self.source] + vocabulary.sizes[self.piece]
        ]
        self.first_edge = sizes_to_offsets(np.bincount(self.source))
        self.log_prob = self._normalise(
            alpha * vocabulary.log_probs[self.piece], level_offsets
        )

        # Integer sums are exact, so a node's sampling thresholds do not depend on the other words in the batch.
        cumulative = np.zeros(len(self.piece) + 1, np.int64)
        np.cumsum(
            (np.exp(self.log_prob) * 2.0**_RANDOM_BITS).astype(np.int64),
            out=cumulative[1:],
        )
        self._limit = (
            cumulative[1:] - cumulative[self.first_edge[:-1]][self.source]
        ).view(np.uint64)
        self._limit[self.first_edge[1:] - 1] = 2**_RANDOM_BITS

    @staticmethod
    def _match(
        vocabulary: Vocabulary,
        content: np.ndarray,
        byte_positions: np.ndarray,
        level_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match pieces by walking the trie from all nodes at once. Characters without their own piece use byte fallback."""
        nodes = np.arange(len(byte_positions))
        states = np.zeros(len(byte_positions), np.int32)
        needs_fallback = np.ones(len(byte_positions), bool)
        matches = []
        for depth, level_start in enumerate(
            level_offsets[: min(len(level_offsets) - 1, vocabulary.sizes.max())]
        ):
            num_exhausted = np.searchsorted(nodes, level_start)
            nodes = nodes[num_exhausted:]
            states = vocabulary.trie.take(
                256 * states[num_exhausted:]
                + content[depth:].take(byte_positions.take(nodes))
            )
            active = np.flatnonzero(states != 0)
            nodes = nodes.take(active)
            states = states.take(active)
            pieces = vocabulary.piece_of_state.take(states)
            matched = np.flatnonzero(pieces >= 0)
            sources = nodes.take(matched)
            pieces = pieces.take(matched)
            needs_fallback[sources[vocabulary.is_character.take(pieces)]] = False
            matches.append((sources, pieces))
        fallback_nodes = np.flatnonzero(needs_fallback)
        longest_first = [
            *reversed(matches),
            (
                fallback_nodes,
                vocabulary.byte_pieces[content[byte_positions[fallback_nodes]]],
            ),
        ]
        sources, pieces = map(np.concatenate, zip(*longest_first))
        order = np.argsort(sources, kind="stable")
        return sources.take(order), pieces.take(order)

    def _normalise(
        self, log_weights: np.ndarray, level_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert edge log-weights to conditional log-probabilities using the backward algorithm."""
        backward_scores = np.zeros(self.end + 1)
        for start, stop in pairwise(level_offsets):
            edges = slice(self.first_edge[start], self.first_edge[stop])
            log_weights[edges] += backward_scores.take(self.target[edges])
            backward_scores[start:stop] = np.logaddexp.reduceat(
                log_weights[edges], self.first_edge[start:stop] - edges.start
            )
        return log_weights - backward_scores.take(self.source)

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word. Return the edges and per-path offsets."""
        path_ids = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.int64)
        steps = []
        while len(path_ids):
            seeds = seeds * _LCG_MULTIPLIER + _LCG_INCREMENT
            draws = seeds >> (64 - _RANDOM_BITS)
            edges = self.first_edge.take(nodes)
            over_limit = np.flatnonzero(draws >= self._limit.take(edges))
            while len(over_limit):
                edges[over_limit] += 1
                over_limit = over_limit[
                    draws.take(over_limit) >= self._limit.take(edges.take(over_limit))
                ]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target.take(edges)
            unfinished = np.flatnonzero(nodes != self.end)
            path_ids = path_ids.take(unfinished)
            nodes = nodes.take(unfinished)
            seeds = seeds.take(unfinished)
        offsets = sizes_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for depth, (path_ids, edges) in enumerate(steps):
            paths[offsets.take(path_ids) + depth] = edges
        return paths, offsets
