"""Vectorised word tokenization and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.batches import sizes_to_offsets, concat_ranges, to_raw_bytes

# SplitMix64 constants: the generator's increment and the multipliers of its output function.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return a well-distributed unsigned 64-bit hash of each integer. Collision-free for a fixed salt."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + np.atleast_1d(salt).astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts:
    """A batch of texts split into words on spaces, after mapping every byte through ``translation_table``.

    The words of text ``i`` are those from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        content, text_offsets = to_raw_bytes(
            pc.binary_join_element_wise(empty, texts, space)
        )
        padded = content.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(padded, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        self._starts = boundaries[0::2]
        self._heads = self._eight_bytes_at[self._starts]
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(
            self._heads & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)], self.lengths
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, chunk_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        tail_chunks = self._eight_bytes_at[self._starts[word_indices] + chunk_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - chunk_offsets, 8)
        ]
        hashes[long_word_indices] += np.add.reduceat(
            mix64(tail_chunks, -chunk_offsets), sizes_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def prefix_hashes(self, num_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``num_bytes`` bytes (at most 8) and a hash of that prefix of each."""
        word_indices = np.flatnonzero(self.lengths >= num_bytes)
        return word_indices, mix64(
            self._heads[word_indices] & _LOW_BYTE_MASKS[num_bytes]
        )
