"""Batch text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from modelyard.errors import InvalidInput
from modelyard.llm.batches import from_raw_bytes, sizes_to_offsets, to_raw_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit each worker's cache of encoded words to about 100 MB.
_MAX_CACHED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 32

# A space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+$"
_WORDS_PER_LINE = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise InvalidInput(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(folder) / name)


def _encodes_words_independently(definition: dict) -> bool:
    """Return True if no token can span, or depend on text across, a boundary from ``_word_start_mask``."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and definition["model"].get("type") == "BPE"
        and not any(map(definition["model"].get, unsupported_options))
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in definition["added_tokens"]
        )
    )


def _word_start_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Mark each space or newline after a known non-whitespace character, and each comma or period after A-Z or a-z."""
    # Visible ASCII characters and two-byte characters from U+00C0 onward are never whitespace.
    is_non_whitespace = (text_bytes > 0x20) & (text_bytes < 0x7F)
    is_non_whitespace[1:] |= (text_bytes[:-1] >= 0xC3) & (text_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = is_non_whitespace[:-1] & (
        (text_bytes[1:] == ord(" ")) | (text_bytes[1:] == ord("\n"))
    )
    is_letter = (text_bytes[:-1] | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter & (
        (text_bytes[1:] == ord(",")) | (text_bytes[1:] == ord("."))
    )
    return is_boundary


class TextEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without padding or truncation.

    For byte-level tokenizers, each distinct word is encoded once and cached, which is several times faster.
    ``id_type`` is the narrowest little-endian dtype that fits every token id.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_words = _encodes_words_independently(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode_singly(self, words: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, words)), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _encode_in_lines(self, plain_words: list[bytes]) -> list[bytes]:
        """Concatenate words to halve the encoding cost. Fall back to per-word encoding if a token spans two words."""
        lines = [
            b"".join(chunk).decode() for chunk in batched(plain_words, _WORDS_PER_LINE)
        ]
        encodings = self._unsplit.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        word_offsets = sizes_to_offsets(list(map(len, plain_words)))
        boundaries = token_offsets.searchsorted(word_offsets)
        packed_ids = ids.tobytes()
        if (
            token_offsets[-1] != word_offsets[-1]
            or (token_offsets[boundaries] != word_offsets).any()
        ):
            return self._encode_singly(plain_words)
        return [
            packed_ids[start:end]
            for start, end in pairwise((boundaries * ids.itemsize).tolist())
        ]

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._remembered.get, words)), pa.large_binary())
        cache_misses = np.flatnonzero(cached_ids.is_null())
        matches = pc.match_substring_regex(
            distinct_words.take(cache_misses).cast(pa.large_string()),
            _PLAIN_WORD_PATTERN,
        )
        is_plain = matches.to_numpy(zero_copy_only=False) & self._by_words
        plain_words = words[cache_misses[is_plain]].tolist()
        other_words = words[cache_misses[~is_plain]].tolist()
        encoded = self._encode_in_lines(plain_words) + self._encode_singly(other_words)
        if len(self._remembered) < _MAX_CACHED_WORDS:
            self._remembered.update(
                entry
                for entry in zip(plain_words + other_words, encoded)
                if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
            )
        indices = np.arange(len(words))
        indices[np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]])] = (
            len(words) + np.arange(len(cache_misses))
        )
        return pa.concat_arrays([cached_ids, pa.array(encoded, cached_ids.type)]).take(
            indices
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        text_bytes, text_offsets = to_raw_bytes(texts)
        is_boundary = (
            _word_start_mask(text_bytes)
            if self._by_words
            else np.zeros(len(text_bytes) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_raw_bytes(text_bytes, word_offsets).dictionary_encode()
        packed_ids, offsets = to_raw_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(self.id_type),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // self.id_type.itemsize,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker."""
    return TextEncoder(definition)
