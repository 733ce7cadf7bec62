"""Tests for the token store, checked against the reference tokenizer."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from modelyard.errors import InvalidInput
from modelyard.llm.hashing import mix64
from modelyard.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from modelyard.llm.queries import BYTE_TOKENIZER
from modelyard.llm.token_store import TokenStore, write_token_store
from modelyard.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from modelyard.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_hash_function_is_minimal_and_perfect(size):
    bucket_hashes = mix64(np.arange(size), 1)
    slot_hashes = mix64(np.arange(size), 2)
    slots = compute_slots(
        slot_hashes,
        find_pilots(bucket_hashes, slot_hashes)[compute_buckets(bucket_hashes, size)],
        size,
    )
    assert sorted(slots) == list(range(size))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name):
    rng = random.Random(1)
    parts = [
        *"   \n\n\t\r,..'aZ7é語🙂\x00\x85  　[`",
        "'s",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    ids, offsets = TextEncoder(Path(resolve_tokenizer_path(name)).read_text()).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


def test_encoding_matches_tokenizer_for_unicode_letters():
    text = "".join(
        f" a{letter}t {letter}{letter}" for letter in map(chr, range(0x41, 0x500))
    )
    ids, _ = TextEncoder(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text()
    ).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).encode(text).ids
    )


def test_bpe_merges_do_not_cross_word_boundaries():
    # Synthetic vocabulary in which "Ġ" represents a space.
    tokenizer = Tokenizer(BPE({"Ġ": 0, "a": 1, "b": 2, "aĠ": 3}, [("a", "Ġ")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    ids, _ = TextEncoder(tokenizer.to_str()).encode(pa.array([" a ba b"]))
    assert ids.tolist() == tokenizer.encode(" a ba b").ids == [0, 1, 0, 2, 1, 0, 2]


def test_rows_are_stored_in_order_and_retrievable_by_key(spark, as_if_large, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 7 % 200, prose(i, i % 30) + "!") for i in range(200)),
    ]
    store_dir = tmp_path / "a store"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    write_token_store(
        documents(spark, rows), str(store_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    # Simulate an orphaned file from a failed task attempt.
    (store_dir / "shard-000000-abandoned.ids").write_bytes(b"half a shard")
    store = TokenStore.open(spark, str(store_dir))

    hashes = dict(documents(spark, rows).select("text", F.xxhash64("text")).collect())
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, hashes[row[1] or ""]))
    keys = [
        (doc_id, [row[0] for row in rows[:i]].count(doc_id))
        for i, (doc_id, _) in enumerate(rows)
    ]
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text in rows
    ]
    payload = b"".join((store_dir / name).read_bytes() for name, _ in store.shards)
    assert len(store.shards) > 1 and np.frombuffer(payload, "<u2").tolist() == [
        token for tokens in ids for token in tokens
    ]
    assert [store.get(*key).tolist() for key in keys] == ids

    missing_keys = [(904, 2), (None, 2), *((doc_id, 0) for doc_id in range(200, 300))]
    assert all(store.get(*key) is None for key in missing_keys)
    lookup_keys_df = store.keys(spark).union(
        literal_table(spark, [*missing_keys, keys[9]], "doc_id BIGINT, copy BIGINT")
    )
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (*key, start, len(tokens), np.array(tokens, "<u4").tobytes())
        for key, start, tokens in zip(keys, starts, ids)
    ]
    assert_same_rows(store.fetch(lookup_keys_df), [*expected, expected[9]])


@pytest.mark.parametrize(
    "doc_id, text",
    [(None, "'text ' || id"), (7, "'one text'")],
    ids=["no_ids", "exact_repeats"],
)
def test_rows_with_same_id_are_distributed_across_shards(
    spark, as_if_large, tmp_path, doc_id, text
):
    docs = spark.range(800, numPartitions=8).select(
        F.lit(doc_id).alias("doc_id"), F.expr(text).alias("text")
    )
    store = write_token_store(
        docs, str(tmp_path / "store"), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    shard_sizes = [
        (tmp_path / "store" / name).stat().st_size for name, _ in store.shards
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 3

    fetched = sorted(
        store.fetch(store.keys(spark)).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row["copy"]) for row in fetched] == [
        (doc_id, copy) for copy in range(800)
    ]


def test_empty_store_returns_none_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert write_token_store(*args).get(1) is None
    with pytest.raises(InvalidInput, match="already exists"):
        write_token_store(*args)
