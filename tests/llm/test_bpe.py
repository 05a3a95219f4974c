"""Tests for the BPE tokenizer, using tiktoken as the reference implementation."""

import random
import struct
import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    concurrent,
    build_reference_encoder,
    edge_case_documents,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from troylake.llm import bpe
from troylake.llm.queries import load_vocabulary


def test_edge_case_texts_match_tiktoken_regardless_of_cache_state(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    vocabulary = load_vocabulary()
    parts = [
        *" \n\t\x00\x1c\x85\xa0\u2003\u3000àŅ…1²ß語🙂.",
        "  ",
        "'s",
        "'ll",
        "the",
        "e\u0301",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += ["a" * 5001, " " * 3000, "=-" * 999]
    encoder = bpe._Encoder(vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    for batch in (texts[:1500], texts[1500:], texts[:3], [""]):
        assert encoder.encode(pa.array(batch)).to_pylist() == list(
            map(reference_encode, batch)
        )


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits():
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [prefix + byte for prefix in (b"a", b"1", b"!") for byte in tokens]
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = " ".join(
        f"a{character} 1{character} !{character}" for character in characters
    )
    (ids,) = bpe._Encoder(vocabulary).encode(pa.array([text]))
    assert ids.values.equals(
        pa.array(build_reference_encoder(vocabulary)(text), pa.int32())
    )


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 40)
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 25))) for _ in range(300)]
    for batch in (texts, *([text] for text in texts[:20])):
        assert bpe._Encoder(vocabulary).encode(pa.array(batch)).to_pylist() == list(
            map(build_reference_encoder(vocabulary), batch)
        )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


@concurrent
def test_round_trips_edge_case_rows(spark):
    vocabulary = load_vocabulary()
    docs = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, edge_case_documents()
    )
    ids = bpe.encode(col("text"), vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text, _ in edge_case_documents():
        tokens = reference_encode(text or "")
        expected.append(
            (
                doc_id,
                tokens,
                struct.pack(f"<{len(tokens)}I", *tokens),
                (text or "").encode(),
            )
        )
    round_trip_df = docs.select(
        "doc_id", bpe.round_trip(col("text"), vocabulary).alias("trip")
    )
    assert_rows_equal(round_trip_df.select("doc_id", "trip.*"), expected)
    assert_rows_equal(
        docs.select(ids, bpe.decode(ids, vocabulary)), [row[1::2] for row in expected]
    )
    assert docs.limit(0).select(ids).isEmpty()


@concurrent
def test_invalid_token_ids_decode_to_null(spark):
    vocabulary = load_vocabulary()
    valid_id = vocabulary.ranks[b"a"]
    id_arrays = [
        None,
        [valid_id, None],
        [-1],
        [valid_id, 10**6],
        [],
        [valid_id, valid_id],
    ]
    ids_df = create_df(
        spark, "number int, ids array<int>", enumerate(id_arrays)
    ).coalesce(1)
    assert_rows_equal(
        ids_df.select("number", bpe.decode(col("ids"), vocabulary)),
        enumerate([None] * 4 + [b"", b"aa"]),
    )
