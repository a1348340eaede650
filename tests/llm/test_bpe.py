import hashlib
import random
import struct
import sys
import unicodedata

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import bpe
from starhouse.llm.jobs import token_digests
from tests.llm.corpus import collect_by_id, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXTS = [
    None,
    "",
    " ",
    "It's 2024!\r\n\n  naïve\tÄÖ 你好 😀",
    "\x00\x1c\x85\xa0 x",
    "<|endoftext|>",
    "ab" * 3000,
]


def make_tiktoken_encoder(tokenizer):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_tiktoken_encoder(tokenizer)


def encode_to_ids(tokenizer, text):
    return np.frombuffer(tokenizer.encode(text), "<u4").tolist()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ab the.'s\n-=é0", max_size=200)
)
def test_encode_matches_tiktoken_on_arbitrary_text(tokenizer, expected_ids, text):
    assert encode_to_ids(tokenizer, text) == expected_ids(text)


def test_encode_matches_tiktoken_on_newly_assigned_unicode_letters_and_digits(
    tokenizer, expected_ids
):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    texts = [f"{char}'s" for char in regex.findall(r"[\p{L}\p{N}]", unassigned)]
    assert [
        text for text in texts if encode_to_ids(tokenizer, text) != expected_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_unreachable_tokens_and_out_of_order_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    tokenizer = bpe.Tokenizer(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    reference_encode = make_tiktoken_encoder(tokenizer)
    for _ in range(50):
        text = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert encode_to_ids(tokenizer, text) == reference_encode(text)


def test_compatibility_checks_are_linear_in_piece_length(tokenizer, expected_ids):
    encoder = bpe._BacktrackingEncoder(tokenizer.ranks)
    text = "".join(random.Random(1).choices("aeinrst", k=50_000))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected_ids(text)
    cache_info = encoder._compatible.cache_info()
    assert cache_info.hits + cache_info.misses < 2 * len(text)


def test_full_piece_cache_does_not_change_encoding(
    monkeypatch, tokenizer, expected_ids
):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 8)
    new_tokenizer = bpe.Tokenizer(tokenizer.ranks)
    text = " ".join(map(str, range(100)))
    assert (
        encode_to_ids(new_tokenizer, text * 2) == expected_ids(text * 2)
        and len(new_tokenizer._pieces) <= 8
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip(spark, tokenizer, expected_ids, packed):
    encoded_df = bpe.encode(documents(spark, TEXTS), tokenizer, packed=packed)
    rows = sorted(bpe.decode(encoded_df, tokenizer).collect())
    ids = [
        np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        for row in rows
    ]
    assert ids == [expected_ids(text or "") for text in TEXTS]
    assert [row.n_tokens for row in rows] == list(map(len, ids))
    assert [row.decoded for row in rows] == [(text or "").encode() for text in TEXTS]


def test_decode_returns_null_for_invalid_token_ids(spark):
    tokenizer = bpe.Tokenizer(BYTE_RANKS)
    schema = "doc_id long, token_ids"
    array_df = spark.createDataFrame(
        enumerate([[97], None, [97, None], [-1], [256]]), f"{schema} array<long>"
    )
    assert collect_by_id(bpe.decode(array_df.coalesce(1), tokenizer), "decoded") == [
        b"a",
        b"",
        None,
        None,
        None,
    ]
    packed_df = spark.createDataFrame(
        enumerate([b"a\0\0\0", None, b"a\0"]), f"{schema} binary"
    )
    assert collect_by_id(bpe.decode(packed_df.coalesce(1), tokenizer), "decoded") == [
        b"a",
        b"",
        None,
    ]


def test_job_returns_digests_for_every_document(spark, generated_dir, expected_ids):
    def expected_digests(row):
        ids = expected_ids(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    rows = pq.read_table(f"{generated_dir}/documents.parquet").to_pylist()
    assert sorted(token_digests(spark, generated_dir).collect()) == sorted(
        map(expected_digests, rows)
    )
