"""Test BPE merge replay against tiktoken, and that decoding exactly inverts encoding."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerline.llm.bpe import MergeReplay, MergeTable, decode, encode
from offerline.llm.queries import encoded_documents
from offerline.llm.vocabulary import read_ranks, build_text_encoder
from tests.builders import make_df
from tests.compare import assert_same_records, get_physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    recent_unicode_text,
    read_table_rows,
    with_clashing_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_vocabulary(*tokens: bytes) -> dict[bytes, int]:
    return {**BYTE_RANKS, **{token: rank for rank, token in enumerate(tokens, 256)}}


def test_sample_corpus_digests_match_tiktoken(spark, sample_data, library_encode):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := library_encode(row["text"])),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_table_rows(sample_data, "documents")
    ]
    result_df = encoded_documents(spark, sample_data)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_records(collect_records(result_df), expected)


@pytest.mark.parametrize(
    "name, shard_bytes",
    [("byte_bpe_50k.tiktoken", 1), ("byte_bpe_multi_50k.tiktoken", 2**24)],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name, shard_bytes):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference_encode = build_text_encoder(read_ranks(path)).encode_ordinary
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (90, "twice"),
        (90, "twice"),
        (91, generate_prose(1, 250_000)),
    ]
    encoded_df = encode(
        with_clashing_columns(documents(spark, rows)), path, shard_bytes=shard_bytes
    )

    expected = [
        {
            "doc_id": doc_id,
            "ids": (ids := reference_encode(text or "")),
            "n_tokens": len(ids),
        }
        for doc_id, text in rows
    ]
    assert_same_records(collect_records(encoded_df), expected)
    expected_decoded = [
        {"doc_id": doc_id, "decoded": (text or "").encode()} for doc_id, text in rows
    ]
    assert_same_records(collect_records(decode(encoded_df, path)), expected_decoded)


def test_recent_unicode_tokenization_matches_tiktoken(spark, library_encode):
    text = recent_unicode_text()
    assert encode(documents(spark, [(1, text)])).first().ids == library_encode(text)


def test_unknown_and_null_ids_decode_to_null(spark):
    df = make_df(
        spark,
        enumerate([[64, 65], [], None, [64, None], [-1], [10**12]]),
        "doc_id int, ids array<bigint>",
    )
    assert dict(decode(df).collect()) == {
        0: b"ab",
        1: b"",
        2: None,
        3: None,
        4: None,
        5: None,
    }


def test_empty_input_returns_empty_output(spark):
    assert decode(encode(documents(spark, []))).isEmpty()


@settings(max_examples=200)
@given(st.lists(st.text("ab", min_size=1, max_size=30), max_size=6))
def test_overlapping_pairs_merge_left_to_right(words):
    ranks = make_vocabulary(
        b"aa", b"ab", b"aaaa", b"ba", b"aab", b"abab", b"bb", b"aaa"
    )
    encoded = MergeReplay(MergeTable(ranks), [word.encode() for word in words]).run()
    assert encoded.to_pylist() == [
        build_text_encoder(ranks).encode_ordinary(word) for word in words
    ]


def test_token_without_merge_rule_matches_only_whole_words():
    encoded = MergeReplay(MergeTable(make_vocabulary(b"abc")), [b"abc", b"abcd"]).run()
    assert encoded.to_pylist() == [[256], list(b"abcd")]


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="no order of merges"):
        MergeTable(make_vocabulary(b"abc", b"ab"))
