"""Test incremental token counts against fully re-encoding the edited text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerline.llm.token_counts import (
    SegmentTree,
    apply_edits,
    index_documents,
    make_segmenter,
)
from offerline.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_same_records, get_physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    recent_unicode_text,
    with_clashing_columns,
)

EDIT_SCHEMA = "doc_id bigint, edit_seq int, start int, removed int, inserted string"
# Fragments whose pre-tokenization depends on the surrounding text.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \n\n\t'stl.,1é商 \x1c😀", "the", "re", "'ll"]), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def short_segments(ranks):
    return make_segmenter(ranks, segment_chars=2)


@settings(max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(0, 8), EDGE_CASE_TEXT_STRATEGY),
        max_size=6,
    ),
)
def test_root_counts_match_full_text_after_each_edit(
    short_segments, library_encode, text, edits
):
    tree = SegmentTree.build(text, short_segments(text))
    for start, removed, inserted in [(0, 0, ""), *edits]:
        tree.edit(start, removed, inserted, short_segments)
        text = text[:start] + inserted + text[start + removed :]
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            len(library_encode(text)),
        )


def test_segments_do_not_split_recent_unicode_pre_tokens(
    short_segments, library_encode
):
    text = recent_unicode_text()
    assert sum(n_tokens for _, n_tokens in short_segments(text)) == len(
        library_encode(text)
    )


def test_materialized_index_updates_incrementally_across_two_edit_batches(
    spark, library_encode
):
    rng, text = random.Random(3), generate_prose(2, 100_000)
    index_df = index_documents(documents(spark, [(1, text)]))
    for _ in range(2):
        edits = [
            (
                1,
                edit_seq,
                rng.randrange(len(text)),
                rng.randrange(9),
                generate_prose(edit_seq, 2),
            )
            for edit_seq in range(20)
        ]
        n_tokens_before = len(library_encode(text))
        for _, _, start, removed, inserted in edits:
            text = text[:start] + inserted + text[start + removed :]
        index_df = materialize(
            apply_edits(
                index_df, make_df(spark, rng.sample(edits, len(edits)), EDIT_SCHEMA)
            )
        )
        row = index_df.first()
        assert (row.text, row.n_tokens_before, row.n_tokens) == (
            text,
            n_tokens_before,
            len(library_encode(text)),
        )
        assert row.reencoded_chars < len(text) / 50


@pytest.mark.parametrize("list_bytes", [0, 100, 2**20])
def test_handles_edge_case_documents_and_edits(spark, library_encode, list_bytes):
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, 10))
    docs = [
        (1, None),
        (2, "one two"),
        (2, "uno dos"),
        (3, "abcdef"),
        (4, "gone"),
        (None, "x"),
        (None, "y"),
        *edge_case_rows,
    ]
    edits = [
        (1, 1, 5, 5, "new text"),
        *[(2, 1, None, None, "!")] * 2,
        (3, 1, 0, 0, "B"),
        (3, 1, 0, 0, "A"),
        (3, None, -4, 1, None),
        (4, 1, 0, 99, ""),
        (None, 1, 0, 1, "no id"),
        (7, 1, 0, 0, "no document"),
    ]
    expected_texts = [
        (1, "new text"),
        (2, "one two!!"),
        (2, "uno dos!!"),
        (3, "BAbcdef"),
        (4, ""),
        *docs[5:],
    ]
    index_df = with_clashing_columns(
        index_documents(with_clashing_columns(documents(spark, docs)))
    )
    result_df = apply_edits(
        index_df,
        with_clashing_columns(make_df(spark, edits, EDIT_SCHEMA)),
        list_bytes=list_bytes,
    )
    expected = [
        {
            "doc_id": doc_id,
            "text": text or "",
            "n_tokens": len(library_encode(text or "")),
        }
        for doc_id, text in expected_texts
    ]
    assert_same_records(
        collect_records(result_df.select("doc_id", "text", "n_tokens")), expected
    )


def test_small_edit_batch_does_not_shuffle_index(spark):
    index_df = materialize(
        index_documents(
            documents(spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(50)])
        )
    )
    assert "hashpartitioning" not in get_physical_plan(
        apply_edits(index_df, make_df(spark, [(7, 1, 0, 0, "New. ")], EDIT_SCHEMA))
    )


def test_empty_inputs_return_empty_output(spark):
    assert apply_edits(
        index_documents(documents(spark, [])), make_df(spark, [], EDIT_SCHEMA)
    ).isEmpty()
