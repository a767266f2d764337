"""Test passage deduplication against a sequential, single-pass reference implementation."""

import random
import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from offerline.llm.queries import deduplicated_passages
from offerline.llm.repeats import (
    remove_repeats,
    find_repeated_spans,
    deduplicate_passages,
)
from tests.compare import assert_same_records, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)


def split_clauses(text):
    for clause in re.findall(r"(?s).*?(?:[.!?,;:]\s+|\n\s*)|.+", text):
        words, raw_words = clause.casefold().split(), re.findall(
            r"\s*\S+\s*|\s+", clause
        )
        bigram_hashes = {
            n: xxhash.xxh3_64_intdigest((words[n - 1] + words[n]).encode())
            for n in range(1, len(words))
        }
        boundaries = {
            min(range(n, n + 15), key=bigram_hashes.get)
            for n in range(1, len(words) - 14)
        }
        for start, end in pairwise([0, *sorted(boundaries), len(raw_words)]):
            yield "".join(raw_words[start:end])


def deduplicate_sequentially(rows):
    seen = set()
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text, mask, previous_words = row["text"], "", ()
        for clause in split_clauses(text):
            words = tuple(clause.casefold().split())
            start_marker = "x" if (previous_words, words) in seen else "X"
            mask += (
                start_marker.ljust(len(clause), "x")
                if words and words in seen
                else "-" * len(clause)
            )
            seen |= {words, (previous_words, words)}
            previous_words = words
        spans = [
            match.span()
            for match in re.finditer("[Xx]x*", mask)
            if len(text[slice(*match.span())].split()) >= 20
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        removed = [{"start": start, "end": end} for start, end in spans]
        yield {
            "doc_id": row["doc_id"],
            "text": text,
            "removed": removed,
            "removed_chars": len(mask) - len(text),
        }


def test_sample_corpus_matches_sequential_deduplication(spark, sample_data):
    expected = list(deduplicate_sequentially(read_table_rows(sample_data, "documents")))
    assert any(row["removed"] for row in expected)
    assert_same_records(
        collect_records(deduplicated_passages(spark, sample_data)), expected
    )


@pytest.mark.parametrize(
    "unit, reverse, first, second",
    [
        ("line", False, "😀 Head\nfi ss\n\nend\n", "new\n\n"),
        ("line", True, "", "ﬁ  ß\nnew\n\nEND\n\n😀 head"),
        (
            "paragraph",
            False,
            "😀 Head\nfi ss\n\nend\nend",
            "ﬁ  ß\nnew\n\nEND\n\n😀 head",
        ),
    ],
)
def test_keeps_first_occurrence_of_each_unit_by_rank(
    spark, unit, reverse, first, second
):
    docs_df = documents(
        spark, [(1, "😀 Head\nfi ss\n\nend\nend"), (2, "ﬁ  ß\nnew\n\nEND\n\n😀 head")]
    )
    spans_df = find_repeated_spans(
        docs_df, unit, min_words=1, rank=-F.col("doc_id") if reverse else None
    )
    assert dict(
        remove_repeats(docs_df, spans_df).select("doc_id", "text").collect()
    ) == {1: first, 2: second}


def test_removes_frequent_passage_within_lines_and_preserves_other_content(
    spark, spread_out
):
    passage = generate_prose(1, 55).replace(".\n", ", ")
    long_text = " ".join(f"Sentence number {n} is new." for n in range(30_000))
    unchanged_rows = [
        (0, f"First. {passage} Yes."),
        *[(1, long_text)] * 2,
        *enumerate(EDGE_CASE_TEXTS, 500),
    ]
    affected_ids = [*range(2, 300), None]
    rows = [
        *unchanged_rows,
        *(
            (doc_id, f"Ünique {doc_id}. {passage} End {doc_id}. Yes.")
            for doc_id in affected_ids
        ),
        (400, long_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    deduplicated_df = deduplicate_passages(docs_df, find_repeated_spans(docs_df))
    shortened_rows = [
        (doc_id, f"Ünique {doc_id}. End {doc_id}. Yes.") for doc_id in affected_ids
    ]
    expected_df = with_clashing_columns(
        documents(spark, unchanged_rows + shortened_rows)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert_same_records(
        collect_records(deduplicated_df.drop("n_chars")),
        collect_records(expected_df.drop("n_chars")),
    )


@pytest.mark.parametrize("stop", [".", ""])
def test_removes_fifty_word_repeat_mid_sentence_with_or_without_punctuation(
    spark, stop
):
    def make_text(seed, length):
        return " ".join(
            f"{seed}{word}"
            for word in generate_prose(seed, length).replace(".", stop).split()
        ).rstrip(".")

    parts_by_doc = {
        doc_id: (
            make_text(1000 + doc_id, 1 + doc_id % 40),
            make_text(doc_id % 100, 50),
            make_text(2000 + doc_id, 30),
        )
        for doc_id in range(200)
    }
    docs_df = documents(
        spark, [(doc_id, " ".join(parts)) for doc_id, parts in parts_by_doc.items()]
    )
    for row in remove_repeats(docs_df, find_repeated_spans(docs_df)).collect():
        prefix, passage, suffix = parts_by_doc[row.doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        remaining_words = row.text[len(prefix) : -len(suffix)].split()
        assert (
            remaining_words == passage.split()
            if row.doc_id < 100
            else len(remaining_words) <= 30
        )


def test_keeps_reordered_list_and_removes_its_duplicate(spark):
    items = [f"item{i}, " for i in range(60)]
    first, second = (
        "".join(random.Random(seed).sample(items, len(items))) for seed in range(2)
    )
    docs_df = documents(
        spark, [(1, first), (2, second), (3, f"Again: {second}and so on.")]
    )
    texts = dict(
        remove_repeats(docs_df, find_repeated_spans(docs_df))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: first, 2: second, 3: "Again: and so on."}


@pytest.mark.parametrize("min_words, left", [(1, "new. "), (3, "new. Yes, ")])
def test_removes_single_repeated_clause_that_meets_min_words(spark, min_words, left):
    docs_df = documents(
        spark, [(1, "Yes, one two three. End."), (2, "One two three. new. Yes, ")]
    )
    assert (
        remove_repeats(docs_df, find_repeated_spans(docs_df, min_words=min_words))
        .filter("doc_id = 2")
        .first()
        .text
        == left
    )


def test_empty_input_returns_no_spans_and_unknown_unit_raises(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="unit"):
        find_repeated_spans(documents(spark, []), "page")
