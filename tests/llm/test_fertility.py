"""Test counts against a reference implementation, metrics against full-text tokenization, and verdicts on synthetic junk."""

import base64
import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece

from offerline.llm.fertility import (
    QualityThresholds,
    evaluate_quality,
    drop_rejected_documents,
)
from offerline.llm.queries import quality_verdicts
from tests.compare import assert_same_records, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)


def reference_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    line_counts = Counter(
        line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
    )
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(count - 1 for count in line_counts.values()),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def assert_counts(verdicts, rows):
    expected = [reference_counts(*row[:2]) for row in rows]
    assert_same_records(
        [{name: row[name] for name in expected[0]} for row in verdicts], expected
    )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)


def test_sample_corpus_keeps_good_documents_and_drops_low_quality_ones(
    spark, sample_data
):
    verdicts = collect_records(quality_verdicts(spark, sample_data))
    assert_counts(
        verdicts,
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_data, "documents")
        ],
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_data, "labels")
    }
    confusion_matrix = Counter(
        (quality_labels.get(row["doc_id"]), row["kept"])
        for row in verdicts
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]


def test_edge_case_counts_match_reference(spark):
    filler = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n \n \nx\nx\r\n\n|<#>",
        "a\vb\fc d",
        generate_prose(1, 200_000),
    ]
    texts += map(
        " ".join,
        [
            filler[:49],
            filler[:50],
            filler[:45] + filler[:15],
            filler[:44] + filler[:15],
        ],
    )
    rows = [*enumerate(texts), *[(None, generate_prose(2), None, None)] * 2]
    assert_counts(
        collect_records(
            evaluate_quality(with_clashing_columns(documents(spark, rows)))
        ),
        rows,
    )


def test_metrics_match_full_text_tokenization(spark):
    text = " ".join(f"{generate_prose(1)} ሰላም 𝔘𝔫𝔦".split())
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    tokens = tokenizer.encode(text)
    row = evaluate_quality(documents(spark, [(1, text)])).first()
    assert (row.script, row.n_tokens) == ("Latin", len(tokens))
    assert row.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(tokens)
    )
    assert (
        0
        < row.fallback_share
        == pytest.approx(sum(map(tokenizer.is_byte, tokens)) / len(tokens))
    )
    probabilities = [count / len(tokens) for count in Counter(tokens).values()]
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


@pytest.mark.parametrize(
    "vocabulary", ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]
)
def test_thresholds_apply_per_language_and_script(spark, vocabulary):
    rng = random.Random(1)
    words = generate_prose(99).split()
    to_ethiopic = {
        letter: 0x1200 + letter - ord("a") for letter in range(ord("a"), ord("z") + 1)
    }
    blob = " ".join(base64.b64encode(rng.randbytes(15)).decode() for _ in words)
    junk_cases = {
        100: (blob, "fragmented_words"),
        101: (" | | ".join(words), "low_entropy"),
        102: (
            " ".join(word + chr(rng.randrange(0xE000, 0xF000)) for word in words),
            "byte_fallback",
        ),
    }
    good_rows = [
        (
            doc_id,
            (
                generate_prose(doc_id)
                if doc_id < 20
                else generate_prose(doc_id).translate(to_ethiopic)
            ),
        )
        for doc_id in range(30)
    ]
    good_rows.append((30, blob, "anything"))
    docs_df = with_clashing_columns(
        documents(
            spark,
            good_rows + [(doc_id, text) for doc_id, (text, _) in junk_cases.items()],
        )
    )

    thresholds = {"anything": QualityThresholds(0, math.inf, math.inf, 0, 1, 1)}
    verdicts_df = evaluate_quality(
        docs_df, os.path.join(os.environ["TOKENIZER_DIR"], vocabulary), thresholds
    )
    reasons = dict(verdicts_df.select("doc_id", "rejected_for").collect())
    assert all(reason in reasons[doc_id] for doc_id, (_, reason) in junk_cases.items())
    assert_same_records(
        collect_records(drop_rejected_documents(docs_df, verdicts_df)),
        collect_records(with_clashing_columns(documents(spark, good_rows))),
    )


@pytest.mark.parametrize("varied", [False, True])
def test_duplicates_do_not_skew_language_thresholds(spark, varied):
    rng = random.Random(1)
    blob = " ".join(base64.b64encode(rng.randbytes(15)).decode() for _ in range(120))
    duplicate_rows = [
        (doc_id, f"{blob} {doc_id if varied else ''}") for doc_id in range(100, 400)
    ]
    verdicts_df = evaluate_quality(
        documents(
            spark,
            [
                *((doc_id, generate_prose(doc_id)) for doc_id in range(100)),
                *duplicate_rows,
            ],
        )
    )
    assert sorted(row.doc_id for row in verdicts_df.filter("kept").collect()) == list(
        range(100)
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
