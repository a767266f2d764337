"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from offerline.llm.bpe import decode
from offerline.scratch import materialize
from tests.compare import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_prose(50, 60)
    clean_texts = {
        doc_id: f"Number {doc_id} begins. {generate_prose(doc_id)}"
        for doc_id in range(30)
    }
    texts = {
        **clean_texts,
        3: f"{passage} {clean_texts[3]}",
        9: f"{passage} {clean_texts[9]}",
        40: clean_texts[1],
        41: clean_texts[2] + " more",
    }
    rows = [(doc_id, text, None, "ab"[doc_id % 2]) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
        (42, " | | ".join(passage.split()), None, "a"),
    ]
    docs_df = input_df = with_clashing_columns(documents(spark, rows))

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs[name] = collect_records(docs_df)

    assert sorted(row["doc_id"] for row in stage_outputs["quality_rules"]) == [
        0,
        *texts,
    ]
    assert sorted(row["doc_id"] for row in stage_outputs["near_duplicates"]) == list(
        clean_texts
    )
    expected_texts = {**clean_texts, 3: texts[3]}
    assert {
        row["doc_id"]: row["text"] for row in stage_outputs["repeated_passages"]
    } == expected_texts
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs["repeated_passages"]
    )
    assert Counter(row["source"] for row in stage_outputs["source_mix"]) == {
        "a": 10,
        "b": 20,
    }
    decoded_counts = Counter(
        (row.doc_id, row.decoded.decode()) for row in decode(docs_df).collect()
    )
    assert decoded_counts == Counter(
        (row["doc_id"], expected_texts[row["doc_id"]])
        for row in stage_outputs["source_mix"]
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (["doc_id", "ids", "n_tokens"], 0)
