from __future__ import annotations

from functools import partial

import corpus_pipeline
from equitide.llm.tables import SCHEMAS
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


def write_data_dir(spark, path, rows: list[tuple]) -> str:
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{path}/documents.parquet"
    )
    create_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_rows_or_passages(spark, tmp_path, monkeypatch):
    clean_texts = {
        1: generate_text(1, 5_000),
        2: generate_text(2, 80, "bb"),
        3: "Kama.",
        None: generate_text(4, 50),
    }
    dirty_texts = {
        10: None,
        11: "",
        12: "12345",
        20: clean_texts[1] + " ka",
        30: f"Rita 1{PASSAGE}2 mono",
        31: f"Waku 3{PASSAGE}4 tori",
        40: f"{generate_text(40, 30)} {ITEM}",
    }
    labels = {1: "aa", 2: "bb", 30: "aa"}
    rows = [
        (n, text, labels.get(n), None, None)
        for n, text in (clean_texts | dirty_texts).items()
    ]
    stage_inputs = {}

    def spy_on_stage(name: str, stage, spark, docs, sf_dir: str):
        stage_inputs[name] = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
        result_df = stage(spark, with_conflicting_columns(docs), sf_dir)
        assert (
            name == "best_fit_packing"
            or result_df.dtypes == with_conflicting_columns(docs).dtypes
        )
        return result_df

    stages = [
        (name, partial(spy_on_stage, name, stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, [*rows, rows[1]])
    )

    input_ids_by_stage = [
        [doc_id for doc_id, _, _ in input_rows] for input_rows in stage_inputs.values()
    ]
    assert input_ids_by_stage[1:] == [
        [None, 1, 2, 2, 3, 20, 30, 31, 40],
        [None, 1, 2, 3, 30, 31, 40],
        [None, 1, 2, 3, 30, 31, 40],
        [None, 1, 2, 3, 30, 31],
    ]
    expected_texts = clean_texts | {30: "Rita 12 mono", 31: "Waku 34 tori"}
    assert set(stage_inputs["best_fit_packing"]) == {
        (n, text, len(text)) for n, text in expected_texts.items()
    }
    assert {doc_id for doc_id, in collect_sorted_rows(packed_df, "doc_id")} == set(
        expected_texts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
