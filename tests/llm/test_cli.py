"""End-to-end tests for each CLI job. All texts, messages and licenses are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from equitide.llm import cli
from equitide.llm.license_texts import MIT
from equitide.llm.tables import SCHEMAS
from equitide.llm.vocabulary import read_pieces
from equitide.llm.warc_records import build_record, parse_record, read_archives
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path_factory):
    def write_parquet(rows: list[tuple], schema: str = DOCUMENT_SCHEMA) -> str:
        path = str(tmp_path_factory.mktemp("table") / "rows")
        create_df(spark, rows, schema).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_job(*args: object, subdir: str = ""):
        cli.main([*map(str, args), str(tmp_path / "output")])
        return spark.read.parquet(str(tmp_path / "output" / subdir))

    return run_job


def test_filter_languages_drops_undetermined_documents(run, table):
    documents_path = table(
        [(1, generate_text(1, 30), "aa"), (2, "123", None)],
        f"{DOCUMENT_SCHEMA}, lang string",
    )
    assert collect_sorted_rows(run("filter_languages", documents_path), "doc_id") == [
        (1,)
    ]


def test_score_quality_trains_on_selected_label(run, table):
    documents_path = table(
        [(n, generate_text(n, 80, "bb" if n % 2 else "aa")) for n in range(24)]
    )
    labels_path = table([(n, 1 - n % 2, n % 2) for n in range(20)], SCHEMAS["labels"])
    scored_df = run("score_quality", "--label", "toxic", documents_path, labels_path)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (n, n % 2) for n in range(24)
    ]


def test_drop_near_duplicates_keeps_one_copy(run, table):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (3, generate_text(1, 50).upper()),
    ]
    assert collect_sorted_rows(run("drop_near_duplicates", table(rows))) == rows[:2]


def test_cut_repeats_respects_min_bytes(run, table):
    documents_path = table(
        [(1, f"1{generate_text(0, 12)}2"), (2, f"3{generate_text(0, 12)}4")]
    )
    assert collect_sorted_rows(
        run("cut_repeats", "--min-bytes", 30, documents_path)
    ) == [(1, "12"), (2, "34")]


def test_decontaminate_drops_contaminated_documents(run, table):
    rows = [
        (1, generate_text(1, 50)),
        (2, f"{generate_text(2, 50)} {generate_text('item', 20)}"),
    ]
    benchmark_path = table([(7, generate_text("item", 20))], SCHEMAS["benchmark"])
    assert (
        collect_sorted_rows(run("decontaminate", table(rows), benchmark_path))
        == rows[:1]
    )


def test_search_documents_returns_top_match(run, table):
    documents_path = table([(1, "red kiln"), (2, "gas kiln"), (3, "blue bowl")])
    queries_path = table([(9, "Gas kiln?")], "query_id bigint, text string")
    hits_df = run("search_documents", "--top", 1, documents_path, queries_path)
    assert collect_sorted_rows(hits_df, "query_id", "rank", "doc_id") == [(9, 1, 2)]


def test_pack_sequences_separates_cluster_members_and_round_trips_text(run, table):
    rows = [(1, "One bowl.", "a", 5), (2, "One more bowl.", "b", 5)]
    documents_path = table(rows, f"{DOCUMENT_SCHEMA}, source string, family int")
    packed_df = run("pack_sequences", "--cluster", "family", documents_path)
    vocabulary = read_pieces()
    decoded = [
        (doc_ids, b"".join(vocabulary[token] for token in tokens[:-1]).decode())
        for doc_ids, tokens in collect_sorted_rows(packed_df, "doc_ids", "tokens")
    ]
    assert decoded == [([1], "One bowl."), ([2], "One more bowl.")]


def test_derive_archives_writes_archives_and_records_table(spark, run, tmp_path):
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:test:1>"}
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "a.warc").write_bytes(
        build_record(
            headers, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Bowls</p>"
        )
    )
    derived_df = run("derive_archives", tmp_path / "crawl", subdir="records")
    assert (
        collect_sorted_rows(derived_df, "refers_to", "problem")
        == [("<urn:test:1>", None)] * 2
    )

    archived_records = collect_sorted_rows(
        read_archives(spark, str(tmp_path / "output" / "archives")), "record"
    )
    assert archived_records == collect_sorted_rows(derived_df, "record")
    assert parse_record(bytes(archived_records[0][0])).body == b"Bowls"


def test_format_chats_strips_quoted_text(run, table):
    rows = [(1, 0, "user", "Which kiln?"), (1, 1, "assistant", "> Which kiln?\nGas.")]
    chats_df = run("format_chats", table(rows, SCHEMAS["conversations"]))
    expected_text = "<|user|>\nWhich kiln?<|end|>\n<|assistant|>\nGas.<|end|>\n"
    assert collect_sorted_rows(chats_df, "linked_quotes", "text") == [
        (1, expected_text)
    ]


def test_scan_licenses_extends_catalogue_and_rejects_existing_output(
    run, table, tmp_path
):
    catalogue_dir = tmp_path / "catalogue"
    license_text = f"{generate_text(1, 3_000)}\n\n{generate_text(2, 3_000)}"
    catalogue_dir.mkdir()
    (catalogue_dir / "Kiln 1.0+.txt").write_text(license_text)
    (catalogue_dir / "notes.md").write_text("No licence.")
    documents_path = table([(1, license_text.upper()), (2, MIT), (3, "No licence.")])

    result_df = run("scan_licenses", "--catalogue", catalogue_dir, documents_path)
    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (1, "Kiln 1.0+"),
        (2, "MIT"),
        (3, None),
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan_licenses", documents_path)
