"""Tests for reading uploads. All malformed files and payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from equitide.functions.fields import parse_field
from equitide.ingest import feeds
from equitide.sources.csv_feeds import CsvFeed, Field
from equitide.sources.large_csv import LARGE_FILE_SETTING, splittable_files
from equitide.sources.loose_files import is_reachable, write_files
from equitide.sources.tables import SCHEMAS
from equitide.sources.uploads import HiddenUploadsError, feed_files, read_uploads
from tests.building import upload, values
from tests.comparing import assert_same_rows

TEXT_FEED = CsvFeed("texts", (Field("a"), Field("b"), Field("c")))


def test_declared_schemas_match_parquet_schemas(spark, sample):
    for name in SCHEMAS:
        assert sample[name].dtypes == spark.read.parquet(sample.location(name)).dtypes


def test_csv_writer_output_round_trips(market_of):
    rng = random.Random(4)
    tokens = ["x", " ", ",", '"', '""', "\n", "\r\n", "\\", "é", "📈", "'"]
    files, expected = [], []
    for file_index in range(60):
        header = rng.sample(["a", "b", "c", "other, column"], 4)
        rows = [
            {name: "".join(rng.choices(tokens, k=rng.randrange(5))) for name in header}
            for _ in range(rng.randrange(6))
        ]
        buffer = io.StringIO()
        options = {"quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])}
        writer = csv.DictWriter(
            buffer, header, lineterminator=rng.choice(["\n", "\r\n"]), **options
        )
        writer.writeheader()
        writer.writerows(rows)
        files.append(upload(str(file_index), buffer.getvalue()))
        for line, row in enumerate(rows, start=1):
            expected.append(
                (f"raw/{file_index}", line, *[row[name] or None for name in "abc"])
            )

    parsed_df = TEXT_FEED.rows(market_of(landing_files=files)["landing_files"])
    assert_same_rows(parsed_df.drop("received_at"), expected)


def test_csv_handles_bom_blank_lines_and_ragged_rows(market_of):
    body = "\N{ZERO WIDTH NO-BREAK SPACE}\r\nb,a\r\n\r\n1\n\n1,2,3\n,\n"
    parsed_df = TEXT_FEED.rows(
        market_of(landing_files=[upload("f", body)])["landing_files"]
    )
    expected = [(1, None, "1", None), (2, "2", "1", None), (3, None, None, None)]
    assert values(parsed_df, "line_number", "a", "b", "c") == expected


def test_long_csv_field_is_not_truncated(market_of):
    text = 'say "so",\n' * 50_000
    body = 'a,b\n"' + text.replace('"', '""') + '",end'
    parsed_df = TEXT_FEED.rows(
        market_of(landing_files=[upload("f", body)])["landing_files"]
    )
    assert values(parsed_df, "a", "b") == [(text, "end")]


@pytest.mark.parametrize(
    "data_type, readings",
    [
        (
            "date",
            {
                "2024-02-29": "2024-02-29",
                "2023-02-29": None,
                "2024-2-9": None,
                "2024": None,
            },
        ),
        (
            "decimal(4,2)",
            {"1.005": 1.01, "-1.005": -1.01, "99.995": None, "1e1": None, "1\n": None},
        ),
        ("bigint", {"-007": -7, "1.0": None, " 1": None, "9" * 19: None, "١": None}),
        ("boolean", {"TRUE": True, "false": False, "t": None, "1": None}),
    ],
)
def test_fields_are_parsed_strictly(spark, data_type, readings):
    raw_df = spark.range(1).select(F.explode(F.lit(list(readings))).alias("text"))
    parsed_df = raw_df.withColumn("value", parse_field(F.col("text"), data_type))
    assert dict(values(parsed_df, "text", "value")) == readings


def test_payload_must_be_single_valid_json_document_with_list(market_of):
    quote = {"symbol": "A", "open": 1.00005, "dayLow": "2", "totalTradedVolume": 9.9}
    body = json.dumps({"data": [quote, 3]})
    bodies = {
        "whole": body,
        "cut": body[:-2],
        "twice": body + body,
        "bare": '{"data": null}',
    }
    files_df = market_of(landing_files=[upload(*item) for item in bodies.items()])[
        "landing_files"
    ]

    quotes = values(
        feeds.QUOTES.records(files_df),
        "position",
        "security_id",
        "open_price",
        "low_price",
        "volume",
    )
    assert quotes == [(0, "A", 1.0001, None, 9), (1, None, None, None, None)]
    unreadable = dict(values(feeds.QUOTES.unreadable(files_df), "file_path", "reason"))
    assert unreadable == {
        "raw/cut": "BROKEN_JSON",
        "raw/twice": "BROKEN_JSON",
        "raw/bare": "NO_LIST",
    }


def test_json_allows_duplicate_keys_and_nulls_objects_in_string_fields(market_of):
    body = '{"data": [{"symbol": "A", "meta": {"x": 1, "x": 2}}, {"symbol": {"x": 1}}]}'
    quotes_df = feeds.QUOTES.records(
        market_of(landing_files=[upload("q", body)])["landing_files"]
    )
    assert values(quotes_df, "position", "security_id") == [(0, "A"), (1, None)]


def test_split_read_of_large_files_matches_whole_file_read(
    spark, market_of, configure, tmp_path
):
    lines = [
        f'{n},"say ""{n}"", é",\\,surplus'[: 3 if n % 7 == 0 else None]
        for n in range(10, 99)
    ]
    bodies = {
        "plain": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + "\r\n".join(["b,a,c", *lines, "", '"", x,']),
        "other header": "\n".join(['c,"a"', *lines]),
        "multiline": "\n".join(["a,b", *lines, '"line\nbreak",1']),
        "no rows": "a,b" + "\n" * 2_000,
    }
    uploads = [upload(f"texts/{name}.csv", body) for name, body in bodies.items()]
    uploads = market_of(landing_files=uploads)["landing_files"]
    write_files(uploads, str(tmp_path / "landing zone"))
    configure({LARGE_FILE_SETTING: 1_000, "spark.sql.files.maxPartitionBytes": 600})

    files_df = feed_files(read_uploads(spark, str(tmp_path / "landing zone")), "texts")
    assert set(splittable_files(files_df)) == {("b", "a", "c"), ("c", "a")}
    assert_same_rows(
        *[TEXT_FEED.records(df).drop("received_at") for df in (files_df, uploads)]
    )


def test_hidden_files_raise_when_only_spark_can_access_path(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("equitide.sources.uploads.is_reachable", lambda _: False)
    (tmp_path / "seen.csv").write_text("a")
    assert values(read_uploads(spark, str(tmp_path)), "body") == ["a"]
    (tmp_path / "_hidden.csv").write_text("a")
    with pytest.raises(HiddenUploadsError):
        read_uploads(spark, str(tmp_path))


def test_uploads_round_trip_through_landing_directory(
    spark, sample, market_of, tmp_path
):
    special_path_df = market_of(landing_files=[upload("prices/a b/ü%20.csv", "x")])[
        "landing_files"
    ]
    uploads_df = (
        sample["landing_files"]
        .dropna(subset="body")
        .distinct()
        .unionByName(special_path_df)
    )
    write_files(uploads_df, str(tmp_path / "landing zone"))

    actual_df = read_uploads(spark, str(tmp_path / "landing zone"), "raw/prices/")
    expected_df = uploads_df.filter("file_path LIKE 'raw/prices/%'")
    assert_same_rows(
        actual_df.select("file_path", "body"), expected_df.drop("received_at")
    )
    assert (
        read_uploads(spark, str(tmp_path / "landing zone"), "raw/unused/").count() == 0
    )


def test_is_reachable_requires_filesystem_supported_by_pyarrow():
    assert is_reachable(SimpleNamespace(location="file:/some where/ü%20"))
    assert not is_reachable(SimpleNamespace(location="madeup://cluster/store"))


def test_write_files_rejects_path_traversal(market_of, tmp_path):
    traversal_df = market_of(landing_files=[upload("../../escaped.csv", "x")])[
        "landing_files"
    ]
    with pytest.raises(Exception, match="outside"):
        write_files(traversal_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped.csv").exists()
