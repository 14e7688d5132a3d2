"""Tests for query log governance. All user names and SQL statements are synthetic."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

import pytest

from equitide.governance import catalog_functions, masking, result_cache
from tests.building import values
from tests.comparing import assert_same_rows


@pytest.fixture
def logged(market_of):
    def build_market(*query_texts: str | None, **overrides):
        defaults = {
            "query_timestamp": "2024-06-01",
            "as_of_date": "2024-01-15",
            **overrides,
        }
        registry = [
            {"table_name": "fact_daily_prices", "row_count_estimate": 20_000_000}
        ]
        queries = [{**defaults, "query_text": text} for text in query_texts]
        return market_of(query_audit_log=queries, metadata_registry=registry)

    return build_market


@pytest.mark.parametrize("plan", ["walking", "doubling"])
def test_cache_hits_match_sequential_log_replay(request, market_of, plan):
    if plan == "doubling":
        request.getfixturevalue("tiny_tasks")
    rng = random.Random(5)
    log = [
        {
            "query_id": query_id,
            "query_text": rng.choice(
                ["hot", "hot", "hot", "Hot", f"rare {rng.randrange(40)}"]
            ),
            "query_timestamp": datetime(2024, 3, 5)
            + timedelta(hours=2 * rng.randrange(120)),
            "query_status": rng.choice(["SUCCESS", "SUCCESS", "FAILED", None]),
        }
        for query_id in range(400)
    ]
    cache, expected = {}, []
    for query in sorted(
        log, key=lambda query: (query["query_timestamp"], query["query_id"])
    ):
        entry = cache.get(query["query_text"])
        is_hit = bool(entry) and query["query_timestamp"] - entry[
            "query_timestamp"
        ] < timedelta(1)
        expected.append(
            (query["query_id"], is_hit, entry["query_id"] if is_hit else None)
        )
        if not is_hit and query["query_status"] == "SUCCESS":
            cache[query["query_text"]] = query

    hits_df = result_cache.compute_cache_hits(
        market_of(query_audit_log=log)["query_audit_log"]
    )
    assert_same_rows(hits_df, expected)
    assert values(result_cache.compute_hit_rate(hits_df), "hit_rate_pct") == [
        sum(row[1] for row in expected) / 4
    ]


def test_masks_literals_including_multiline_and_truncated(logged):
    market = logged(
        "a = 'x\ny' AND b = 'it''s'", "a = 'x' AND b = 'cut o", "a = 1", None
    )
    masked_df = masking.mask_query_log(market["query_audit_log"])
    assert [text for _, text in values(masked_df, "query_id", "masked_text")] == [
        "a = '***' AND b = '***''***'",
        "a = '***' AND b = '***'",
        "a = 1",
        None,
    ]
    assert not {"user_name", "error_message", "nl_query", "query_text"} & set(
        masked_df.columns
    )


def test_tokens_are_unique_per_user_and_resist_hash_lookup(market_of, configure):
    names = ["ana", "ana", "Ana", "", None]
    log_df = market_of(query_audit_log=[{"user_name": name} for name in names])[
        "query_audit_log"
    ]

    def get_tokens(df) -> list:
        return [
            token
            for _, token in values(masking.mask_query_log(df), "query_id", "user_token")
        ]

    first, repeated, other_case, empty, missing = get_tokens(log_df)
    assert (
        first == repeated and len({first, other_case, empty}) == 3 and missing is None
    )
    assert first not in {hashlib.sha256(text).hexdigest() for text in (b"ana", b":ana")}

    configure({masking.SECRET_SETTING: "made up for this test"})
    assert (
        get_tokens(log_df)[0] == get_tokens(log_df.filter("query_id = 1"))[0] != first
    )


def test_catalog_lookups_work_from_sql(spark, sample):
    catalog_functions.register_all(sample)

    def query_catalog(call: str) -> list:
        return sorted(row[0] for row in spark.sql(f"SELECT * FROM {call}").collect())

    assert query_catalog("may_query('integration', 'corporate_actions')") == [True]
    assert query_catalog("may_query('staging', 'corporate_actions')") == [False]
    assert query_catalog("may_query('presentation', 'no_such_table')") == [False]
    assert "dim_security" in query_catalog("joins_of('fact_daily_prices')")
    assert query_catalog("columns_for_term('Gross Receipts')") == ["revenue"]
