"""Tests for natural-language queries and the intent model. Requests defined here are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from equitide.language import intent_model, queries
from equitide.market import Market
from tests.building import listing, make_price_row, statement, values

QUESTIONS = (
    "who are the members of apex_mid?",
    "Revenue for ZORVANTEX, please",
    "total revenue of technology companies",
    "the path of revenue",
    "companies with ROE > 7.5",
    "stocks with high ROE and positive momentum",
    "midcap stocks with improving margins",
    "add up foreign buying per sector",
    "top 3 by company size among the members of apex_broad",
    "gearing of energy versus the rest",
)
TABLES = (
    "dim_security",
    "dim_index_constituents",
    "fact_daily_prices",
    "fact_quarterly_financials",
)
REVENUE_COLUMN = {
    "column_name": "revenue",
    "business_term": "Revenue",
    "synonyms": "Sales",
}


def make_registry_row(name: str, joins: tuple[str, ...] = TABLES, **overrides) -> dict:
    return {
        "table_name": name,
        "is_queryable": True,
        "column_list": [REVENUE_COLUMN],
        "relationships": [
            {"child_table": child_table, "is_valid": True} for child_table in joins
        ],
        **overrides,
    }


@pytest.fixture
def asked(market_of):
    def build_query_log(*texts: str, **overrides):
        log = [
            {"nl_query": text, "query_timestamp": "2024-06-01", **overrides}
            for text in texts
        ]
        return market_of(query_audit_log=log)["query_audit_log"]

    return build_query_log


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_intent_model_meets_holdout_accuracy_threshold(spark, data_root, size):
    market = Market(spark, str(data_root / size))
    predictions_df = queries.nl_intent_classifier(spark, market.data_dir)
    score = intent_model.accuracy(
        predictions_df.join(market["query_audit_log"], "query_id")
    ).first()
    assert score.labelled >= 50 and score.accuracy_pct >= 85


def make_market_with_daily_requests(
    market_of, text: str, num_days: int, num_securities: int
) -> Market:
    """Build a market with one request per day and every security in the APEX_ALL index."""
    security_ids = [f"S{i}" for i in range(num_securities)]
    return market_of(
        metadata_registry=[make_registry_row(name) for name in TABLES],
        security_master=[listing(security) for security in security_ids],
        daily_prices=[
            make_price_row(security, "2023-01-02", 1) for security in security_ids
        ],
        index_constituents=[
            {
                "index_name": "APEX_ALL",
                "security_id": security,
                "effective_date": "2019-01-01",
            }
            for security in security_ids
        ],
        query_audit_log=[
            {"nl_query": text, "as_of_date": date(2023, 1, 2) + timedelta(day)}
            for day in range(num_days)
        ],
    )
