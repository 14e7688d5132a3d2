"""Schema definitions for all uploaded feeds."""

from equitide.sources.csv_feeds import CsvFeed, Field
from equitide.sources.json_feeds import JsonFeed, JsonField
from equitide.sources.tables import (
    AMOUNT_TYPE,
    CORE_AMOUNTS,
    INSTITUTIONAL_AMOUNTS,
    PRICE_TYPE,
)

PRICES = CsvFeed(
    "prices",
    (
        Field("security_id"),
        Field("price_date", "date"),
        Field("open_price", PRICE_TYPE, ("open",)),
        Field("high_price", PRICE_TYPE, ("high",)),
        Field("low_price", PRICE_TYPE, ("low",)),
        Field("close_price", PRICE_TYPE, ("close",)),
        Field("volume", "bigint"),
    ),
)

_FILING_FIELDS = (
    Field("security_id"),
    Field("reporting_period_end", "date"),
    Field("publication_date", "date"),
)

FINANCIALS = CsvFeed(
    "financials",
    (*_FILING_FIELDS, *[Field(name, AMOUNT_TYPE) for name in CORE_AMOUNTS]),
)

FINANCIALS_LONG = CsvFeed(
    "financials_long",
    (*_FILING_FIELDS, Field("metric_name"), Field("metric_value", AMOUNT_TYPE)),
)

FLOWS = CsvFeed(
    "flows",
    (
        Field("security_id"),
        Field("flow_date", "date"),
        *[
            Field(n, AMOUNT_TYPE, (n, n.removesuffix("_value")))
            for n in INSTITUTIONAL_AMOUNTS
        ],
    ),
)

CORPORATE_ACTIONS = CsvFeed(
    "corporate_actions",
    (
        Field("security_id"),
        Field("action_type"),
        Field("ex_date", "date"),
        Field("record_date", "date"),
        Field("payment_date", "date"),
        Field("adjustment_factor", "decimal(18,10)"),
        Field("details"),
    ),
)

INDEX_CONSTITUENTS = CsvFeed(
    "index_constituents",
    (
        Field("index_name"),
        Field("security_id"),
        Field("effective_date", "date"),
        Field("exit_date", "date"),
        Field("is_current", "boolean"),
    ),
)

MACRO_CSV = CsvFeed(
    "macro",
    (
        Field("indicator_name"),
        Field("indicator_date", "date"),
        Field("indicator_value", "decimal(18,4)", ("value",)),
        Field("data_source", "string", ("source",)),
    ),
)

MACRO_JSON = JsonFeed(
    "macro",
    "[1]",
    (
        JsonField("indicator_name", "string", "indicator.value"),
        JsonField("year", "string", "date"),
        JsonField("indicator_value", "decimal(18,4)", "value"),
    ),
)

QUOTES = JsonFeed(
    "quotes",
    ".data",
    (
        JsonField("security_id", "string", "symbol"),
        JsonField("open_price", PRICE_TYPE, "open"),
        JsonField("high_price", PRICE_TYPE, "dayHigh"),
        JsonField("low_price", PRICE_TYPE, "dayLow"),
        JsonField("close_price", PRICE_TYPE, "lastPrice"),
        JsonField("volume", "bigint", "totalTradedVolume"),
        JsonField("turnover", AMOUNT_TYPE, "totalTradedValue"),
    ),
)

CATEGORY_FLOWS = JsonFeed(
    "category_flows",
    ".data",
    (
        JsonField("category", "string", "category"),
        JsonField("buy_value", AMOUNT_TYPE, "buyValue"),
        JsonField("sell_value", AMOUNT_TYPE, "sellValue"),
        JsonField("net_value", AMOUNT_TYPE, "netValue"),
    ),
)
