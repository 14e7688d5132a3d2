"""Single entry point to the cleaned and adjusted market data in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitide.market import records
from equitide.market.adjustment import adjust
from equitide.sources.tables import InputTables


class Market(InputTables):
    """Exposes raw tables by name, like ``InputTables``, and deduplicated tables as properties.

    All DataFrames are lazy. If ``through`` is set, later prices are filtered out at the scan, so a
    date with a mistyped year is not treated as the latest.
    """

    def __init__(self, spark: SparkSession, data_dir: str, through: date | None = None):
        super().__init__(spark, data_dir)
        self.through = through

    @property
    def prices(self) -> DataFrame:
        prices = records.get_latest_prices(self["daily_prices"])
        return (
            prices.filter(F.col("price_date") <= self.through)
            if self.through
            else prices
        )

    @property
    def actions(self) -> DataFrame:
        return records.get_latest_actions(self["corporate_actions"])

    @property
    def adjusted(self) -> DataFrame:
        return adjust(self.prices, self.actions)

    @property
    def flows(self) -> DataFrame:
        return records.get_latest_flows(self["institutional_flows"])

    @property
    def filings(self) -> DataFrame:
        return records.current_filings(self["quarterly_financials"])

    @property
    def statements(self) -> DataFrame:
        return records.current_statements(self["quarterly_financials"])

    @property
    def snapshots(self) -> DataFrame:
        return records.deduplicate_master_snapshots(self["security_master"])

    @property
    def master(self) -> DataFrame:
        return records.current_master(self["security_master"])

    def known(self, df: DataFrame) -> DataFrame:
        """Keep rows whose security is in the security master."""
        return records.filter_known_securities(df, self["security_master"])
