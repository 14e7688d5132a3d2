"""Mask user names and literal values in the query log so that it can be shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.sources.store import Table

MASKED_LOG = Table("shared.query_audit_log")
SECRET_SETTING = "spark.equitide.masking.secret"


def mask_query_log(query_log: DataFrame) -> DataFrame:
    """Replace user names with hashed tokens and quoted literals with ``'***'``.

    Error messages and natural-language requests can leak both, so they are dropped.
    """
    token = F.sha2(
        F.concat(_get_masking_secret(query_log), F.lit(":"), F.col("user_name")), 256
    )
    return query_log.select(
        "query_id",
        token.alias("user_token"),
        "query_timestamp",
        F.regexp_replace("query_text", "'[^']*'?", "'***'").alias("masked_text"),
        "execution_time_ms",
        "query_status",
    )


def _get_masking_secret(query_log: DataFrame) -> Column:
    """Return the secret salt that protects user tokens against dictionary attacks.

    If ``SECRET_SETTING`` is configured, tokens are stable across extracts. Otherwise, the secret
    is a checksum that covers columns excluded from the extract and changes whenever the log does.
    """
    if secret := query_log.sparkSession.conf.get(SECRET_SETTING, None):
        return F.lit(secret)
    checksum_cols = [
        "query_id",
        "user_name",
        "queue_time_ms",
        "rows_scanned",
        "rows_returned",
    ]
    checksums = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), *checksum_cols))) for seed in (1, 2)
    ]
    return query_log.agg(F.concat(*checksums)).scalar()
