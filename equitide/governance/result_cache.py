"""Simulate a TTL result cache over the query log.

For each query text, the first successful query writes a cache entry, and the first success after
it expires writes the next. The writes form a chain in which each depends on the previous one. Once
the chains are computed, a join matches each query to the entry, if any, that was valid when it ran.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.functions.hashing import digest
from equitide.functions.numeric import percent
from equitide.operators.ordered import SlicedGroups, find_skewed_keys
from equitide.scratch import checkpoint, checkpoint_and_count
from equitide.sources.store import Table, Transaction

CACHE_HITS = Table("control.query_cache_hits")
HIT_RATES = Table("control.query_cache_hit_rates")


def simulate_cache(txn: Transaction, query_log: DataFrame) -> None:
    """Write each query's simulated cache hit status and report the overall hit rate."""
    txn.replace(CACHE_HITS, compute_cache_hits(query_log))
    txn.report(HIT_RATES, compute_hit_rate(txn.read(CACHE_HITS)))


def compute_cache_hits(
    query_log: DataFrame, ttl: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return ``is_hit`` and the caching query's id (``served_by``) per query with non-null text."""
    requests = checkpoint(
        query_log.filter(F.col("query_text").isNotNull()).select(
            digest(F.col("query_text")).alias("text"),
            F.col("query_timestamp").alias("at"),
            "query_id",
            (F.col("query_status") == "SUCCESS").alias("succeeded"),
        )
    )
    cache_writes = _find_cache_writes(
        requests.filter("succeeded").drop("succeeded"), F.lit(ttl)
    )

    # Explode entries to one row per valid date, so a query only joins to entries for its own date.
    expires_at = F.col("at") + F.lit(ttl)
    entries = cache_writes.select(
        F.col("text").alias("stored_text"),
        F.explode(F.sequence(F.col("at").cast("date"), expires_at.cast("date"))).alias(
            "alive_on"
        ),
        F.struct("at", "query_id").alias("stored"),
        expires_at.alias("expires"),
    )
    join_conditions = [
        F.col("text") == F.col("stored_text"),
        F.col("at").cast("date") == F.col("alive_on"),
        F.struct("at", "query_id") > F.col("stored"),
        F.col("at") < F.col("expires"),
    ]
    return requests.join(entries, join_conditions, "left").select(
        "query_id",
        F.col("stored").isNotNull().alias("is_hit"),
        F.col("stored.query_id").alias("served_by"),
    )


def compute_hit_rate(hits: DataFrame) -> DataFrame:
    """Return a single row with the query count, hit count and hit rate percentage."""
    return hits.agg(
        F.count("*").alias("queries"),
        F.count_if("is_hit").alias("hits"),
        percent(F.count_if("is_hit"), F.count("*")).alias("hit_rate_pct"),
    )


def _find_cache_writes(successes: DataFrame, ttl: Column) -> DataFrame:
    skewed_keys = find_skewed_keys(successes, ["text"])
    if skewed_keys is None:
        return _find_writes_by_scan(successes, ttl)
    non_skewed, skewed = (
        successes.join(skewed_keys, "text", how) for how in ("left_anti", "left_semi")
    )
    return _find_writes_by_scan(non_skewed, ttl).unionByName(
        _find_writes_by_pointer_jumping(skewed, ttl)
    )


def _find_writes_by_scan(successes: DataFrame, ttl: Column) -> DataFrame:
    """Find cache writes by scanning each text's successes in order. Only for non-skewed keys."""

    def append_if_expired(acc: Column, query: Column) -> Column:
        has_expired = query["at"] >= F.element_at(acc, -1)["at"] + ttl
        return F.when(has_expired, F.concat(acc, F.array(query))).otherwise(acc)

    sorted_successes = F.sort_array(F.collect_list(F.struct("at", "query_id")))
    cache_writes = F.aggregate(
        "successes", F.slice("successes", 1, 1), append_if_expired
    )
    return (
        successes.groupBy("text")
        .agg(sorted_successes.alias("successes"))
        .select("text", F.inline(cache_writes))
    )


def _find_writes_by_pointer_jumping(successes: DataFrame, ttl: Column) -> DataFrame:
    """Find cache writes for skewed keys using joins, without collecting a key's rows in one task.

    Each successful query points to the next writer, assuming it wrote an entry itself. Each
    self-join doubles the jump distance, so ten years of daily entries take twelve iterations.
    """
    node_key = ["text", "node"]
    ranked = SlicedGroups(["text"], ["at", "query_id"]).annotate(
        successes, position=True
    )
    nodes = ranked.withColumnRenamed("_position", "node")

    # With expiries and successes sorted by time, the n-th expiry is preceded by n - 1 expiries, so
    # the number of preceding successes can be derived from its position.
    expiries = nodes.withColumns({"at": F.col("at") + ttl, "is_success": F.lit(False)})
    events = nodes.withColumn("is_success", F.lit(True)).unionByName(expiries)
    ranked_events = SlicedGroups(["text"], ["at", "is_success", "node"]).annotate(
        events, position=True
    )
    pointers = ranked_events.filter(~F.col("is_success")).selectExpr(
        *node_key, "_position - node + 1 AS target"
    )

    cache_writes = checkpoint(nodes.filter(F.col("node") == 1).select(*node_key))
    while True:
        pointers = checkpoint(pointers)
        new_writes, count = checkpoint_and_count(
            cache_writes.join(pointers, node_key).selectExpr("text", "target AS node")
        )
        if not count:
            return nodes.join(cache_writes, node_key, "left_semi").drop("node")
        cache_writes = cache_writes.unionByName(new_writes)
        first_hop = pointers.toDF(*node_key, "via")
        second_hop = pointers.toDF("text", "via", "target")
        pointers = first_hop.join(second_hop, ["text", "via"]).select(
            *node_key, "target"
        )
