"""Finding test items inside training documents by size-partitioned MinHash containment search.

The longer a document, the smaller the Jaccard similarity that an item inside it can reach, so one
signature length cannot serve all (Zhu and others, 2016). Documents and items are therefore
partitioned by their number of shingles, and the search is tuned for each pair of partitions.

A document's signature is a one-permutation MinHash: the least shingle hash in each bin of the hash
range. Its partition sets the number of bins. An item probes with all its hashes, which is its own
signature for any number of bins. A pair with enough collisions makes the document a suspect, and
the shingles of suspects are then compared exactly, as words. All of it is built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.llm.rows import ROW_KEY, broadcast_if_small, with_row_key, let, row_key
from equitide.scratch import checkpoint

SEPARATORS = r"[^\p{L}\p{N}]+"
# Partition p holds sizes up to 2 to the p.
PARTITIONS = 32
# Tuning for fewer shared shingles than an item must have errs on the safe side.
MAX_TUNED_SHINGLES = 200
ITEM_KEY = ["item_hash", "item_id", "item_shingles"]


def shingles(text: Column | str, width: int) -> Column:
    """Every ``width`` consecutive words, as a struct. A text with fewer words is one shingle."""

    def zipped(words: Column) -> Column:
        count = F.greatest(F.size(words) - width + 1, F.lit(1))
        return F.arrays_zip(
            *[F.slice(words, start + 1, count) for start in range(width)]
        )

    return let(F.array_remove(F.split(F.lower(text), SEPARATORS), ""), zipped)


def _size_partition(size: Column) -> Column:
    return F.ceil(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _min_collisions(
    partition: int, bin_bits: int, shared: int, miss_rate: float
) -> int:
    """How many of the shared shingles are in the signature, but for a chance of ``miss_rate``."""
    crowding = 2.0 ** (partition - bin_bits)
    least_in_bin = min(-math.expm1(-crowding) / crowding, 1.0)
    shared = min(shared, MAX_TUNED_SHINGLES)
    chance = 0.0
    for count in range(shared):
        ways = math.comb(shared, count)
        chance += ways * least_in_bin**count * (1 - least_in_bin) ** (shared - count)
        if chance > miss_rate:
            return count
    return shared


def tune_lsh_params(
    shared: dict[int, int], miss_rate: float
) -> tuple[list[int], list[int | None]]:
    """Bin bits by document partition, and collisions needed by document and item partition.

    ``shared`` gives, per item partition, the fewest shingles that a match shares. None is needed
    where a document is too short to hold an item.
    """
    bin_bits, needed = [], []
    for partition in range(PARTITIONS):
        fitting = {
            items: count for items, count in shared.items() if count <= 2**partition
        }
        fewest, bits = min(fitting.values(), default=None), 1
        while (
            fewest
            and bits < 64
            and not _min_collisions(partition, bits, fewest, miss_rate)
        ):
            bits += 1
        bin_bits.append(bits)
        needed += [
            (
                _min_collisions(partition, bits, fitting[n], miss_rate)
                if n in fitting
                else None
            )
            for n in range(PARTITIONS)
        ]
    return bin_bits, needed


def _int_array_literal(values: list[int | None]) -> Column:
    listed = ", ".join("NULL" if value is None else str(value) for value in values)
    return F.expr(f"array({listed})").cast("array<int>")


def _compute_signatures(
    documents: DataFrame, width: int, bin_bits: list[int]
) -> DataFrame:
    """``ROW_KEY``, ``partition`` and one row per ``minhash``."""
    hashes = F.sort_array(
        F.transform(shingles("text", width), lambda shingle: F.xxhash64(shingle))
    )
    hashed = documents.select(*row_key(), hashes.alias("hashes"))
    partition = _size_partition(F.size("hashes"))

    def minima(shift: Column) -> Column:
        def opens_bin(value: Column, place: Column) -> Column:
            differing = value.bitwiseXOR(F.get("hashes", place - 1))
            return (place == 0) | (
                F.call_function("shiftrightunsigned", differing, shift) != 0
            )

        return F.filter("hashes", opens_bin)

    signature = let(64 - _int_array_literal(bin_bits)[F.col("partition")], minima)
    return hashed.withColumn("partition", partition).select(
        *ROW_KEY, "partition", F.explode(signature).alias("minhash")
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        F.xxhash64("item_id", "text").alias("item_hash"),
        "item_id",
        F.array_distinct(shingles("text", shingle_words)).alias("shingles"),
    ).withColumn("item_shingles", F.size("shingles"))
    items = checkpoint(items.select(*ITEM_KEY, F.explode("shingles").alias("shingle")))

    item_partition = _size_partition(F.col("item_shingles"))
    smallest = (
        items.groupBy(item_partition).agg(F.min("item_shingles")).take(PARTITIONS)
    )
    shared = {
        partition: max(math.ceil(size * threshold - 1e-9), 1)
        for partition, size in smallest
    }
    bin_bits, needed = tune_lsh_params(shared, miss_rate)

    probes = items.select(
        F.xxhash64("shingle").alias("minhash"),
        "item_hash",
        item_partition.alias("item_partition"),
    )
    needed = _int_array_literal(needed)[
        F.col("partition") * PARTITIONS + F.col("item_partition")
    ]
    suspects = (
        _compute_signatures(documents, shingle_words, bin_bits)
        .join(broadcast_if_small(probes), "minhash")
        .groupBy(*ROW_KEY, "item_hash", needed.alias("needed"))
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*ROW_KEY)
    )

    texts = documents.select(*row_key(), "doc_id", "text")
    texts = texts.join(broadcast_if_small(suspects), ROW_KEY, "left_semi")
    own_shingles = F.explode(shingles("text", shingle_words)).alias("shingle")
    found = texts.select(*ROW_KEY, "doc_id", own_shingles)
    found = found.join(
        broadcast_if_small(items, 2 * F.octet_length(F.to_json("shingle"))), "shingle"
    )
    return (
        found.groupBy(*ROW_KEY, "doc_id", *ITEM_KEY)
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .filter(F.col("containment") >= threshold)
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """One row for each document and test item (``item_id``, ``text``) that it contains.

    ``containment`` is the share of the item's distinct shingles, of ``shingle_words`` (5) words,
    found anywhere in the whole document; it must reach ``threshold`` (0.8), and a tie does. Words
    are lower-cased runs of letters and digits. A pair at the threshold is missed with a chance of
    at most ``miss_rate`` (one in a million); no pair is ever reported wrongly.

    Null and wordless texts match nothing. An item shorter than a shingle matches only documents of
    just those words. Repeated rows count once on either side, and null ids are reported as null.
    """
    return _find_matches(documents, benchmark, **options).select(
        "doc_id",
        "item_id",
        "shared_shingles",
        F.col("item_shingles").cast("long"),
        "containment",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """The rows, unchanged, in which ``find_contamination`` finds no item."""
    tainted = broadcast_if_small(
        _find_matches(documents, benchmark, **options).select(*ROW_KEY)
    )
    return (
        with_row_key(documents).join(tainted, ROW_KEY, "left_anti").select("document.*")
    )
