"""Conversation threading for messages that quote each other, such as emails and forum posts.

Each message is parsed into passages: consecutive lines at the same quote level. Passages are
normalised and hashed in full, by line and by sentence, so quotes still match after being trimmed or
rewrapped. Joining quoted to unquoted passages on these hashes identifies each quote's original
message. The resulting reply tree is ordered depth first.

Only built-in functions are used, and threading never collects a whole conversation: each hash maps
to one original however many messages repeat it, and trees are ordered by pointer doubling along
their Euler tours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitide.llm.rows import let
from equitide.operators.keys import join_null_safe, union_all
from equitide.operators.ordered import apply_to_ordered_groups
from equitide.scratch import checkpoint

QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said)\s*:\s*$"
SENTENCE_ENDS = ".!?"
MESSAGE_TEMPLATE = "<|%s|>\n%s<|end|>\n"
MESSAGE_KEY = ["conv_id", "message"]


def parse_quote_lines(text: Column) -> Column:
    """Parse each line into quote ``level`` and ``body``, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        level = F.length(F.translate(prefix, " \t", ""))
        return F.struct(
            level.alias("level"), F.substr(line, F.length(prefix) + 1).alias("body")
        )

    def drop_attributions(lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            next_line = F.get(lines, index + 1)
            after_next = F.get(lines, index + 2)
            following = F.when(F.trim(next_line["body"]) == "", after_next).otherwise(
                next_line
            )
            precedes_quote = F.coalesce(
                following["level"] > line["level"], F.lit(False)
            )
            return ~(precedes_quote & line["body"].rlike(ATTRIBUTION_PATTERN))

        return F.filter(lines, should_keep)

    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n?|\n")
    return let(F.transform(lines, parse_line), drop_attributions)


def split_passages(text: Column) -> Column:
    """Group consecutive lines by quote level into (``level``, ``passage``). Level 0 is unquoted."""

    def group_lines(lines: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            indices = F.transform(lines, lambda _, i: i)
            return F.filter(
                indices,
                lambda i: ~lines[i]["level"].eqNullSafe(
                    F.get(lines, i + step)["level"]
                ),
            )

        def build_passage(first: Column, last: Column) -> Column:
            bodies = F.transform(F.sequence(first, last), lambda i: lines[i]["body"])
            joined = F.array_join(bodies, "\n").alias("passage")
            return F.struct(lines[first]["level"].alias("level"), joined)

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_passage)

    return let(parse_quote_lines(text), group_lines)


def strip_quotes(text: Column) -> Column:
    """Remove quoted text, collapse consecutive blank lines and trim surrounding ones."""
    unquoted = F.array_join(
        F.filter(parse_quote_lines(text), lambda line: line["level"] == 0)["body"], "\n"
    )
    return F.btrim(F.regexp_replace(unquoted, r"\n\s*\n", "\n\n"), F.lit("\n"))


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Hash each passage's segments: its full text, lines and sentences.

    Returns each segment's ``hash`` and length (``weight``), with the passage length (``size``).
    Text is normalised to lowercase letters and digits.
    """
    normalized = F.regexp_replace(
        F.lower("run.passage"), rf"[^\p{{L}}\p{{N}}\n{SENTENCE_ENDS}]+", ""
    )

    def hash_segments(passage: Column) -> Column:
        lines = F.split(F.translate(passage, SENTENCE_ENDS, ""), "\n")
        sentences = F.split(F.replace(passage, F.lit("\n")), f"[{SENTENCE_ENDS}]")
        full_text = F.array(F.array_join(lines, ""))
        return F.transform(
            F.array_remove(F.array_distinct(F.concat(full_text, lines, sentences)), ""),
            lambda segment: F.struct(
                F.xxhash64(segment).alias("hash"), F.length(segment).alias("weight")
            ),
        )

    passages = messages.select(
        *MESSAGE_KEY, F.posexplode(split_passages(F.col("text"))).alias("at", "run")
    )
    hashed = passages.select(
        *MESSAGE_KEY, "at", "run.level", let(normalized, hash_segments).alias("units")
    )
    with_size = checkpoint(hashed).withColumn("size", F.get("units", 0)["weight"])
    return with_size.select(*MESSAGE_KEY, "at", "level", "size", F.inline("units"))


def _find_quote_links(messages: DataFrame, min_overlap: float) -> DataFrame:
    """Return each quoting message's matched ``quotes`` and its parent message (``answered``)."""
    segments = _hash_passages(messages)
    unquoted_by_hash = segments.filter(F.col("level") == 0).groupBy("conv_id", "hash")
    originals = unquoted_by_hash.agg(F.min("message").alias("original"))
    quoted = join_null_safe(
        segments.filter(F.col("level") > 0), originals, ["conv_id", "hash"]
    )

    # Deduplicate segments so that duplicate rows are not counted twice.
    matched_weights = F.collect_set(F.struct("hash", "weight"))["weight"]
    candidates = (
        quoted.filter(F.col("original") < F.col("message"))
        .groupBy(*MESSAGE_KEY, "at", "level", "size", "original")
        .agg(
            F.aggregate(
                matched_weights, F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("weight")
        )
        .filter(F.col("weight") >= min_overlap * F.col("size"))
    )
    best_match = F.max(F.struct("weight", "original"))["original"].alias("original")
    return (
        candidates.groupBy(*MESSAGE_KEY, "at", "level")
        .agg(best_match)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.max(F.struct(-F.col("level"), "original"))["original"].alias("answered"),
            F.sort_array(F.collect_set(F.struct("level", "original.turn"))).alias(
                "quotes"
            ),
        )
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build entry and exit events (``stop``) per message, each with its predecessor ``before``."""

    def event_id(message_col: str, is_exit: bool) -> Column:
        return F.when(
            F.col(message_col).isNotNull(), F.xxhash64(message_col, F.lit(is_exit))
        )

    # Each message's group holds its replies' entry events in order, then its own exit event.
    is_exit = F.col("leaving")
    events = tree.withColumn("leaving", F.explode(F.lit([False, True]))).select(
        *MESSAGE_KEY,
        "stops",
        "leaving",
        F.when(is_exit, F.col("message")).otherwise(F.col("parent")).alias("below"),
    )
    linked_events = apply_to_ordered_groups(
        checkpoint(events),
        ["conv_id", "below"],
        ["leaving", "message"],
        lambda df, groups: groups.annotate(df, previous=event_id("message", True)),
    )
    return linked_events.select(
        "conv_id",
        "stops",
        F.when(~is_exit, F.col("message")).alias("message"),
        F.xxhash64("message", is_exit).alias("stop"),
        F.coalesce("_previous", event_id("below", False)).alias("before"),
        (~is_exit).cast("long").alias("position"),
        F.when(is_exit, -1).otherwise(1).cast("long").alias("depth"),
    )


def _compute_depth_first_order(tree: DataFrame) -> DataFrame:
    """Compute 1-based ``position`` and ``depth`` as prefix sums over the Euler tour.

    Each iteration doubles the number of events summed and skips finished conversations.
    """
    tour = checkpoint(_build_euler_tour(tree))
    window_size = 1
    finished = []
    max_tour_length = tour.agg(F.max("stops")).first()[0] or 0
    while window_size < max_tour_length:
        predecessors = tour.select(
            "conv_id",
            F.col("stop").alias("sought"),
            F.struct("before", "position", "depth").alias("earlier"),
        )
        # Events with complete sums join to themselves to avoid skew on a null join key.
        with_join_key = tour.withColumn("sought", F.coalesce("before", "stop"))
        joined = join_null_safe(with_join_key, predecessors, ["conv_id", "sought"])
        has_predecessor = F.col("before").isNotNull().cast("long")
        sums = {
            n: F.col(n) + has_predecessor * F.col("earlier")[n]
            for n in ("position", "depth")
        }
        updated = joined.withColumns({**sums, "before": F.col("earlier.before")})
        tour = checkpoint(updated.drop("sought", "earlier"))
        window_size = 2 * window_size
        finished.append(tour.filter(F.col("stops") <= window_size))
        tour = tour.filter(F.col("stops") > window_size)
    entry_events = union_all(finished or [tour]).filter(F.col("message").isNotNull())
    return entry_events.select(*MESSAGE_KEY, "position", "depth")


def thread_messages(messages: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Thread each conversation's messages (``conv_id``, ``turn``, ``role``, ``text``).

    Strips quotes from ``text`` and adds ``position``, ``depth``, ``reply_to`` (the parent's turn)
    and ``quotes`` (each quote's level and original turn). A quote is matched to the earlier message
    that originated the largest part of it, provided that fraction is at least ``min_overlap``; ties
    go to the later message. A message's parent is the original of its outermost matched quote (the
    latest if there are several), falling back to the previous message. Replies are ordered after
    their parent, oldest first.

    Texts are not truncated, and null text is treated as empty. Duplicate rows count once. Null
    turns sort first, and ties on turn are broken by hash. Rows with a null ``conv_id`` form a
    single conversation.
    """
    message_id = F.struct("turn", F.xxhash64("role", F.lit(0), "text").alias("digest"))
    messages = messages.select("conv_id", message_id.alias("message"), "role", "text")
    turn_order = apply_to_ordered_groups(
        checkpoint(messages.select(*MESSAGE_KEY).distinct()),
        ["conv_id"],
        ["message"],
        lambda df, groups: groups.annotate(
            df, previous=F.col("message"), position=True
        ),
    )
    tree = join_null_safe(
        turn_order, _find_quote_links(messages, min_overlap), MESSAGE_KEY, "left"
    )
    tree = checkpoint(tree.withColumn("parent", F.coalesce("answered", "_previous")))

    # Only branching conversations need reordering; in linear ones, turn order is reply order.
    tree_stats = tree.groupBy("conv_id").agg(
        (2 * F.count("*")).alias("stops"),
        F.bool_or(F.col("parent") != F.col("_previous")).alias("branches"),
    )
    dfs_order = _compute_depth_first_order(
        join_null_safe(tree, tree_stats.filter("branches"), ["conv_id"])
    )
    ordered_tree = join_null_safe(tree, dfs_order, MESSAGE_KEY, "left")

    texts = messages.withColumn("text", strip_quotes(F.col("text"))).distinct()
    return join_null_safe(texts, ordered_tree, MESSAGE_KEY).select(
        "conv_id",
        F.coalesce("position", "_position").alias("position"),
        F.coalesce("depth", "_position").alias("depth"),
        "message.turn",
        F.col("parent.turn").alias("reply_to"),
        "role",
        "text",
        F.coalesce("quotes", F.array()).alias("quotes"),
    )


def format_conversations(
    threaded: DataFrame, part_messages: int = 256, template: str = MESSAGE_TEMPLATE
) -> DataFrame:
    """Render threaded messages: ``conv_id``, ``part``, ``turns``, ``reply_to`` and ``text``.

    ``template`` is formatted with the role (``unknown`` if null) and the text. Conversations longer
    than ``part_messages`` messages are split into parts, so no row or task has to hold a whole one.
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    entry = F.struct("position", "turn", "reply_to", rendered.alias("text"))
    part = F.floor((F.col("position") - 1) / part_messages).alias("part")
    parts = threaded.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum(F.size("quotes")).alias("linked_quotes"),
    )
    return parts.select(
        "conv_id",
        "part",
        F.col("entries.turn").alias("turns"),
        F.col("entries.reply_to").alias("reply_to"),
        "linked_quotes",
        F.array_join("entries.text", "").alias("text"),
    )
