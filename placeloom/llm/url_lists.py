"""Filtering captures by the blocklists and allowlists that were in effect at fetch time.

Domain ownership changes, so a current list does not apply to an old crawl. Dated list entries are
converted to validity intervals, and an as-of join finds the intervals that cover each capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    lit,
    lower,
    size,
    struct,
    unix_micros,
)

from placeloom.llm.frames import nest_other_columns, size_aware_join
from placeloom.llm.text import host_labels, path_segments
from placeloom.operators.relational import first_per_key, skew_join, summarize
from placeloom.storage.scratch import stage_table

# In ascending precedence, for entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Sentinel for open interval bounds, in microseconds. Exceeds any crawl timestamp.
_UNBOUNDED_TIME = 1 << 60


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Derive `valid_from` and `valid_until` from entries with `list_name`, `pattern`, `action` and `dated`.

    A pattern is a domain, including its subdomains, with an optional path prefix: `example.com` or
    `example.com/forum`. A `block` or `allow` entry is valid from its date (inclusive) until the next
    entry for the same list and pattern (exclusive); a `remove` entry only closes the previous
    interval. A null bound is unbounded, and an undated entry has no lower bound. Entries without a
    domain or a known action are ignored. A null list name is treated as an empty string, and
    entries are deduplicated.
    """
    pattern = col("pattern")
    actions = lit(list(ACTIONS))
    cleaned = entries.where(size(host_labels(pattern)) > 0).select(
        coalesce("list_name", lit("")).alias("list_name"),
        _build_url_pattern(host_labels(pattern), path_segments(pattern)).alias(
            "pattern"
        ),
        array_position(actions, lower("action")).cast("int").alias("rank"),
        col("dated").cast("timestamp").alias("valid_from"),
    )
    key_columns = ["list_name", "pattern"]
    changes = summarize(
        cleaned.where("rank > 0"), [*key_columns, "valid_from"], rank="max(rank)"
    )
    changes = changes.selectExpr(
        "*",
        f"coalesce(floor(unix_seconds(valid_from) / 86400), {-_UNBOUNDED_TIME}) AS day",
    )
    # Partition the window by day so that a key with a long history is not sorted in a single task.
    days = summarize(
        changes, [*key_columns, "day"], first="min(valid_from)"
    ).selectExpr(
        *key_columns,
        "day",
        "lead(first) OVER (PARTITION BY list_name, pattern ORDER BY day) AS next_day",
    )
    next_change_expr = "lead(valid_from) OVER (PARTITION BY list_name, pattern, day ORDER BY valid_from)"
    return (
        skew_join(changes, days, [*key_columns, "day"])
        .select(
            *key_columns,
            element_at(actions, col("rank")).alias("action"),
            "valid_from",
            expr(f"coalesce({next_change_expr}, next_day) AS valid_until"),
        )
        .where("action != 'remove'")
    )


def label_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add `blocked` and the best matching `entry` to every capture, replacing any columns with these names.

    Matching entries that are valid at fetch time are ranked by longest domain, then longest path,
    then `block` before `allow`, then list name. Host matching ignores case, user info and port, and
    paths match on whole segments. A capture without a host or a timestamp matches nothing and is
    not blocked. Duplicate rows all get the same result. If `entries` is empty nothing is blocked,
    and if `captures` is empty the output is empty.
    """
    unlabeled = captures.drop(*{"blocked", "entry"} - {url_column, time_column})
    return _judged(unlabeled, entries, url_column, time_column).select(
        "row.*", "blocked", "entry"
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Drop the captures that `label_blocked` marks as blocked, preserving the input columns."""
    return (
        _judged(captures, entries, url_column, time_column)
        .where("NOT blocked")
        .select("row.*")
    )


def _judged(
    captures: DataFrame, entries: DataFrame, url_column: str, time_column: str
) -> DataFrame:
    intervals = build_validity_intervals(entries).selectExpr(
        "struct(*) AS entry",
        "pattern",
        f"coalesce(unix_micros(valid_from), {-_UNBOUNDED_TIME}) AS first",
        f"coalesce(unix_micros(valid_until), {_UNBOUNDED_TIME}) - 1 AS last",
        "length(bin(last - first)) AS level",
        "size(split(substring_index(pattern, '/', 1), '[.]')) AS n_labels",
        "size(split(pattern, '/')) - 1 AS n_segments",
    )
    fetch_micros = unix_micros(col(time_column).cast("timestamp"))
    rows = nest_other_columns(
        captures,
        visit=struct(
            col(url_column).cast("string").alias("url"), fetch_micros.alias("moment")
        ),
    )
    matches = _as_of_join(rows.select("visit"), stage_table(intervals, "intervals"))
    precedence = [
        "n_labels DESC",
        "n_segments DESC",
        "entry.action = 'block' DESC",
        "entry.list_name",
    ]
    best_matches = stage_table(
        first_per_key(matches, ["visit"], precedence).select("visit", "entry"),
        "verdicts",
    )
    return size_aware_join(rows, best_matches, ["visit"]).selectExpr(
        "row", "entry.action <=> 'block' AS blocked", "entry"
    )


def _as_of_join(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each visit to the intervals that match its URL and cover its timestamp, using only equi-joins.

    Each URL is exploded into its domain suffixes and path prefixes, up to the maximum pattern depth.
    Time is bucketed into cells of 2 ** level microseconds, and each interval is assigned to the one
    or two cells it overlaps at the level given by its length. Intervals for the same list and
    pattern do not overlap, so a cell holds at most three of them. Each capture of a hot host thus
    joins to only a few intervals, regardless of the length of the host's history.
    """
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(n_labels), 1)", "coalesce(max(n_segments), 0)"
    ).first()
    url = col("visit.url")
    parsed = visits.select(
        "visit", host_labels(url).alias("labels"), path_segments(url).alias("segments")
    )
    url_patterns = (
        parsed.selectExpr(
            "*",
            f"explode(sequence(1, least(greatest(size(labels), 1), {max_labels}))) AS width",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(greatest(size(segments), 0), {max_segments}))) AS depth",
        )
        .select(
            "visit",
            _build_url_pattern(
                expr("slice(labels, -width, width)"), expr("slice(segments, 1, depth)")
            ),
        )
        .toDF("visit", "pattern")
    )
    levels = stage_table(intervals.select("pattern", "level").distinct(), "levels")
    probes = size_aware_join(url_patterns, levels, ["pattern"], "inner")
    probes = probes.selectExpr("*", "shiftright(visit.moment, level) AS cell")
    interval_cells = intervals.selectExpr(
        "*",
        "explode(sequence(shiftright(first, level), shiftright(last, level))) AS cell",
    )
    candidates = size_aware_join(
        probes, interval_cells, ["pattern", "level", "cell"], "inner"
    )
    return candidates.where("visit.moment BETWEEN first AND last")
