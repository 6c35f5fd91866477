"""Point-in-time matching of captures against the blocklists and allowlists in effect at fetch time.

A list entry is (list_name, pattern, action, effective_at) with an optional ``expires_at``. A pattern is
a host, which also matches its subdomains, plus an optional path, which also matches its subpaths.
A ``block`` or ``allow`` action applies until it expires or a newer entry for the same list and pattern
supersedes it. Any other action, such as ``remove``, only ends the previous one. Uses only Spark built-ins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    floor,
    lead,
    least,
    lit,
    reverse,
    struct,
    transform,
    unix_seconds,
    when,
)

from shoptrail.functions.arrays import constant_array
from shoptrail.llm.urls import host_labels, path_segments
from shoptrail.operators.skew import Lookup
from shoptrail.sources.scratch import store, unique_name, workspace

# Bucket time into periods so no step processes a pattern's full history, however often it changes.
PERIOD_SECONDS = 7 * 24 * 3600
# Sentinel for intervals that extend past their starting period. A pattern has at most one of these per period.
LONG_LIVED_PERIOD = -(2**62)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to half-open validity intervals: (list_name, pattern, action, valid_from, valid_to).

    ``valid_to`` is null for open-ended intervals. Entries without a date or a host are ignored. Among
    entries with the same list, pattern and timestamp, precedence is block, then allow, then removal,
    with ties broken by the latest expiry.
    """
    labels = host_labels(col("pattern"))
    segments = path_segments(col("pattern"))
    expiry = (col("expires_at") if "expires_at" in entries.columns else lit(None)).cast(
        "timestamp"
    )
    action = when(col("action").isin("block", "allow"), col("action"))
    valid_entries = entries.filter(
        col("effective_at").isNotNull() & (array_size(labels) > 0)
    ).select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        struct(
            action.alias("action"),
            expiry.isNull().alias("lasts"),
            expiry.alias("expires_at"),
        ).alias("entry"),
    )
    changes = valid_entries.groupBy(
        "list_name", "pattern", _period("valid_from").alias("period"), "valid_from"
    )
    changes = changes.agg(F.max("entry").alias("entry"))

    # Find the next change within each period. For a period's last change, use the first of the next period.
    period_window = Window.partitionBy("list_name", "pattern", "period").orderBy(
        "valid_from"
    )
    pattern_window = Window.partitionBy("list_name", "pattern").orderBy("period")
    ordered = changes.select(
        "*",
        lead("valid_from").over(period_window).alias("next"),
        first("valid_from").over(period_window).alias("first"),
    )
    last_in_period = ordered.filter(col("next").isNull()).withColumn(
        "next", lead("first").over(pattern_window)
    )
    intervals = (
        ordered.dropna(subset="next")
        .union(last_in_period)
        .select(
            "list_name",
            "pattern",
            "entry.action",
            "valid_from",
            least("next", "entry.expires_at").alias("valid_to"),
        )
    )
    return intervals.filter(
        "action IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag each row of ``captures`` (url, fetched_at) using the list entries active at ``fetched_at``.

    Adds ``blocked``, ``n_active`` (the number of matching entries), and the ``list_name``, ``pattern``,
    ``valid_from`` and ``valid_to`` of the highest-precedence match: longest host, then longest path,
    then block before allow, then list name ascending. Captures with no match, no URL or no
    timestamp are not blocked and have nulls in those four columns.
    """
    key_col = unique_name("capture")
    capture_key = struct("url", col("fetched_at").cast("timestamp").alias("fetched_at"))
    with workspace(captures.sparkSession) as scratch_dir:
        intervals = store(
            _with_join_keys(build_validity_intervals(entries)), scratch_dir
        )
        probes = _explode_probe_keys(
            captures.select(capture_key.alias(key_col))
            .distinct()
            .select(key_col, f"{key_col}.*"),
            intervals,
        )
        active = (
            Lookup(intervals, "file").join(probes).filter("valid_from <= fetched_at")
        )
        active = active.filter("valid_to IS NULL OR fetched_at < valid_to")
        precedence = (
            -col("labels"),
            -col("segments"),
            (col("action") == "allow").alias("allowed"),
        )
        best_match = F.min(
            struct(*precedence, "list_name", "pattern", "valid_from", "valid_to")
        )
        match_col = unique_name("verdict")
        matches = store(
            active.groupBy(key_col).agg(
                best_match.withField("n_active", count("*")).alias(match_col)
            )
        )
    joined = Lookup(matches, key_col).join(
        captures.withColumn(key_col, capture_key), "left"
    )
    output_columns = {
        "blocked": col(match_col)["allowed"].eqNullSafe(False),
        "n_active": coalesce(col(match_col)["n_active"], lit(0)),
        **{
            name: col(match_col)[name]
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        },
    }
    return joined.withColumns(output_columns).drop(key_col, match_col)


def _with_join_keys(intervals: DataFrame) -> DataFrame:
    """Add each pattern's host and path depths and the ``file`` join key (period and pattern)."""
    period = when(
        _period("valid_from") == _period("valid_to"), _period("valid_from")
    ).otherwise(LONG_LIVED_PERIOD)
    return intervals.select(
        "*",
        array_size(host_labels(col("pattern"))).alias("labels"),
        array_size(path_segments(col("pattern"))).alias("segments"),
        concat_ws(" ", period, "pattern").alias("file"),
    )


def _explode_probe_keys(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into its candidate ``file`` join keys, using only depths that occur in a pattern."""
    host_depths, path_depths = intervals.agg(
        collect_set("labels"), collect_set("segments")
    ).first()

    def explode_prefixes(parts: Column, depths: list[int]) -> Column:
        def build_prefixes(array: Column) -> Column:
            valid_depths = F.filter(
                constant_array(depths, "int"), lambda depth: depth <= array_size(array)
            )
            return transform(valid_depths, lambda depth: F.slice(array, 1, depth))

        return explode(flatten(transform(F.array(parts), build_prefixes)))

    valid_captures = captures.dropna(subset=["url", "fetched_at"])
    hosts = valid_captures.withColumn(
        "host", explode_prefixes(host_labels(col("url")), host_depths)
    )
    paths = hosts.withColumn(
        "path", explode_prefixes(path_segments(col("url")), path_depths)
    )
    pattern = _build_pattern(col("host"), col("path"))
    keys = F.array(
        *(
            concat_ws(" ", period, pattern)
            for period in (_period("fetched_at"), lit(LONG_LIVED_PERIOD))
        )
    )
    return paths.select(*captures.columns, explode(keys).alias("file"))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(reverse(labels), "."), segments)


def _period(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / PERIOD_SECONDS)
