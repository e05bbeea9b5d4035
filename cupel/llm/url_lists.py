"""Classify web captures against a blocklist and allowlist as of their fetch time.

Domain ownership changes, so the current list does not apply to old captures. The list is therefore
a change log of dated *entries* with the columns:

* ``pattern``: a host, including its subdomains, and an optional path, including its subpaths;
* ``action``: ``block``, ``allow``, or ``remove`` to delist the pattern;
* ``category``: the reason, such as ``gambling``;
* ``listed_on``: the effective date; the entry is valid from 00:00 UTC until the pattern's next one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.cluster.scratch import materialize
from cupel.llm.expressions import bind_once
from cupel.operators.lookup import salted_lookup_join

# In ascending precedence, to break ties between entries with the same pattern and day.
ACTIONS = ("remove", "allow", "block")
SECONDS_PER_DAY = 24 * 60 * 60

# Captures host and path, skipping the optional scheme, user and port.
_URL_PATTERN = (
    r"^\s*(?:(?:\w[\w+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
)
_LOOKUP_COLUMNS = ["labels", "segments", "day"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``pattern``, ``action``, ``category`` and the dates ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and null while the entry is active. Patterns are lower-cased and
    stripped of scheme and port. An entry that repeats the active one has no effect. Same-day ties
    prefer ``block``, then ``allow``, then ``remove``, and finally the greatest category. Entries
    without a host, a date or a known action are ignored.
    """
    labels, segments = _split_url(F.col("pattern"))
    action = F.lower(F.trim("action"))
    priority = F.array_position(F.lit(list(ACTIONS)), action)
    # Deduplicate to one row per pattern and day, which bounds the window partitions below.
    daily_entries = (
        entries.where(
            (F.size(labels) > 0) & (priority > 0) & F.col("listed_on").isNotNull()
        )
        .groupBy(
            _format_pattern(labels, segments).alias("pattern"),
            F.col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(
            F.max(F.struct(priority, action.alias("action"), "category")).alias("state")
        )
    )
    pattern_window = Window.partitionBy("pattern").orderBy("valid_from")
    return (
        daily_entries.withColumn(
            "repeats", F.lag("state").over(pattern_window).eqNullSafe(F.col("state"))
        )
        .where(~F.col("repeats"))
        .withColumn("valid_to", F.lead("valid_from").over(pattern_window))
        .select("pattern", "state.action", "state.category", "valid_from", "valid_to")
        .where(F.col("action") != "remove")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url``, ``fetched_at``, ``blocked`` and matched interval.

    Among the entries active at ``fetched_at``, the longest host match takes precedence, then the
    longest path match. An ``allow`` can therefore exempt part of a blocked site.

    A capture with no matching entry, a null URL or fetch time, or no host is not blocked and has
    null interval columns. URLs are truncated to the depth of the list's longest pattern for the
    join. Duplicate rows and null ids are preserved. An empty list blocks nothing, and empty
    ``captures`` give an empty result.
    """
    intervals = materialize(build_validity_intervals(entries))
    max_depths = intervals.agg(
        *(F.max(F.size(parts)) for parts in _split_url(F.col("pattern")))
    ).first()
    max_labels, max_segments = (depth or 0 for depth in max_depths)

    # URL parts beyond the deepest pattern cannot affect a match, so many captures share a join key.
    labels, segments = _split_url(F.col("url"))
    epoch_day = F.floor(
        F.unix_seconds(F.col("fetched_at").cast("timestamp")) / SECONDS_PER_DAY
    )
    keyed_captures = captures.select(
        "page_id",
        "url",
        "fetched_at",
        F.slice(labels, 1, max_labels).alias("labels"),
        F.slice(segments, 1, max_segments).alias("segments"),
        F.date_from_unix_date(epoch_day.cast("int")).alias("day"),
    )
    matched_rules = _match_rules_as_of(
        keyed_captures.select(_LOOKUP_COLUMNS).dropna().distinct(), intervals
    )
    classified = salted_lookup_join(
        keyed_captures, matched_rules, _LOOKUP_COLUMNS, ["page_id", "url"], how="left"
    )
    is_blocked = F.col("entry.action").eqNullSafe("block").alias("blocked")
    return classified.select("page_id", "url", "fetched_at", is_blocked, "entry.*")


def _match_rules_as_of(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join the keys to the intervals, grouped into one row per pattern to avoid fan-out."""
    intervals_by_pattern = intervals.groupBy("pattern").agg(
        F.collect_list(F.struct("*")).alias("timeline")
    )
    candidate_patterns = (
        lookup_keys.where(F.size("labels") > 0)
        .withColumn("host_depth", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .withColumn("path_depth", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .withColumn(
            "pattern",
            _format_pattern(
                F.slice("labels", 1, "host_depth"), F.slice("segments", 1, "path_depth")
            ),
        )
    )

    def is_active(interval: Column) -> Column:
        is_expired = F.coalesce(interval["valid_to"] <= F.col("day"), F.lit(False))
        return (interval["valid_from"] <= F.col("day")) & ~is_expired

    return (
        salted_lookup_join(
            candidate_patterns, intervals_by_pattern, ["pattern"], _LOOKUP_COLUMNS
        )
        .withColumn("entry", F.explode(F.filter("timeline", is_active)))
        .groupBy(_LOOKUP_COLUMNS)
        .agg(F.max_by("entry", F.struct("host_depth", "path_depth")).alias("entry"))
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into lower-case host labels (top-level domain first) and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    labels = F.reverse(F.array_remove(F.split(F.lower(host), r"\."), ""))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return labels, bind_once(
        F.array_remove(F.split(F.lower(F.rtrim(decoded)), "/"), ""),
        _remove_dot_segments,
    )


def _remove_dot_segments(segments: Column) -> Column:
    """Resolve ``.`` and ``..`` as a server does, so path traversal cannot bypass the list."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(
            F.concat(path, F.array(segment))
        )

    filtered_segments = F.array_remove(segments, ".")
    resolved = F.aggregate(
        filtered_segments, F.array().cast("array<string>"), apply_segment
    )
    return F.when(F.array_contains(segments, ".."), resolved).otherwise(
        filtered_segments
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(labels), "."), segments)
