"""Judging web captures by what a block list said on the day each was fetched.

A list is a log of dated entries: ``pattern, action, category, listed_on``. A pattern is a host,
which also covers its subdomains, and may go on with a path, which covers everything below it. The
action is ``block``, ``allow`` or ``remove``. Only built-in functions are used.

In patterns and URLs alike, the scheme, user, port, query and fragment are ignored, hosts are
lower-cased, and paths are compared by whole segments. Spellings that a browser takes for the same
address are the same here: percent escapes, backslashes for slashes, tabs and line breaks anywhere,
and the segments ``.`` and ``..``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.evaluation import evaluate_once
from veragauge.functions.text import strip
from veragauge.operators.grouping import broadcast_if_small
from veragauge.scratch import materialize

# From the weakest to the strongest among entries of one day.
_ACTIONS = ["remove", "allow", "block"]
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/:?#]*)[^/?#]*([^?#]*)"
)
_HOST, _PATH = 1, 2
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date.max


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn the log into ``pattern, action, category, valid_from, valid_until`` rows.

    An entry holds from its day until the day of the pattern's next entry, which is not included;
    ``valid_until`` is null if there is none. An undated entry has always held. Of one pattern's
    entries on one day, ``block`` beats ``allow`` beats ``remove``, and then the category that sorts
    last wins. Entries without a host or a known action are ignored.
    """
    action = F.lower("action")
    strength = F.array_position(F.lit(_ACTIONS), action)
    parsed = entries.select(
        _build_pattern(
            _host_labels(F.col("pattern")), _path_segments(F.col("pattern"))
        ).alias("pattern"),
        F.coalesce(F.col("listed_on").cast("date"), F.lit(_FIRST_DAY)).alias(
            "valid_from"
        ),
        F.struct(strength.alias("rank"), action.alias("action"), "category").alias(
            "say"
        ),
    )
    usable = parsed.filter((F.col("say.rank") > 0) & ~F.col("pattern").startswith("/"))
    # One row per pattern and day, so the calendar bounds each window.
    daily = usable.groupBy("pattern", "valid_from").agg(F.max("say").alias("say"))
    until = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    intervals = daily.select(
        "pattern",
        "say.action",
        "say.category",
        "valid_from",
        until.alias("valid_until"),
    )
    return intervals.filter(F.col("action") != "remove")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every row of ``captures``, which has a ``url`` and a ``fetched_at``, with its verdict.

    Adds, or replaces, ``blocked`` and the deciding ``list_entry``, a row of
    :func:`validity_intervals`. Among the active entries the longest host decides, and then the
    longest path. Without an active entry, as for a null or unreadable URL, ``list_entry`` is null
    and the capture is not blocked. A capture without a time is judged by the list's final state.
    """
    day = F.coalesce(captures["fetched_at"].cast("date"), F.lit(_LAST_DAY))
    lookups = captures.select("url", day.alias("day"))
    verdicts = materialize(
        _join_entries_as_of(lookups, materialize(build_validity_intervals(entries)))
    )
    same_lookup = (captures["url"] == verdicts["url"]) & (day == verdicts["day"])
    judged = captures.join(broadcast_if_small(verdicts), same_lookup, "left")
    return judged.select(
        captures.drop("blocked", "list_entry")["*"],
        verdicts["entry"]["action"].eqNullSafe("block").alias("blocked"),
        verdicts["entry"].alias("list_entry"),
    )


def _join_entries_as_of(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """The as-of join: per ``url`` and ``day``, the most specific ``entry`` that was active.

    It is an equi-join on pattern and quarter, so a capture is compared with at most a quarter's
    worth of one pattern's intervals, however often that pattern changed.
    """
    pattern = F.col("pattern")
    first = F.col("valid_from")
    last = F.col("valid_until")
    quarters = [
        row[0]
        for row in lookups.select(_quarter_index(F.col("day"))).distinct().collect()
    ]
    span = _quarter_index(first), _quarter_index(F.coalesce(last, F.lit(_LAST_DAY)))
    touched = F.filter(
        F.lit(quarters).cast("array<int>"), lambda quarter: quarter.between(*span)
    )
    host_depth = F.size(F.split(F.substring_index(pattern, "/", 1), r"\."))
    path_depth = F.regexp_count(pattern, F.lit("/[^/]"))
    listed = intervals.select(
        "pattern",
        F.struct(host_depth.alias("host"), path_depth.alias("path")).alias("depth"),
        F.struct("*").alias("entry"),
        F.explode(touched).alias("quarter"),
    )
    listed = materialize(listed)
    deepest = listed.agg(F.max("depth.host"), F.max("depth.path")).first()
    probes = _generate_candidate_patterns(lookups, deepest[0] or 1, deepest[1] or 0)
    probes = probes.withColumn("quarter", _quarter_index(F.col("day")))
    ended = (F.col("entry.valid_until") <= F.col("day")).eqNullSafe(True)
    active = probes.join(broadcast_if_small(listed), ["pattern", "quarter"])
    active = active.filter((F.col("entry.valid_from") <= F.col("day")) & ~ended)
    return active.groupBy("url", "day").agg(F.max_by("entry", "depth").alias("entry"))


def _generate_candidate_patterns(
    lookups: DataFrame, most_labels: int, most_segments: int
) -> DataFrame:
    """Each ``pattern`` that would cover a URL, down to the depth of the list's deepest ones."""
    labels = F.col("labels")
    segments = F.col("segments")
    parsed = lookups.withColumn("labels", evaluate_once(_host_labels(F.col("url"))))
    parsed = parsed.filter(F.size(labels) > 0).withColumn(
        "segments", _path_segments(F.col("url"))
    )
    host_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))
    path_depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(most_segments)))
    cut = parsed.withColumn("host", F.explode(host_depths))
    cut = cut.withColumn("path", F.explode(path_depths))
    host = F.slice(labels, -F.col("host"), F.col("host"))
    path = F.slice(segments, 1, F.col("path"))
    return cut.select("url", "day", _build_pattern(host, path).alias("pattern"))


def _host_labels(url: Column) -> Column:
    return F.array_remove(F.split(F.lower(_decode_url_part(url, _HOST)), r"\."), "")


def _path_segments(url: Column) -> Column:
    def follow(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))

    path = _decode_url_part(url, _PATH)
    written = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    resolved = F.aggregate(written, F.array().cast("array<string>"), follow)
    return F.when(path.contains("/.."), resolved).otherwise(written)


def _decode_url_part(url: Column, group: int) -> Column:
    """The host or path of a URL. One with a broken percent escape stays as it is written."""
    part = F.regexp_extract(
        F.translate(strip(url), "\\\t\n\r", "/"), _URL_PATTERN, group
    )
    return F.coalesce(F.try_url_decode(F.replace(part, F.lit("+"), F.lit("%2B"))), part)


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(segments, "/"))


def _quarter_index(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day)
