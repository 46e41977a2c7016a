"""Point-in-time filtering of captured pages against URL blocklists and allowlists.

Domain ownership and site content change, so each capture is checked against the lists as of its
fetch time. All steps are built-in DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    md5,
    regexp_extract,
    replace,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    trim,
    try_url_decode,
    unhex,
    when,
    xxhash64,
)

from cohortspark.functions.scalars import is_true
from cohortspark.operators import joins
from cohortspark.operators.joins import (
    Lookup,
    explode_salts,
    hot_key_salt_counts,
    assign_salt,
)
from cohortspark.operators.rows import union_by_name, with_pushdown_barrier
from cohortspark.scratch import written

# Valid list entry actions, ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)

ENTRY_FIELDS = ("list_name", "pattern", "action", "valid_from", "valid_to")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to ``list_name, pattern, action, valid_from, valid_to`` intervals.

    ``entries`` has ``list_name``, ``pattern`` (a domain, optionally with a path), ``action``
    (block, allow or remove), ``listed_at`` and optionally ``expires_at``. An entry is valid from
    its date until it expires or is superseded by the next entry for the same list and pattern.
    ``valid_to`` is exclusive, and null for open-ended intervals. Entries with the same date are
    deduplicated by strictest action, then latest expiry. Entries without a host, a date or a known
    action are ignored, and a null list name is treated as its own list.
    """
    listed_at = col("listed_at")
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    labels, segments = _parse_url(col("pattern"))
    priority = struct(
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("strictness"),
        isnull(expiry).alias("lasting"),
        expiry.alias("expires_at"),
    )
    deduplicated = (
        entries.filter(
            (size(labels) > 0) & isnotnull(listed_at) & (priority["strictness"] > 0)
        )
        .groupBy(
            "list_name",
            _format_url_pattern(labels, segments).alias("pattern"),
            "listed_at",
        )
        .agg(F.max(priority).alias("statement"))
    )
    history_window = Window.partitionBy("list_name", "pattern").orderBy(listed_at)
    intervals = deduplicated.select(
        "list_name",
        "pattern",
        get(lit(list(ACTIONS)), col("statement.strictness") - 1).alias("action"),
        listed_at.alias("valid_from"),
        least(lead(listed_at).over(history_window), "statement.expires_at").alias(
            "valid_to"
        ),
    )
    return intervals.filter(
        "action <> 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def with_list_verdict(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the highest-precedence matching list entry to each capture.

    ``captures`` has ``url`` and ``fetched_at``. A pattern matches its domain, subdomains and
    everything below its path. Case, scheme, user, port, query, fragment, percent-encoding and dot
    segments do not affect matching. Entries valid at fetch time are ranked by longest host, then
    longest path, then block before allow, then list name. The top entry's columns from
    :func:`validity_intervals` are added, replacing columns of the same names. They are null, and
    ``blocked`` is false, if no valid entry matches or the capture has no host or fetch time.
    Duplicate captures are preserved and get the same verdict.
    """
    intervals = written(
        validity_intervals(entries).withColumn(
            "listing", xxhash64("list_name", "pattern")
        )
    )
    capture_key = struct(unhex(md5("url")).alias("url"), "fetched_at").alias("capture")
    matches = written(_match_listings(captures.select(capture_key, "url"), intervals))
    precedence = struct(
        -col("n_labels"), -col("n_segments"), col("entry.action") != "block", "entry"
    )
    verdicts = written(
        _as_of_join(matches, intervals)
        .groupBy(col("capture").alias("judged"))
        .agg(F.min(precedence)["entry"].alias("entry"))
    )

    row = col("row").withField("blocked", is_true(col("entry.action") == "block"))
    for name in ENTRY_FIELDS:
        row = row.withField(name, col("entry")[name])
    keyed_captures = captures.select(struct("*").alias("row"), capture_key)
    joined = joins.salted_left_join(keyed_captures, "capture", verdicts, "judged")
    return joined.select(row.alias("row")).select("row.*")


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into normalised host labels and path segments."""
    cleaned = lower(translate(trim(url), "\\\t\r\n", "/"))

    def split_component(group: int, separator: str) -> Column:
        raw = regexp_extract(cleaned, URL_PATTERN, group)
        decoded = coalesce(try_url_decode(replace(raw, lit("+"), lit("%2b"))), raw)
        return array_remove(split(lower(decoded), separator), "")

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    segments = array_remove(split_component(2, "/"), ".")
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return split_component(1, r"\."), when(
        array_contains(segments, ".."), resolved
    ).otherwise(segments)


def _format_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _match_listings(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each timestamped capture to every ``listing`` (list and pattern) that matches its URL.

    A join key is generated for each combination of host suffix and path prefix, up to the maximum
    depth of the listed patterns.
    """
    max_labels, max_segments = intervals.agg(
        F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        F.max(size(split("pattern", "/")) - 1),
    ).first()
    listings = Lookup.of(
        intervals.select(xxhash64("pattern").alias("key"), "listing").distinct()
    )

    def explode_depths(min_depth: int, column: str, max_depth: int | None) -> Column:
        return explode(
            sequence(lit(min_depth), least(size(column), lit(max_depth or min_depth)))
        )

    labels, segments = _parse_url(col("url"))
    host_suffix = F.slice("labels", -col("n_labels"), col("n_labels"))
    join_key = xxhash64(
        _format_url_pattern(host_suffix, F.slice("segments", 1, col("n_segments")))
    )
    candidates = (
        with_pushdown_barrier(captures, labels=labels, segments=segments)
        .filter("capture.fetched_at IS NOT NULL AND size(labels) > 0")
        .withColumn("n_labels", explode_depths(1, "labels", max_labels))
        .withColumn("n_segments", explode_depths(0, "segments", max_segments))
        .select("capture", "n_labels", "n_segments", join_key.alias("key"))
    )
    return listings.attach(candidates, "key").filter(isnotnull("listing")).drop("key")


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each match to its listing's ``entry`` valid at fetch time, dropping those without one.

    Matches and intervals are unioned and ordered by time within each listing, and the latest
    interval is forward-filled. This avoids comparing each match with the listing's full history.
    Skewed listings are salted, with their intervals replicated for each salt.
    """
    salt_counts = hot_key_salt_counts(
        matches, "listing", joins.ROWS_PER_SLICE, "slices"
    )
    salted_matches = salt_counts.attach(matches, "listing").withColumns(
        {
            "slice": assign_salt("slices", spark_partition_id(), "capture"),
            "time": col("capture.fetched_at"),
        }
    )
    salted_intervals = salt_counts.attach(intervals, "listing").select(
        "listing",
        explode_salts("slices").alias("slice"),
        col("valid_from").alias("time"),
        struct(*ENTRY_FIELDS).alias("entry"),
    )
    fill_window = (
        Window.partitionBy("listing", "slice")
        .orderBy("time", isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([salted_matches.drop("slices"), salted_intervals])
        .withColumn("entry", last("entry", ignorenulls=True).over(fill_window))
        .filter("capture IS NOT NULL AND entry IS NOT NULL")
        .filter("entry.valid_to IS NULL OR time < entry.valid_to")
    )
