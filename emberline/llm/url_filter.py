"""Point-in-time classification of web captures against blocklists and allowlists, as of each fetch date.

Each list is a changelog of dated entries. An entry's pattern is a host, which also matches its subdomains, optionally
followed by a path prefix. Patterns are used as equi-join keys, so captures are never compared with unrelated entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    lead,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    try_url_decode,
    when,
)

from emberline.llm.frames import checkpoint_to_storage
from emberline.operators.joins import join_materialized
from emberline.session import unique_name

# Entry actions in ascending order of precedence. Among entries on the same day, the highest precedence wins.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and userinfo, host (group 1), optional port, and path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without userinfo, port, wildcard or leading and trailing dots, or null if absent."""
    host = regexp_replace(
        lower(regexp_extract(url, _URL_PATTERN, 1)), r"^[*.]+|(?<!\.)\.++$", ""
    )
    return nullif(host, lit(""))


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty path segments, percent-decoded where possible."""
    path = regexp_extract(url, _URL_PATTERN, 2)
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(array_remove(split(coalesce(decoded, path), "/"), ""), ".")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a changelog of ``list_name``, ``pattern``, ``action`` and ``listed_on`` into validity intervals.

    An entry is valid from its date, ``valid_from`` (inclusive), to ``valid_to`` (exclusive), which is the date of the
    next entry for the same list and pattern, or null if there is none. An undated entry is valid from the earliest
    date. Entries with no host or an unknown action are ignored, and a null list name becomes an empty string. Entries
    are first deduplicated to one per day, which bounds the size of each pattern's window partition.
    """
    precedence = array_position(lit(list(ACTIONS)), lower(trim("action")))
    parsed = entries.select(
        coalesce("list_name", lit("")).alias("list_name"),
        extract_host(col("pattern")).alias("host"),
        extract_path_segments(col("pattern")).alias("segments"),
        coalesce(col("listed_on").cast("date"), lit("0001-01-01").cast("date")).alias(
            "valid_from"
        ),
        precedence.cast("int").alias("strength"),
    )
    daily = parsed.filter("host IS NOT NULL AND strength > 0").groupBy(
        "list_name", "host", "segments", "valid_from"
    )
    history_window = Window.partitionBy("list_name", "host", "segments").orderBy(
        "valid_from"
    )
    intervals = daily.agg(F.max("strength").alias("strength")).select(
        "list_name",
        concat_ws("/", "host", "segments").alias("pattern"),
        size(split("host", r"\.")).alias("host_depth"),
        size("segments").alias("path_depth"),
        element_at(lit(list(ACTIONS)), col("strength")).alias("action"),
        "valid_from",
        lead("valid_from").over(history_window).alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def classify_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``verdict``, ``n_active`` (the number of matching entries active at fetch time) and ``deciding_entry``.

    The verdict is the deciding entry's action (``block`` or ``allow``), ``unlisted`` if no active entry matches, or
    ``invalid`` if the URL is null or has no host. The entry with the longest host wins, then the longest path; ties go
    to block over allow, then to the list name that sorts last. Captures with a null timestamp use the latest state of
    the lists. The output has exactly one row per input row, including duplicates.
    """
    intervals = checkpoint_to_storage(build_validity_intervals(entries))
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()

    # Truncate URLs to the maximum pattern depth, so each distinct (site, day) key is classified only once.
    site_col = unique_name("site")
    day_col = unique_name("day")
    outcome_col = unique_name("outcome")
    host = substring_index(extract_host(col(url_col)), ".", -(max_host_depth or 1))
    path = F.slice(extract_path_segments(col(url_col)), 1, max_path_depth or 0)
    fetch_day = coalesce(col(time_col).cast("date"), lit("9999-12-31").cast("date"))
    keyed = captures.withColumns(
        {
            site_col: when(host.isNotNull(), concat_ws("/", host, path)),
            day_col: fetch_day,
        }
    )
    distinct_keys = checkpoint_to_storage(
        keyed.select(site_col, day_col).toDF("site", "day").distinct().dropna()
    )

    candidates = distinct_keys.withColumn(
        "pattern", explode(_candidate_patterns(col("site")))
    )
    is_active = (col("valid_from") <= col("day")) & coalesce(
        col("day") < col("valid_to"), lit(True)
    )
    matches = join_materialized(
        candidates, [intervals], ["pattern"], "inner", is_active
    )
    entry = struct(
        "host_depth",
        "path_depth",
        "action",
        "list_name",
        "pattern",
        "valid_from",
        "valid_to",
    )
    outcomes = matches.groupBy("site", "day").agg(
        struct(count("*").alias("count"), F.max(entry).alias("entry"))
    )

    joined = join_materialized(
        keyed,
        [checkpoint_to_storage(outcomes.toDF(site_col, day_col, outcome_col))],
        [site_col, day_col],
    )
    deciding_entry = col(outcome_col)["entry"]
    output_columns = {
        "verdict": when(col(site_col).isNull(), "invalid").otherwise(
            coalesce(deciding_entry["action"], lit("unlisted"))
        ),
        "n_active": coalesce(col(outcome_col)["count"], lit(0)),
        "deciding_entry": deciding_entry.dropFields("host_depth", "path_depth"),
    }
    return joined.withColumns(output_columns).drop(site_col, day_col, outcome_col)


def _candidate_patterns(site: Column) -> Column:
    """Return every combination of a host suffix and a path prefix."""
    host_depths = sequence(lit(1), size(split(substring_index(site, "/", 1), r"\.")))
    path_depths = sequence(lit(1), size(split(site, "/")))

    def patterns_at_host_depth(host_depth: Column) -> Column:
        host = substring_index(site, "/", 1)
        offset = length(host) - length(
            call_function("substring_index", host, lit("."), -host_depth)
        )
        site_suffix = substring(site, offset + 1, length(site))
        return transform(
            path_depths,
            lambda depth: call_function(
                "substring_index", site_suffix, lit("/"), depth
            ),
        )

    return flatten(transform(host_depths, patterns_at_host_depth))
