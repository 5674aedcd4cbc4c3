"""Check each captured URL against the blocklists and allowlists as of its fetch time. No Python runs per row.

A list pattern is a domain (also matching its subdomains), a host and path (also matching its subpaths), or a full URL
with a query string. Scheme, user info, port, fragment, case and a leading ``www.`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgrid.functions.sql import exprs
from airgrid.llm.frames import ALL_GROUPS, join_results, stored
from airgrid.operators.joins import lookup
from airgrid.operators.ordered import lead_value, max_preceding, with_window_columns
from airgrid.sources.scratch import materialize

_ENTRY_KEY = ["list_name", "pattern"]
_CAPTURE_KEY = {"url": "url", "fetched_at": "fetched_at"}

# Matches a URL's scheme, user info, host, port, path and query, all optional. Captures the host, path and query.
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)(\?[^#]+)?"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log into rows of ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    ``changes`` has ``list_name``, ``pattern``, ``action`` (block, allow or remove), ``effective_at`` and
    ``expires_at``. An entry is valid from its effective time (inclusive) until it expires or the list next changes that
    pattern (exclusive). A null start or end is unbounded. For changes with the same timestamp, precedence is block,
    then allow, then remove. Rows are deduplicated, and those with no host or an unknown action are ignored.
    """
    parsed = _with_url_parts(
        changes.select(*_ENTRY_KEY, "action", "effective_at", "expires_at"), "pattern"
    )
    precedence = "array_position(array('remove', 'allow', 'block'), action)"
    deduplicated = (
        parsed.where(f"host <> '' AND {precedence} > 0")
        .groupBy(
            "list_name",
            *exprs(
                "concat(host, path, query) AS pattern", "effective_at AS valid_from"
            ),
        )
        .agg(
            *exprs(
                f"max(struct({precedence}, expires_at IS NULL, expires_at, action)) AS change"
            )
        )
    )
    ordered = with_window_columns(
        materialize(deduplicated),
        _ENTRY_KEY,
        ["valid_from"],
        ALL_GROUPS,
        replaced=lead_value("valid_from"),
    )
    valid_to = "least(replaced, change.expires_at) AS valid_to"
    intervals = ordered.selectExpr(*_ENTRY_KEY, "change.action", "valid_from", valid_to)
    return intervals.where(
        "action <> 'remove' AND (valid_from < valid_to) IS NOT FALSE"
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``kept`` flag and the best-matching :func:`validity_intervals` row to rows with ``url`` and ``fetched_at``.

    The most specific entry active at fetch time applies: longest host, then longest path. Ties prefer block, then the
    list name that sorts last. Captures with no matching entry are kept, as are those with a null or hostless URL.
    A null fetch time only matches open-ended entries. Duplicate captures get the same result.
    """
    joined = join_results(
        captures,
        _best_matching_entries(captures.select(*_CAPTURE_KEY), changes),
        _CAPTURE_KEY,
    )
    return joined.withColumn("kept", F.expr("NOT action <=> 'block'"))


@stored
def _best_matching_entries(captures: DataFrame, changes: DataFrame) -> DataFrame:
    intervals = materialize(validity_intervals(changes))
    matches = lookup(
        _candidate_patterns(captures, intervals),
        intervals.select(*_ENTRY_KEY).distinct(),
        "pattern",
        "inner",
    )
    host_length = "length(regexp_extract(pattern, '^[^/?]*', 0))"
    entry = "struct(list_name, pattern, action, valid_from, valid_to)"
    best_entry = f"max(struct({host_length}, length(pattern), action = 'block', {entry} AS entry)).entry AS entry"
    active_matches = _as_of_join(materialize(matches), intervals)
    return (
        active_matches.groupBy(*_CAPTURE_KEY)
        .agg(*exprs(best_entry))
        .select(*_CAPTURE_KEY, "entry.*")
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add ``host``, ``path`` and ``query`` columns, normalized for matching."""
    host, path, query = (
        f"regexp_extract(lower(rtrim({url_col})), r'{_URL_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return df.selectExpr(
        "*",
        rf"regexp_replace({host}, r'^www\.|\.$', '') AS host",
        f"regexp_replace({path}, '/(?=/|$)', '') AS path",
        f"{query} AS query",
    )


def _candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into every ``pattern`` that could match it, up to the maximum depth of listed patterns."""
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(regexp_count(pattern, '[.]')), 0) + 1",
        "coalesce(max(regexp_count(pattern, '/')), 0)",
    ).first()
    label_counts = f"sequence(1, least(regexp_count(host, '[.]') + 1, {max_labels}))"
    segment_counts = f"sequence(0, least(regexp_count(path, '/'), {max_segments}))"
    patterns = (
        f"array_distinct(concat(transform({label_counts}, n -> substring_index(host, '.', -n)),"
        f" transform({segment_counts}, n -> concat(host, substring_index(path, '/', n + 1))),"
        " array(concat(host, path, query))))"
    )
    return _with_url_parts(captures, "url").selectExpr(
        *_CAPTURE_KEY, f"explode({patterns}) AS pattern"
    )


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its list entry's interval that is active at fetch time, dropping those with none.

    Candidates and intervals are merged in time order and the latest interval is forward-filled, so n + m rows are
    processed rather than n * m. A hot pattern, even one matching a third of the crawl, is split into blocks as usual.
    """
    starts = intervals.selectExpr(
        *_ENTRY_KEY,
        "valid_from AS moment",
        "struct(valid_from, valid_to, action) AS opened",
    )
    timeline = starts.unionByName(
        candidates.selectExpr("*", "fetched_at AS moment"), allowMissingColumns=True
    )
    order_by = ["opened IS NULL AND moment IS NULL", "moment", "url"]
    forward_filled = with_window_columns(
        timeline, _ENTRY_KEY, order_by, ALL_GROUPS, latest=max_preceding("opened")
    )
    return (
        forward_filled.where("opened IS NULL AND latest IS NOT NULL")
        .select(*_CAPTURE_KEY, *_ENTRY_KEY, "latest.*")
        .where("valid_to IS NULL OR fetched_at < valid_to")
    )
