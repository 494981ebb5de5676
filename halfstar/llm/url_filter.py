"""Point-in-time filtering of web captures against a URL blocklist.

The blocklist is a log of timestamped entries. These are converted to validity intervals, each
lasting until the next entry for the same rule, and an as-of join finds the interval that contains a
capture's fetch time.

Both steps use the same version number: the running count of a rule's entries at a given time. It is
computed over sorted time ranges, so a skewed host with most of the captures or a very long history
is spread over many tasks. The version identifies the interval, which turns the as-of join into an
equi-join with one match per row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.frames import (
    left_join_as_struct,
    unused_column_name,
    flatten_struct,
    workspace,
)
from halfstar.operators.ranking import with_prior_sums
from halfstar.plans.joins import semi_join, lookup, union_all
from halfstar.plans.scratch import Scratch, materialize, save_scratch

# In ascending precedence, which breaks ties between entries with the same rule and timestamp.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
)
# Percent-encoded letters, digits and "-._~", the unreserved characters of RFC 3986.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_RULE_COLUMNS = ["host", "path"]
_RULE_ID_COLUMNS = ["rule_high", "rule_low"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the intervals in which each rule blocked or allowed, from a log of blocklist entries.

    An entry has a ``pattern`` (a host with an optional path), an ``action`` (block, allow or
    remove), a ``category``, and the timestamps ``listed_at`` and ``expires_at`` (nullable). It is
    valid until it expires or is superseded by the next entry for its pattern. Entries without a
    host, a ``listed_at`` or a known action are ignored. For entries with the same timestamp, block
    takes precedence over allow, and allow over remove.

    Returns ``host``, ``path``, ``action``, ``category``, ``valid_from`` and ``valid_to``, which is
    exclusive and null for an open interval.
    """
    history = _close_intervals(_with_versions(_build_rule_changelog(entries).rows))
    start = F.col("listed_at")
    active = history.filter(_is_active_at(start))
    return active.select(
        *_RULE_COLUMNS, "action", "category", start.alias("valid_from"), "valid_to"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the ``entries`` that were active at its ``fetched_at``.

    A rule matches its host and all subdomains, case-insensitively, and its path and all subpaths.
    Paths are normalized as a server would: percent-encoded unreserved characters are decoded, and
    ``.`` and ``..`` are resolved. The most specific rule applies (longest host, then longest path),
    so an allow can override a broader block. Adds ``blocked`` and the applied ``rule``,
    ``category`` and ``listed_at``, which are null if no rule was active. A capture without a URL or
    a fetch time matches no rule. URLs and patterns may be of any length.
    """
    verdict_col = unused_column_name(captures, "verdict")
    with workspace(captures.sparkSession):
        changelog = _build_rule_changelog(entries)
        distinct = captures.select("url", "fetched_at").dropna().distinct()
        numbered = distinct.withColumn("fetch", F.monotonically_increasing_id())
        fetches = materialize(numbered.select("*", *_parse_host_and_path(F.col("url"))))
        active = _join_rules_as_of(
            _find_candidate_rules(fetches, changelog), changelog.rows
        )
        most_specific = active.groupBy("fetch").agg(
            F.max_by("entry", "depth").alias("entry")
        )
        rule = F.concat_ws("/", "host", F.nullif(F.col("path"), F.lit(""))).alias(
            "rule"
        )
        rule_details = changelog.rows.select(
            "entry", "action", rule, "category", "listed_at"
        )
        verdicts = lookup(
            fetches.drop(*_RULE_COLUMNS).join(most_specific, "fetch"),
            rule_details,
            "entry",
        )
        verdicts = save_scratch(verdicts).keep().rows
    join_keys = {"url": F.col("url"), "fetched_at": F.col("fetched_at")}
    annotated = left_join_as_struct(captures, verdicts, verdict_col, **join_keys)
    annotated = annotated.withColumn(
        "blocked", F.col(verdict_col)["action"].eqNullSafe(BLOCK)
    )
    return flatten_struct(annotated, verdict_col, ["rule", "category", "listed_at"])


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the normalized ``host`` and ``path``, without empty segments or outer slashes."""
    host, path = (
        _normalize_percent_encoding(F.regexp_extract(url, _URL_PATTERN, group))
        for group in (1, 2)
    )
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    resolved = F.array_join(_evaluate_once(segments, _resolve_parent_segments), "/")
    return F.btrim(F.lower(host), F.lit(".")).alias("host"), resolved.alias("path")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_digits = F.substring(chunk, 2, 2)
        rest = F.substr(chunk, F.lit(4))
        return (
            F.when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_digits).cast("string"), rest),
            )
            .when(
                chunk.rlike("^%[0-9a-fA-F]{2}"),
                F.concat(F.lit("%"), F.upper(hex_digits), rest),
            )
            .otherwise(chunk)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _resolve_parent_segments(segments: Column) -> Column:
    """Resolve ``..`` by keeping the last segment at each depth less than the final path depth."""
    positions = F.array_compact(
        F.transform(segments, lambda segment, i: F.when(segment != "..", i))
    )
    levels = F.transform(
        positions, lambda i, n: F.struct((2 * n - i).alias("level"), i.alias("at"))
    )

    def select_segments(sorted_levels: Column) -> Column:
        final_depth = 2 * F.size(sorted_levels) - F.size(segments)

        def is_retained(item: Column, n: Column) -> Column:
            return (item["level"] < final_depth) & ~item["level"].eqNullSafe(
                F.get(sorted_levels, n + 1)["level"]
            )

        return F.transform(
            F.filter(sorted_levels, is_retained), lambda item: segments[item["at"]]
        )

    has_parent_ref = F.array_contains(segments, "..")
    return F.when(
        has_parent_ref, _evaluate_once(F.sort_array(levels), select_segments)
    ).otherwise(segments)


def _host_and_path_depths() -> tuple[Column, Column]:
    """Count a row's host ``labels`` and path ``segments``."""
    n_segments = F.when(F.col("path") == "", 0).otherwise(F.size(F.split("path", "/")))
    return F.size(F.split("host", r"\.")).alias("labels"), n_segments.alias("segments")


def _with_rule_id(df: DataFrame) -> DataFrame:
    """Add a 128-bit hash of ``host`` and ``path`` as the two rule id columns."""
    return df.withColumns(
        {
            id_col: F.xxhash64(F.lit(id_col), *_RULE_COLUMNS)
            for id_col in _RULE_ID_COLUMNS
        }
    )


def _build_rule_changelog(entries: DataFrame) -> Scratch:
    """Deduplicate entries by rule and timestamp, add ``entry`` ids, and collect the host depths."""
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    ranked_fields = F.struct(
        precedence, F.isnull("expires_at"), "expires_at", "action", "category"
    )
    changelog = (
        entries.filter(F.isnotnull("listed_at") & (precedence > 0))
        .groupBy(*_parse_host_and_path(F.col("pattern")), "listed_at")
        .agg(F.max(ranked_fields).alias("terms"))
        .filter("host != ''")
        .select(
            *_RULE_COLUMNS,
            "listed_at",
            "terms.action",
            "terms.category",
            "terms.expires_at"
        )
        .withColumn("moment", 2 * F.unix_micros("listed_at"))
        .withColumn("depth", F.struct(*_host_and_path_depths()))
        .withColumn("entry", F.monotonically_increasing_id())
    )
    return save_scratch(_with_rule_id(changelog), labels=F.collect_set("depth.labels"))


def _with_versions(events: DataFrame) -> DataFrame:
    """Add ``version``, the count of the rule's entries before each event's ``moment``.

    ``moment`` is even for entries and odd for fetches, so an entry also applies to fetches with the
    same timestamp.
    """
    is_entry = (F.col("moment") % 2 == 0).cast("int")
    return materialize(
        with_prior_sums(events, events, _RULE_ID_COLUMNS, "moment", version=is_entry)
    )


def _close_intervals(changelog: DataFrame) -> DataFrame:
    """Add ``valid_to``, the earlier of each version's expiry and the start of the next version."""
    next_versions = changelog.selectExpr(
        *_RULE_ID_COLUMNS, "version - 1 AS version", "listed_at AS replaced"
    )
    joined = lookup(changelog, next_versions, [*_RULE_ID_COLUMNS, "version"])
    return joined.withColumn("valid_to", F.least("replaced", "expires_at"))


def _is_active_at(timestamp: Column) -> Column:
    """Check whether an interval blocks or allows at ``timestamp``, assuming it has started."""
    return (F.col("action") != REMOVE) & (
        F.isnull("valid_to") | (timestamp < F.col("valid_to"))
    )


def _find_candidate_rules(fetches: DataFrame, changelog: Scratch) -> DataFrame:
    """Pair each ``fetch`` and its timestamp with the ids of the rules that could match it.

    Hosts are matched first, and path prefixes are generated only at the depths listed for a
    matching host. The exploded rows carry only numbers and hashes, never the URL.
    """
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    rule_depths = F.lit(changelog.measures["labels"]).cast("ARRAY<INT>")
    suffix_depths = _evaluate_once(
        _host_and_path_depths()[0],
        lambda n_labels: F.filter(rule_depths, lambda depth: depth <= n_labels),
    )
    suffixes = fetches.withColumn("labels", F.explode(suffix_depths))
    rules_by_host = changelog.rows.groupBy(F.xxhash64("host").alias("site"))
    path_depths = rules_by_host.agg(F.collect_set("depth.segments").alias("cuts"))
    hashed = suffixes.select(
        "fetch",
        "labels",
        _host_and_path_depths()[1],
        F.xxhash64(host_suffix).alias("site"),
    )
    match_depths = F.expr(
        "struct(labels, filter(cuts, cut -> cut <= segments) AS cuts)"
    )
    matched = lookup(hashed, path_depths, "site", "inner").groupBy("fetch")
    candidates = (
        fetches.join(matched.agg(F.collect_list(match_depths).alias("hosts")), "fetch")
        .select("*", F.inline("hosts"))
        .withColumn("cut", F.explode("cuts"))
        .withColumns(
            {"host": host_suffix, "path": F.expr("substring_index(path, '/', cut)")}
        )
    )
    return _with_rule_id(candidates).select("fetch", "fetched_at", *_RULE_ID_COLUMNS)


def _join_rules_as_of(fetches: DataFrame, changelog: DataFrame) -> DataFrame:
    """As-of join each (fetch, rule) pair to the rule's interval that is active at ``fetched_at``."""
    changelog = changelog.drop(*_RULE_COLUMNS, "category")
    matched = semi_join(fetches, changelog, *_RULE_ID_COLUMNS)
    matched = materialize(
        matched.withColumn("moment", 2 * F.unix_micros("fetched_at") + 1)
    )
    events = _with_versions(union_all([changelog, matched]))
    is_fetch = F.isnotnull("fetch")
    intervals = _close_intervals(
        events.filter(~is_fetch).select(*changelog.columns, "version")
    )
    fetch_versions = events.filter(is_fetch).select(
        *fetches.columns, F.expr("version - 1 AS version")
    )
    return lookup(fetch_versions, intervals, [*_RULE_ID_COLUMNS, "version"]).filter(
        _is_active_at(F.col("fetched_at"))
    )
