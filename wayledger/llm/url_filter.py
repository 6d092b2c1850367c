"""URL allowlists and blocklists, applied by longest match against a broadcast trie."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    transform,
    when,
)

from wayledger.llm.rows import ascii_lower, pack_rows, unpack_rows
from wayledger.operators.joins import lookup_join

# A trie with this many total rule characters (roughly 100,000 rules) takes about 200 MB in a Python worker.
MAX_TRIE_CHARS = 2_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Fields are in precedence order, so the maximum struct is the best match.
_MATCH_SCHEMA = "length int, host_length int, blocks boolean, rule string"
_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "blocks": pa.bool_(),
        "rule": pa.string(),
    }
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` and the `verdict` (allow or block).

    The host runs from the first `://` to the next `/`, `?` or `#`, is ASCII-lowercased and includes any port or
    user name. The path follows, up to `?` or `#`. Both are empty for a null URL or one without `://`.

    `rules` has `host`, `path` and `verdict`. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. Precedence goes to the longest host plus path, then the longer host, then block over allow.
    Unmatched URLs get a null rule and the `default` verdict. A null rule path is treated as empty, and rules with
    a null host or verdict are ignored. All pages are classified, including duplicates, and empty input gives
    empty output. Other columns are preserved unless they share a name with an output column.

    If the rules total more than `max_trie_chars` characters, a join replaces the broadcast, with the same result.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pack_rows(pages, host=ascii_lower(host), path=path)
    parsed_rules = _parse_rules(rules)
    rule_chars = parsed_rules.agg(F.sum(col("match.length") + 1)).first()[0] or 0
    matched = (_match_in_trie if rule_chars <= max_trie_chars else _match_by_join)(
        parsed_pages, parsed_rules
    )
    verdict = (
        when(col("match.blocks"), "block")
        .when(~col("match.blocks"), "allow")
        .otherwise(default)
    )
    return unpack_rows(
        matched,
        host=col("host"),
        path=col("path"),
        rule=col("match.rule"),
        verdict=verdict,
    )


def _parse_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("A URL rule must allow or block, not "), verdict)
    )
    is_block = when(verdict.isin("allow", "block"), verdict == "block").otherwise(
        verdict_error
    )
    rule_name = concat(host, path)
    match = struct(F.length(rule_name), F.length(host), is_block, rule_name).cast(
        f"struct<{_MATCH_SCHEMA}>"
    )
    valid_rules = rules.filter(isnotnull("host") & verdict.isNotNull())
    return valid_rules.select(
        host.alias("host"), path.alias("path"), match.alias("match")
    )


def _match_in_trie(located: DataFrame, entries: DataFrame) -> DataFrame:
    trie = located.sparkSession.sparkContext.broadcast(_build_trie(entries.collect()))

    @arrow_udf(_MATCH_SCHEMA)
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_find_matching_rules(trie.value, *url), default=None) for url in urls],
            _MATCH_TYPE,
        )

    return located.withColumn("match", longest_match("host", "path"))


def _build_trie(entries: Iterable[Row]) -> dict:
    """Build a trie of nested dicts keyed by reversed host labels, then "/", then complete path segments.

    A rule may end mid-segment, so each node stores its rules' last segments under the key None, grouped by length.
    """
    root = {}
    for host, path, match in entries:
        *segments, last_segment = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), "/", *segments):
            node = node.setdefault(key, {})
        matches_by_prefix = node.setdefault(None, {}).setdefault(len(last_segment), {})
        matches_by_prefix[last_segment] = max(
            tuple(match), matches_by_prefix.get(last_segment, ())
        )
    return root


def _find_matching_rules(root: dict, host: str, path: str) -> Iterator[tuple]:
    host_node, segments = root, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        node = host_node.get("/")
        for segment in segments:
            if node is None:
                break
            for length, matches_by_prefix in node.get(None, {}).items():
                if match := matches_by_prefix.get(segment[:length]):
                    yield match
            node = node.get(segment)


def _match_by_join(located: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each distinct URL to the rules on every host suffix and path prefix that a trie lookup would visit."""
    labels = split("host", r"\.")
    segments = split("path", "/")

    def host_suffix(_: Column, offset: Column) -> Column:
        return F.slice(labels, offset + 1, size(labels))

    def path_prefix(_: Column, length: Column) -> Column:
        return F.slice(segments, 1, length)

    urls = located.select("host", "path").distinct()
    url_keys = urls.withColumn("labels", explode(transform(labels, host_suffix)))
    url_keys = url_keys.withColumn(
        "segments", explode(transform(segments, path_prefix))
    )
    full_segments = F.slice(segments, 1, size(segments) - 1)
    keyed_rules = entries.select(labels, full_segments, "path", "match").toDF(
        "labels", "segments", "prefix", "match"
    )
    matches = url_keys.join(keyed_rules, ["labels", "segments"]).filter(
        startswith("path", "prefix")
    )
    return lookup_join(
        located,
        matches.groupBy("host", "path").agg(F.max("match").alias("match")),
        ["host", "path"],
    )
