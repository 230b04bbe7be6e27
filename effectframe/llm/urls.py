"""URL filtering with a small set of host and path rules and an arbitrarily large blocklist.

The blocklist is prefiltered with a blocked Bloom filter, which stores all bits of a URL in one 512-bit block, one bit
per 64-bit lane (Putze, Sanders and Singler, 2007). The filter is a table of blocks, sized to be broadcast. URLs that it
rules out skip the shuffle; possible matches go through an exact join with the blocklist to remove false positives.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    try_url_decode,
    when,
    xxhash64,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.columns import PassthroughColumns, text_or_empty
from effectframe.operators.joins import Lookup, broadcast_limit, join_lookups
from effectframe.storage.scratch import (
    FIELD_BYTES,
    ROW_OVERHEAD_BYTES,
    SizedDataFrame,
    stage,
)

LANE_COLUMNS = tuple(f"lane_{lane}" for lane in range(8))
BLOCK_BITS = 64 * len(LANE_COLUMNS)
_BLOCK_ROW_BYTES = ROW_OVERHEAD_BYTES + FIELD_BYTES * (len(LANE_COLUMNS) + 1)

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Blocklist:
    """The distinct canonical URLs of a blocklist and the non-empty blocks of their Bloom filter."""

    urls: SizedDataFrame
    blocks: SizedDataFrame
    n_blocks: int


def build_blocklist(
    blocked_urls: DataFrame, url_column: str = "url", bits_per_url: float = 16
) -> Blocklist:
    """Build a blocklist and its Bloom filter from a DataFrame of URLs.

    Nulls, duplicates and URLs without a host are ignored, and empty input blocks nothing. The filter size is capped at
    the broadcast limit, so a larger blocklist only sends more false positives to the exact join.
    """
    canonical_urls = _parse_urls(
        blocked_urls.select(text_or_empty(url_column).alias("url"))
    ).select("canonical_url")
    urls = stage(canonical_urls.dropna().distinct())
    max_blocks = broadcast_limit(blocked_urls.sparkSession) // _BLOCK_ROW_BYTES
    n_blocks = max(
        min(math.ceil(urls.n_rows * bits_per_url / BLOCK_BITS), max_blocks), 1
    )
    lane_aggs = [bit_or(mask).alias(lane) for lane, mask in _bloom_bit_masks().items()]
    return Blocklist(
        urls,
        stage(
            urls.frame.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(
                *lane_aggs
            )
        ),
        n_blocks,
    )


def classify_urls(
    pages: DataFrame,
    blocklist: Blocklist,
    rules: Sequence[UrlRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add an allow or block ``verdict`` to ``pages`` from the longest matching rule, falling back to the blocklist.

    Also adds ``host`` (after the first ``://``, with A-Z lowercased) and ``path`` as used for rule matching, ``rule``,
    ``canonical_url``, ``maybe_listed`` (the Bloom filter result) and ``listed`` (the exact result). Block rules win
    ties between rules of equal length. The id column is only used to mitigate skew from very frequent URLs.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Long URLs are not truncated and take
    O(n log n) time in their number of parts. All rows are returned, including duplicates, and empty input produces
    empty output. Existing columns with the same names as the added ones are replaced.
    """
    passthrough = PassthroughColumns(
        pages, id=text_or_empty(id_column), url=text_or_empty(url_column)
    )
    parsed = _parse_urls(passthrough.frame).withColumn(
        "block", _bloom_block_index(blocklist.n_blocks)
    )
    all_bits_set = reduce(
        and_,
        (col(lane).bitwiseAND(mask) != 0 for lane, mask in _bloom_bit_masks().items()),
    )
    probed = parsed.join(broadcast(blocklist.blocks.frame), "block", "left")
    prefiltered = probed.withColumn(
        "maybe_listed", col("canonical_url").isNotNull() & all_bits_set.eqNullSafe(True)
    )
    exact_lookup = Lookup(
        ("canonical_url",), blocklist.urls.project("canonical_url", "true AS listed")
    )
    verified = join_lookups(
        prefiltered.drop("block", *LANE_COLUMNS),
        exact_lookup,
        only=col("maybe_listed"),
        spread_by=("id",),
    )

    with_rules = verified.withColumns(
        {"fit": _longest_matching_rule(rules), "listed": col("listed").eqNullSafe(True)}
    )
    verdict = when(coalesce("fit.allow", ~col("listed")), "allow").otherwise("block")
    classified = with_rules.withColumns({"rule": col("fit.name"), "verdict": verdict})
    return passthrough.restore(
        classified,
        "host",
        "path",
        "rule",
        "verdict",
        "canonical_url",
        "maybe_listed",
        "listed",
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``canonical_url``. The canonical URL is null if there is no host.

    Canonicalization drops the parts that do not identify the page: scheme, user info, ``www.``, default port, fragment
    and tracking parameters. It also sorts query parameters, percent-decodes the path, and resolves empty, ``.`` and
    ``..`` path segments.
    """
    host, path, query = (
        regexp_extract("url", _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = with_columns_computed_once(urls, host=host, path=path, query=query)
    canonical_host = regexp_replace(
        substring_index(trim("host"), "@", -1), r"^www\.|\.?(:(80|443)?)?$", ""
    )
    decoded_path = coalesce(
        try_url_decode(replace(col("path"), lit("+"), lit("%2B"))), "path"
    )
    parsed = _with_path_segments(parsed, trim(decoded_path))
    query_params = F.filter(
        split(trim("query"), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    canonical_url = when(
        col("host") != "",
        concat_ws("?", concat_ws("/", canonical_host, "segments"), sorted_query),
    )
    return with_columns_computed_once(parsed, canonical_url=canonical_url).drop(
        "url", "query", "segments"
    )


def _with_path_segments(df: DataFrame, path: Column) -> DataFrame:
    """Add ``segments``, the path segments that remain after resolving ``..``, without repeated array copies.

    If the k-th named segment is at index i, it is preceded by i - k ``..`` segments and so has depth 2k - i. It is
    retained if it is the last named segment at that depth and its depth is less than the final depth of the path.
    """
    raw_segments = col("steps")
    named_segments = col("names")
    indexed = transform(
        raw_segments, lambda segment, i: struct(segment.alias("name"), i.alias("i"))
    )
    with_depth = transform(
        F.filter(indexed, lambda segment: segment["name"] != ".."),
        lambda segment, k: struct(
            (2 * k - segment["i"]).alias("depth"),
            k.alias("k"),
            segment["name"].alias("name"),
        ),
    )
    split_df = with_columns_computed_once(
        df, steps=array_remove(array_remove(split(path, "/"), ""), ".")
    )
    depth_df = with_columns_computed_once(
        split_df, names=when(array_contains(raw_segments, ".."), sort_array(with_depth))
    )

    def is_retained(segment: Column, index: Column) -> Column:
        is_last_at_depth = ~get(named_segments, index + 1)["depth"].eqNullSafe(
            segment["depth"]
        )
        return is_last_at_depth & (
            segment["depth"] < 2 * size(named_segments) - size(raw_segments)
        )

    return depth_df.withColumn(
        "segments",
        coalesce(F.filter(named_segments, is_retained)["name"], raw_segments),
    ).drop("steps", "names")


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("canonical_url"), lit(n_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return the URL's single-bit mask for each lane, using six bits of a second hash per lane."""
    hash_expr = "xxhash64(xxhash64(canonical_url))"
    return {
        lane: expr(f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))")
        for i, lane in enumerate(LANE_COLUMNS)
    }


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.allow).alias("allow")),
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.allow, rule.name)
    )
    return coalesce(
        *map(match_rule, by_precedence),
        lit(None).cast("struct<name: string, allow: boolean>"),
    )
