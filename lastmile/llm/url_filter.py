"""Judge web addresses by host and path rules and by a list of addresses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.columns import LOWER, UPPER

KEYS_PER_BLOCK = 16
WORDS_PER_BLOCK = 4
#: A filter of at most this many blocks (about 40 bytes each) is sent to all executors.
BROADCAST_BLOCKS = 500_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query, fragment or end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to the query, fragment or end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for the addresses of a page: no scheme, port, ``www.``, query, fragment, ``.html`` or final slash."""
    host = F.regexp_replace(host_of(url), r"^www\.|:[0-9]*$", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"(/index)?\.html?$|/+$", ""))


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the key's block."""
    spread = F.xxhash64(F.lit("bits"), key)
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS_PER_BLOCK)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A verdict for every page: that of the longest rule that fits, else ``block`` if its address is listed.

    ``pages`` has ``page_id`` and ``url``, ``listed`` has ``url``; ``rules`` are
    (verdict, host, path).  A rule fits its host and all subdomains when the
    page's path starts with the rule's.  Listed addresses, in canonical form,
    set bits in a blocked Bloom filter.  Pages that the filter lets through are
    compared with the list itself, so that no false hit remains; all other
    pages never meet it.

    Returns (page_id, host, path, rule, verdict, listed), one row per page.  A
    null address, or one without ``://``, has an empty host and path, and is
    never listed.
    """
    keys = listed.select(canonical(F.col("url")).alias("key")).where("key <> ''").distinct()
    blocks = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    block = lambda key: F.pmod(F.xxhash64(key), F.lit(blocks))
    words = [f"word_{i}" for i in range(WORDS_PER_BLOCK)]
    bloom = keys.groupBy(block(F.col("key")).alias("block")).agg(
        *[F.bit_or(bit).alias(word) for word, bit in zip(words, _bits(F.col("key")), strict=True)]
    )
    if blocks <= BROADCAST_BLOCKS:
        bloom = F.broadcast(bloom)

    host, path, rule, verdict = F.col("host"), F.col("path"), F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule, verdict = F.when(fits, rule_host + rule_path).otherwise(rule), F.when(fits, said).otherwise(verdict)
    url = F.col("url")
    judged = (
        pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("key"))
        .withColumns({"rule": rule, "ruled": verdict, "block": block(F.col("key"))})
        .join(bloom, "block", "left")
    )
    held = reduce(and_, [F.col(w).bitwiseAND(bit) == bit for w, bit in zip(words, _bits(F.col("key")), strict=True)])
    judged = judged.withColumn("possible", F.coalesce(held, F.lit(False))).drop("block", *words)
    hits = judged.where("possible").join(keys.withColumn("listed", F.lit(True)), "key", "left")
    both = hits.unionByName(judged.where(~F.col("possible")).withColumn("listed", F.lit(False)))
    return both.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
