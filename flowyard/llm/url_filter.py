"""URL filtering: host and path rules first, then a list of blocked addresses.

The list is held twice: as a blocked Bloom filter, in which all bits of an
address lie in one small block, and as the addresses themselves.  A page
looks at one block of the filter.  Only pages that pass it take part in the
hash join with the addresses, which removes the filter's false positives.
All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Host suffix, path prefix and verdict of each rule.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_LANES = 4  # 64-bit words in a block of the filter
_BITS_PER_ADDRESS = 16
_BROADCAST_BYTES = 64 * 1024 * 1024
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for an address: no scheme, ``www.``, default port, trailing
    slash, query or fragment.  Null when the url names no host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r":(80|443)\z", ""), r"\Awww\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/++\z", "")))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    A rule fits its host and every subdomain of it, if the path starts with its path.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        chosen = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(chosen)
    return chosen


def _lane_masks(address: Column) -> list[Column]:
    """Two bits in each 64-bit word of the address's block."""
    bits, one = F.xxhash64(address, F.lit("bits")), F.lit(1).cast("bigint")

    def bit(shift: int) -> Column:
        place = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", one, place)

    return [bit(12 * lane).bitwiseOR(bit(12 * lane + 6)) for lane in range(_LANES)]


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """One row per block in use: its number and its words of bits."""
    masks = [m.alias(f"lane{k}") for k, m in enumerate(_lane_masks(F.col("address")))]
    return addresses.select(F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block"), *masks) \
        .groupBy("block").agg(*[F.bit_or(f"lane{k}").alias(f"lane{k}") for k in range(_LANES)])


def judge_urls(pages: DataFrame, listed: DataFrame, *, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict, listed.  A rule decides where
    one fits; otherwise an address on the list (``listed``: url) is blocked and
    any other allowed.  A null url, or one without a host, fits no rule, is on
    no list, and is allowed.  Repeated pages and repeated list entries are fine.
    """
    blocked = listed.select(canonical(F.col("url")).alias("address")).dropna().distinct()
    blocks = max(1, blocked.count() * _BITS_PER_ADDRESS // (64 * _LANES))
    bloom = bloom_filter(blocked, blocks)
    if blocks * 8 * (_LANES + 1) <= _BROADCAST_BYTES:
        bloom = F.broadcast(bloom)

    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                          canonical(url).alias("address")) \
        .withColumn("decision", rule_for(F.col("host"), F.col("path"), rules)) \
        .withColumn("block", F.pmod(F.xxhash64("address"), F.lit(blocks)))
    passes = F.col("address").isNotNull()
    for lane, mask in enumerate(_lane_masks(F.col("address"))):
        passes &= F.coalesce(F.col(f"lane{lane}"), F.lit(0)).bitwiseAND(mask) == mask
    probed = judged.join(bloom, "block", "left").withColumn("possible", passes)

    exact = blocked.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    possible = probed.filter("possible").join(exact, "address", "left")
    columns = ["page_id", "host", "path", F.col("decision.rule").alias("rule")]
    on_list = F.coalesce("listed", F.lit(False))
    verdict = F.coalesce(F.col("decision.verdict"), F.when(on_list, "block").otherwise("allow")).alias("verdict")
    others = probed.filter(~F.col("possible")).withColumn("listed", F.lit(False))
    return possible.select(*columns, verdict, on_list.alias("listed")) \
        .unionByName(others.select(*columns, verdict, on_list.alias("listed")))
