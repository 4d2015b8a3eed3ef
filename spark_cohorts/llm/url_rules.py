"""Allow and block rules on hosts and paths, applied by a sort-merge range join.

A host is keyed by its labels in reverse (`a.example.net` becomes `net.example.a.`), which turns
"this host and all its subdomains" into one interval of keys. Pages and rules are cut into the
same key ranges, sorted, and swept together: a stack holds the nested intervals that are open at
the current key.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys drawn for each range when the range bounds are chosen. This affects balance only, never results.
SAMPLE_PER_RANGE = 100


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels in reverse, each followed by a dot; empty for an empty host."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _range_bounds(keyed: DataFrame, ranges: int) -> list[tuple[str, int]]:
    """Bounds that cut the sorted (key, salt) pairs into about equal ranges, from a bounded sample."""
    drawn = keyed.select("key", "salt").orderBy(F.xxhash64("salt"), "key").limit(ranges * SAMPLE_PER_RANGE).collect()
    drawn = sorted((r.key, r.salt) for r in drawn)
    return sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match sorted rows of one partition; each open interval is (range, key, {path: verdict}, path lengths)."""
    stack: list[tuple[int, str, dict[str, str], set[int]]] = []
    for batch in batches:
        at, found, verdicts = [], [], []
        rows = zip(batch["range_id"], batch["key"], batch["is_page"], batch["path"], batch["verdict"])
        for i, (part, key, is_page, path, verdict) in enumerate(rows):
            while stack and not (stack[-1][0] == part and key.startswith(stack[-1][1])):
                stack.pop()
            if not is_page:
                if not stack or stack[-1][1] != key:
                    stack.append((part, key, {}, set()))
                paths = stack[-1][2]
                stack[-1][3].add(len(path))
                paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict
                continue
            rule, outcome = None, None
            for _, rule_key, paths, lengths in reversed(stack):
                fits = [n for n in lengths if n <= len(path) and path[:n] in paths]
                if fits:
                    prefix = path[: max(fits)]
                    rule, outcome = ".".join(reversed(rule_key[:-1].split("."))) + prefix, paths[prefix]
                    break
            at.append(i)
            found.append(rule)
            verdicts.append(outcome)
        pages = batch.iloc[at][["page_id", "host", "path"]].reset_index(drop=True)
        yield pages.assign(rule=pd.Series(found, dtype=object), verdict=pd.Series(verdicts, dtype=object))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`page_id`, `host`, `path`, the winning `rule` (null if none fits) and the `verdict` for every page.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule fits its host and all
    subdomains when the page's path starts with the rule's. The longest host wins, then the longest
    path; of equal rules a blocking one wins. Rules with a null or empty host fit nothing, and a
    null rule path counts as empty. A page without a rule gets `default`. A null url, or one
    without `://`, has an empty host and path. Repeated pages are judged each; other columns are
    not read.
    """
    spark = pages.sparkSession
    keyed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = keyed.withColumns({"key": host_key(F.col("host")), "salt": F.xxhash64("page_id", "path")})
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(keyed, ranges)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, salt: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, x) for x in zip(key, salt)], dtype="int32")

    # A rule is copied to each range that its interval [key, key with "." raised to "/") touches.
    # Only intervals that contain a range bound get copies, so there are few.
    lowest = F.lit(-(2**63)).cast("long")
    spans = (
        rules.where(F.coalesce(F.col("host"), F.lit("")) != "")
        .select(host_key(F.translate("host", UPPER, LOWER)).alias("key"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .withColumn("last_key", F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/")))
        .withColumn("range_id", F.explode(F.sequence(range_of("key", lowest), range_of("last_key", lowest))))
    )
    rule_rows = spans.select(
        "range_id", "key", F.lit(False).alias("is_page"), F.lit(0).cast("long").alias("salt"),
        F.lit(None).cast(keyed.schema["page_id"].dataType).alias("page_id"), F.lit(None).cast("string").alias("host"), "path", "verdict",
    )
    page_rows = keyed.select(
        range_of("key", "salt").alias("range_id"), "key", F.lit(True).alias("is_page"), "salt",
        "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    page_type = keyed.schema["page_id"].dataType.simpleString()
    return (
        page_rows.unionByName(rule_rows)
        .repartitionById(ranges, F.col("range_id"))
        .sortWithinPartitions("range_id", "key", "is_page", "salt")
        .mapInPandas(_sweep, f"page_id {page_type}, host string, path string, rule string, verdict string")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )
