"""URL filtering by lists as they stood when a page was fetched.

A list is a history: dated entries put a rule on it, as ``block`` or ``allow``, or
take it off.  Each entry holds until the next one for the same rule, which gives
validity intervals.  A capture is looked up under every rule that could cover it:
its host, each parent domain, and each of these hosts' leading path segments.  The
as-of join takes the entry whose interval holds the fetch time; of several rules
the longest decides.

Everything runs in SQL functions.  Defined results: a capture without a URL, host
or fetch time matches nothing and is not blocked; of entries for one rule at the
same time, ``allow`` goes before ``block`` and both before ``remove``; repeated
captures are all returned; a rule without a date is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """``rule``, ``action``, ``since`` and ``until`` (null: still holds) from dated
    entries (rule, action, listed_at)."""
    one = entries.where("rule IS NOT NULL AND listed_at IS NOT NULL AND action IN ('allow', 'block', 'remove')").groupBy(
        F.regexp_replace(F.lower("rule"), r"/+$", "").alias("rule"), "listed_at").agg(F.min("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("rule").orderBy("listed_at"))
    return one.select("rule", "action", F.col("listed_at").alias("since"), following.alias("until")).where("action <> 'remove'")


def covering_rules(url: Column, most_segments: int) -> Column:
    """Every rule that would cover the URL, with up to so many path segments."""
    part = lambda n: F.regexp_extract(F.lower(url), URL, n)
    labels = F.split(F.regexp_replace(part(1), r"\.$", ""), r"\.")
    hosts = lambda ls: F.transform(F.sequence(F.lit(1), F.size(ls)), lambda i: F.array_join(F.slice(ls, i, F.size(ls)), "."))
    segments = F.slice(F.filter(F.split(part(2), "/"), lambda s: s != ""), 1, most_segments) if most_segments else F.array().cast("array<string>")
    paths = lambda ss: F.transform(F.sequence(F.lit(0), F.size(ss)), lambda n: F.concat(F.when(n > 0, "/").otherwise(""), F.array_join(F.slice(ss, F.lit(1), n), "/")))
    every = F.transform(F.array(hosts(labels)), lambda hs: F.flatten(F.transform(paths(segments), lambda p: F.transform(hs, lambda h: F.concat(h, p)))))[0]
    return F.when(part(1) != "", every)


def filter_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Every capture's key, URL and fetch time with ``blocked`` and the deciding
    ``rule``, its ``action`` and ``since`` when it holds."""
    intervals = validity(entries)
    deepest = intervals.agg(F.max(F.size(F.split("rule", "/")) - 1)).first()[0] or 0
    own = ["key", "url", "fetched_at"]
    asked = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("fetched_at")).groupBy(*own).agg(F.count("*").alias("copies"))
    looked_up = asked.withColumn("asked_rule", F.explode_outer(covering_rules(F.col("url"), deepest)))
    # a row that asks for nothing is spread by its key
    place = F.coalesce("asked_rule", F.concat(F.lit("/"), F.xxhash64("key").cast("string")))
    active = (F.col("place") == F.col("rule")) & (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    decided = (
        looked_up.withColumn("place", place).join(intervals, active, "left")
        .groupBy(*own, "copies").agg(F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("length"), "rule", "action", "since"))).alias("by"))
    )
    return decided.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(
        F.col("key").alias(key), F.col("url").alias(url), F.col("fetched_at").alias(fetched_at),
        F.coalesce(F.col("by.action") == "block", F.lit(False)).alias("blocked"), "by.rule", "by.action", "by.since")
