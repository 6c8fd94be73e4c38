"""Judge captured pages by the URL list entries that were active when they were fetched.

List changes are dated: an entry is added, changed or removed at a time.
They become validity intervals, and each capture meets the intervals of its
own host, parent domains and path prefixes that hold at its fetch time.

Only equality on a pattern with a time range is joined, so Spark can split
hot hosts; a pattern's intervals don't overlap, so a capture meets at most one
per list and pattern.

Defined cases: captures without a URL, host or fetch time get no entry and are
allowed; of entries active together the longest pattern decides, then a block
before an allowance, then the list's name; repeated captures get the same
verdict; of changes to one pattern at the same time the block wins; case counts in
paths, but not in hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.staging import Stage

ALLOW, BLOCK, REMOVE = "allow", "block", "remove"


def patterns(url: Column) -> Column:
    """Every pattern that covers ``url``: parent domains, the host and its path prefixes, lower-cased host first."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), r"\.$", "")
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes))).otherwise(F.array().cast("array<string>"))


def entry(pattern: Column) -> Column:
    """``pattern`` of a list as :func:`patterns` writes it: the host in lower case, the path without empty steps."""
    path = F.regexp_replace(F.regexp_replace(F.regexp_extract(pattern, r"(?s)/.*", 0), "/+", "/"), r"/\z", "")
    return F.concat(F.lower(F.regexp_extract(pattern, r"^[^/]*", 0)), path)


def intervals(changes: DataFrame) -> DataFrame:
    """Validity intervals of dated list changes.

    ``changes`` has ``list_name``, ``pattern``, ``action`` (allow, block or
    remove) and ``changed_at``. Each change holds until the pattern's next one.
    """
    single = (
        changes.where("pattern is not null and changed_at is not null")
        .groupBy("list_name", entry(F.col("pattern")).alias("pattern"), "changed_at")
        .agg(F.max(F.struct((F.col("action") == BLOCK).alias("first"), "action"))["action"].alias("action"))
    )
    later = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return single.withColumn("until", F.lead("changed_at").over(later)).where(F.col("action") != REMOVE)


def judge(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``allowed`` and the deciding ``list_name``, ``pattern`` and ``listed_at`` to every capture."""
    stage = Stage(captures.sparkSession, "url_lists")
    entries = stage.save(intervals(changes), "intervals")
    added = ["allowed", "list_name", "pattern", "listed_at"]
    rows = captures.drop(*added)
    asked = rows.select(rows[url].alias("__url"), rows[fetched_at].alias("__at")).distinct()
    keys = asked.select("__url", "__at", F.explode(patterns(F.col("__url"))).alias("__pattern"))
    holds = (F.col("changed_at") <= F.col("__at")) & (F.col("until").isNull() | (F.col("__at") < F.col("until")))
    met = keys.join(entries, (F.col("__pattern") == F.col("pattern")) & holds)
    order = F.struct(F.length("pattern").alias("size"), (F.col("action") == BLOCK).alias("block"), "list_name", "pattern", "changed_at")
    best = stage.save(met.groupBy("__url", "__at").agg(F.max(order).alias("__best")), "verdicts")
    found = rows.join(best, (rows[url] == best["__url"]) & (rows[fetched_at] == best["__at"]), "left")
    b = F.col("__best")
    return found.select(
        *rows.columns,
        (~F.coalesce(b.block, F.lit(False))).alias("allowed"),
        b.list_name.alias("list_name"),
        b.pattern.alias("pattern"),
        b.changed_at.alias("listed_at"),
    )
