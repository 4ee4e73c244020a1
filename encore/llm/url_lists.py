"""Filtering web captures by lists that change over time.

A list entry is added on one date and may be removed on another. Entries become validity intervals,
and every capture is judged by those in force when it was fetched, so a later change of a list never
rewrites earlier decisions. An entry names a host (which covers its subdomains) or a host with a path
(which covers everything below it).

Defined results: entries without a rule or date are ignored, and of changes at the same moment a
removal wins. An entry that is added again stays listed since its first addition. A capture without URL or time matches nothing. Rows equal in page_id, url and
fetched_at are one capture. Without entries every capture passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_address(url: str | Column) -> Column:
    """Host and path of a URL or rule: no scheme, user, port, query, fragment or closing slash."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"^(?i)[a-z][a-z0-9+.-]*://", ""), r"[?#][\s\S]*$", "")
    host = F.regexp_replace(F.lower(F.substring_index(rest, "/", 1)), r"^.*@|\.?(:[0-9]*)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/[\s\S]*)$", 1), r"/+$", "")
    return F.concat(host, path)


def covering_rules(address: str | Column) -> Column:
    """Every rule that covers an address: its parent domains, and its host with each leading path."""
    address = F.col(address) if isinstance(address, str) else address
    labels = F.split(F.substring_index(address, "/", 1), r"\.")
    parts = F.split(address, "/")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated changes (rule, category, action `add` or `remove`, listed_at) into intervals.

    Returns rule, category, valid_from and valid_to (null while in force).
    """
    changes = entries.select(
        plain_address("rule").alias("rule"), "category", F.lower("action").alias("action"), "listed_at"
    ).where("rule <> '' AND listed_at IS NOT NULL AND action IN ('add', 'remove')")
    moments = changes.groupBy("rule", "category", "listed_at").agg(F.max("action").alias("action"))
    of_rule = Window.partitionBy("rule", "category").orderBy("listed_at")
    switches = moments.withColumn("before", F.lag("action").over(of_rule)).where("before IS NULL OR before <> action")
    in_force = switches.withColumn("valid_to", F.lead("listed_at").over(of_rule)).where("action = 'add'")
    return in_force.select("rule", "category", F.col("listed_at").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """For every capture (page_id, url, fetched_at): the most specific entry in force, if any.

    Returns those columns with blocked, rule, category and listed_since.
    """
    key = ["page_id", "url", "fetched_at"]
    tried = captures.select(*key, F.explode_outer(covering_rules(plain_address("url"))).alias("rule"))
    lists = validity_intervals(entries)
    active = (
        (tried["rule"] == lists["rule"])
        & (lists["valid_from"] <= tried["fetched_at"])
        & (lists["valid_to"].isNull() | (tried["fetched_at"] < lists["valid_to"]))
    )
    hit = F.struct(F.length(lists["rule"]).alias("length"), lists["rule"], "category", "valid_from")
    found = tried.join(lists, active, "left").select(*[tried[name] for name in key], F.when(lists["rule"].isNotNull(), hit).alias("hit"))
    best = found.groupBy(*key).agg(F.max("hit").alias("hit"))
    return best.select(
        *key,
        F.col("hit").isNotNull().alias("blocked"),
        "hit.rule",
        "hit.category",
        F.col("hit.valid_from").alias("listed_since"),
    )
