"""Judge web addresses by a list of rules for sites and parts of sites.

A rule names a host and the start of a path.  It fits its host and all
subdomains, for addresses whose path starts with the rule's; of several fitting
rules the longest decides.  An address has few possible rules: one for each end
of its host, up to as many labels as the longest listed host has, and each rule
length of its path.  These go through a blocked
Bloom filter of the listed rules first, and only possible hits are joined with
the exact list, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.bloom import build_filter, maybe_in

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null address or one without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _CAPITALS, _SMALL)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: ``<id_col>, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``; hosts are in lower case.  ``rule`` is
    the deciding rule's host and path, or null where none fits; then
    ``verdict`` is ``default``.  A rule listed twice counts with its greater
    verdict, so ``block`` wins over ``allow``.
    """
    host, path = split_url(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    listed = rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("verdict").alias("verdict"))
    listed = listed.filter(F.col("rule_host").isNotNull() & F.col("rule_path").isNotNull())
    key = F.xxhash64("rule_host", "rule_path")
    longest_host = F.max(F.size(F.split("rule_host", r"\.")))
    lengths, labels_listed = listed.agg(F.collect_set(F.length("rule_path")), longest_host).first()  # at most the longest path

    labels = F.split("host", r"\.")
    end_sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(labels_listed or 1)))
    ends = F.transform(end_sizes, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
    possible = (
        judged.select("host", "path")
        .distinct()
        .withColumn("rule_host", F.explode(ends))
        .withColumn("rule_path", F.explode(F.array_distinct(F.array_compact(starts))))
        .withColumn("key", key)
    )
    hits = maybe_in(possible, "key", build_filter(listed.withColumn("key", key), "key")).drop("key")
    longest = F.struct((F.length("rule_host") + F.length("rule_path")), F.length("rule_host"))
    found = (
        hits.join(listed, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), longest).alias("found"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
