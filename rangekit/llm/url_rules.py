"""Allow and block rules for URLs, looked up through a blocked Bloom filter.

A rule lists a canonical URL: a host and the start of a path.  It fits a page if
the host, or a parent domain of it, followed by a start of the page's path is
that URL.  The filter answers from memory which of these candidates may be
listed; an exact hash join then removes its false positives.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .bloom import build_filter, may_contain


def url_host(url: str) -> Column:
    """Host after the first ``://`` in lower case (A-Z); empty without one."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """Path after the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has columns ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains if the page's path starts with the rule's; the longest
    rule wins, then the one with the longer host.  Pages without a fitting rule
    have a null rule and the default verdict; null or malformed URLs have an
    empty host and path.  Columns of these names are replaced.
    """
    listed = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
              .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict")
              .groupBy("rule").agg(F.max(F.struct("host_length", "verdict")).alias("r")))
    lengths = [r[0] for r in rules.filter("path IS NOT NULL").select(F.length("path")).distinct().collect()]
    shared = pages.sparkSession.sparkContext.broadcast(build_filter(listed.select(F.xxhash64("rule").alias("h"))))

    @arrow_udf("array<boolean>")
    def possible(hashes: pa.Array) -> pa.Array:
        found = may_contain(shared.value, hashes.flatten().to_numpy(zero_copy_only=False).astype(np.uint64))
        sizes = np.concatenate([[0], np.cumsum(hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), pa.array(found))

    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                                  lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    candidates = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)}).drop("rule", "verdict")
    # Each distinct URL is decided once, however many pages repeat it.
    hits = (judged.select("host", "path").distinct().withColumn("c", candidates)
            .withColumn("m", possible(F.transform("c", lambda k: F.xxhash64(k))))
            .select("host", "path", F.explode(F.arrays_zip("c", "m")).alias("k")).filter("k.m")
            .select("host", "path", F.col("k.c").alias("rule")))
    decided = (hits.join(listed, "rule").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("n"), F.col("r.host_length"), "rule",
                                   F.col("r.verdict").alias("verdict"))).alias("__best")))
    return (judged.join(decided, ["host", "path"], "left")
            .withColumn("rule", F.col("__best.rule"))
            .withColumn("verdict", F.coalesce("__best.verdict", F.lit(default))).drop("__best"))
