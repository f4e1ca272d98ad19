"""Judge web addresses by rules and by a list of blocked addresses.

A rule names a domain and the beginning of a path; it fits the domain's own
host and all its subdomains, and the longest fitting rule decides. Addresses
without a rule are looked up in the blocked list: its 64-bit xxhash digests
are sorted into memory-mapped arrays, probed by binary search, and a hit
counts only when the stored address is the same text.

The list may be as long as the addresses themselves. Both are dealt into
shards by digest, which spreads them evenly, and every distinct address is
probed once however many pages bear it.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"://([^/?#]*)([^?#]*)"
SHARD_ROWS = 500_000


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the path, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, NULL without one.

    ``rules`` are pairs of verdict and ``domain/path``, a few dozen at most.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, start = text.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _probe(key: tuple, asked: pa.Table, listed: pa.Table) -> pa.Table:
    """The addresses of ``asked`` that are in ``listed``; both have columns shard, digest and address."""
    if not len(asked) or not len(listed):
        return asked.select(["address"]).slice(0, 0)
    digests = listed["digest"].to_numpy()
    order = np.argsort(digests, kind="stable")
    with tempfile.TemporaryDirectory() as folder:
        path = os.path.join(folder, "digests")
        digests[order].tofile(path)
        keys = np.memmap(path, dtype=np.int64, mode="r")
        wanted = asked["digest"].to_numpy()
        first, after = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        del keys
    found = np.zeros(len(asked), dtype=bool)
    step = 0
    while (open_ := np.flatnonzero(~found & (first + step < after))).size:
        same = pa.compute.equal(asked["address"].take(pa.array(open_)),
                                listed["address"].take(pa.array(order[first[open_] + step])))
        found[open_] = same.to_numpy(zero_copy_only=False)
        step += 1
    return asked.select(["address"]).filter(pa.array(found))


def listed_addresses(addresses: DataFrame, blocked: DataFrame) -> DataFrame:
    """The distinct addresses that are in the list ``blocked``; both have one column address."""
    sides = [stored(df.select("address").dropna().distinct(), "addresses") for df in (addresses, blocked)]
    shards = 1 + max(df.count() for df in sides) // SHARD_ROWS
    asked, listed = (df.select(F.pmod(F.xxhash64("address", F.lit(1)), F.lit(shards)).alias("shard"),
                               F.xxhash64("address").alias("digest"), "address").groupBy("shard") for df in sides)
    return asked.cogroup(listed).applyInArrow(_probe, "address string")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page (page_id, url).

    ``blocked`` lists addresses: a host stands for itself and its subdomains,
    a host with a path for that page alone. The verdict without a rule is
    ``block`` for listed addresses, else ``allow``. NULL urls and those
    without ``://`` have an empty host and path and are allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, decided = longest_rule(F.col("host"), F.col("path"), rules)
    judged = split.select("*", rule.alias("rule"), decided.alias("decided"),
                          F.concat("host", "path").alias("page"))
    open_pages = judged.filter("decided is null and host != ''")
    labels = F.split("host", r"\.")
    domains = open_pages.select("host").distinct().select(
        "host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
            F.slice(labels, i, F.size(labels)), "."))).alias("address"))
    found = stored(listed_addresses(domains.select("address").union(open_pages.select("page")), blocked), "listed")
    bad_hosts = stored(domains.join(found, "address").select(F.col("host").alias("bad_host")).distinct(), "bad_hosts")
    bad_pages = found.select(F.col("address").alias("bad_page"))
    return (judged.join(bad_hosts, F.col("host") == F.col("bad_host"), "left")
            .join(bad_pages, F.col("page") == F.col("bad_page"), "left")
            .select("page_id", "host", "path", "rule", F.coalesce(
                "decided", F.when(F.coalesce("bad_host", "bad_page").isNotNull(), "block").otherwise("allow"))
                    .alias("verdict")))
