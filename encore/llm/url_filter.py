"""Judge urls against a list of host and path rules kept as a sorted digest array.

Every rule is a host with a path prefix.  The filter stores the 64-bit xxhash
of each rule in one sorted array, and the rules' full strings beside it.  For
a url, the host and each of its parent domains are combined with each prefix
of the path that has the length of some rule's path.  The digests of all these
are looked up by binary search, a whole Arrow batch at once, and a hit counts
only if the stored string is the same.

The two files go to the executors with Spark's file distribution and are
memory-mapped there, so the workers of a machine share one copy.
"""

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_RULES = 20_000_000  # about 1 GB of files for each machine; a longer list is refused

#: Action, rule: sections of sites that are wanted or not.
SECTION_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Names a text file, or a folder of them, with one host to block on each line.
BLOCKED_HOSTS_CONF = "spark.encore.blockedHosts"
#: Examples of advertising, gambling, pills, link farms and adult content, blocked if the session names no list.
BLOCKED_HOSTS = tuple(f"{site}.example.{top}" for top in ("com", "net", "org")
                      for site in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"))


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


class DigestTable:
    """Rules by digest.  ``find`` looks many strings up at once."""

    def __init__(self, digests: np.ndarray, ends: np.ndarray, strings: np.ndarray):
        self.digests, self.ends, self.strings = digests, ends, strings

    @staticmethod
    def write(folder: str, name: str, entries: list[str]) -> list[str]:
        """Write the files of a table; ``entries`` are distinct."""
        data = [e.encode("utf-8", "surrogatepass") for e in entries]
        digests = np.array([xxhash.xxh64_intdigest(e) for e in data], np.uint64)
        order = np.argsort(digests, kind="stable")
        ends = np.cumsum([0, *(len(data[i]) for i in order)]).astype(np.int64)
        strings = np.frombuffer(b"".join(data[i] for i in order) or b"\0", np.uint8)
        paths = []
        for part, array in (("digests", digests[order]), ("ends", ends), ("strings", strings)):
            paths.append(os.path.join(folder, f"{name}-{part}.npy"))
            np.save(paths[-1], array)
        return paths

    @classmethod
    def open(cls, paths: list[str]) -> "DigestTable":
        """Map the files into memory; nothing is read until it is needed."""
        return cls(*(np.load(p, mmap_mode="r") for p in paths))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """For every key, whether it is in the table."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        found = np.zeros(len(keys), bool)
        for i in np.flatnonzero(self.digests[np.minimum(at, max(0, len(self.digests) - 1))] == digests) if len(self.digests) else ():
            j = at[i]
            while j < len(self.digests) and self.digests[j] == digests[i] and not found[i]:  # digests can collide
                found[i] = self.strings[self.ends[j]:self.ends[j + 1]].tobytes() == keys[i]
                j += 1
        return found


def _candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Strings that a fitting rule can have, longest first, then the host and its parent domains."""
    labels = host.split(".")
    hosts = [h for i in range(len(labels)) if (h := ".".join(labels[i:]))]
    return sorted((h + path[:n] for h in hosts for n in lengths if n <= len(path)), key=len, reverse=True) + hosts


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], blocked_hosts: Iterable[str] = (),
               url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` are (action, host and path prefix).  A rule fits its host and
    all subdomains if the url's path starts with its path; the longest fitting
    rule decides.  Without one, ``rule`` is null and the url is blocked if its
    host or a parent domain is in ``blocked_hosts``, else allowed.  A null url
    and one without ``://`` have an empty host and path and are allowed.
    """
    actions = {rule: action for action, rule in rules}
    lengths = sorted({len(r) - r.index("/") for r in actions})
    by_action = {a: sorted(r for r in actions if actions[r] == a) for a in ("allow", "block")}
    by_action["listed"] = sorted(set(blocked_hosts))
    if (n := sum(map(len, by_action.values()))) > MAX_RULES:
        raise ValueError(f"{n} rules; the limit is {MAX_RULES}")
    name = f"url-rules-{uuid.uuid4().hex}"  # a session takes each file name once
    spark = pages.sparkSession
    files = {}
    folder = tempfile.mkdtemp(prefix="encore-url-rules-")
    for action, own in by_action.items():
        files[action] = [os.path.basename(p) for p in DigestTable.write(folder, f"{name}-{action}", own)]
        for file in files[action]:
            spark.sparkContext.addFile(os.path.join(folder, file))

    def judge(batches):
        tables = {a: DigestTable.open([SparkFiles.get(f) for f in own]) for a, own in files.items()}
        for batch in batches:
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(batch["host"], batch["path"])):
                own = _candidates(host, path, lengths)
                keys += own
                owner += [i] * len(own)
            encoded = [k.encode("utf-8", "surrogatepass") for k in keys]
            rule, verdict = [None] * len(batch), ["allow"] * len(batch)
            found = {a: table.find(encoded) for a, table in tables.items()}
            for k in np.flatnonzero(found["listed"]):
                verdict[owner[k]] = "block"
            for k in np.flatnonzero(found["allow"] | found["block"]):
                if rule[owner[k]] is None:  # the longest comes first
                    rule[owner[k]], verdict[owner[k]] = keys[k], "allow" if found["allow"][k] else "block"
            yield pd.DataFrame({"page_id": batch["page_id"], "host": batch["host"], "path": batch["path"],
                                "rule": pd.Series(rule, dtype=object), "verdict": verdict})

    parts = pages.select("page_id", url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def blocked_hosts(spark: SparkSession) -> Iterable[str]:
    """The hosts in the list that the session names, else BLOCKED_HOSTS."""
    path = spark.conf.get(BLOCKED_HOSTS_CONF, None)
    if not path:
        return BLOCKED_HOSTS
    hosts = spark.read.text(path).select(_lower(F.regexp_replace("value", r"\s", "")).alias("host")).where("host != ''").distinct()
    return (row["host"] for row in hosts.limit(MAX_RULES + 1).toLocalIterator())  # one too many is refused later


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by the section rules and the list of blocked hosts."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), SECTION_RULES, blocked_hosts(spark))
