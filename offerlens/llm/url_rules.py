"""Allow and block rules for URLs, looked up in a sorted array of digests."""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Seed of the digests; that of Spark's own XXH64 function.
SEED = 42

#: What an entry of the index stands for; an entry can be both a rule and listed.
ALLOW, BLOCK, LISTED = 1, 2, 4


class DigestIndex:
    """Strings and their flags, found by 64-bit digests in memory-mapped files.

    ``keys`` holds the sorted digests.  Entry i has ``flags[i]`` and the full
    string ``strings[ends[i]:ends[i + 1]]``.  Strings that share a digest lie
    side by side.
    """

    PARTS = ("keys", "flags", "ends", "strings")

    def __init__(self, files: dict[str, str]):
        self.keys, self.flags, self.ends, self.strings = (np.load(files[p], mmap_mode="r") for p in self.PARTS)

    @staticmethod
    def write(entries: pa.Table, files: dict[str, str]) -> None:
        """Write a table of ``digest``, ``entry`` and ``flags``, sorted by digest."""
        texts = entries["entry"].cast(pa.large_binary()).combine_chunks()
        np.save(files["keys"], entries["digest"].to_numpy())
        np.save(files["flags"], entries["flags"].to_numpy().astype(np.uint8))
        np.save(files["ends"], np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, np.int64))
        # The end mark keeps the file from being empty, which can't be mapped.
        np.save(files["strings"], np.frombuffer((texts.buffers()[2].to_pybytes() if len(texts) else b"") + b"\n", np.uint8))

    def find(self, probes: list[bytes]) -> np.ndarray:
        """The flags of each probe, 0 for those not in the index.

        One binary search covers all digests; the stored string then confirms each match.
        """
        digests = np.array([xxhash.xxh64_intdigest(p, SEED) for p in probes], np.uint64).view(np.int64)
        at = np.searchsorted(self.keys, digests)
        flags = np.zeros(len(probes), np.uint8)
        left = np.arange(len(probes))
        while len(left := left[at[left] < len(self.keys)]) and len(left := left[self.keys[at[left]] == digests[left]]):
            for i in left:
                if self.strings[self.ends[at[i]] : self.ends[at[i] + 1]].tobytes() == probes[i]:
                    flags[i] = self.flags[at[i]]
            left = left[flags[left] == 0]
            at[left] += 1
        return flags


def blocked_domains() -> list[str]:
    """The entries of ``blocked_domains.txt``, which describes their form."""
    lines = resources.files("offerlens.llm").joinpath("blocked_domains.txt").read_text("utf-8").splitlines()
    entries = [line.strip() for line in lines if line.strip() and not line.startswith("#")]
    return [entry if "/" in entry else f"{entry}/" for entry in entries]


@dataclass(frozen=True)
class Shapes:
    """What the entries look like, so that addresses are probed only for such as could be in the index."""

    labels: list[int]  # numbers of labels in a host
    paths: list[int]  # lengths of a path
    longest: int  # characters of the longest host


def fitting_entries(host: str, path: str, shapes: Shapes) -> list[str]:
    """Every entry that could fit an address, the longest first.

    An entry is a host and the start of a path.  It fits its host and all
    subdomains; ``name.*`` as its host fits ``name`` under any suffix.
    The work grows with the length of the address, however many labels it has.
    """
    if not host:
        return []
    last = host.rsplit(".", max(shapes.labels, default=0))
    hosts = {".".join(last[-n:]) for n in shapes.labels if n < len(last) or host.count(".") == n - 1}
    hosts |= {f"{label}.*" for label in host.split(".")[:-1]}
    return sorted((h + path[:n] for h in hosts if len(h) <= shapes.longest for n in shapes.paths if n <= len(path)), key=len, reverse=True)


def _judge_batches(batches: Iterator[pa.RecordBatch], names: dict[str, str], shapes: Shapes) -> Iterator[pa.RecordBatch]:
    index = DigestIndex({part: SparkFiles.get(name) for part, name in names.items()})
    for batch in batches:
        rules, verdicts = [], []
        for start in range(0, batch.num_rows, 1024):
            some = batch.slice(start, 1024)
            probes = [fitting_entries(h, p, shapes) for h, p in zip(some["host"].to_pylist(), some["path"].to_pylist())]
            flags = iter(index.find([p.encode() for row in probes for p in row]).tolist())
            for row in probes:
                hits = [(p, f) for p in row if (f := next(flags))]
                rule, flag = next(((p, f) for p, f in hits if f & (ALLOW | BLOCK)), (None, BLOCK if hits else ALLOW))
                rules.append(rule)
                verdicts.append("block" if flag & BLOCK else "allow")
        columns = [batch["id"], batch["host"], batch["path"], pa.array(rules, pa.string()), pa.array(verdicts)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "host", "path", "rule", "verdict"])


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, lower)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return host, path


def judge_urls(
    pages: DataFrame, rules: dict[str, str], blocked: DataFrame | Sequence[str] = (), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    ``rules`` maps an entry such as ``example.org/es/`` (host and start of the
    path) to ``allow`` or ``block``; the longest that fits decides.  Without
    one, ``rule`` is null and the page is blocked if an entry of ``blocked``
    fits it, else allowed.  The host ``name.*`` stands for ``name`` under any
    suffix.  ``blocked`` may be a table with the entries in its column ``entry``; missing and repeated ones
    don't count.  A missing URL or one without ``://`` has an empty host and path and fits nothing.  Repeated
    rows stay, an empty table gives an empty result, and other columns are ignored.

    Spark sorts the entries by digest.  They pass the driver as one Arrow table and go to the
    executors once, as files that all tasks of a machine map into memory.
    """
    spark = pages.sparkSession
    named = [(entry, BLOCK if verdict == "block" else ALLOW) for entry, verdict in rules.items()]
    if not isinstance(blocked, DataFrame):
        blocked = spark.createDataFrame([(entry,) for entry in blocked], "entry string")
    entries = spark.createDataFrame(named, "entry string, flags int").union(blocked.select("entry", F.lit(LISTED)))
    entries = entries.where(F.col("entry").contains("/")).groupBy("entry").agg(F.bit_or("flags").alias("flags"))
    host = F.substring_index("entry", "/", 1)
    shapes = entries.agg(
        F.collect_set(F.size(F.split(host, "[.]"))), F.collect_set(F.length("entry") - F.length(host)), F.max(F.length(host))
    ).first()
    table = entries.select(F.xxhash64("entry").alias("digest"), "entry", "flags").orderBy("digest", "entry").toArrow()
    folder = os.path.join(SparkFiles.getRootDirectory(), f"rules-{uuid.uuid4().hex}")  # Spark deletes it on stop
    os.makedirs(folder)
    names = {part: f"{uuid.uuid4().hex}-{part}.npy" for part in DigestIndex.PARTS}
    files = {part: os.path.join(folder, name) for part, name in names.items()}
    DigestIndex.write(table, files)
    for path in files.values():
        spark.sparkContext.addFile(path)

    host, path = url_host_path(F.coalesce(url_col, F.lit("")))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    judged = rows.mapInArrow(
        functools.partial(_judge_batches, names=names, shapes=Shapes(shapes[0], shapes[1], shapes[2] or 0)), "id long, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", "page_id")
