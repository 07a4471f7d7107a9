"""Allow and block urls by rules on host and path, looked up in a memory-mapped array of digests.

The rules' strings are hashed with 64-bit xxhash, sorted, and stored in files that Spark copies to every
executor once; tasks map them into memory, so all tasks of a machine share one copy. Every string a rule could
have for a url is hashed and searched for in one vectorised binary search, and a hit counts only if the stored
string is equal.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Host and path of a url: after the first "://", and up to "?", "#" or the end.
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null url or one without "://"."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path with its leading slash; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


class RuleFile:
    """A sorted array of digests with the rules' strings and verdicts, in files shared through Spark."""

    def __init__(self, name: str, path_sizes: list[int]):
        self.name, self.path_sizes = name, path_sizes

    def open(self) -> None:
        part = {key: SparkFiles.get(f"{self.name}.{key}") for key in ("digests", "ends", "text", "blocks")}
        self.digests = np.load(part["digests"], mmap_mode="r")
        self.ends = np.load(part["ends"], mmap_mode="r")
        self.text = np.load(part["text"], mmap_mode="r")
        self.blocks = np.load(part["blocks"], mmap_mode="r")

    def find(self, keys: list[bytes]) -> np.ndarray:
        """For each string the place of the rule with that string, or -1."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        hits = np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == wanted)) if len(self.digests) else []
        for i in hits:
            place = int(at[i])
            # Rules whose digests collide stand side by side.
            while place < len(self.digests) and self.digests[place] == wanted[i]:
                if self.rule(place) == keys[i]:
                    found[i] = place
                    break
                place += 1
        return found

    def rule(self, place: int) -> bytes:
        return self.text[self.ends[place - 1] if place else 0 : self.ends[place]].tobytes()


def share_rules(docs: DataFrame, rules: Iterable[tuple[str, str, str]]) -> RuleFile:
    """Write the rules ``(verdict, host, path)`` as sorted arrays and give them to every executor."""
    verdicts = {f"{host}{path}".encode(): verdict for verdict, host, path in rules}
    keys = sorted(verdicts, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    folder, name = tempfile.mkdtemp(prefix="rules-"), f"rules-{uuid.uuid4().hex[:12]}"
    arrays = {
        "digests": np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64),
        "ends": np.cumsum([len(k) for k in keys], dtype=np.int64),
        "text": np.frombuffer(b"".join(keys), np.uint8),
        "blocks": np.array([verdicts[k] == "block" for k in keys], bool),
    }
    for part, values in arrays.items():
        path = os.path.join(folder, f"{name}.{part}")
        with open(path, "wb") as f:
            np.save(f, values)
        docs.sparkSession.sparkContext.addFile(path)
    return RuleFile(name, sorted({len(path) for _, _, path in rules}, reverse=True))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every row: id, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the url's path begins with the
    rule's. The longest rule that fits decides; without one, ``rule`` is null and the url is allowed, since
    the list names what to block. A null url or one without "://" has an empty host and path and is allowed.
    Repeated rows each give a row; other columns are ignored. The rules come from the caller's memory.
    """
    rules = list(rules)
    shared = share_rules(pages, rules)

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        if not hasattr(shared, "digests"):
            shared.open()
        keys, owner = [], []
        for i, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)):
            while host:
                for size in shared.path_sizes:
                    if len(path) >= size:
                        keys.append((host + path[:size]).encode())
                        owner.append(i)
                host = host.partition(".")[2]
        best: list[int] = [-1] * len(hosts)
        places = shared.find(keys)
        for k in np.flatnonzero(places >= 0):
            i, place = owner[k], int(places[k])
            if best[i] < 0 or len(shared.rule(place).decode()) > len(shared.rule(best[i]).decode()):
                best[i] = place
        found = pa.array([shared.rule(b).decode() if b >= 0 else None for b in best], pa.string())
        blocked = pa.array([b >= 0 and bool(shared.blocks[b]) for b in best], pa.bool_())
        return pa.StructArray.from_arrays([found, pc.if_else(blocked, "block", "allow")], ["rule", "verdict"])

    split = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = split.withColumn("_judged", judge("host", "path"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "_judged.rule", "_judged.verdict")
