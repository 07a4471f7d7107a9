"""SimHash fingerprints of documents, and the search for all fingerprints within a Hamming radius.

The terms of a text are its words. Every term's hash votes on each bit, up or down, with the term's weight; a
fingerprint's bits are the signs of the sums. Texts with many terms in common have fingerprints that differ in few
bits, and the share of bits estimates the angle between the texts. Of texts whose sets of five-word runs are 80%
alike or more, 97% differ in at most RADIUS bits; unrelated texts of one language differ in 30 or more.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import mix, word_hashes

BITS = 128
# Fingerprints are cut into BLOCKS; two that differ in at most RADIUS bits have a block that differs in at most NEAR.
RADIUS = 11
BLOCKS = 4
BLOCK_BITS = BITS // BLOCKS
NEAR = RADIUS // BLOCKS


def fingerprint_bytes(texts: pa.Array) -> np.ndarray:
    """The fingerprint of every text, one row of 16 bytes each; a text without words has all bits 0."""
    out = np.zeros((len(texts), BITS // 8), np.uint8)
    words, bounds = word_hashes(texts, lower=True)
    for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end == begin:
            continue
        terms = np.sort(words[begin:end])
        firsts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
        # A term that fills the text says little more than one that occurs a few times.
        weights = np.ceil(np.log2(1.0 + np.diff(firsts, append=len(terms)))).astype(np.float32)
        terms = terms[firsts]
        votes = np.zeros(BITS, np.float32)
        for start in range(0, len(terms), 8192):
            some = terms[start : start + 8192]
            bits = np.unpackbits(np.stack([some, mix(some + np.uint64(1))], axis=1).view(np.uint8), axis=1)
            votes += weights[start : start + 8192] @ bits.astype(np.float32)
        votes = 2 * votes - weights.sum()
        out[i] = np.packbits(votes > 0)
    return out


def hex_rows(rows: np.ndarray) -> pa.Array:
    text, size = rows.tobytes().hex(), 2 * rows.shape[1]
    return pa.array([text[i : i + size] for i in range(0, len(text), size)], pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as 32 hex digits; null counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        parts = [fingerprint_bytes(texts.slice(i, 500)) for i in range(0, len(texts), 500)]
        return hex_rows(np.concatenate([np.zeros((0, BITS // 8), np.uint8), *parts]))

    return of(text)


def differing_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    halves = [F.bit_count(_half(a, i).bitwiseXOR(_half(b, i))) for i in (0, 1)]
    return halves[0] + halves[1]


def _half(fingerprint_col: Column, i: int) -> Column:
    quarters = [F.conv(F.substring(fingerprint_col, 16 * i + 8 * k + 1, 8), 16, 10).cast("bigint") for k in (0, 1)]
    return F.shiftleft(quarters[0], 32).bitwiseOR(quarters[1])


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine similarity of two texts from their fingerprints: 1 for equal ones, 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * (np.pi / BITS)))


def near_fingerprints(queries: DataFrame, index: DataFrame, column: str = "fingerprint") -> DataFrame:
    """All pairs of a fingerprint of ``queries`` and one of ``index`` that differ in at most RADIUS bits.

    Returns distinct pairs ``query, found, distance``; null fingerprints are left out. There is a table for every
    block, keyed by it. In each, a query asks for all keys that differ from its own in at most NEAR bits, so no
    pair within the radius is missed.
    """
    changes = [sum(1 << bit for bit in bits) for count in range(NEAR + 1) for bits in combinations(range(BLOCK_BITS), count)]

    def keyed(side: DataFrame, name: str) -> DataFrame:
        known = side.select(F.col(column).alias("_print")).where("_print is not null").distinct()
        halves = known.select(*[_half(F.col("_print"), i).alias(f"{name}_{i}") for i in (0, 1)])
        per_half = BLOCKS // 2
        keys = [
            F.shiftrightunsigned(F.shiftleft(f"{name}_{i // per_half}", BLOCK_BITS * (i % per_half)), 64 - BLOCK_BITS).bitwiseOR(F.lit(i << BLOCK_BITS))
            for i in range(BLOCKS)
        ]
        return halves.select("*", F.explode(F.array(*keys)).alias("key"))

    asked = keyed(queries, "query").withColumn("change", F.explode(F.array(*[F.lit(c) for c in changes]).cast("array<bigint>")))
    asked = asked.withColumn("key", F.col("key").bitwiseXOR(F.col("change"))).drop("change")
    apart = sum(F.bit_count(F.col(f"query_{i}").bitwiseXOR(F.col(f"found_{i}"))) for i in (0, 1))
    # Far more keys are asked for than there are fingerprints, which Spark can't foresee: no side is broadcast.
    near = asked.join(keyed(index, "found").hint("merge"), "key").withColumn("distance", apart).where(F.col("distance") <= RADIUS).drop("key").distinct()
    digits = [F.concat(*[F.lpad(F.lower(F.hex(f"{name}_{i}")), BITS // 8, "0") for i in (0, 1)]).alias(name) for name in ("query", "found")]
    return near.select(*digits, F.col("distance").cast("int").alias("distance"))


def near_counts(queries: DataFrame, docs: DataFrame, column: str = "fingerprint") -> DataFrame:
    """How many rows of ``docs`` have a fingerprint near each one of ``queries``: distinct ``column, near_documents``."""
    copies = docs.groupBy(F.col(column).alias("found")).agg(F.count(F.lit(1)).alias("copies"))
    near = near_fingerprints(queries, docs, column).join(copies, "found")
    return near.groupBy(F.col("query").alias(column)).agg(F.sum("copies").alias("near_documents"))
