"""Near duplicates: link the documents whose sets of word shingles are similar, by adaptive prefixes.

Shingles are put in one global order, rare ones first. Two sets that share enough shingles must share at
least k of them among their first ones, if each such prefix is k - 1 longer than the shortest that works for
k = 1. Every document picks its own k by what its prefix would cost: common shingles in it mean many
candidates, which a longer prefix with more required matches thins out. Only pairs with enough shared prefix
shingles are compared in full.

Documents with equal sets are one class from the start. A large group of near copies is first tied
together through its most typical member, and after that only classes in different components are compared,
so a group never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import keep_rows
from keelson.llm.words import mix, shingle_sets, slices
from keelson.operators.components import components
from keelson.session import broadcast_if_small, run_dir

# Cells of the table of shingle frequencies (4 bytes each), whatever the size of the corpus. Shingles that
# share a cell look more frequent than they are, which costs time and never a link.
CELLS = 1 << 20
BLOCK = 1 << 16
MOST_MATCHES = 6
# What comparing two documents in full costs, in prefix entries read.
COMPARISON = 4.0
# Up to this many ids are broadcast to pick their texts (about 16 MB); beyond it, the texts are shuffled by id.
BROADCAST_IDS = 1_000_000


def _settled(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to the shared folder and go on from there, with a short lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def read_sets(texts: DataFrame, folder: str) -> tuple[DataFrame, np.ndarray]:
    """One pass over ``(id, text, digest)``: the class and set size of every text, and how many texts have a
    shingle in each cell of the frequency table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, ids = np.zeros(CELLS, np.int64), None
        for batch in slices(batches, 500):
            sets = list(shingle_sets(batch.column(1)))
            cells += np.bincount((np.concatenate(sets) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(class_keys(sets)), pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())],
                names,
            )
            ids = batch.column(0).type
        if ids is not None:
            blocks = [cells[i : i + BLOCK].astype(np.int32).tobytes() for i in range(0, CELLS, BLOCK)]
            count = len(blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(count, ids), *[pa.nulls(count, pa.int64()) for _ in range(3)], pa.array(range(count), pa.int32()), pa.array(blocks, pa.binary())], names
            )

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(BLOCK, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                cells += np.frombuffer(counts.as_buffer(), np.int32)
        cells = np.minimum(cells, 2**31 - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([cells.tobytes()], pa.binary())], ["block", "counts"])

    names = ["id", "digest", "class", "n", "block", "counts"]
    found = _settled(texts.mapInArrow(read, f"id {texts.schema['id'].dataType.simpleString()}, digest bigint, class bigint, n bigint, block int, counts binary"), folder, "members")
    cells = np.zeros(CELLS, np.int32)
    # A fixed number of blocks of a fixed size.
    for block, counts in found.where("block is not null").select("block", "counts").groupBy("block").applyInArrow(total, "block int, counts binary").collect():
        cells[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(counts, np.int32)
    return found.where("block is null").select("id", "digest", "class", "n"), cells


class Frequencies:
    """What the prefixes need to know of each cell: its place in the global order, and how much more
    frequent than usual its shingles are."""

    def __init__(self, cells: np.ndarray):
        usual = float(cells.mean())
        self.excess = np.maximum(0.0, cells - usual - 4.0 * np.sqrt(usual) - 1.0).astype(np.float32)
        self.digits = np.log2(1.0 + self.excess)
        place = np.unique(cells, return_inverse=True)[1]
        self.rank = (place // (1 + (int(place.max()) >> 16))).astype(np.uint16)


def prefix(shingles: np.ndarray, table: Frequencies, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in the global order, and how many of its shingles a similar set must share.

    The order goes by the count of a shingle's cell, then by the shingle. A fifth of a set makes a prefix, so
    even a shingle that stands out little from its cell's chance neighbours rarely gets into one.
    """
    n = len(shingles)
    needed = -(-percent * n // 100)
    cells = (shingles & np.uint64(CELLS - 1)).astype(np.int64)
    order = (table.rank[cells].astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16))
    longest = min(n, n - needed + MOST_MATCHES)
    first = np.argpartition(order, longest - 1)[:longest]
    first = first[np.lexsort((shingles[first], order[first]))]
    reads = np.cumsum(1.0 + table.excess[cells[first]])
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    lengths = n - needed + matches
    # Candidates with k matches are at most the entries read divided by k.
    best = int(np.argmin(reads[lengths - 1] * (1.0 + COMPARISON / matches)))
    return shingles[first[: lengths[best]]], int(matches[best])


def jaccard_components(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links; two documents link if their shingle sets have a Jaccard
    similarity of at least ``percent`` / 100.

    The set of a document is its distinct runs of five words (separated by ASCII white space, A-Z in lower
    case); with fewer words, the whole sequence is its one element. Returns per row: id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A null or empty text has an empty set and links with
    nothing. Repeated rows each give a row; a null id never names a component that has another id. Other
    columns are ignored. Shingles and sets are compared by 64-bit hashes.
    """
    named = _grouped(docs, percent, id_col, text_col)
    names = named.where("n > 0").groupBy("component").agg(F.min("id").alias("name"))
    full = named.where("n > 0").join(names, "component").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("name").alias("component_id"))
    return full.union(named.where("n = 0").select("id", "n", "id"))


def _grouped(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``id, digest, n, component`` of every row: a digest of its text, the size of its set and a number for its group."""
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    members, cells = read_sets(texts, folder)
    table = spark.sparkContext.broadcast(Frequencies(cells))

    def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = table.value
        for batch in slices(batches, 500):
            sets = [s for s in shingle_sets(batch.column(0)) if len(s)]
            found = [prefix(s, frequencies, percent) for s in sets]
            typical = [min(4095, int(64 * frequencies.digits[(s & np.uint64(CELLS - 1)).astype(np.int64)].mean())) for s in sets]
            notes = [t << 40 | len(s) << 4 | matches for t, s, (_, matches) in zip(typical, sets, found, strict=True)]
            sizes = [len(first) for first, _ in found]
            tokens = np.concatenate([np.zeros(0, np.uint64), *[first for first, _ in found]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tokens), pa.array(np.repeat(class_keys(sets), sizes)), pa.array(np.repeat(np.array(notes, np.int64), sizes)),
                    pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(size, dtype=np.int32) for size in sizes]])),
                ],
                ["token", "class", "note", "at"],
            )

    entries = _settled(texts.select("text").mapInArrow(entries_of, "token bigint, class bigint, note bigint, at int"), folder, "entries")
    # Only shingles in the prefixes of several classes make candidates.
    repeated = entries.groupBy("token").agg(F.count(F.lit(1)).alias("count")).where("count > 1").select("token")
    shared = _settled(entries.join(repeated, "token", "left_semi").distinct(), folder, "shared")

    involved = shared.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("token")
    shared = _settled(shared.join(involved, "token", "left_semi"), folder, "candidates")

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose whole sets are similar; only the texts of these classes are read again."""
        classes = pairs.select("class").union(pairs.select("other")).distinct()
        ids = members.join(classes, "class", "left_semi").groupBy("class").agg(F.min(F.struct("id", "digest")).alias("row"))
        rows = broadcast_if_small(ids.select(F.col("row.id").alias("row_id"), F.col("row.digest").alias("row_digest")), BROADCAST_IDS)
        # An id can be null or stand for several texts.
        chosen = texts.join(rows, F.col("id").eqNullSafe(F.col("row_id")) & (F.col("digest") == F.col("row_digest")), "left_semi")
        sets = _settled(chosen.select("text").mapInArrow(sets_of, "class bigint, shingles array<bigint>"), folder, f"{name}_sets")
        return _settled(verified(pairs, sets, percent), folder, name)

    # Tie every class to the most typical one with which it shares a prefix shingle.
    typical = shared.groupBy("token").agg(F.max(F.struct("note", "class")).alias("other"))
    tries = shared.join(typical, "token").select("class", "note", F.col("other.class").alias("other"), F.col("other.note").alias("other_note"), set_size("note").alias("rest"))
    tried = _settled(similar_enough(tries, percent), folder, "tried")
    links = links_among(tried, "links")
    joined = components(links)

    # Then compare what is still in different components. Two similar sets share nothing before their first
    # common shingle, so it lies early enough in both for the rest to make them similar: "reach" is percent times
    # the size of the largest set that can first meet this one here. Pairs come from such shingles alone.
    placed = shared.withColumn("size", set_size("note")).withColumn("rest", F.col("size") - F.col("at") - 1)
    placed = placed.withColumn("reach", (F.col("rest") + 1) * (100 + percent) - F.col("size") * percent)
    placed = placed.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    first_meet = (F.col("reach") >= F.col("other_size") * percent) & (F.col("other_reach") >= F.col("size") * percent)

    def others(df: DataFrame) -> DataFrame:
        return df.select("token", *[F.col(c).alias(f"other_{c}") for c in df.columns if c != "token"])

    meeting = placed.groupBy("token", "component").agg(F.max("reach").alias("reach"), F.min("size").alias("size"))
    meeting = meeting.join(others(meeting), "token").where((F.col("component") < F.col("other_component")) & first_meet)
    meeting = meeting.select("token", "component", "other_component")
    pairs = meeting.join(placed, ["token", "component"]).join(others(placed), ["token", "other_component"]).where(first_meet)
    pairs = _settled(pairs.select("class", "other_class").distinct(), folder, "pairs")
    left = share_enough(pairs.withColumnRenamed("other_class", "other"), shared, percent).join(tried, ["class", "other"], "left_anti")
    more = links_among(_settled(left, folder, "left"), "more")
    if not more.isEmpty():
        joined = components(links.union(more))

    named = members.join(joined.withColumnRenamed("node", "class"), "class", "left")
    return named.select("id", "digest", "n", F.coalesce("component", "class").alias("component"))


def class_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each set; equal sets have equal ones."""
    return np.array([np.bitwise_xor.reduce(mix(s + np.uint64(len(s))), initial=np.uint64(len(s))) for s in sets], np.uint64).view(np.int64)


def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The class and the whole shingle set of every text."""
    for batch in slices(batches, 500):
        sets = list(shingle_sets(batch.column(0)))
        bounds = pa.array(np.cumsum([0] + [len(s) for s in sets]), pa.int32())
        values = pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(class_keys(sets)), pa.ListArray.from_arrays(bounds, values)], ["class", "shingles"])


def set_size(note: str) -> Column:
    """The size of a set, from its note."""
    return F.shiftright(F.col(note), 4).bitwiseAND((1 << 36) - 1)


def similar_enough(shared: DataFrame, percent: int) -> DataFrame:
    """The pairs of different classes that share enough prefix shingles and whose sizes allow the similarity.

    ``shared`` has a row for each pair and shared shingle. A note holds typicality, set size and required matches;
    ``rest`` is how many elements the two sets can share at most after this shingle.
    """
    turn = F.col("class") > F.col("other")
    pairs = shared.where("class <> other").select(
        F.least("class", "other").alias("class"), F.greatest("class", "other").alias("other"),
        F.when(turn, F.col("other_note")).otherwise(F.col("note")).alias("note"),
        F.when(turn, F.col("note")).otherwise(F.col("other_note")).alias("other_note"), "rest",
    )
    size, other_size = set_size("note"), set_size("other_note")
    fits = F.least(size, other_size) * 100 >= F.greatest(size, other_size) * percent
    needed = F.least(F.col("note").bitwiseAND(15), F.col("other_note").bitwiseAND(15))
    # A similarity of percent / 100 takes (size + other_size) * percent / (100 + percent) shared elements.
    spare = F.col("rest") * (100 + percent) - (size + other_size) * percent
    counted = pairs.where(fits).groupBy("class", "other").agg(F.count(F.lit(1)).alias("count"), F.first(needed).alias("needed"), F.min(spare).alias("spare"))
    return counted.where((F.col("count") >= F.col("needed")) & (F.col("count") * (100 + percent) + F.col("spare") >= 0)).select("class", "other")


def share_enough(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Those of the given pairs that share enough prefix shingles, by the rule of ``similar_enough``.

    Each class brings its prefix as one array, no longer than its text, so a pair stays one row. Every pair must
    share a prefix shingle.
    """
    first = F.sort_array(F.collect_list(F.struct("at", "token")))
    prefixes = shared.groupBy("class").agg(F.first("note").alias("note"), first.alias("first"))
    prefixes = prefixes.select("class", "note", F.col("first.token").alias("tokens"), F.col("first.at").alias("places"))
    ends = prefixes.select(*[F.col(c).alias(o) for c, o in zip(prefixes.columns, ["other", "other_note", "other_tokens", "other_places"], strict=True)])
    both = pairs.join(prefixes, "class").join(ends, "other").withColumn("common", F.array_intersect("tokens", "other_tokens"))
    last = F.element_at("common", -1)
    size, other_size = set_size("note"), set_size("other_note")
    rest = size - F.element_at("places", F.array_position("tokens", last).cast("int")) - 1
    other_rest = other_size - F.element_at("other_places", F.array_position("other_tokens", last).cast("int")) - 1
    most = F.size("common") + F.least(rest, other_rest)
    needed = F.least(F.col("note").bitwiseAND(15), F.col("other_note").bitwiseAND(15))
    enough = (F.size("common") >= needed) & (most * (100 + percent) >= (size + other_size) * percent)
    return both.where(enough).select(F.least("class", "other").alias("class"), F.greatest("class", "other").alias("other"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links among the pairs of classes, by the exact similarity of their whole sets."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = (x.values.to_numpy().view(np.uint64) for x in (a, b))
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            both = int((b[at] == a).sum())
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    full = pairs.join(sets, "class").join(sets.select(F.col("class").alias("other"), F.col("shingles").alias("other_shingles")), "other")
    return full.where(similar("shingles", "other_shingles")).select(F.col("class").alias("a"), F.col("other").alias("b"))


def drop_near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component, the one that names it, and all without words, with all their columns."""
    found = _grouped(docs, percent, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")).alias("first")
    kept = found.where("n > 0").groupBy("component").agg(first).select("first.id", "first.digest")
    return keep_rows(docs, kept.union(found.where("n = 0").select("id", "digest")), id_col, text_col)
