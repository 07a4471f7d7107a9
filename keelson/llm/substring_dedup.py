"""Find passages that repeat across documents, also where a few words were changed.

1. Seeds: of every three neighbouring runs of four words, the one with the smallest hash is a seed, so any
   six equal words hold one.
2. Matches: each seed of a document is matched with its first occurrence in the corpus (smallest id), so a
   passage shared by thousands of documents gives thousands of matches and not all their pairs. Parts of a
   passage may first occur in different documents, so pairs of seeds that stand half a passage and nearly a
   whole one apart are matched with their own first occurrences too, unless both seeds lead to the same place.
3. Chains: the matches of two documents are chained where they follow each other in both, less a cost for
   the words skipped. A Fenwick tree over the positions finds the best predecessor of each match.
4. Alignment: chains are extended and aligned word by word; long and similar enough ones are passages.
5. Where all seeds of a stretch occur earlier but no passage was found, whole runs of words are matched with their
   own first occurrence. So no exact copy is hidden by documents that hold most of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.words import SpanHasher, mix, shingle_hashes, slices, word_hashes
from keelson.session import run_dir

SEED_WORDS = 4
WINDOW = 3
SKIP_COST = 0.1  # per word skipped on either side, in words matched
MARGIN = 64  # words read beyond a chain's ends
RUN_BITS = 1 << 26  # bits that tell which whole runs are asked for; 8 MB whatever the size of the corpus
MISMATCH = -3  # against 1 for an equal word, where a chain is extended


def seeds(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and word position of the seeds of texts whose word hashes stand one after the other."""
    runs = shingle_hashes(words, SEED_WORDS)
    if not len(runs):
        return runs, np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(bounds, np.arange(len(runs)), "right") - 1
    whole = np.arange(len(runs)) + SEED_WORDS <= bounds[text + 1]
    last = np.uint64(2**64 - 1)
    padded = np.concatenate([np.where(whole, runs, last), np.full(WINDOW - 1, last)])
    lowest = np.lib.stride_tricks.sliding_window_view(padded, WINDOW).argmin(axis=1) + np.arange(len(runs))
    chosen = np.zeros(len(padded), bool)
    chosen[lowest] = True
    at = np.flatnonzero(chosen[: len(runs)] & whole)
    return runs[at], text[at], at - bounds[text[at]]


def seed_pairs(found: np.ndarray, at: np.ndarray, line: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each seed of a text with the last one that ends within ``span`` words: a hash of both and their distance,
    and the places of both. Left out are pairs less than half as far apart, and those of one ``line``: their first
    occurrences stand in one document, equally far apart."""
    last = np.searchsorted(at, at + span - SEED_WORDS, "right") - 1
    far = np.flatnonzero((at[last] - at >= span // 2) & (line[last] != line))
    last = last[far]
    return mix(mix(found[far] + np.uint64(span)) + found[last] + (at[last] - at[far]).astype(np.uint64)), at[far], at[last]


def stretches(at: np.ndarray, earlier: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest stretches whose seeds, repeated ones at ``at``, all occur in an earlier document too.

    A run of words that an earlier document has lies in one stretch: between two seeds of a text there are fewer than
    WINDOW others, so a larger gap or a seed that first occurs here ends it.
    """
    at = at[earlier.astype(bool)] if len(at) else at
    cut = np.flatnonzero(np.diff(at) > WINDOW)
    begin, end = np.maximum(at[np.concatenate([[0], cut + 1])[: len(at)]] - (WINDOW - 1), 0), at[np.concatenate([cut, [len(at) - 1]])[: len(at)]] + SEED_WORDS + WINDOW - 1
    long = end - begin >= min_words
    return begin[long], end[long]


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches (x in one text, y in the other), best first, each match in one chain at most."""
    order = np.lexsort((y, x))
    x, y = x[order].tolist(), y[order].tolist()
    place = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(place) + 1)
    score, back, waiting = [0.0] * len(x), [-1] * len(x), []
    for i, (a, b) in enumerate(zip(x, y, strict=True)):
        # Matches at the same x can't follow each other, so they enter the tree when x moves on.
        if waiting and x[waiting[0]] < a:
            for j in waiting:
                key, k = (score[j] + SKIP_COST * (x[j] + y[j]), j), place[y[j]]
                while k < len(tree):
                    if tree[k] < key:
                        tree[k] = key
                    k += k & -k
            waiting = []
        best, k = (float("-inf"), -1), place[b] - 1
        while k:
            if tree[k] > best:
                best = tree[k]
            k &= k - 1
        gain = best[0] - SKIP_COST * (a + b)
        score[i] = float(SEED_WORDS)
        if best[1] >= 0 and gain > 0:
            back[i] = best[1]
            score[i] = gain + min(SEED_WORDS, a - x[best[1]], b - y[best[1]])
        waiting.append(i)
    used, found = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: (-score[i], i)):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            found.append(order[chain[::-1]])
    return found


def extension(equal: np.ndarray) -> int:
    """How far two texts go on alike, from which of their next words are equal."""
    gains = np.cumsum(np.where(equal, 1, MISMATCH))
    return int(np.argmax(gains)) + 1 if len(gains) and gains.max() > 0 else 0


def widened(before: np.ndarray, after: np.ndarray, length: int, equal: int, min_words: int, percent: int) -> tuple[int, int] | None:
    """The least extension to both sides, each up to an equal word, that makes a passage of ``length`` words,
    ``equal`` of them equal, long enough and keeps it similar enough."""
    left, right = (np.concatenate([[0], np.cumsum(side)]) for side in (before, after))
    words = length + np.arange(len(left))[:, None] + np.arange(len(right))
    ends = np.concatenate([[True], before])[:, None] & np.concatenate([[True], after])
    fits = ends & (words >= min_words) & ((equal + left[:, None] + right) * 100 >= percent * words)
    if not fits.any():
        return None
    i, j = np.unravel_index(np.argmin(np.where(fits, words, words.max() + 1)), words.shape)
    return int(i), int(j)


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, min_words: int, percent: int) -> tuple[int, int, int, int, int]:
    """Begin and end of a passage in both texts, and its equal words; x and y are a chain's places in them."""
    n, m = min(x[0], y[0]), min(len(a) - x[-1], len(b) - y[-1])
    left = a[x[0] - n : x[0]][::-1] == b[y[0] - n : y[0]][::-1]
    right = a[x[-1] : x[-1] + m] == b[y[-1] : y[-1] + m]
    equal = 0
    turns = np.flatnonzero(np.diff(x - y))
    for first, last in zip([0, *(turns + 1)], [*turns, len(x) - 1], strict=True):
        # Along one diagonal words are compared one to one; where it changes, words were put in or left out.
        equal += int((a[x[first] : x[last]] == b[y[first] : y[last]]).sum())
        if last < len(x) - 1:
            gap = SequenceMatcher(None, a[x[last] : x[last + 1]].tolist(), b[y[last] : y[last + 1]].tolist(), False)
            equal += sum(m.size for m in gap.get_matching_blocks())
    before, after = extension(left), extension(right)
    inner = min(x[-1] - x[0], y[-1] - y[0])
    if inner + before + after < min_words:
        # The best part of a passage with many edits can be too short where the whole is not.
        longest = max(x[-1] - x[0], y[-1] - y[0])
        before, after = widened(left[:min_words], right[:min_words], longest, equal, min_words + longest - inner, percent) or (before, after)
    equal += int(left[:before].sum() + right[:after].sum())
    return int(x[0]) - before, int(x[-1]) + after, int(y[0]) - before, int(y[-1]) + after, equal


def _span(places: str) -> tuple[Column, Column]:
    """The words to read for a chain, in steps of MARGIN so that many chains read the same ones."""
    first = F.floor(F.get(places, F.lit(0)) / MARGIN) - 1
    last = F.ceil(F.element_at(places, -1) / MARGIN) + 2
    return F.greatest(F.lit(0), first * MARGIN).cast("int"), (last * MARGIN).cast("int")


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that another document has too, ``percent`` of the words equal.

    Returns ``id, start, words`` (the passage, in words), ``first_id, first_start, first_words`` (where it
    stands in the document with the smallest id among those that share its seeds) and ``identity``. The first
    document appears only as ``first_id``. Where a text repeats a part of itself, ``first_words`` can differ much
    from ``words``; then every run of ``min_words`` words of the passage stands there. Words are told apart by white space, A-Z counts as a-z. Null and
    short texts, documents with a null id, passages repeated in one document alone, and runs of one repeated
    word have no rows. Rows
    repeated with one id count once; other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "passages")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def settled(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = ["bucket", "seeds", "ids", "places"]

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            found, text, at = seeds(*word_hashes(batch.column(1), lower=True))
            order = np.argsort(found, kind="stable")
            found, text, at = found[order], text[order], at[order]
            # Two occurrences show that a seed is repeated. Further ones go to a bucket of the batch's own, so
            # that a very common seed doesn't fill one bucket.
            bucket = (found % np.uint64(buckets)).astype(np.int64)
            bucket[2:][found[2:] == found[:-2]] = buckets + int(found.sum() % np.uint64(buckets))
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            ends = pa.array([*starts, len(order)], pa.int32())
            values = pa.array(found[order].view(np.int64)), batch.column(0).take(pa.array(text[order])), pa.array(at[order], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), *[pa.ListArray.from_arrays(ends, v) for v in values]], lists)

    def repeated_seeds(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).select(lists[1:])
        columns = [pa.concat_arrays([part.flatten() for part in column.chunks]) for column in table.columns]
        if key[0].as_py() < buckets:
            found = columns[0].to_numpy()
            order = np.argsort(found)
            same = found[order][1:] == found[order][:-1]
            kept = np.sort(order[np.append(same, False) | np.insert(same, 0, False)])
            columns = [column.take(pa.array(kept)) for column in columns]
        yield pa.RecordBatch.from_arrays(columns, ["seed", "id", "at"])

    every = texts.mapInArrow(find_seeds, f"bucket int, seeds array<bigint>, ids array<{kind}>, places array<int>")
    shared = settled(every.groupBy("bucket").applyInArrow(repeated_seeds, f"seed bigint, id {kind}, at int"), "shared")

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The longer pairs lie within any min_words equal words, wherever these begin between two seeds.
        spans = (min_words // 2, min_words - 2 * (WINDOW - 1))
        for batch in slices(batches, 200):
            parts = []
            for i, row in enumerate(batch.column(1)):
                at, found, line = (row.values.field(k).to_numpy() for k in range(3))
                parts += [(*seed_pairs(found.view(np.uint64), at.astype(np.int64), line, span), i) for span in spans]
                # Rows without a seed are stretches that can hold a passage from earlier documents.
                begin, end = stretches(at.astype(np.int64), row.values.field(3).to_numpy(zero_copy_only=False), min_words)
                parts.append((np.zeros(len(begin), np.uint64), begin, end, i))
            keys, at, to = (np.concatenate([p[k] for p in parts]) for k in range(3))
            text = np.repeat([p[3] for p in parts], [len(p[0]) for p in parts])
            stretch = np.repeat(np.arange(len(parts)) % 3 == 2, [len(p[0]) for p in parts])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64), mask=stretch), batch.column(0).take(pa.array(text)), pa.array(at, pa.int32()), pa.array(to, pa.int32())], ["seed", "id", "at", "to"])

    def with_first(df: DataFrame, *places: str) -> DataFrame:
        firsts = df.groupBy("seed").agg(F.min(F.struct("id", *places)).alias("first"), F.max("id").alias("last")).where("first.id <> last")
        return df.join(firsts.select("seed", "first"), "seed")

    placed = settled(with_first(shared, "at").select("seed", "id", "at", F.col("first.id").alias("first_id"), F.col("first.at").alias("first_at")), "placed")
    line = F.xxhash64("first_id", F.col("at") - F.col("first_at")).alias("line")
    # One document's seeds at most in each list.
    earlier = (F.col("first_id") != F.col("id")).alias("earlier")
    listed = placed.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "seed", line, earlier))).alias("seeds"))
    pairs_and_stretches = settled(listed.mapInArrow(find_pairs, f"seed bigint, id {kind}, at int, to int"), "seed_pairs")
    paired = with_first(pairs_and_stretches.where("seed is not null"), "at", "to")
    ends = F.explode(F.array(*[F.struct(F.col(p).alias("at"), F.col(f"first.{p}").alias("first_at")) for p in ("at", "to")]))
    matches = paired.select("id", F.col("first.id").alias("first_id"), ends.alias("m")).select("id", "first_id", "m.*")
    matches = matches.union(placed.select("id", "first_id", "at", "first_at"))
    found = settled(_aligned_matches(matches, texts, min_words, percent, settled), "found")
    hidden = _whole_runs(pairs_and_stretches.where("seed is null").select("id", "at", "to"), found, texts, min_words, settled)
    return found.unionByName(hidden).select(F.col("id").alias(id_col), "start", "words", "first_id", "first_start", "first_words", "identity")


def _aligned_matches(matches: DataFrame, texts: DataFrame, min_words: int, percent: int, settled: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The passages around matches ``id, first_id, at, first_at``: these chained, and the texts aligned along the chains."""
    kind = texts.schema["id"].dataType.simpleString()

    @F.arrow_udf("array<struct<x:array<int>,y:array<int>>>")
    def chained(matched: pa.Array) -> pa.Array:
        out = []
        for row in matched:
            x, y = (row.values.field(i).to_numpy() for i in (0, 1))
            x, y = (v[np.unique(x.astype(np.int64) << 32 | y, return_index=True)[1]] for v in (x, y))
            long = [c for c in chains(x, y) if x[c[-1]] - x[c[0]] >= min_words // 4]
            out.append([{"x": x[c], "y": y[c]} for c in long])
        return pa.array(out, pa.list_(pa.struct([("x", pa.list_(pa.int32())), ("y", pa.list_(pa.int32()))])))

    # One document's seeds at most in each list.
    pairs = matches.where("id <> first_id").groupBy("id", "first_id").agg(F.collect_list(F.struct("at", "first_at")).alias("matched")).where(F.size("matched") > 1)
    found = pairs.select("id", "first_id", F.explode(chained("matched")).alias("chain")).select("id", "first_id", "chain.x", "chain.y")
    (a, b), (c, d) = _span("x"), _span("y")
    found = settled(found.select("*", a.alias("from"), b.alias("to"), c.alias("first_from"), d.alias("first_to")), "chains")

    # The words of both sides; equal spans of a document are cut out once.
    spans = found.select("id", "from", "to").union(found.select("first_id", "first_from", "first_to")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            words, bounds = word_hashes(batch.column(3), lower=True)
            parts = [words[s:e][f:t] for s, e, f, t in zip(bounds[:-1], bounds[1:], batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            ends = pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int32())
            values = pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(ends, values)], ["id", "from", "to", "words"])

    cuts = spans.join(texts, "id").select("id", "from", "to", "text").mapInArrow(cut, f"id {kind}, `from` int, `to` int, words array<bigint>")
    cuts = settled(cuts, "cuts").dropDuplicates(["id", "from", "to"])

    @F.arrow_udf("struct<start:int,words:int,first_start:int,first_words:int,identity:double>")
    def aligned(a: pa.Array, b: pa.Array, x: pa.Array, y: pa.Array, a_from: pa.Array, b_from: pa.Array) -> pa.Array:
        out = []
        for left, right, i, j, p, q in zip(a, b, x, y, a_from.to_pylist(), b_from.to_pylist(), strict=True):
            start, end, first, last, equal = align(left.values.to_numpy(), right.values.to_numpy(), i.values.to_numpy() - p, j.values.to_numpy() - q, min_words, percent)
            out.append((start + p, end - start, first + q, last - first, equal / max(1, end - start, last - first)))
        names = [("start", pa.int32()), ("words", pa.int32()), ("first_start", pa.int32()), ("first_words", pa.int32()), ("identity", pa.float64())]
        return pa.StructArray.from_arrays([pa.array([o[k] for o in out], t) for k, (_, t) in enumerate(names)], [n for n, _ in names])

    sides = found.join(cuts, ["id", "from", "to"]).join(
        cuts.select(F.col("id").alias("first_id"), F.col("from").alias("first_from"), F.col("to").alias("first_to"), F.col("words").alias("first_words")),
        ["first_id", "first_from", "first_to"],
    )
    result = sides.select("id", "first_id", aligned("words", "first_words", "x", "y", "from", "first_from").alias("p")).select("id", "first_id", "p.*")
    return result.where((F.least("words", "first_words") >= min_words) & (F.col("identity") * 100 >= percent)).distinct()


def _whole_runs(asked: DataFrame, found: DataFrame, texts: DataFrame, min_words: int, settled: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Passages of ``min_words`` equal words or more that no found passage holds.

    All parts of such a run can first occur in documents that don't have the whole, and then lead only there. The
    runs of ``asked``, stretches ``id, at, to`` of seeds that all occur earlier, are hashed whole and matched with
    their own first occurrence. A table of bits keeps what other texts have to send to the runs asked for.
    """
    kind = texts.schema["id"].dataType.simpleString()
    known = found.select("id", F.struct("start", (F.col("start") + F.col("words")).alias("end")).alias("passage")).groupBy("id").agg(F.sort_array(F.collect_list("passage")).alias("passages"))

    @F.arrow_udf("array<struct<`from`:int,until:int>>")
    def gaps(begin: pa.Array, end: pa.Array, passages: pa.Array) -> pa.Array:
        """Where runs begin that lie in no passage."""
        out = []
        for at, to, held in zip(begin.to_pylist(), end.to_pylist(), passages.to_pylist(), strict=True):
            found = []
            for passage in [*(held or []), {"start": to, "end": to}]:
                until = min(passage["start"], to - min_words + 1)
                if at < until:
                    found.append({"from": at, "until": until})
                at = max(at, passage["end"] - min_words + 1)
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("from", pa.int32()), ("until", pa.int32())])))

    open_runs = asked.join(known, "id", "left").select("id", F.explode(gaps("at", "to", "passages")).alias("gap")).select("id", "gap.*")

    def hashed(words: np.ndarray) -> np.ndarray:
        starts = np.arange(max(0, len(words) - min_words + 1))
        return SpanHasher(words)(starts, starts + min_words)

    def runs_asked_for(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            words, bounds = word_hashes(batch.column(3), lower=True)
            for i, (begin, until) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                runs = hashed(words[bounds[i] : bounds[i + 1]][begin : until + min_words - 1])
                columns = [pa.array(runs.view(np.int64)), batch.column(0).take(pa.array(np.full(len(runs), i))), pa.array(np.arange(begin, begin + len(runs)), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "id", "at"])

    asked_runs = open_runs.join(texts, "id").select("id", "from", "until", "text").mapInArrow(runs_asked_for, f"seed bigint, id {kind}, at int")
    asked_runs = settled(asked_runs, "asked_runs")
    bit = F.pmod("seed", F.lit(RUN_BITS))
    filled = asked_runs.groupBy(F.floor(bit / 32).cast("int").alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 32).cast("int"))).alias("bits"))
    bits = np.zeros(RUN_BITS // 32, np.uint32)
    for cell in filled.toLocalIterator():
        bits[cell["cell"]] = cell["bits"]
    if not bits.any():
        return found.limit(0)

    def runs_in_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            words, bounds = word_hashes(batch.column(1), lower=True)
            runs = hashed(words)
            place = runs.view(np.int64) % RUN_BITS
            at = np.flatnonzero(bits[place // 32] >> (place % 32).astype(np.uint32) & 1)
            text = np.searchsorted(bounds, at, "right") - 1
            inside = at + min_words <= bounds[text + 1]
            at, text = at[inside], text[inside]
            yield pa.RecordBatch.from_arrays([pa.array(runs[at].view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(at - bounds[text], pa.int32())], ["seed", "id", "at"])

    firsts = texts.mapInArrow(runs_in_texts, f"seed bigint, id {kind}, at int").groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"))
    matched = asked_runs.join(firsts, "seed").where("first.id <> id")
    # Runs that follow each other and first occur in one document are one passage, also where it repeats a part of itself.
    line = Window.partitionBy("id", "first.id").orderBy("at")
    joined = matched.distinct().select("id", "first", "at", (F.col("at") - F.row_number().over(line)).alias("island"))
    first = F.min("first.at").alias("first_start"), (F.max("first.at") - F.min("first.at") + min_words).cast("int").alias("first_words")
    words = (F.max("at") - F.min("at") + min_words).cast("int").alias("words")
    passages = joined.groupBy("id", F.col("first.id").alias("first_id"), "island").agg(F.min("at").alias("start"), words, *first)
    return passages.drop("island").withColumn("identity", F.lit(1.0))
