"""Find stretches of words that repeat themselves over and over, and reduce each to its first period.

A run is a stretch of words with a period q (words q apart are equal) that no neighbouring word extends. All
runs of a text are found through its suffix array, without building a suffix tree:

1. Suffixes are ranked by their first 1, 2, 4, ... words. The ranks give the suffix array, its inverse and the
   number of words that any two suffixes share.
2. Between neighbours in the array that share d words, the range of suffixes sharing these d words splits in two.
   For each suffix i of the smaller part, the inverse array tells whether i + d or i - d is in the other part. If
   so, the same d words stand there twice in a row, and the next word ends the repetition: a branching tandem
   repeat. Always taking the smaller part keeps this to n log n looks.
3. Rotating such a square to the left, word by word as long as it stays a square, gives the run's start. Squares
   with one start and end are one run; the smallest period is its own.

Every step is done for thousands of texts at once with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import slices, word_hashes

# Looks into the inverse suffix array that are made at once.
LOOKS = 1 << 20


def prefix_ranks(words: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, up to ranks that all differ, and the suffix array.

    ``words`` are the hashes of the words of texts that stand one after the other, ``bounds`` where each starts.
    Every text gets an end mark of its own, so suffixes of different texts never share a word.
    """
    texts = len(bounds) - 1
    kinds, word = np.unique(words, return_inverse=True)
    text = np.repeat(np.arange(texts), np.diff(bounds))
    size = len(words) + texts
    key = np.arange(texts).repeat(np.diff(bounds) + 1) * (len(kinds) + 1)
    key[np.arange(len(words)) + text] += word + 1
    order = np.argsort(key, kind="stable")
    rank = np.empty(size, np.int32)
    places = np.arange(size)
    first = np.append(True, key[order][1:] != key[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    ranks, reach = [rank], 1
    # Places in the order whose suffix isn't alone with its rank.
    shared = places[~first | np.append(~first[1:], False)]
    while len(shared):
        suffix = order[shared]
        key = rank[suffix].astype(np.int64) * size + rank[suffix + reach]
        by = np.argsort(key, kind="stable")
        key, suffix = key[by], suffix[by]
        order[shared] = suffix
        first = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[suffix] = shared[np.maximum.accumulate(np.where(first, np.arange(len(shared)), 0))]
        ranks.append(rank)
        shared = shared[~first | np.append(~first[1:], False)]
        reach *= 2
    return ranks, order


def shared_words(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of words that the suffixes at a and b share, for different a and b."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        length += (ranks[level][a + length] == ranks[level][b + length]).astype(np.int64) << level
    return length


def next_lower(depth: np.ndarray, places: np.ndarray, step: int, or_equal: bool) -> np.ndarray:
    """For each place (others hold zero) the nearest one before (step -1) or after (step 1) with a lower, or equal, depth."""
    found = np.arange(len(depth)) + step
    open_places = places
    while len(open_places):
        at = depth[found[open_places]]
        open_places = open_places[(at > depth[open_places]) if or_equal else (at >= depth[open_places])]
        found[open_places] = found[found[open_places]]
    return found[places]


def tandem_repeats(ranks: list[np.ndarray], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word ends."""
    size, inverse = len(order), ranks[-1]
    depth = np.zeros(size + 1, np.int64)
    alike = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    depth[alike] = shared_words(ranks, order[alike - 1], order[alike])
    low, high = next_lower(depth, alike, -1, True), next_lower(depth, alike, 1, False)
    left = alike - low <= high - alike
    begin, many = np.where(left, low, alike), np.minimum(alike - low, high - alike)
    other = np.where(left, alike, low), np.where(left, high, alike)
    looks = np.cumsum(many)
    starts, periods, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(alike):
        to = max(at + 1, int(np.searchsorted(looks, (looks[at - 1] if at else 0) + LOOKS, "right")))
        some = np.repeat(np.arange(at, to), many[at:to])
        suffix = order[begin[some] + np.arange(len(some)) - np.repeat(looks[at:to] - many[at:to] - (looks[at - 1] if at else 0), many[at:to])]
        period = depth[alike[some]]
        for shift in (period, -period):
            partner = suffix + shift
            place = inverse[np.clip(partner, 0, size - 1)]
            hit = (partner >= 0) & (partner < size) & (place >= other[0][some]) & (place < other[1][some])
            starts.append(np.minimum(suffix, partner)[hit])
            periods.append(period[hit])
        at = to
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """One row ``text, start, length, period`` for every run of at least ``min_words`` words, in this order."""
    ranks, order = prefix_ranks(words, bounds)
    square, period = tandem_repeats(ranks, order)
    start = square.copy()
    for level in range(len(ranks) - 2, -1, -1):
        # As far to the left as words ``period`` apart stay equal, in steps of falling powers of two.
        before = np.maximum(start - (1 << level), 0)
        start = np.where((start >= 1 << level) & (ranks[level][before] == ranks[level][before + period]), before, start)
    length = square + 2 * period - start
    long = length >= min_words
    start, length, period = start[long], length[long], period[long]
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    once = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    start, length, period = start[once], length[once], period[once]
    marked = bounds + np.arange(len(bounds))  # where texts start once each has its end mark
    text = np.searchsorted(marked, start, "right") - 1
    by = np.lexsort((period, start))
    return np.stack([text, start - marked[text], length, period], axis=1)[by]


def repeated_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every whole text, and the text with each run reduced to its first period.

    Returns one row per row of ``docs``: its id, ``runs`` (an array of ``start, length, period`` in words, counted
    from 0, ordered by start and period) and ``collapsed``: the words that no run holds after its first period,
    joined by single spaces. Words are told apart by ASCII white space and compared exactly. A run has at least
    ``min_words`` words and holds its period at least twice. Null and empty texts have no runs and an empty
    ``collapsed``; null and repeated ids are kept as they are; other columns are ignored. A text takes about 100
    bytes of memory a word while it is worked on.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            words, bounds = word_hashes(batch.column(1))
            found = find_runs(words, bounds, min_words)
            ends = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
            runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], fields=list(run_type))
            collapsed = []
            for i, text in enumerate(batch.column(1)):
                kept = (text.as_py() or "").encode().split()
                if ends[i] < ends[i + 1]:
                    change = np.zeros(len(kept) + 1, np.int64)
                    for _, start, length, period in found[ends[i] : ends[i + 1]]:
                        change[start + period] += 1
                        change[start + length] -= 1
                    kept = compress(kept, np.cumsum(change) == 0)
                collapsed.append(b" ".join(kept))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    found = texts.mapInArrow(search, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")


def run_report(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A short row for every document, to compare and watch corpora by, from the result of ``repeated_runs``.

    Returns the id, ``n_runs``, the longest run (ties: the earliest, then the smallest period) as ``start``,
    ``length``, ``period`` and ``exponent_milli`` (a thousand times length / period, rounded down), all null
    without runs, ``runs_sha256`` (of a line ``start,length,period`` for every run) and ``collapsed_sha256``.
    """
    found = repeated_runs(docs, min_words, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("earlier"), (-r["period"]).alias("shorter"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digests = F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    rows = found.select(id_col, F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_longest"), *digests)
    length, start, period = F.col("_longest.length"), -F.col("_longest.earlier"), -F.col("_longest.shorter")
    return rows.select(
        id_col, "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("bigint").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
