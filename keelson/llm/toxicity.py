"""Grade how toxic texts are, by cumulative-link ordinal regression on hashed text features.

A text's features are its words and the first letters of its words (so that inflected and made-up forms of a
word share one), hashed into a fixed number of slots. One weight vector gives a text its score; ordered
thresholds cut the score into grades: P(grade > k) = 1 / (1 + exp(threshold_k - score)). The model is
fitted on a bounded sample of graded rows on the driver, and applied to all rows in Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import LOWER, slices, span_hashes, text_bytes, word_spans

SLOTS = 1 << 18
# Bytes of a word's beginning that make a feature beside the whole word.
BEGINNINGS = (4, 5, 6)  # ascending
# A slot has a weight if it is this many standard deviations from having nothing to do with toxicity.
STRONG = 4.5


def text_features(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature slots of each text, one after the other, and where each text's slots start, plus the end.

    ``used`` marks the slots that matter; the others are left out.
    """
    raw, offsets = text_bytes(texts)
    raw = LOWER[raw]
    starts, ends = word_spans(raw, offsets)
    text = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(text))
    found = []
    for size in (0, *BEGINNINGS):
        if size:
            longer = np.flatnonzero(ends - starts > size)
            starts, ends, text = starts[longer], ends[longer], text[longer]
        hashes = span_hashes(raw, starts, starts + size if size else ends) + np.uint64(size)
        slots = (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        if used is None:
            found.append(text * SLOTS + slots)
        else:
            matter = np.flatnonzero(used[slots])
            found.append(text[matter] * SLOTS + slots[matter])
    distinct = np.unique(np.concatenate(found))
    return distinct % SLOTS, np.searchsorted(distinct // SLOTS, np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """One weight per feature slot and the ordered thresholds between the grades 0, 1, 2, ..."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def scores(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots])])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each text, the probability of a grade above each threshold."""
        return _sigmoid(scores[:, None] - self.thresholds)


def associations(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How many standard deviations each slot's share of toxic texts lies from the share among all texts."""
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(bounds))
    texts = np.bincount(slots, minlength=SLOTS)
    share = toxic.mean()
    return (np.bincount(slots, toxic[row], minlength=SLOTS) - texts * share) / np.sqrt(texts * share * (1 - share) + 1e-9)


def severity_grades(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """Grades from labels that only say toxic or not: 0 not toxic, 1 toxic, 2 toxic with more marks than most.

    A mark is a feature that is strongly tied to the toxic texts; a toxic text with more distinct ones than
    the median toxic text gets grade 2.
    """
    sums = np.concatenate([[0], np.cumsum(strength[slots] > STRONG)])
    marks = sums[bounds[1:]] - sums[bounds[:-1]]
    median = np.median(marks[toxic > 0]) if (toxic > 0).any() else 0
    return (toxic > 0).astype(np.int64) + ((toxic > 0) & (marks > median))


def fit_ordinal(slots: np.ndarray, bounds: np.ndarray, grades: np.ndarray, strength: np.ndarray, steps: int = 300, penalty: float = 1e-4, rate: float = 0.05) -> OrdinalModel:
    """Fit by Adam on the penalised likelihood of the grades; a grade's likelihood is a difference of two probabilities.

    Only slots whose ``strength`` passes the bar have a weight, penalised less the stronger they are. The
    thresholds are kept ordered as one free value and positive gaps.
    """
    n, cuts = len(grades), max(1, int(grades.max(initial=0)))
    row = np.repeat(np.arange(n, dtype=np.int32), np.diff(bounds))
    scale = np.where(np.abs(strength) > STRONG, np.minimum(np.abs(strength) / STRONG, 5.0), 0.0)
    chosen = np.flatnonzero(scale)
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[slots] >= 0
    slots, row, m = place[slots[keep]], row[keep], len(chosen)
    value = scale[chosen][slots]
    share = np.clip((grades > 0).mean(), 1e-4, 1 - 1e-4)
    values = np.concatenate([np.zeros(m), [np.log((1 - share) / share)], np.zeros(cuts - 1)])
    mean, square, own = np.zeros_like(values), np.zeros_like(values), np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = values[:m], np.exp(values[m + 1 :])
        thresholds = values[m] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights[slots] * value, minlength=n)
        # P(grade > k) for k = -1 (certain) ... cuts (impossible), and its slope in the score.
        p = np.concatenate([np.ones((n, 1)), _sigmoid(score[:, None] - thresholds), np.zeros((n, 1))], axis=1)
        slope = p * (1 - p)
        likely = np.maximum(p[own, grades] - p[own, grades + 1], 1e-9) * n
        by_score = (slope[own, grades + 1] - slope[own, grades]) / likely
        by_threshold = np.bincount(grades, slope[own, grades] / likely, cuts + 2) - np.bincount(grades + 1, slope[own, grades + 1] / likely, cuts + 2)
        by_threshold = by_threshold[1:-1]
        gradient = np.concatenate(
            [
                np.bincount(slots, by_score[row] * value, minlength=m) + penalty * weights,
                [by_threshold.sum()],
                [by_threshold[k:].sum() * gaps[k - 1] for k in range(1, cuts)],
            ]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[chosen] = values[:m] * scale[chosen]
    return OrdinalModel(weights, values[m] + np.concatenate([[0.0], np.cumsum(np.exp(values[m + 1 :]))]))


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> OrdinalModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    Rows without a label or text are left out. Without both toxic and other rows, every text gets grade 0.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("_id"), "_toxic").limit(sample_rows))
    rows = docs.where(F.col(text_col).isNotNull()).join(chosen, F.col(id_col) == F.col("_id")).select(F.col(text_col).alias("text"), "_toxic", "_id")
    # Counted in slices, so that only hashed features of the sample meet on the driver.
    kind = "_id string, toxic int, slots array<int>"
    sample = rows.select(F.col("_id").cast("string"), "_toxic", "text").mapInArrow(_feature_rows, kind).toArrow()
    order = sample["_id"].combine_chunks().to_numpy(zero_copy_only=False).argsort(kind="stable")
    toxic = sample["toxic"].to_numpy().astype(np.int64)[order]
    if not len(toxic) or toxic.min() == toxic.max():
        return OrdinalModel(np.zeros(SLOTS), np.array([20.0, 21.0]))
    found = sample["slots"].combine_chunks()
    values, starts = found.values.to_numpy(), found.offsets.to_numpy()
    slots = np.concatenate([values[starts[i] : starts[i + 1]] for i in order])
    bounds = np.concatenate([[0], np.cumsum(np.diff(starts)[order])])
    del sample, found, values
    strength = associations(slots, bounds, toxic)
    return fit_ordinal(slots, bounds, severity_grades(slots, bounds, toxic, strength), strength)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 200):
        slots, bounds = text_features(batch.column(2))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(slots, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["_id", "toxic", "slots"])


def severity(text: Column, model: OrdinalModel) -> Column:
    """A struct for every whole text: ``grade`` (the highest more likely than not to be reached) and
    ``expected_severity`` (the mean grade). A null text is empty; a text without known features gets the
    base rate of the sample."""

    @F.arrow_udf("struct<grade:int,expected_severity:double>")
    def grade(texts: pa.Array) -> pa.Array:
        above = []
        for start in range(0, len(texts), 500):
            slots, bounds = text_features(texts.slice(start, 500), used)
            above.append(model.above(model.scores(slots, bounds)))
        above = np.concatenate(above) if above else np.zeros((0, len(model.thresholds)))
        return pa.StructArray.from_arrays([pa.array((above > 0.5).sum(axis=1), pa.int32()), pa.array(above.sum(axis=1))], ["grade", "expected_severity"])

    used = model.weights != 0
    return grade(text)


def grade_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Grade every row of ``docs`` with a model fitted on ``labels``: id, ``grade``, ``expected_severity``, ``toxic``.

    Repeated rows each give a row; other columns are ignored.
    """
    model = train_severity(docs, labels, id_col=id_col, text_col=text_col, **options)
    graded = docs.select(id_col, severity(F.col(text_col), model).alias("_severity"))
    return graded.select(id_col, "_severity.grade", "_severity.expected_severity", (F.col("_severity.grade") > 0).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that get grade 0, with all their columns."""
    model = train_severity(docs, labels, id_col=id_col, text_col=text_col, **options)
    return docs.where(severity(F.col(text_col), model)["grade"] == 0)
