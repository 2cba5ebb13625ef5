"""Text quality by a regularised quadratic discriminant over document statistics.

Every text is reduced to a few statistics (sizes, shares of character kinds,
repetition), transformed so that a normal distribution fits them. For each label
Spark sums the moments of all labelled rows; the class covariances are shrunk
towards the pooled one and its diagonal. A score is the logistic of the
difference of the two log densities, each a Mahalanobis distance solved with the
Cholesky factor that was computed once for the class.

Defined cases: NULL and empty texts have the statistics of the empty text and
get a score like any other; rows without a label are not learnt from; if only
one class (or none) is labelled, every score is the share of good labels (0.5
without labels); repeated ids are scored row by row; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "symbols", "marks", "non_ascii",
    "distinct_words", "commonest_word", "same_neighbours", "same_lines", "entropy",
)
_MARKS = np.frombuffer(b".,;:'\"-?()", np.uint8)
_SYMBOLS = np.array([i for i in range(33, 127) if not chr(i).isalnum() and i not in _MARKS])


def _share(part: float, whole: float) -> float:
    """Log odds of a share, kept finite by half a count on either side."""
    return math.log((part + 0.5) / (max(whole - part, 0) + 0.5))


def document_statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS`` for a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    n = len(raw)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower = int(counts[65:91].sum()), int(counts[97:123].sum())
    words = raw.split()
    seen = Counter(words)
    lines = raw.split(b"\n")
    used = counts[counts > 0] / max(n, 1)
    m = len(words)
    return [
        math.log1p(n),
        math.log1p(m),
        math.log((n + 1) / (m + 1)),
        _share(upper, upper + lower),
        _share(int(counts[48:58].sum()), n),
        _share(int(counts[_SYMBOLS].sum()), n),
        _share(int(counts[_MARKS].sum()), n),
        _share(int(counts[128:].sum()), n),
        math.log1p(len(seen)) / math.log(m + 2),
        _share(max(seen.values(), default=0), m),
        _share(sum(map(eq, words, words[1:])), m),
        _share(len(lines) - len(set(lines)), len(lines)),
        float(-(used * np.log(used)).sum()),
    ]


def measure(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, x): the statistics of every text."""

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [document_statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "x"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return rows.mapInArrow(statistics, f"id {rows.schema['id'].dataType.simpleString()}, x array<double>")


@dataclass
class Discriminant:
    """Per class: mean, inverse of the Cholesky factor of its covariance, log determinant, log prior."""

    classes: list[tuple[np.ndarray, np.ndarray, float, float]]
    share: float
    offset: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of the good class less that of the bad one, for each row of statistics."""
        bad, good = (
            prior - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(axis=1) - 0.5 * det for mean, inverse, det, prior in self.classes
        )
        return good - bad

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        if len(self.classes) < 2:
            return np.full(len(x), self.share)
        return 1 / (1 + np.exp(-np.clip(self.difference(x) + self.offset, -500, 500)))


def fit_discriminant(measured: DataFrame, to_pooled: float = 0.1, to_diagonal: float = 0.05) -> Discriminant:
    """From rows (label 0 or 1, x). Moments are summed on the executors; a few hundred numbers reach the driver."""
    size = len(STATISTICS) + 1

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, size - 1)
            x = np.hstack([np.ones((len(x), 1)), x])
            label = batch.column(0).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "value": sums.ravel()})

    rows = measured.select("label", "x").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    sums = np.zeros(2 * size * size)
    for cell, value in rows:
        sums[cell] = value
    sums = sums.reshape(2, size, size)
    n = sums[:, 0, 0]
    share = float(n[1] / n.sum()) if n.sum() else 0.5
    if min(n) < 1:
        return Discriminant([], share)
    means = sums[:, 0, 1:] / n[:, None]
    spreads = [sums[k, 1:, 1:] / n[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    pooled = (n[0] * spreads[0] + n[1] * spreads[1]) / n.sum() + 1e-3 * np.eye(size - 1)
    classes = []
    for k in (0, 1):
        weight = max(to_pooled, size / (size + n[k]))  # few rows lean on the pooled covariance
        spread = (1 - weight) * spreads[k] + weight * pooled
        spread = (1 - to_diagonal) * spread + to_diagonal * np.diag(np.diag(spread))
        factor = np.linalg.cholesky(spread)
        log_det = 2 * float(np.log(np.diag(factor)).sum())
        classes.append((means[k], np.linalg.inv(factor), log_det, math.log(n[k] / n.sum())))
    return Discriminant(classes, share)


def centre(model: Discriminant, measured: DataFrame, tail: float = 0.002) -> Discriminant:
    """Moves the boundary midway between the tails of the two classes, which are not quite normal."""
    if len(model.classes) < 2:
        return model

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.difference(x))], ["label", "d"])

    rows = measured.select("label", "x").mapInArrow(differences, "label int, d double")
    ends = rows.agg(
        F.percentile_approx(F.when(F.col("label") == 1, F.col("d")), tail, 10_000),
        F.percentile_approx(F.when(F.col("label") == 0, F.col("d")), 1 - tail, 10_000),
    ).first()
    return replace(model, offset=-(ends[0] + ends[1]) / 2)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """(id, score) for every row of ``docs``, learnt from the rows of ``labels`` (id, 0 or 1).

    An id with several labels counts as good if most of them are.
    """
    spark = docs.sparkSession
    measured = reliable_checkpoint(spark, measure(docs, id_col, text_col))  # texts are read once
    known = labels.select(labels[id_col].alias("id"), labels[label_col].alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    known = known.groupBy("id").agg((F.avg("label") > 0.5).cast("int").alias("label"))
    learnt = measured.join(known, "id")
    model = centre(fit_discriminant(learnt), learnt)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["id", "score"])

    kind = measured.schema["id"].dataType.simpleString()
    return measured.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
