"""A text quality classifier learned from trusted positives and unlabelled text.

The model is logistic over statistics of the whole text. It minimises the
non-negative unbiased risk of positive-unlabelled learning: unlabelled text
stands for the population, and what the positives contribute to it is
subtracted by way of the class prior, but never below zero. The prior is
estimated from the same texts. No negative label is used.

All unlabelled documents count: their statistics are measured once and stored,
and every step of the fit adds up its gradient and curvature over all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelens.llm.storage import stored
from cinelens.llm.words import Words, text_bytes, text_slices

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "mark": np.isin(_BYTES, list(b""".,;:'"!?()-""")),
    "symbol": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "other": _BYTES >= 128,
}
N_FEATURES = 2 * len(_CLASSES) + 7


def features(texts: pa.Array) -> np.ndarray:
    """Statistics of whole texts, one row each; an empty text has zeros."""
    data, offsets = text_bytes(texts)
    words = Words(texts)
    starts, ends, n = words.starts, words.starts + words.lengths, np.maximum(np.diff(words.bounds), 1)

    def share(of_words: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of_words)])[words.bounds]) / n

    columns, inside = [], {}
    for name, members in _CLASSES.items():
        upto = np.concatenate([[0], np.cumsum(members[data], dtype=np.int64)])
        inside[name] = upto[ends] - upto[starts]
        columns += [np.diff(upto[offsets]) / np.maximum(np.diff(offsets), 1), share(inside[name] > 0)]
    again = lambda lag: np.concatenate([np.zeros(min(lag, len(starts)), bool), words.hashes[lag:] == words.hashes[:-lag]])
    columns += [
        share((inside["upper"] > 0) & (inside["lower"] == 0)),
        share(inside["lower"] + inside["upper"] + inside["other"] == 0),
        share(inside["symbol"] + inside["mark"] > 1),
        share(again(1)), share(again(2)),
        np.minimum(share(words.lengths) / 20, 3),
        np.log1p(np.diff(words.bounds)) / 10,
    ]
    return np.stack(columns, 1)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class QualityModel:
    """A logistic model over standardised text statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._design(x) @ self.weights)

    def _design(self, x: np.ndarray) -> np.ndarray:
        # Far outliers count as far, not as arbitrarily far.
        z = np.clip((x - self.mean) / self.scale, -4, 4)
        return np.concatenate([z, np.ones((len(z), 1))], 1)


def prior_thresholds(positive: np.ndarray) -> np.ndarray:
    """Scores that leave from nearly all to a fifth of the positives above them, so that no ratio is one of a few documents."""
    return np.quantile(positive, np.linspace(0.02, 0.8, 40))


def estimate_prior(positive: np.ndarray, above: np.ndarray) -> float:
    """Share of positives among the unlabelled.

    ``above`` is the share of unlabelled scores at or above each threshold.
    Above any threshold the unlabelled hold at least their positives, so the
    least ratio of the two survival rates bounds the share from above, and
    meets it where no negative passes.
    """
    passed = 1 - np.searchsorted(np.sort(positive), prior_thresholds(positive)) / len(positive)
    return float(np.clip(np.min(above / np.maximum(passed, 1e-9)), 0.01, 0.99))


def _measured(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                yield pa.record_batch({"x": pa.array(list(features(rows.column("text"))), pa.list_(pa.float64()))})

    return docs.select(F.col("text").cast("string")).mapInArrow(measure, "x array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, N_FEATURES)


def _terms(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Over all rows the sums of ``log(1 + exp(x @ w))``, of its gradient and of its curvature, and the number of rows."""
    z = x @ w
    s = _sigmoid(z)
    return np.concatenate([[np.logaddexp(0, z).sum()], s @ x, ((x.T * (s * (1 - s))) @ x).ravel(), [len(x)]])


@dataclass
class Loss:
    """Means of what :func:`_terms` adds up."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, n: int) -> Loss:
        means = sums / sums[-1]
        return cls(means[0], means[1 : n + 1], means[n + 1 : -1].reshape(n, n))


def _loss_over(measured: DataFrame, model: QualityModel, w: np.ndarray) -> Loss:
    """The loss of calling all documents of a stored table good."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((_terms(model._design(_matrix(batch)), w) for batch in batches), np.zeros(2 + len(w) + len(w) ** 2))
        yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

    rows = measured.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    return Loss.of(np.array([row.value for row in rows.collect()]), len(w))


def fit(p: np.ndarray, unlabelled: Callable[[np.ndarray], Loss], prior: float | None = None, penalty: float = 1e-3) -> np.ndarray:
    """Newton's method on the risk of positive-unlabelled learning.

    Without a ``prior`` the weights tell the positives ``p`` from unlabelled text.
    """
    n = p.shape[1]
    w, ridge = np.zeros(n), 2 * penalty * np.append(np.ones(n - 1), 1e-3)
    before = w
    for _ in range(12):
        u = unlabelled(w)
        if prior is None:
            missed = Loss.of(_terms(-p, w), n)
            gradient, curvature = u.gradient + missed.gradient, u.curvature + missed.curvature
        elif u.value < prior * Loss.of(_terms(p, w), n).value:
            w = (before + w) / 2  # below any true risk: step back
            continue
        else:
            gradient, curvature = u.gradient - prior * p.mean(0), u.curvature
        step = np.linalg.solve(curvature + np.diag(ridge), gradient + ridge * w)
        step *= min(1, 2 / max(np.abs(step).max(), 1e-9))
        before, w = w, w - step
        if np.abs(step).max() < 0.01:
            break
    return w


def _share_above(measured: DataFrame, model: QualityModel, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.sort(model._design(_matrix(batch)) @ weights)
            yield pa.record_batch({"n": [len(scores)], "above": [(len(scores) - np.searchsorted(scores, thresholds)).tolist()]})

    row = measured.mapInArrow(count, "n long, above array<long>").agg(
        F.sum("n"), F.array(*[F.sum(F.col("above")[i]) for i in range(len(thresholds))])).first()
    return np.array(row[1]) / row[0]


def train_quality(docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, sample: int = 10_000) -> QualityModel:
    """Fit on trusted positives and on all unlabelled documents.

    ``positives`` holds the ``doc_id`` of documents of ``docs``; at most
    ``sample`` of them are used, chosen by a hash of their id. ``unlabelled``
    holds texts. Without positives or unlabelled text every score is 0.5.
    """
    model = QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES + 1), 0.5)
    chosen = positives.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = _measured(docs.join(stored(chosen, "quality-positives"), "doc_id")).toPandas()
    positive = np.array(found.x.tolist()).reshape(-1, N_FEATURES)
    measured = stored(_measured(unlabelled), "quality-unlabelled")
    moments = [f(F.col("x")[i]) for i in range(N_FEATURES) for f in (F.avg, F.stddev_pop)]
    mean_and_scale = measured.agg(*moments).first()
    if not len(positive) or mean_and_scale[0] is None:
        return model
    model.mean, model.scale = np.array(mean_and_scale[::2]), np.array(mean_and_scale[1::2]) + 0.01
    p, unlabelled_loss = model._design(positive), lambda w: _loss_over(measured, model, w)
    apart = fit(p, unlabelled_loss)
    model.prior = estimate_prior(p @ apart, _share_above(measured, model, apart, prior_thresholds(p @ apart)))
    model.weights = fit(p, unlabelled_loss, model.prior)
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Score whole texts from 0 to 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        return pa.array(np.concatenate([model.score(features(rows.column("text"))) for rows in text_slices(batch)] or [np.zeros(0)]))

    return score(text)
