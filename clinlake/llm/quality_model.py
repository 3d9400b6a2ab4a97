"""A quality classifier learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col

#: Trusted documents that the model is fitted on, at most about so many. Unlabelled ones all count.
SAMPLE = 20_000
#: Gain in risk below which Newton steps end.
LEAST_GAIN = 1e-4
#: Parts of a step that are tried.
PARTS = 0.5 ** np.arange(10)

#: Sums a function of feature rows over all unlabelled documents, or over one half (0 or 1) of them.
Sums = Callable[[Callable[[np.ndarray], np.ndarray], int | None], np.ndarray]

#: Bytes whose share in a text is a feature, by group.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t", b"\n", b"!?", b".,;:", b"|", b"#$%&*<>", b"{}[]()=_/\\@", bytes(range(128, 256)))


def features(text: bytes | None) -> np.ndarray:
    """What the model sees of a UTF-8 text: shares of kinds of characters, and how words and lines repeat."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    n, w = max(1, len(text)), max(1, len(words))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [counts[list(g)].sum() / n for g in GROUPS]
    again = sum(a == b for a, b in zip(words, words[1:])) / w
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    short = np.array([*shares, again, 1 - len(set(words)) / w, 1 - len(set(lines)) / len(lines)])
    return np.concatenate([short, np.log10(short + 1e-3), [np.log10(1 + len(words)), lengths.mean() / 10, lengths.std() / 10]])


def document_features(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` of every row of ``docs``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "features"])

    rows = docs.select(col(docs, "doc_id").alias("doc_id"), col(docs, "text").cast("binary").alias("text"))
    return rows.mapInArrow(work, f"doc_id {kind}, features array<float>")


@dataclass
class Model:
    """A logistic model over standardized features; ``prior`` is the estimated share of good documents."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is a good document."""
        return 1 / (1 + np.exp(-np.clip(_wide((x - self.mean) / self.scale) @ self.weights, -30, 30)))


def _wide(x: np.ndarray) -> np.ndarray:
    """Features, clipped to six deviations, with their squares and a constant."""
    x = np.clip(x, -6, 6)
    return np.hstack([x, x * x / 6, np.ones((len(x), 1))])


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _least_risk(good: np.ndarray, web: Sums, wide: Callable[[np.ndarray], np.ndarray], prior: float | None, half: int | None) -> np.ndarray:
    """Weights of least risk by Newton steps; without a prior, those that tell ``good`` from unlabelled rows.

    Every step takes two passes over the unlabelled documents: one for slope and curvature, one that tries
    parts of the step. With logistic loss the unbiased risk is convex. Its share for bad documents, that of all
    web text as bad less the good ones' part in it, can't be below zero; where the estimate is, the weights fit
    chance, and their penalty grows until it is not.
    """
    size, n = good.shape[1], web(lambda x: np.array([len(x)], float), half)[0]
    w, decay, before = np.zeros(size), 1 / min(len(good), n), np.inf  # few rows allow only small weights
    free, bad_risk = np.append(np.ones(size - 1), 0), 0.0  # the constant has no penalty
    while True:
        def bends(x: np.ndarray, w=w) -> np.ndarray:
            x = wide(x)
            p = _chance(x @ w)
            return np.concatenate([x.T @ p, ((x.T * (p * (1 - p))) @ x).ravel()])

        sums = web(bends, half) / n
        slope, bend = sums[:size] + decay * free * w, sums[size:].reshape(size, size) + np.diag(decay * free + 1e-9)
        if prior is None:
            p = _chance(good @ w)
            slope, bend = slope + good.T @ (p - 1) / len(good), bend + (good.T * (p * (1 - p))) @ good / len(good)
        else:
            slope = slope - prior * good.mean(0)
        tried = w[:, None] - np.linalg.solve(bend, slope)[:, None] * PARTS
        bad = web(lambda x: np.logaddexp(0, wide(x) @ tried).sum(0), half) / n
        if prior is not None:
            bad = bad - prior * np.logaddexp(0, good @ tried).mean(0)
        risk = bad + (prior or 1) * np.logaddexp(0, -good @ tried).mean(0) + decay / 2 * (free @ (tried * tried))
        best = risk.argmin()
        if risk[best] < before - LEAST_GAIN:
            w, before, bad_risk = tried[:, best], risk[best], bad[best]
        elif bad_risk < 0:
            decay, before = 4 * decay, np.inf
        else:
            return w


def class_prior(good: np.ndarray, above: Callable[[np.ndarray], np.ndarray], n: float) -> float:
    """Share of good documents in ``n`` unlabelled ones, from scores that rank good ones high.

    ``above`` counts the unlabelled documents that reach each of some scores. Above any threshold the
    web text has at least its good documents' part, so the ratio of the two shares bounds the prior; it is
    taken where its upper confidence limit is least (Garg et al., "Mixture Proportion Estimation and PU Learning").
    """
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.95, 200)))
    in_good, in_web = np.array([(good >= c).mean() for c in cuts]), above(cuts) / n
    slack = np.sqrt(np.log(40) / 2 / n) + np.sqrt(np.log(40) / 2 / len(good))
    best = np.argmin((in_web + slack) / in_good)
    return float(np.clip(in_web[best] / in_good[best], 0.01, 0.99))


def fit(good: np.ndarray, web: Sums) -> Model:
    """Learn from rows of good documents and from sums over all unlabelled ones.

    Minimises the non-negative unbiased risk (Kiryo et al., "Positive-Unlabeled Learning with
    Non-Negative Risk Estimator") with logistic loss. The class prior is estimated first, on the
    half of the rows that its ranking model hasn't seen. With fewer than four rows of a kind every score is one half.
    """
    counts = [web(lambda x: np.array([len(x)], float), half)[:1].sum() for half in (0, 1)]
    size = len(features(b""))
    if min(len(good), 2 * min(counts)) < 4:
        return Model(np.zeros(size), np.ones(size), np.zeros(2 * size + 1), 0.5)
    sums = web(lambda x: np.concatenate([x.sum(0), (x * x).sum(0)]), None) + np.concatenate([good.sum(0), (good * good).sum(0)])
    mean, squares = np.split(sums / (len(good) + sum(counts)), 2)
    scale = np.sqrt(np.maximum(squares - mean * mean, 0)) + 1e-6
    wide = lambda x: _wide((x - mean) / scale)
    rows = wide(good)
    ranking = _least_risk(rows[::2], web, wide, None, 0)
    above = lambda cuts: web(lambda x: len(x) - np.searchsorted(np.sort(wide(x) @ ranking), cuts).astype(float), 1)
    prior = class_prior(rows[1::2] @ ranking, above, counts[1])
    return Model(mean, scale, _least_risk(rows, web, wide, prior, None), prior)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _sums(rows: DataFrame) -> Sums:
    """:data:`Sums` over ``rows`` (``doc_id``, ``features``), added up by the executors."""
    def total(function: Callable[[np.ndarray], np.ndarray], half: int | None) -> np.ndarray:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [function(_matrix(batch.column(0))) for batch in batches if batch.num_rows]
            if parts:
                value = np.sum(parts, 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(value), dtype=np.int32)), pa.array(value)], ["at", "value"])

        some = rows if half is None else rows.where(F.xxhash64("doc_id").bitwiseAND(1) == half)
        found = some.select("features").mapInArrow(work, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).collect()
        return np.array([r["value"] for r in sorted(found)])

    return total


def _sample(rows: DataFrame, most: int) -> np.ndarray:
    """Features of about ``most`` rows at most, chosen by a hash of their id."""
    share = min(1.0, most / max(1, rows.count()))
    some = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).orderBy("doc_id").select("features").collect()
    return np.array([r["features"] for r in some], float).reshape(len(some), -1) if some else np.empty((0, len(features(b""))))


def score_quality(docs: DataFrame, trusted: DataFrame, labelled: DataFrame, learn: Column | None = None,
                  threshold: float = 0.7, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``, from its text alone.

    ``trusted`` lists the ``doc_id`` of good documents, ``labelled`` those that anything is known of;
    all others are unlabelled web text. ``learn`` is a condition on ``doc_id`` that documents must meet
    to be learned from. About ``sample`` trusted documents at most are learned from, and all unlabelled
    ones; scores cover all. ``score`` is the probability of a good document, and ``predicted``
    is 1 from ``threshold`` on. Null and empty texts are scored as having no words. Repeated rows are
    scored alike; an empty table gives an empty result.
    """
    rows = checkpointed(document_features(docs))
    known = rows if learn is None else rows.where(learn)
    ids = lambda table: table.select(col(table, "doc_id").alias("doc_id")).distinct()
    web = checkpointed(known.join(ids(labelled), "doc_id", "left_anti"))
    model = fit(_sample(known.join(ids(trusted), "doc_id", "left_semi"), sample), _sums(web))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1)) if batch.num_rows else np.empty((0, len(model.mean)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    scored = rows.mapInArrow(work, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
