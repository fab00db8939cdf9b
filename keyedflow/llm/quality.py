"""A quality classifier learned from trusted positives and unlabelled text.

Labels say which documents are good; bad ones come unlabelled, mixed with
good ones in a known share (the class prior).  The risk on negatives is then
the risk of calling unlabelled documents negative, less the prior times that
of calling positives negative.  An estimate of it below zero is overfitting, so
the risk is minimised with that part held at zero or more (the non-negative risk
estimator).  Each step is a convex problem with one solution, so the model depends
on the samples alone, not on their order or on chance.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import as_bytes

PAIR_BINS = 512
FEATURES = 256 + PAIR_BINS + 4
#: Bytes at which a text's features count half: those of short texts are noisy.
HALF_TRUST = 200


def features(text: bytes) -> np.ndarray:
    """Square roots of shares: of each byte, of hashed byte pairs, of words
    that repeat the word before, of distinct words and of repeated lines; the
    last entry says how far a text of this length can be trusted."""
    out = np.zeros(FEATURES, np.float32)
    codes = np.frombuffer(text, np.uint8)
    if len(codes):
        out[:256] = np.bincount(codes, minlength=256) / len(codes)
    if len(codes) > 1:
        pairs = codes[:-1].astype(np.uint32) * 40503 + codes[1:].astype(np.uint32) * 9973
        out[256:-4] = np.bincount((pairs >> 3) % PAIR_BINS, minlength=PAIR_BINS) / len(pairs)
    words, lines = text.split(), text.splitlines()
    if words:
        out[-4:-1] = (sum(map(operator.eq, words, words[1:])) / len(words),
                      len(set(words)) / len(words), 1 - len(set(lines)) / len(lines))
    out[-1] = (len(text) / (len(text) + HALF_TRUST)) ** 2
    return np.sqrt(out)


class Model:
    """A logistic model on scaled features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, bias: float):
        self.mean, self.scale, self.weights, self.bias = mean, scale, weights, bias

    def score(self, rows: np.ndarray) -> np.ndarray:
        # Summed row by row: a score must not depend on the rows beside it.
        margin = (scaled(rows, self.mean, self.scale) * self.weights).sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def scaled(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return (rows - mean) / scale * rows[:, -1:]


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _loss(margin: np.ndarray) -> float:
    """Mean logistic loss of calling examples with these margins negative."""
    return float(np.logaddexp(0, margin).mean())


def _minimise(good: np.ndarray, mixed: np.ndarray, prior: float, weight: float, ridge: np.ndarray,
              start: np.ndarray) -> np.ndarray:
    """Newton's method for the risk on positives plus ``weight`` times that on negatives."""
    def risk(state: np.ndarray) -> float:
        at_good = good @ state
        return (prior * (_loss(-at_good) - weight * _loss(at_good)) + weight * _loss(mixed @ state)
                + (ridge * state ** 2).sum() / 2)

    state, before = start, risk(start)
    for _ in range(100):
        at_good, at_mixed = _chance(good @ state), _chance(mixed @ state)
        slope = (prior * ((at_good - 1 - weight * at_good) @ good) / len(good)
                 + weight * (at_mixed @ mixed) / len(mixed) + ridge * state)
        bend = (weight / len(mixed) * (mixed.T * (at_mixed * (1 - at_mixed))) @ mixed
                + prior * (1 - weight) / len(good) * (good.T * (at_good * (1 - at_good))) @ good + np.diag(ridge))
        step = np.linalg.solve(bend, slope)
        while (now := risk(state - step)) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        if now >= before - 1e-12:
            break
        state, before = state - step, now
    return state


def fit_non_negative(positives: np.ndarray, unlabelled: np.ndarray, prior: float, ridge: float = 0.2) -> Model:
    """Minimise the non-negative risk with logistic loss.

    Where the risk on negatives would fall below zero, its weight is lowered until
    it does not.  The bias is set last: the share of unlabelled documents that
    score 0.5 or more is the prior."""
    both = np.concatenate([positives, unlabelled]).astype(float)
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-2
    good, mixed = (np.column_stack([scaled(rows, mean, scale), np.ones(len(rows))]) for rows in (positives, unlabelled))
    penalty = np.append(np.full(good.shape[1] - 1, ridge), 1e-6)
    on_negatives = lambda state: _loss(mixed @ state) - prior * _loss(good @ state)
    state = _minimise(good, mixed, prior, 1.0, penalty, np.zeros(good.shape[1]))
    if on_negatives(state) < 0:
        low, high = 0.0, 1.0
        for _ in range(8):
            weight = (low + high) / 2
            state = _minimise(good, mixed, prior, weight, penalty, state)
            low, high = (weight, high) if on_negatives(state) >= 0 else (low, weight)
        state = _minimise(good, mixed, prior, low, penalty, state)
    margins = np.sort(mixed[:, :-1] @ state[:-1])
    worst = round((1 - prior) * len(margins))
    return Model(mean, scale, state[:-1], -float(margins[max(worst - 1, 0):worst + 1].mean()))


def _sample_features(rows: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of the rows with the ``size`` of ``ids`` that hash lowest, in an order
    of their own.  Only ids are sorted and sent around."""
    def run(batches):
        for batch in batches:
            data = [features(t).tobytes() for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], ["features"])

    chosen = ids.select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(size)
    texts = rows.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("text")
    found = texts.mapInArrow(run, "features binary").toArrow().column("features").to_pylist()
    return np.array([np.frombuffer(b, np.float32) for b in sorted(found)], np.float32).reshape(-1, FEATURES)


def learn_quality(docs: DataFrame, labels: DataFrame, positives: int = 4000,
                  unlabelled: int = 8000, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> Model | None:
    """Fit on bounded samples: at most ``positives`` documents labelled 1, and
    ``unlabelled`` documents whatever their label.

    The class prior is the share of 1 among the labelled documents.  Without a
    positive there is nothing to learn, and the result is None."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
             .filter("label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
             .join(rows.select("doc_id").distinct(), "doc_id", "left_semi"))
    prior = marks.agg(F.avg("label")).first()[0]
    if not prior:
        return None
    return fit_non_negative(_sample_features(rows, marks.filter("label = 1"), positives),
                            _sample_features(rows, rows.select("doc_id"), unlabelled), float(prior))


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row; a null
    text is scored as an empty one, and without a model every score is 0.5."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            scores = np.full(len(texts), 0.5)
            for at in range(0, len(texts) if model else 0, 512):
                part = texts[at:at + 512]
                scores[at:at + 512] = model.score(np.array([features(t) for t in part]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)],
                                             ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
