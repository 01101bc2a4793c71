"""Text quality learned from trusted good texts and unlabelled ones.

Known good texts are easy to name; bad ones come in too many kinds to collect.
So the classifier learns from trusted positives and a sample of all texts. It
minimises the non-negative unbiased risk: the losses of unlabelled texts as
negatives, less the share that good texts among them are expected to cause,
where that difference is never let fall below zero. The expected share of good
texts is estimated from the same two samples.

Texts are seen as shapes: letters, capitals and digits stand for themselves as
a class, other characters as they are. What is measured is how a text is
written, not what it is about or in which language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.staging import id_and_text

# Number of hashed features.
SIZE = 1 << 11

# Shape of each ASCII character; all others count as small letters.
SHAPES = np.array([ord("A") if 65 <= c <= 90 else ord("a") if 97 <= c <= 122 else ord("0") if 48 <= c <= 57 else c
                   for c in range(128)] + [ord("a")], "u4")


def features(text: str) -> np.ndarray:
    """Weights of the shapes of one to four characters in the whole text, scaled to length 1.

    The last feature counts words that repeat the one before them.
    """
    shapes = SHAPES[np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), 128)]
    # A run of letters or digits counts once, whatever its length, so that words don't drown the rest.
    plain = np.isin(shapes, [ord("A"), ord("a"), ord("0")])
    shapes = shapes[np.append(True, ~plain[1:] | (shapes[1:] != shapes[:-1]))[:len(shapes)]]
    counts, key, words = np.zeros(SIZE), np.zeros(len(shapes), "u4"), text.split()
    for n in range(1, min(4, len(shapes)) + 1):
        key = key[:len(shapes) - n + 1] * np.uint32(0x9E3779B1) + shapes[n - 1:] + np.uint32(n)
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA77)
        counts += np.bincount((mixed >> np.uint32(8)) % (SIZE - 1), minlength=SIZE)
    counts[-1] = sum(map(str.__eq__, words, words[1:]))
    values = np.log1p(counts)
    return (values / max(np.linalg.norm(values), 1e-12)).astype("f4")


@dataclass
class QualityModel:
    """A text scores by ``weights`` and ``offset``; ``prior`` is the expected share of good texts."""

    weights: np.ndarray
    offset: float
    prior: float

    def score(self, text: str) -> float:
        """How likely the text is a good one."""
        return float(sigmoid(features(text) @ self.weights + self.offset))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_risk(good: np.ndarray, texts: np.ndarray, prior: float, epochs: int = 60, batch: int = 256, rate: float = 0.05,
             shrink: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset with the least non-negative unbiased risk, by stochastic gradient steps.

    Where the risk of negatives of a batch falls below zero, which only
    overfitting can cause, the step goes the other way to undo it.
    """
    x = np.zeros(good.shape[1] + 1)
    mean, square, step = np.zeros_like(x), np.zeros_like(x), 0
    order = np.random.default_rng(0)
    for _ in range(epochs):
        p, u = order.permutation(len(good)), order.permutation(len(texts))
        batches = max(1, max(len(p), len(u)) // batch)
        for k in range(batches):
            a, b = good[p[k % len(p)::batches]], texts[u[k % len(u)::batches]]
            fa, fb = a @ x[:-1] + x[-1], b @ x[:-1] + x[-1]
            # Logistic losses of good texts as negatives and of all texts as negatives.
            negative = np.logaddexp(0, fb).mean() - prior * np.logaddexp(0, fa).mean()
            ga, gb = -prior * sigmoid(fa) / len(a), sigmoid(fb) / len(b)
            if negative >= 0:
                ga = ga - prior * sigmoid(-fa) / len(a)
            else:
                ga, gb = -ga, -gb
            gradient = np.append(ga @ a + gb @ b, ga.sum() + gb.sum()) + shrink * x
            step += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
            x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return x[:-1], float(x[-1])


def estimated_prior(good: np.ndarray, texts: np.ndarray) -> float:
    """Share of good texts among all, from the scores of both.

    Above any score lies at least the good texts' part of all texts. So the
    share is at most the ratio of both parts, and nearest to it at the score
    where that ratio, with an allowance for chance, is smallest.
    """
    limits = np.sort(good)
    above_good = 1 - np.arange(len(limits)) / len(limits)
    above_all = 1 - np.searchsorted(np.sort(texts), limits) / len(texts)
    chance = np.sqrt(1 / len(good)) + np.sqrt(1 / len(texts))
    best = np.argmin((above_all + chance) / above_good)
    return float(np.clip(above_all[best] / above_good[best], 0.01, 0.99))


def learn_from(good: np.ndarray, texts: np.ndarray, prior: float | None = None) -> QualityModel:
    """Fit weights to the features of good texts and of any texts.

    Every fifth text of each serves to estimate the share of good texts, and to
    set the scale of the scores, again at the least risk.
    """
    if not len(good) or not len(texts):
        return QualityModel(np.zeros(SIZE, "f4"), 0.0, 0.5)
    kept_good, kept_texts = np.arange(len(good)) % 5 == 4, np.arange(len(texts)) % 5 == 4
    if min(kept_good.sum(), kept_texts.sum()) == 0:  # too few to keep any out
        kept_good, kept_texts = np.ones(len(good), bool), np.ones(len(texts), bool)
    rest = [part if kept.all() else part[~kept] for part, kept in ((good, kept_good), (texts, kept_texts))]
    if prior is None:
        weights, offset = fit_risk(*rest, prior=0.5, epochs=20)
        prior = estimated_prior(good[kept_good] @ weights, texts[kept_texts] @ weights)
    weights, offset = fit_risk(*rest, prior=prior)
    a, b = good[kept_good] @ weights, texts[kept_texts] @ weights
    centre, width = a.mean(), max(a.std(), b.std(), 1e-6)
    scale, shift = fit_risk(((a - centre) / width)[:, None], ((b - centre) / width)[:, None], prior, epochs=400,
                            batch=len(a) + len(b), rate=0.3, shrink=0)
    return QualityModel((weights * scale[0] / width).astype("f4"), float(shift - scale[0] * centre / width), prior)


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample: int = 4000, prior: float | None = None,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from documents that ``labels`` marks 1, and from documents in general.

    ``sample`` bounds the texts of either kind, picked by a hash of their ids
    among those that ``learn`` selects. A document with both marks is not
    trusted; mark 0 is never used. ``prior``, the share of good texts, is
    estimated when not given. NULL texts teach nothing; without texts of either
    kind every score is a half.
    """
    ids = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    ids = (ids if learn is None else ids.where(learn)).select(F.col(id_col).alias("id"))
    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("mark"))
    marked = marks.where("mark = 1").join(ids, "id", "left_semi").select("id")

    def drawn(rows: DataFrame, trusted: bool) -> DataFrame:
        # A share a little above the wanted one first, so that hardly more than the sample is sorted.
        share = min(1.0, 1.2 * sample / max(rows.count(), 1)) * (1 << 30)
        order = F.xxhash64("id", F.lit(trusted))
        return (rows.where(F.pmod(order, F.lit(1 << 30)) < share).orderBy(order).limit(sample)
                .select("id", F.lit(trusted).alias("trusted")))

    chosen = drawn(marked, True).unionByName(drawn(ids, False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())

    def vectors(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                rows = [features(t).tobytes() for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), part.column(1)], ["features", "trusted"])

    # At most twice the sample.
    found = texts.join(F.broadcast(chosen), "id").select("text", "trusted").mapInArrow(
        vectors, "features binary, trusted boolean")
    kinds = {True: [], False: []}
    for row, trusted in found.toLocalIterator():
        kinds[trusted].append(np.frombuffer(row, "f4"))
    return learn_from(*(np.array(kinds[k]).reshape(-1, SIZE) for k in (True, False)), prior=prior)


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text.

    NULL texts count as empty. Rows with equal or NULL ids each give a row; an
    empty table gives none; other columns are ignored.
    """
    # A few kilobytes.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="f8")

    return id_and_text(docs, id_col, text_col).select("doc_id", scores("text").alias("score"))
