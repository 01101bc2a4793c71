"""Language identification: sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character 1- to 3-grams. A multinomial
logistic regression is trained with follow-the-regularised-leader steps and an
elastic-net penalty, which keeps most weights at zero, and its scores are then
calibrated with one temperature fitted on texts it did not see.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.staging import id_and_text

UNDETERMINED = "und"

# Number of hashed features.
SIZE = 1 << 15


def ngram_counts(text: str) -> np.ndarray:
    """How often each feature occurs in the whole text, in lower case.

    Anything but letters counts as a space, so digits and markup don't matter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    plain = points < 0x80
    letters = np.where(plain & ((points < 97) | (points > 122)), 32, points)
    counts, key = np.zeros(SIZE, "i8"), np.zeros(len(letters), "u4")
    for n in (1, 2, 3):
        if len(letters) < n:
            break
        key = (key[:len(letters) - n + 1] * np.uint32(0x9E3779B1)) + letters[n - 1:] + np.uint32(n)
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA77)
        counts += np.bincount(mixed >> np.uint32(17), minlength=SIZE)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features with a value, and their TF-IDF values scaled to length 1."""
    used = np.flatnonzero(counts)
    values = np.log1p(counts[used]) * idf[used]
    return used, values / max(np.linalg.norm(values), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its calibrated probability; ``und`` and 0 without a letter."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        used, values = weighted(ngram_counts(text), self.idf)
        chances = softmax(values @ self.weights[used] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 2.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> np.ndarray:
    """Weights of a multinomial logistic regression, one sparse row at a time.

    Each weight follows its own learning rate; weights whose summed gradient
    stays within ``l1`` are exactly zero, and ``l2`` shrinks the others.
    """
    sums, squares = np.zeros((SIZE, classes)), np.zeros((SIZE, classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            used, values = rows[k]
            z, n = sums[used], squares[used]
            now = weights(z, n)
            error = softmax(values @ now)
            error[labels[k]] -= 1
            gradient = values[:, None] * error
            more = n + gradient ** 2
            sums[used] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / alpha * now
            squares[used] = more
    return weights(sums, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the best likelihood on rows kept out of training."""
    choices = np.geomspace(0.05, 5, 60)
    if not len(labels):
        return 1.0
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, learn: Column | None = None, sample: int = 6000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows that ``learn`` selects and whose language is known.

    Document frequencies cover all those rows. The weights are fitted on about
    ``sample`` of them, the same number per language where there are enough,
    picked by a hash of the id; every fifth of these only sets the temperature.
    Rows with a NULL text or language teach nothing. Without any usable row the
    model answers ``und``.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = known if learn is None else known.where(learn)
    known = known.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                         F.col(lang_col).cast("string").alias("lang"))
    # One row per language.
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(SIZE), np.zeros((SIZE, 0)), 1.0)

    def frequencies(batches):
        import pyarrow as pa

        total, df = 0, np.zeros(SIZE, "i8")
        for batch in batches:
            for text in batch.column(0):
                df += ngram_counts(text.as_py()) > 0
                total += 1
        used = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(df[used], total))], ["feature", "n"])

    df, total = np.zeros(SIZE), 0
    counted = known.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature")
    for feature, n in counted.agg(F.sum("n")).collect():  # at most one row per feature
        if feature < 0:
            total = n
        else:
            df[feature] = n
    idf = np.log((1 + total) / (1 + df)) + 1

    share = F.create_map(*(F.lit(x) for lang in languages
                           for x in (lang, min(1.0, sample / len(languages) / sizes[lang]))))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]
    # The order by hash makes the sample the same in every run; the limit is its hard bound.
    chosen = known.where(drawn).orderBy(F.xxhash64("id"), "id").limit(2 * sample)

    def fit(batches):
        """Runs in one task, which holds the sample as vectors, so the driver only gets the weights."""
        import pyarrow as pa

        # All vectors lie in two buffers, whose memory is given back as a whole.
        features, weights, ends, labels = bytearray(), bytearray(), [0], []
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                used, values = weighted(ngram_counts(text.as_py()), idf)
                features += used.astype("u2").tobytes()
                weights += values.astype("f4").tobytes()
                ends.append(ends[-1] + len(used))
                labels.append(languages.index(lang.as_py()))
        used, values = np.frombuffer(features, "u2"), np.frombuffer(weights, "f4")
        rows = [(used[a:b], values[a:b]) for a, b in pairwise(ends)]
        labels, test = np.array(labels, "i8"), np.arange(len(rows)) % 5 == 4
        weights = train_ftrl([r for r, t in zip(rows, test) if not t], labels[~test], len(languages))
        scores = [v @ weights[u] for (u, v), t in zip(rows, test) if t]
        yield pa.RecordBatch.from_pydict({
            "weights": [weights.tobytes()], "temperature": [fit_temperature(np.array(scores), labels[test])]})

    found = chosen.select("text", "lang").coalesce(1).mapInArrow(fit, "weights binary, temperature double").first()
    weights = np.frombuffer(found["weights"]).reshape(SIZE, len(languages))
    return LanguageModel(languages, idf, weights, found["temperature"])


def prediction(text: Column | str, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as one struct."""
    # Weights and document frequencies have a fixed size for each language.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t or "") for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text.

    NULL, empty and letterless texts give ``und`` with score 0. Rows with equal
    or NULL ids each give a row; an empty table gives none; only the text is
    looked at.
    """
    return id_and_text(docs, id_col, text_col).select("doc_id", prediction("text", model).alias("p")).select(
        "doc_id", "p.lang_pred", "p.score")
