"""A word language model by deleted interpolation.

A word's probability after another one mixes the relative frequencies of the
pair and of the word, and a uniform floor. How far the pair is trusted depends
on how often its first word was seen: contexts fall into buckets by frequency,
and each bucket's mixture is learned by expectation-maximisation on held-out
counts, in which every training token is left out in turn.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.regroup import ask, in_parts, packed, unpacked, with_answers
from blotter.llm.staging import staged
from blotter.llm.word_hash import mixed, word_hashes

# The token that ends a text; it also stands before the first word of the next.
END = mixed(np.zeros(1, "u8"), 7)

# Context buckets: 0, 1, 2-3, 4-7 and so on.
BUCKETS = 40

# Likelihood ratios are summed up in steps of this part of a doubling.
STEPS = 8

COUNTED = "doc_id long, learn boolean, words binary, pairs binary"


def _tokens(table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a part's tokens and of their pairs, tokens per text, and which tokens teach."""
    texts = [t.encode("utf-8", "replace").lower() for t in table.column("text").to_pylist()]
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    before = np.append(END, tokens[:-1])
    counts = counts + 1
    learn = np.repeat(table.column("learn").to_numpy(zero_copy_only=False).astype(bool), counts)
    # Words have even hashes and pairs odd ones.
    pairs = mixed(before * np.uint64(0xD6E8FEB86659FD93) + tokens) | np.uint64(1)
    return tokens & ~np.uint64(1), pairs, counts, learn


def counted_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the training counts of all its tokens and of all its token pairs."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    parts, ranges = in_parts(texts)

    def values_of(table):
        tokens, pairs, _, learn = _tokens(table)
        values, which = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        return values, np.bincount(which[np.tile(learn, 2)], minlength=len(values))

    def totals(values, counts):
        _, which = np.unique(values, return_inverse=True)
        return np.bincount(which, weights=counts).astype("<u8")[which]

    def look_up(table, total):
        import pyarrow as pa

        tokens, pairs, counts, _ = _tokens(table)
        _, which = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        found, cuts = total[which], np.cumsum(counts)[:-1]
        words, pairs = (np.split(x, cuts) for x in np.split(found, 2))
        return pa.table({"doc_id": table.column("doc_id"), "learn": table.column("learn"),
                         "words": pa.array([packed(x) for x in words], pa.binary()),
                         "pairs": pa.array([packed(x) for x in pairs], pa.binary())})

    return with_answers(parts, ask(parts, ranges, values_of, totals), look_up, COUNTED)


def _contexts(words: np.ndarray, ends: int) -> np.ndarray:
    """Training count of the token before each token."""
    return np.append(np.uint64(ends), words[:-1]).astype("f8")


def _buckets(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(contexts + 1).astype("i8"), BUCKETS - 1)


def learned_mixtures(counts: DataFrame, total: int, distinct: int, ends: int, rounds: int = 40) -> np.ndarray:
    """Weights of pair, word and uniform probability in each context bucket.

    Each training token is scored by the counts without itself. Tokens with
    (nearly) the same two likelihood ratios are summed up in Spark, so the
    table on which expectation-maximisation runs has a fixed largest size.
    """
    def summed(batches):
        import pyarrow as pa

        seen, held = [(np.zeros(0, "i8"), np.zeros(0, "i8"))], 0
        for batch in batches:
            for words, pairs in zip(batch.column(0), batch.column(1)):
                words, pairs = (unpacked(x.as_py()) for x in (words, pairs))
                contexts = _contexts(words, ends)
                pair = (pairs - 1.0) / np.maximum(contexts - 1, 1) * (distinct + 1)
                word = (words - 1.0) / max(total - 1, 1) * (distinct + 1)
                code = [np.where(x > 0, np.clip(np.log2(np.maximum(x, 1e-12)) * STEPS + 500, 1, 999), 0).astype("i8")
                        for x in (pair, word)]
                keys = (_buckets(contexts - 1) * 1000 + code[0]) * 1000 + code[1]
                seen.append((keys, np.ones(len(keys), "i8")))
                held += len(keys)
                if held > 1_000_000:
                    seen, held = [_added(*map(np.concatenate, zip(*seen)))], 0
        keys, n = _added(*map(np.concatenate, zip(*seen)))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    rows = (counts.where("learn").select("words", "pairs").mapInArrow(summed, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).collect())
    keys, n = np.array([r["key"] for r in rows], "i8"), np.array([r["n"] for r in rows], "f8")
    bucket, pair, word = keys // 1_000_000, keys // 1000 % 1000, keys % 1000
    ratios = np.stack([np.where(c > 0, 2.0 ** ((c + 0.5 - 500) / STEPS), 0) for c in (pair, word)] +
                      [np.ones(len(keys))], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        shares = weights[bucket] * ratios
        shares *= (n / shares.sum(axis=1))[:, None] if len(n) else 1
        sums = np.stack([np.bincount(bucket, weights=s, minlength=BUCKETS) for s in shares.T], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    # Without a context count there is no pair frequency to trust.
    weights[0] = np.array([0, *weights[0, 1:]]) / weights[0, 1:].sum()
    return weights


def _added(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(keys, return_inverse=True)
    return found, np.bincount(which, weights=n, minlength=len(found)).astype("i8")


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the ``learn`` rows.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (word
    frequencies with one added to each count) and ``score`` (the interpolated
    model). ASCII letters count in lower case. NULL and empty texts hold the end
    alone. Rows with equal or NULL ids each give a row; an empty table gives
    none; without training rows both scores are uniform. Other columns are
    ignored.
    """
    counts = staged(counted_texts(docs, learn, id_col, text_col), "token_counts")

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            words = [unpacked(w.as_py()) for w in batch.column(0)]
            # The shares of all tokens of one kind add up to one distinct token.
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(w) for w in words], pa.int64()), pa.array([float((1 / w).sum()) for w in words])],
                ["tokens", "kinds"])

    taught = counts.where("learn").select("words").mapInArrow(sizes, "tokens long, kinds double")
    total, distinct, ends = taught.agg(F.sum("tokens"), F.sum("kinds"), F.count(F.lit(1))).first()
    total, distinct = total or 0, round(distinct or 0)
    weights = learned_mixtures(counts, total, distinct, ends) if total else np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))

    def score(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for words, pairs in zip(batch.column(2), batch.column(3)):
                words, pairs = (unpacked(x.as_py()) for x in (words, pairs))
                contexts = _contexts(words, ends)
                chances = np.stack([pairs / np.maximum(contexts, 1), words / max(total, 1),
                                    np.full(len(words), 1 / (distinct + 1))], axis=1)
                base = np.log10((words + 1.0) / (total + distinct + 1)).sum()
                mixed_ = np.log10((weights[_buckets(contexts)] * chances).sum(axis=1)).sum()
                rows.append((len(words), int((words > 0).sum()), total, float(base), float(mixed_)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counts.mapInArrow(score, "doc_id long, learn boolean, n_tokens long, n_known long, "
                                    "train_tokens long, base_score double, score double")
