"""Near duplicates against a comparison of all pairs, and the signatures' agreement."""

from __future__ import annotations

from collections import Counter

import numpy as np

from blotter.llm import minhash, queries
from blotter.llm.components import components


def similarity(a: str, b: str) -> float:
    def runs(text):
        words = text.lower().split()
        return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()
    a, b = runs(a), runs(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def groups(texts: dict[int, str]) -> dict[int, int]:
    """Smallest linked id of every document, by comparing all pairs that share a word run."""
    found = {k: k for k in texts}
    sets = {k: {tuple(w[i:i + 5]) for w in [t.lower().split()] for i in range(max(1, len(w) - 4))}
            for k, t in texts.items() if t.split()}

    def top(k):
        while found[k] != k:
            k = found[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b] and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((top(a), top(b)))
                found[high] = low
    return {k: top(k) for k in texts}


def test_signatures_agree_as_often_as_texts_do():
    words = [f"w{k}" for k in range(400)]
    a, b = " ".join(words), " ".join(words[:330] + ["x"] + words[331:])
    repeated = " ".join(["again and again the same five words"] * 40)
    texts = [a, b, repeated, repeated + " again", "", "one"]
    runs, owner, _ = minhash.shingles(texts)
    signature = minhash.signatures(runs, owner, len(texts), 2000)
    assert abs((signature[0] == signature[1]).mean() - similarity(a, b)) < 0.03
    assert abs((signature[2] == signature[3]).mean() - similarity(*texts[2:4])) < 0.03
    assert not signature[4].any() and signature[5].all()
    # A text's signature doesn't depend on its neighbours in the batch.
    alone = minhash.signatures(*minhash.shingles([b])[:2], 1, 2000)
    assert (alone[0] == signature[1]).all()


def test_components(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(k, k + 1) for k in range(1000, 1040)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {k: k for link in links for k in link}
    for _ in links:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    assert all(found.get(k, k) == want[k] for k in want)
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_whole_table_equals_all_pairs(spark, small_dir):
    texts = dict(map(tuple, spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()))
    rows = queries.near_duplicate_documents(spark, small_dir).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups({k: t or "" for k, t in texts.items()})
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_edits_of_one_original_meet_through_it(spark):
    # Two edits differ too much from each other, but each is close to the original.
    words = [f"w{k}" for k in range(200)]
    edits = [words[:k * 9] + ["new"] + words[k * 9 + 1:100 + k * 9] + ["other", "words"] + words[100 + k * 9:]
             for k in range(1, 11)]
    texts = {k: " ".join(e) for k, e in enumerate(edits)} | {50: " ".join(words)}
    rows = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups(texts)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One  two"), (5, "one two"), (None, "one two"), (6, "a b"), (6, "one two"),
            (7, "z " * 60000), (8, "z " * 60001)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, keys int, a int")
    got = sorted(((r.doc_id or -1, r.component_id or -1) for r in minhash.near_duplicates(docs).collect()))
    assert got == [(-1, -1), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 4), (6, 4), (7, 7), (8, 7)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_chains_stay_in_one_group(spark):
    # Each text resembles only its neighbours; all share a long common passage.
    common = [f"w{k}" for k in range(150)]
    chains = {c * 100 + k: " ".join(common + [f"{c}-{n}" for n in range(k * 8, k * 8 + 60)])
              for c in range(3) for k in range(12)}
    rows = minhash.near_duplicates(spark.createDataFrame(list(chains.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups(chains)
    assert len({r.component_id for r in rows}) == 3


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(300)]
    for changes in (0, 1, 5, 40):
        other = list(words)
        for k in rng.integers(0, 300, changes):
            other[k] = "new"
        runs, owner, _ = minhash.shingles([" ".join(words), " ".join(other)])
        a, b = (Counter(runs[owner == k].tolist()) for k in (0, 1))
        bits = minhash.parities(runs, owner, 2).view("u8")
        assert int(np.bitwise_count(bits[0] ^ bits[1]).sum()) <= sum(((a - b) + (b - a)).values())
