"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

from blotter.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(words, ratio=10):
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * words[w]:
            form[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return out


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    words = {}
    for _ in range(900):
        # Half of the words share a long beginning, so that it goes on over several partitions.
        start = draw.choice(["", "common"])
        words[start + "".join(draw.choice("abé") for _ in range(draw.randint(1, 7)))] = draw.choice([1, 2, 30, 400, 9000])
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    got = [tuple(r) for r in spelling.group_variants(frame).collect()]
    assert len(got) == len(words) and set(got) == plain(words)


def test_words_of_texts(spark):
    rows = [(1, "Receive, receive RECEIVE " * 10 + "recieve receve receve"), (1, None), (None, "receve 12"), (2, ""), (3, "é" * 50_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")
    got = {r.word: (r.form, r.n) for r in spelling.spelling_variants(docs, shortest=6).collect()}
    assert got == {"receive": (None, 30), "receve": ("receive", 3)}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_very_long_words(spark):
    long = "ab" * 3000
    frame = spark.createDataFrame([(long, 50), (long[1:], 2), (long[:3000] + "x" + long[3000:], 3), (None, 9)], "word string, n long")
    got = {r.n: r for r in spelling.group_variants(frame).collect()}
    assert set(got) == {50, 2, 3} and got[2].form == got[3].form == long and got[50].n_near == 2
