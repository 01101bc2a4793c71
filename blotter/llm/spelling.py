"""Spelling variants: rare words one edit away from a far more frequent word.

The vocabulary is sorted and scanned word by word. For each word the scan keeps
the rows of its edit matrix, of which only the three cells around the diagonal
matter for a single edit; the next word in the list starts from the row at
their common beginning, and once a beginning needs more than one edit, all
words that share it are skipped.

Two words one edit apart have their first or their last half in common. So the
list is scanned twice, once with all words reversed, and each word looks only at
words after it that begin with its first half. The sorted list is spread over
all partitions; a word whose half goes on in later partitions visits those that
the same scan, over the partitions' common beginnings, leaves open.
"""

from __future__ import annotations

import os.path
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import id_and_text, staged

LETTERS = "[A-Za-zÀ-ÿ]+"
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, pattern: str = LETTERS, shortest: int = 7, least: int = 2, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words of at least ``shortest`` characters and ``least`` occurrences.

    Words are the longest runs that match ``pattern``; A to Z count as lower case.
    """
    lower = {c: c + 32 for c in range(65, 91)}

    def count(batches):
        import pyarrow as pa

        def rows():
            words = Counter()
            for run, n in runs.items():
                words[run.translate(lower)] += n
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                              ["word", "n"])

        find, runs = re.compile(pattern).findall, Counter()
        for batch in batches:
            for text in batch.column(0):
                runs.update(run for run in find(text.as_py()) if len(run) >= shortest)
                if len(runs) >= HELD_WORDS:
                    yield rows()
                    runs.clear()
        yield rows()

    counted = id_and_text(docs, id_col, text_col).select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# --- the scan ----------------------------------------------------------------

def _next_row(cells: tuple[int, int, int], equal: tuple[bool, bool, bool]) -> tuple[int, int, int]:
    """The next row of an edit matrix around its diagonal; 2 stands for two edits or more."""
    first = min(cells[0] + (not equal[0]), cells[1] + 1, 2)
    middle = min(cells[1] + (not equal[1]), cells[2] + 1, first + 1, 2)
    return first, middle, min(cells[2] + (not equal[2]), middle + 1, 2)


def _number(cells) -> int:
    return cells[0] * 9 + cells[1] * 3 + cells[2]


CELLS = [(a, b, c) for a in range(3) for b in range(3) for c in range(3)]
NEXT_ROW = np.array([[_number(_next_row(cells, (k & 1, k & 2, k & 4))) for k in range(8)] for cells in CELLS], "u1")
EQUAL, CLOSED = _number((1, 0, 1)), _number((2, 2, 2))


class Words:
    """Words as one array of code points, each with room for a gap on both sides."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], "i8")
        self.start = np.cumsum(self.length + 3) - self.length - 2
        self.points = np.frombuffer(("\0" + "\0\0\0".join(words) + "\0\0\0").encode("utf-32-le", "surrogatepass"), "<u4")


class SortedWords(Words):
    """A sorted list with the common beginning of neighbours, ``shared[k]`` of words k - 1 and k.

    ``ends`` may shorten how much of each word a scan looks at. ``bound[k]`` is
    what word k is bound to share with word k - 1 within that.
    """

    def __init__(self, words: list[str], ends: list[int] | None = None):
        super().__init__(words)
        self.end = self.length if ends is None else np.array(ends, "i8")
        shared = np.array([0] + [common_start(a, b) for a, b in zip(words, words[1:])] + [-1], "i8")[-len(words) - 1:]
        self.bound = np.append(np.minimum(shared[:-1], self.end), -1)
        # The next word that is bound to share less with the one before it.
        after, waiting = np.full(len(shared), len(words)), []
        for k, value in enumerate(self.bound.tolist()):
            while waiting and value < waiting[-1][0]:
                after[waiting.pop()[1]] = k
            waiting.append((value, k))
        self.shared, self.after = shared, after


def common_start(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def scan(words: Words, at: np.ndarray, begun: np.ndarray, least: np.ndarray, listed: SortedWords,
         open_ends: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a word and a listed word that are exactly one edit apart, and their common beginning.

    Word k starts at place ``at[k]`` of the list, with whose word it has ``begun[k]``
    characters in common, and goes on while ``least[k]`` are. With ``open_ends``
    pairs count where the listed word could still go on to be one edit apart.
    All words advance together, one character a step.
    """
    room = words.length + 3
    base = np.cumsum(room) - room
    rows = np.full(int(room.sum()), EQUAL, "u1")
    word, at, depth, shared = np.arange(len(at)), at.astype("i8"), begun.astype("i8"), begun.astype("i8")
    found = []
    while True:
        going = (at < len(listed.length)) & (shared >= least[word])
        word, at, depth, shared = word[going], at[going], depth[going], shared[going]
        if not len(word):
            break
        ended = depth >= listed.end[at]
        # One more character of those not yet at their end.
        w, d = word[~ended], depth[~ended]
        point, place = listed.points[listed.start[at[~ended]] + d], words.start[w] + d
        equal = ((words.points[place - 1] == point) + 2 * (words.points[place] == point)
                 + 4 * (words.points[place + 1] == point))
        row = np.where(d > words.length[w], CLOSED, NEXT_ROW[rows[base[w] + d], equal])
        closed = row == CLOSED
        rows[(base[w] + d + 1)[~closed]] = row[~closed]
        moved = ended.copy()
        moved[~ended] = closed
        # What ends here may be one edit away.
        last, of = at[ended], word[ended]
        if open_ends:
            near = np.ones(len(of), bool)
        else:
            gap = words.length[of] - listed.length[last] + 1
            inside = (gap >= 0) & (gap <= 2)
            cells = rows[base[of] + np.where(inside, listed.length[last], 0)]
            near = inside & (cells // 3 ** (2 - np.clip(gap, 0, 2)) % 3 == 1)
        found.append((of[near], last[near], shared[ended][near]))
        # On to the next word; behind a closed beginning, to the next one without it.
        to = at[moved] + 1
        limit = np.where(ended[moved], np.iinfo("i8").max, depth[moved])
        while (behind := listed.bound[to] > limit).any():
            to[behind] = listed.after[to[behind]]
        depth[~moved] += 1
        at[moved], depth[moved] = to, np.minimum(listed.bound[to], depth[moved])
        shared[moved] = np.minimum(listed.shared[to], shared[moved])
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, "i8"),) * 3


# --- in Spark ----------------------------------------------------------------

def half(length, backwards: bool):
    """How much two words one edit apart share at least, the shorter one being of this length."""
    return length - length // 2 if backwards else length // 2


def _near_pairs(vocabulary: DataFrame, backwards: bool) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of the pairs that one direction finds, in both orders."""
    spark = vocabulary.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.reverse("word") if backwards else F.col("word")
    placed = staged(vocabulary.select(key.alias("word"), "n").repartitionByRange(partitions, "word")
                    .withColumn("block", F.spark_partition_id()), "sorted_words")
    # One row per partition.
    bounds = placed.groupBy("block").agg(F.min("word"), F.max("word")).orderBy("block").collect()
    numbers, firsts = [b[0] for b in bounds], [b[1] for b in bounds]
    ends = [common_start(b[1], b[2]) for b in bounds]

    def least(words):
        return half(np.maximum(words.length - 1, 0), backwards)

    def visits(batches):
        """Later blocks that may hold words near those of a block."""
        import pyarrow as pa

        listed, following = SortedWords(firsts, ends), {b: k + 1 for k, b in enumerate(numbers)}
        for batch in batches:
            rows = []
            for word, n, block in zip(*(c.to_pylist() for c in batch.columns)):
                k = following[block]
                if k < len(firsts) and firsts[k].startswith(word[:half(max(len(word) - 1, 0), backwards)]):
                    rows.append((word, n, k))
            words = Words([r[0] for r in rows])
            begun = np.array([common_start(w, firsts[k]) for w, _, k in rows], "i8")
            of, to, _ = scan(words, np.array([r[2] for r in rows], "i8"), begun, least(words), listed, open_ends=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows[k][0] for k in of], pa.string()), pa.array([rows[k][1] for k in of], pa.int64()),
                 pa.array([numbers[k] for k in to], pa.int32())], ["word", "n", "block"])

    def search(block, visitors):
        import pyarrow as pa

        block = block.sort_by("word")
        own, guests = block.column("word").to_pylist(), visitors.column("word").to_pylist()
        own_n, guest_n = (np.array(t.column("n"), "i8") for t in (block, visitors))
        listed, words = SortedWords(own), Words(own + guests)
        at = np.append(np.arange(1, len(own) + 1), np.zeros(len(guests), "i8"))
        begun = np.append(listed.shared[1:], [common_start(g, own[0]) for g in guests] if own else np.zeros(len(guests)))
        of, near, shared = scan(words, at, begun, least(words), listed)
        names, counts = own + guests, np.append(own_n, guest_n)
        if backwards:  # pairs that share their first half were found the other way round
            names, own = [w[::-1] for w in names], [w[::-1] for w in own]
            shared = np.array([common_start(names[a], own[b]) for a, b in zip(of, near)], "i8")
        first_half = shared >= half(np.minimum(words.length[of], listed.length[near]), False)
        keep = ~first_half if backwards else first_half
        of, near = of[keep], near[keep]
        a, b = [names[k] for k in of], [own[k] for k in near]
        return pa.table({"word": pa.array(a + b, pa.string()), "near": pa.array(b + a, pa.string()),
                         "near_n": pa.array(np.append(own_n[near], counts[of]), pa.int64())})

    guests = placed.mapInArrow(visits, "word string, n long, block int")
    return placed.groupBy("block").cogroup(guests.groupBy("block")).applyInArrow(
        search, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each round doubles how far all words have come. Counts grow along a chain
    by a factor, so a few rounds suffice.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(reached.join(further, "root", "left"), "word_roots")
        reached = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where(F.col("next").isNotNull()).isEmpty():
            return reached


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The more frequent form of every word, and the root its forms lead to.

    ``words`` has distinct ``word`` values and their counts ``n``. A word is near
    another one when exactly one inserted, deleted or replaced character turns it
    into that. ``form`` is the near word with the largest count, the first in
    code-point order among equals, if it is at least ``ratio`` times as frequent;
    else NULL. Output: ``word``, ``form``, ``root`` (the word itself without a
    form), ``n``, ``n_near`` and ``form_n``. NULL words are left out; an empty
    table gives no rows.
    """
    vocabulary = staged(words.select("word", F.col("n").cast("long").alias("n")).where(F.col("word").isNotNull()), "vocabulary")
    pairs = _near_pairs(vocabulary, False).unionByName(_near_pairs(vocabulary, True))
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = vocabulary.join(best, "word", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    found = staged(found.select("word", F.when(frequent, F.col("best.near")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(frequent, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, ratio: int = 10, id_col: str = "doc_id", text_col: str = "text", **words) -> DataFrame:
    """Spelling variants among the words of all whole texts; see :func:`word_counts` and :func:`group_variants`.

    NULL and empty texts have no words. Rows with equal ids all count; other
    columns are ignored.
    """
    return group_variants(word_counts(docs, id_col=id_col, text_col=text_col, **words), ratio)
