"""Removal of repeated passages: every word run of fixed length that occurs earlier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from blotter.llm.regroup import ask, in_parts, with_answers
from blotter.llm.staging import id_and_text
from blotter.llm.word_hash import window_hashes, word_hashes

RESULT = ("doc_id long, n_words long, n_removed long, text string, "
          "removed array<struct<start:int,end:int>>")


def _windows(table, width: int):
    """The part's texts in id order, their word counts, and the hash and first word of each window."""
    table = table.sort_by([("doc_id", "ascending")])
    texts = [t.encode("utf-8", "replace") for t in table.column("text").to_pylist()]
    words, counts = word_hashes(texts)
    return table.column("doc_id"), texts, counts, *window_hashes(words, counts, width)


def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word in a run of ``width`` words that also starts earlier.

    Earlier means in a document with a smaller id or further up in the same
    one. Rabin-Karp hashes of all windows meet their equals in Spark; of each
    hash only the first occurrence stays, and the other windows merge into
    maximal intervals of words to remove. Windows are judged on the texts as
    given, not on what is left of them.

    Returns per document ``n_words``, ``n_removed``, ``text`` (kept words joined
    by one space) and ``removed`` (intervals of word numbers, end exclusive).
    Words are runs of anything but ASCII white space. NULL and short texts lose
    nothing. Rows with a NULL id come first; of rows with equal ids, one counts
    as the earlier one. An empty table gives no rows; other columns are ignored.
    Hashes have 64 bits: among n windows, about n * n / 2**65 pairs of different
    ones are taken for equal.
    """
    parts, ranges = in_parts(id_and_text(docs, id_col, text_col))

    def values_of(table):
        values = np.unique(_windows(table, width)[3])
        return values, np.ones(len(values), "u4")

    def seen_before(values, _counts):
        # The sort is stable and the parts are in order, so the earliest comes first among equals.
        order = np.argsort(values, kind="stable")
        seen = np.zeros(len(values), "<u8")
        seen[order[1:]] = values[order[1:]] == values[order[:-1]]
        return seen

    def remove(table, seen):
        import pyarrow as pa

        ids, texts, counts, hashes, first = _windows(table, width)
        _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = first[(earliest[which] != np.arange(len(hashes))) | (seen[which] > 0)] if len(hashes) else first
        total = int(counts.sum())
        edges = (np.bincount(repeated, minlength=total + 1)[:total + 1]
                 - np.bincount(repeated + width, minlength=total + 1)[:total + 1])
        gone = np.cumsum(edges)[:total] > 0
        rows, at = [], 0
        for text, n in zip(texts, counts.tolist()):
            cut = gone[at:at + n]
            words = text.split()
            bounds = np.flatnonzero(np.diff(np.concatenate([[False], cut, [False]]).astype("i1"))).tolist()
            kept = [w for w, c in zip(words, cut.tolist()) if not c] if bounds else words
            rows.append((n, int(cut.sum()), b" ".join(kept).decode(),
                         [{"start": a, "end": b} for a, b in zip(bounds[::2], bounds[1::2])]))
            at += n
        n, removed, kept, intervals = zip(*rows) if rows else ((), (), (), ())
        return pa.table({"doc_id": ids, "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                         "text": pa.array(kept, pa.string()),
                         "removed": pa.array(intervals, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    return with_answers(parts, ask(parts, ranges, values_of, seen_before), remove, RESULT)
