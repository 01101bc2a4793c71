"""Two-way traffic between groups of documents and groups of hash values.

Some questions about every word run of a corpus (does it occur earlier? how
often in all?) need each hash value to meet its equals, and the answer to come
back to the texts. One row per value would cost far more than the values, so
values travel in blocks: documents are grouped into parts, each part sends the
distinct values of one hash range as one block, and each answer is an array in
the order of the block it answers. A value that a part holds many times is
sent once, so no frequent value gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes of a part at most, on average.
PART_BYTES = 32 << 20


def in_parts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Group documents into parts, in ascending id order, and count the hash ranges to use.

    ``texts`` has ``doc_id`` and ``text``. There are four parts per shuffle
    partition, more where a part would exceed ``PART_BYTES``. The rows are
    partitioned by part, so that grouping them by it costs no further shuffle.
    """
    spark = texts.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4 * partitions, size // PART_BYTES)
    # One bound per part.
    bounds = np.unique(np.array(texts.approxQuantile(
        "doc_id", [k / parts for k in range(1, parts)], 0.2 / parts) or [0]).astype("i8"))

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-1 << 63).astype("i8"), "right").astype("i4"))

    placed = texts.withColumn("part", part_of("doc_id")).repartition(partitions, "part")
    return placed, max(partitions, parts // 4)


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: sorted or small values compress well so."""
    return np.ascontiguousarray(values.view("u1").reshape(len(values), -1).T).tobytes()


def unpacked(data: bytes, dtype: str = "<u8") -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, "u1").reshape(width, -1).T).view(dtype).reshape(-1)


def packed_steps(values: np.ndarray) -> bytes:
    """Ascending values as their differences, whose highest bytes are mostly zero."""
    return packed(np.diff(values, prepend=np.zeros(1, values.dtype)))


def unpacked_steps(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype="u8")


def range_starts(values: np.ndarray, ranges: int) -> np.ndarray:
    """Where each hash range begins in sorted ``values``, and the end of the last one."""
    limits = [k * (1 << 64) // ranges for k in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(values, np.array(limits, "u8")), [len(values)]]).astype("i8")


def ask(parts: DataFrame, ranges: int, values_of: Callable, answer: Callable) -> DataFrame:
    """Send every part's values to their ranges and return the answers by part.

    ``values_of(table)`` gives a part's sorted distinct hash values and one
    count for each. ``answer(values, counts)`` gets the blocks of one range in
    ascending order of their parts, joined, and returns an array of the same
    length. The result has ``part``, ``range`` and ``answers``.
    """
    def send(table):
        import pyarrow as pa

        values, counts = values_of(table)
        starts = range_starts(values, ranges)
        full = np.flatnonzero(np.diff(starts))
        blocks = [(values[starts[r]:starts[r + 1]], counts[starts[r]:starts[r + 1]]) for r in full]
        part = table.column("part")[0].as_py()
        return pa.table({"part": pa.array([part] * len(full), pa.int32()), "range": pa.array(full, pa.int32()),
                         "values": pa.array([packed_steps(v) for v, _ in blocks], pa.binary()),
                         "counts": pa.array([packed(c.astype("<u4")) for _, c in blocks], pa.binary())})

    def reply(table):
        import pyarrow as pa

        table = table.sort_by("part")
        blocks = [unpacked_steps(v) for v in table.column("values").to_pylist()]
        counts = [unpacked(c, "<u4") for c in table.column("counts").to_pylist()]
        answers = answer(np.concatenate(blocks), np.concatenate(counts))
        cuts = np.cumsum([len(b) for b in blocks])[:-1]
        return pa.table({"part": table.column("part"), "range": table.column("range"),
                         "answers": pa.array([packed(a) for a in np.split(answers, cuts)], pa.binary())})

    sent = parts.groupBy("part").applyInArrow(send, "part int, range int, values binary, counts binary")
    return sent.groupBy("range").applyInArrow(reply, "part int, range int, answers binary")


def with_answers(parts: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Bring each part together with its answers: ``use(table, answers_by_value)``.

    The second argument is one array in the order of the values that the part
    had sent.
    """
    partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def joined(table, back):
        back = back.sort_by("range")
        answers = [unpacked(a) for a in back.column("answers").to_pylist()]
        return use(table, np.concatenate(answers) if answers else np.zeros(0, "<u8"))

    return (parts.groupBy("part").cogroup(answers.repartition(partitions, "part").groupBy("part"))
            .applyInArrow(joined, schema))
