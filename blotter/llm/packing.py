"""Packing token streams into sequences of fixed length: concatenate and cut."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import bpe
from blotter.llm.staging import id_and_text, staged

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, continues boolean, tokens binary")


def pack(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Concatenate all documents' ids and cut the stream every ``length`` ids.

    First pass: every task encodes its documents and notes how many ids came
    before each of them; the sums over the tasks' totals are the global offsets.
    Second pass: each document is cut where a multiple of ``length`` falls
    inside it. Every sequence but the last is full, so there is no padding.

    Returns one row per piece: ``start`` (the document's ids before it),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in
    the sequence, ``continues`` (the boundary record: the document goes on in
    the next sequence) and ``tokens`` (little-endian unsigned 32-bit ids).

    NULL or empty text gives the end id alone. Documents with the same or a
    NULL id are packed separately. An empty table gives no rows. Other columns
    are ignored.
    """
    dtype = bpe.id_dtype(tokenizer_json)
    ids = staged(bpe.encoded(id_and_text(docs, id_col, text_col), tokenizer_json, end_id), "token_ids")
    # One row per task of the first pass.
    totals = ids.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = ids.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("first"), "ids")

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2))
            out = []
            for doc_id, first, raw in rows:
                tokens = np.frombuffer(raw.as_buffer(), dtype).astype("<u4")
                at = 0
                while at < len(tokens):
                    sequence, offset = divmod(first + at, length)
                    end = min(len(tokens), at + length - offset)
                    out.append((doc_id, at, end - at, len(tokens), sequence, offset,
                                end < len(tokens), tokens[at:end].tobytes()))
                    at = end
                if len(out) >= 2000:
                    yield _pieces(pa, out)
                    out = []
            if out:
                yield _pieces(pa, out)

    return placed.mapInArrow(cut, PIECES)


def _pieces(pa, rows: list[tuple]):
    kinds = [pa.int64()] * 6 + [pa.bool_(), pa.binary()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names)
