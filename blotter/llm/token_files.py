"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

An id is stored as its rank by corpus frequency, in one to four bytes. The
lengths stand apart from the data, two bits each, four to a control byte, so a
reader finds every value's place with a table lookup instead of a branch per
byte. Files are Parquet, because Spark writes and reads those in any store and
commits a file only when its task has ended.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import bpe
from blotter.llm.staging import id_and_text, staged
from blotter.session import fresh_dir

# For each control byte: the four lengths that it states.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xff).astype("u1") + (ranks > 0xffff) + (ranks > 0xffffff)
    codes = np.zeros(-len(ranks) % 4 + len(ranks), "u1")
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], "u1")).sum(axis=1, dtype="u1")
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), ranks.view("u1").reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind :func:`encode_ranks`."""
    lengths = LENGTHS[np.frombuffer(control, "u1")].reshape(-1)[:count]
    starts = np.cumsum(lengths) - lengths
    source = np.frombuffer(data + b"\0\0\0", "u1")
    values = source[starts].astype("u4") if count else np.zeros(0, "u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= source[starts[longer] + k].astype("u4") << np.uint32(8 * k)
    return values


def ids_by_rank(ids: DataFrame, dtype: str) -> np.ndarray:
    """Token ids from the most to the least frequent one, over all documents.

    Only ids that occur are returned, so there are at most as many as the
    vocabulary has.
    """
    def count(batches):
        import pyarrow as pa

        seen = np.zeros(0, "i8")
        for batch in batches:
            for low in range(0, len(batch), 1000):
                raw = b"".join(batch.column(0)[low:low + 1000].to_pylist())
                more = np.bincount(np.frombuffer(raw, dtype), minlength=len(seen))
                more[:len(seen)] += seen
                seen = more
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r[0] for r in counts.orderBy(F.desc("n"), "id").select("id").collect()], "<u4")


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents' token ids to ``path/ids`` in ascending id order.

    Each document ends with ``end_id``. ``path/ranks`` keeps the id of each
    rank. File ``file_no`` holds a contiguous range of document ids, so no task
    sorts more than its own range. NULL or empty text gives the end id alone;
    NULL document ids come first; an empty table gives empty files.
    """
    spark, dtype = docs.sparkSession, bpe.id_dtype(tokenizer_json)
    ids = staged(bpe.encoded(id_and_text(docs, id_col, text_col), tokenizer_json, end_id), "token_ids")
    by_rank = ids_by_rank(ids, dtype)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One bound per file; the documents between two bounds share a file.
    bounds = np.array(ids.approxQuantile("doc_id", [k / files for k in range(1, files)], 0.1 / files) or [0])

    def code(batches):
        import pyarrow as pa

        rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
        rank_of[by_rank] = np.arange(len(by_rank))
        for batch in batches:
            keys = batch.column(0)
            order = np.searchsorted(bounds, keys.fill_null(-1 << 63).to_numpy(zero_copy_only=False), "left")
            for low in range(0, len(keys), 1000):
                coded = [encode_ranks(rank_of[np.frombuffer(raw, dtype)])
                         for raw in batch.column(2)[low:low + 1000].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(order[low:low + 1000].astype("i4")), keys[low:low + 1000],
                     batch.column(1)[low:low + 1000], pa.array([c for c, _ in coded], pa.binary()),
                     pa.array([d for _, d in coded], pa.binary())],
                    ["file_no", "doc_id", "n_tokens", "control", "data"])

    coded = ids.select("doc_id", "n_tokens", "ids").mapInArrow(
        code, "file_no int, doc_id long, n_tokens long, control binary, data binary")
    (coded.repartitionById(files, F.col("file_no")).sortWithinPartitions("doc_id")
     .write.option("compression", "zstd").parquet(f"{path}/ids"))
    spark.createDataFrame([(k, int(i)) for k, i in enumerate(by_rank)], "rank int, id int").coalesce(1).write.parquet(
        f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``file_no``, ``doc_id``, ``n_tokens`` and ``tokens``.

    ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    by_rank = np.array([r["id"] for r in ranks], "<u4")

    def decode(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                rows = zip(*(part.column(k).to_pylist() for k in (3, 4, 2)))
                tokens = [by_rank[decode_ranks(c, d, n)].tobytes() for c, d, n in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(tokens, pa.binary())],
                    ["file_no", "doc_id", "n_tokens", "tokens"])

    return spark.read.parquet(f"{path}/ids").select("file_no", "doc_id", "n_tokens", "control", "data").mapInArrow(
        decode, "file_no int, doc_id long, n_tokens long, tokens binary")


def token_positions(files: DataFrame) -> DataFrame:
    """Where each document starts in the whole stream of ids, and their CRC-32.

    Two passes of prefix sums: inside each file, and over the files' totals.
    """
    rows = files.select("file_no", "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.crc32("tokens").alias("ids_crc32"))
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy("file_no").orderBy("doc_id").rowsBetween(*earlier)
    rows = staged(rows, "token_rows")
    totals = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    # One row per file.
    offsets = totals.select("file_no", F.coalesce(
        F.sum("total").over(Window.orderBy("file_no").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return (rows.join(F.broadcast(offsets), "file_no")
            .select("doc_id", start.cast("long").alias("start"), "n_tokens", "ids_crc32"))


def round_trip(docs: DataFrame, tokenizer_json: str, end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs``, read them back and place each document."""
    path = fresh_dir(docs.sparkSession, "token_files")
    write_token_files(docs, tokenizer_json, path, end_id)
    return token_positions(read_token_files(docs.sparkSession, path))
