"""Reading the study's tables and the raw complaint lines.

Every complaint field arrives as text, exactly as a CSV export gives it. An
export can repeat its header line anywhere; such a line has every field equal
to its own column name and is never data. Lines with equal complaint numbers
are copies of each other, so de-duplicating on ``cmplnt_num`` removes exactly
the repeated lines while shuffling only the complaint number and the columns a
job goes on to use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import fresh_dir

# The 24 columns of a complaint export, in file order.
COMPLAINT_COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm",
    "rpt_dt", "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd",
    "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc",
    "prem_typ_desc", "parks_nm", "hadevelopt", "x_coord_cd", "y_coord_cd",
    "latitude", "longitude", "lat_lon",
]

KEY = "cmplnt_num"

# Lines with more columns than this are not shuffled to find their copies.
NARROW = 8
# Complaint numbers are hashed to this many slots to mark the repeated ones.
SLOTS = 2 ** 25


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the study's Parquet tables from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several steps use to a new folder and go on from there.

    Unlike a cached table, it never answers for input that has changed since.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_header_line(columns: list[str] | None = None) -> Column:
    """True where every field equals its own column name."""
    cols = columns or COMPLAINT_COLUMNS
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in cols])


def drop_header_lines(df: DataFrame, columns: list[str] | None = None,
                      prune: bool = True) -> DataFrame:
    """Remove repeated header lines wherever they appear.

    A header line has every field equal to its column name, so it also has
    the first column equal to its name. With ``prune`` the lines are split on
    that one column: lines whose first field is not its name are kept after a
    filter on that column alone (pushed into the scan, so a job still reads
    only the columns it uses); the rare lines whose first field is the name
    are checked on every column, and Parquet statistics let the scan skip
    nearly all row groups for that branch. Without ``prune`` (streams) one
    filter over all columns is used.
    """
    cols = columns or [c for c in COMPLAINT_COLUMNS if c in df.columns]
    if not prune:
        return df.filter(~is_header_line(cols))
    first = F.col(cols[0])
    plain = df.where(first.isNull() | (first != F.lit(cols[0])))
    suspect = df.where(first == F.lit(cols[0])).where(~is_header_line(cols))
    return plain.unionByName(suspect)


def distinct_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of each repeated line, carrying ``columns`` (default: all).

    Copies share their complaint number, so ``distinct`` over the number and
    the columns a job uses returns exactly one row per line while shuffling
    only those columns. With every column in the key the aggregate needs no
    buffer and runs hash-based (``dropDuplicates`` on the number alone would
    carry the other columns in ``first()`` buffers and fall back to sorting).
    Of wide lines only those that may have a copy are shuffled.
    """
    cols = [KEY] + [c for c in (columns or df.columns) if c != KEY]
    lines = df.select(*cols)
    if len(cols) <= NARROW:
        return lines.distinct()
    single, shared = split_by_copies(lines)
    return single.unionByName(shared.distinct())


def split_by_copies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines whose complaint number is certainly theirs alone, and all others.

    Only the numbers are shuffled. The repeated ones are marked in a bitmap of
    ``SLOTS`` bits, held as 64-bit words, so what every task receives is bounded
    however many there are. A number that shares its slot with a repeated one
    comes with the others, which costs a little work but no line.
    """
    slot = F.pmod(F.xxhash64(KEY), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6).alias("_word"), F.pmod(slot, F.lit(64)).cast("int").alias("_bit")
    repeated = lines.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(word, bit)
    marks = repeated.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marked = lines.select("*", word, bit).join(F.broadcast(marks), "_word", "left")  # at most SLOTS / 64 rows
    alone = F.col("_marks").isNull() | (F.getbit("_marks", F.col("_bit")) == 0)
    return marked.where(alone).select(*lines.columns), marked.where(~alone).select(*lines.columns)


def complaint_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All complaint lines minus header lines; repeated lines all kept."""
    return drop_header_lines(read_table(spark, tables_dir, "complaints"))


def unique_complaint_lines(spark: SparkSession, tables_dir: str,
                           columns: list[str] | None = None) -> DataFrame:
    """Complaint lines minus header lines, each repeated line kept once.

    ``columns`` names the columns the caller uses (all when omitted).
    """
    return distinct_lines(complaint_lines(spark, tables_dir), columns)
