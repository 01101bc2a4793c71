"""Do incidents draw others soon after and close by? The Knox test, with pairs counted where they lie."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.sources.tables import stored

PLACE = ["category", "x", "y"]


def _partners(rows: pd.DataFrame, feet: int, days: int, most: int = 1 << 20) -> int:
    """Ordered pairs of an incident in a ``home`` row and one in any row, close in both space and time.

    Rows are sorted by stretch of days, then by band of y, then by x. The partners
    of a row lie in at most nine short runs of that order; ``most`` pairs of rows
    are compared at a time.
    """
    def from_zero(c: str) -> np.ndarray:
        return (rows[c] - rows[c].min()).to_numpy("int64")

    x, y, day, n = from_zero("x"), from_zero("y"), from_zero("day"), rows["n"].to_numpy("int64")
    bands, width = y.max() // max(feet, 1) + 3, x.max() + 2 * feet + 1
    line = day // (days + 1) * bands + y // max(feet, 1) + 1
    order = np.argsort(at := line * width + x + feet)
    x, y, day, n, at, home = x[order], y[order], day[order], n[order], at[order], rows["home"].to_numpy()[order].nonzero()[0]
    found = 0
    for stretch in (-1, 0, 1) if day.max() > days else (0,):
        for band in (-1, 0, 1):
            middle = at[home] + (stretch * bands + band) * width
            first, end = np.searchsorted(at, middle - feet), np.searchsorted(at, middle + feet, "right")
            many = np.cumsum(end - first)
            start = 0
            while start < len(home):
                done = many[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(many, done + most, "right")))
                sizes = (end - first)[start:stop]
                a = np.repeat(home[start:stop], sizes)
                b = np.arange(len(a)) + np.repeat(first[start:stop] - many[start:stop] + sizes + done, sizes)
                close = (x[a] - x[b]) ** 2 + (y[a] - y[b]) ** 2 <= feet * feet
                if days < day.max():
                    close &= np.abs(day[a] - day[b]) <= days
                found += int((n[a] * n[b])[close].sum())
                start = stop
    return found


def near_repeats(incidents: DataFrame, feet: int = 500, days: int = 14) -> DataFrame:
    """Pairs of incidents close in space, in time and in both, per category.

    ``incidents`` has ``category``, whole ``x`` and ``y`` in feet and a date
    ``day``, none of them NULL. ``expected_pairs`` is the number close in both if
    place and date were unrelated. Categories with one incident are left out.

    Incidents are counted per place and day and dealt to square regions, each with
    a margin of ``feet``. A region counts the pairs of its own incidents, so no
    pair is ever shuffled or stored. The time still grows with the number of places
    near each other.
    """
    incidents = incidents.select("category", F.col("x").cast("long").alias("x"), F.col("y").cast("long").alias("y"),
                                 F.unix_date("day").alias("day"))
    daily = stored(incidents.groupBy(*PLACE, "day").agg(F.count(F.lit(1)).alias("n")), "place_days")

    side = 16 * max(feet, 1)

    def regions(c: str):
        return F.explode(F.sequence(F.floor((F.col(c) - feet) / side), F.floor((F.col(c) + feet) / side)))

    dealt = (daily.withColumn("rx", regions("x")).withColumn("ry", regions("y"))
             .withColumn("home", (F.floor(F.col("x") / side) == F.col("rx")) & (F.floor(F.col("y") / side) == F.col("ry"))))

    def count_pairs(region: pa.Table) -> pa.Table:
        rows = region.drop_columns(["category"]).to_pandas()
        places = rows.groupby(["x", "y", "home"], as_index=False)["n"].sum().assign(day=0)
        return pa.table({"category": region["category"][:1].combine_chunks(), "n": [int(rows.loc[rows["home"], "n"].sum())],
                         "near": [_partners(places, feet, days)], "repeats": [_partners(rows, feet, days)]})

    # Each incident meets itself once, and each pair is seen from both sides.
    in_space = (dealt.groupBy("category", "rx", "ry").applyInArrow(count_pairs, "category string, n long, near long, repeats long")
                .groupBy("category").agg(F.sum("n").alias("n"), F.expr("(sum(near) - sum(n)) div 2").alias("near_pairs"),
                                         F.expr("(sum(repeats) - sum(n)) div 2").alias("repeat_pairs")))
    soon = Window.partitionBy("category").orderBy("day").rangeBetween(-days, days)
    in_time = (daily.groupBy("category", "day").agg(F.sum("n").alias("n")).withColumn("soon", F.sum("n").over(soon))
               .groupBy("category").agg(F.expr("(sum(n * soon) - sum(n)) div 2").alias("soon_pairs")))
    n = F.col("n").cast("double")
    expected = F.col("near_pairs").cast("double") * F.col("soon_pairs") / (n * (n - 1) / 2)
    return (in_space.where("n > 1").join(in_time, "category").withColumn("expected_pairs", expected)
            .select("category", "n", "near_pairs", "soon_pairs", "repeat_pairs", "expected_pairs",
                    F.when(F.col("expected_pairs") > 0, F.col("repeat_pairs") / F.col("expected_pairs")).alias("ratio")))
