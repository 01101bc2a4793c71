"""Jobs stay exact when one line's copies make up a third of all rows."""

from __future__ import annotations

import pandas as pd

from blotter.plans import audit, descriptive, profile
from blotter.session import fresh_dir
from blotter.sources.tables import COMPLAINT_COLUMNS


def _made_up_lines(n_unique: int = 2000, n_copies: int = 1000) -> pd.DataFrame:
    # Made-up complaint lines for the test; one line is repeated many times.
    rows = []
    for i in range(n_unique):
        row = {c: None for c in COMPLAINT_COLUMNS}
        row.update(cmplnt_num=str(100000000 + i), cmplnt_fr_dt=f"0{1 + i % 9}/1{i % 10}/20{10 + i % 6}",
                   cmplnt_fr_tm=f"{i % 25:02d}:{i % 60:02d}:00", rpt_dt="01/15/2016",
                   ky_cd=str(100 + i % 50), ofns_desc=["THEFT", "ASSAULT", ""][i % 3],
                   boro_nm=["NORTH", "SOUTH"][i % 2], law_cat_cd="FELONY", juris_desc="CITY")
        rows.append(row)
    hot = dict(rows[0])
    rows += [dict(hot) for _ in range(n_copies)]
    rows.append({c: c for c in COMPLAINT_COLUMNS})
    return pd.DataFrame(rows, columns=COMPLAINT_COLUMNS)


def _tables(spark, pdf):
    base = fresh_dir(spark, "skew-tables")
    spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).coalesce(1) \
        .write.parquet(f"{base}/complaints.parquet")
    spark.createDataFrame([(1, "NORTH", "1", "N"), (2, "SOUTH", "2", "S")],
                          "area_id long, area_name string, county_code string, county_label string") \
        .write.parquet(f"{base}/areas.parquet")
    return base


def test_hot_copies(spark):
    pdf = _made_up_lines()
    base = _tables(spark, pdf)
    lines = pdf[pdf.cmplnt_num != "cmplnt_num"]
    unique = lines.drop_duplicates()

    years = {r.year: r.n for r in descriptive.counts_by_year(spark, base).collect()}
    want = unique.cmplnt_fr_dt.str[-4:].astype(int).value_counts().to_dict()
    assert years == want

    key = profile.key_uniqueness(spark, base).collect()[0]
    assert (key.n_lines, key.n_distinct_keys, key.n_repeated_keys, key.n_conflicting_keys) == \
        (len(lines), 2000, 1, 0)

    counts = {(r.col_name, r.label): r.n for r in audit.validity_summary(spark, base).collect()}
    assert counts[("cmplnt_num", "valid")] == len(lines)
    assert sum(n for (c, _), n in counts.items() if c == "ofns_desc") == len(lines)

    audit_rows = {r.col_name: r for r in audit.quality_audit(spark, base).collect()}
    assert audit_rows["cmplnt_num"].n_distinct == 2000 and not audit_rows["cmplnt_num"].key_unique
    assert audit_rows["ofns_desc"].n_missing == int((lines.ofns_desc == "").sum())
