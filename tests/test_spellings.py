"""Spellings of one value, on made-up premises types."""

from __future__ import annotations

from blotter.operators import spellings

VALUES = {"CAFÉ": 3, "Cafe\u0301": 5, "cafe ": 5, "ca-fe!": 1, "STREET": 4, "Street 1": 2, "street1": 2, "street 2": 9,
          "--": 3, "": 2, " ": 1, None: 4, "ÀÇ": 1, "ac": 1}


def test_groups_and_preferred_spelling(spark):
    lines = spark.createDataFrame([(v, "X") for v, n in VALUES.items() for _ in range(n)], "prem string, other string")
    found = spellings.spelling_clusters(lines, ["prem", "other"])
    got = {r.value: (r.col_name, r.n, r.n_spellings, r.preferred) for r in found.collect()}
    cafe = ("prem", 4, "Cafe\u0301")
    assert got == {
        "CAFÉ": (cafe[0], 3, *cafe[1:]), "Cafe\u0301": (cafe[0], 5, *cafe[1:]), "cafe ": (cafe[0], 5, *cafe[1:]),
        "ca-fe!": (cafe[0], 1, *cafe[1:]), "Street 1": ("prem", 2, 2, "Street 1"), "street1": ("prem", 2, 2, "Street 1"),
        "ÀÇ": ("prem", 1, 2, "ac"), "ac": ("prem", 1, 2, "ac")}
    unified = spellings.unified_spellings(lines, found, ["prem"]).groupBy("prem").count().collect()
    assert {r.prem: r["count"] for r in unified} == {
        "Cafe\u0301": 14, "STREET": 4, "Street 1": 4, "street 2": 9, "--": 3, "": 2, " ": 1, None: 4, "ac": 2}
