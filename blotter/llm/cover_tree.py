"""Near-duplicate embeddings by cover trees and dual traversal.

On the unit sphere a cosine bound is a distance bound. A cover tree holds nested
levels of centres whose radii halve from level to level; two nodes whose
centres are further apart than their covering radii and the bound allow hold no
linked pair, and all pairs below them are skipped. The result is exact.

The top level is spread over the cluster: equal vectors of a label become one,
each goes to the nearest of some pivots, and it meets only the cells that may
hold a link of it. Large cells are cut into blocks, so no task holds more than
two blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import components
from blotter.llm.staging import staged

# Vectors of one block, about.
BLOCK = 2500

# Pivots per label at most.
PIVOTS = 256

RADII = (1.0, 0.5, 0.25, 0.125)

# Room for rounding when nodes are pruned.
SLACK = 1e-7


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def net(points: np.ndarray, radius: float, centres: list[int]) -> list[int]:
    """Extend ``centres`` until every point is within ``radius`` of one."""
    bound, centres = 1 - radius ** 2 / 2, list(centres)
    for low in range(0, len(points), 256):
        rows = np.arange(low, min(low + 256, len(points)))
        if centres:
            rows = rows[(points[rows] @ points[centres].T).max(axis=1) < bound]
        close = points[rows] @ points[rows].T >= bound
        covered = np.zeros(len(rows), bool)
        for k in range(len(rows)):
            if not covered[k]:
                centres.append(int(rows[k]))
                covered |= close[k]
    return centres


class CoverTree:
    """Nested centres of unit vectors, coarsest level first; the last level is the points."""

    def __init__(self, points: np.ndarray):
        self.points, self.centres, parents = points, [], []
        for radius in RADII:
            self.centres.append(np.array(net(points, radius, self.centres[-1] if self.centres else []), "i8"))
        self.centres.append(np.arange(len(points)))
        for coarse, fine in zip(self.centres, self.centres[1:]):
            parents.append(np.argmax(points[fine] @ points[coarse].T, axis=1))
        self.radii, above = [np.zeros(len(points))], np.arange(len(points))
        for centres, parent in zip(self.centres[-2::-1], parents[::-1]):
            above = parent[above]
            reach = np.zeros(len(centres))
            np.maximum.at(reach, above, distances(np.einsum("ij,ij->i", points, points[centres[above]])))
            self.radii.insert(0, reach)
        self.children = [np.argsort(p, kind="stable") for p in parents]
        self.first = [np.searchsorted(np.sort(p), np.arange(len(c) + 1)) for p, c in zip(parents, self.centres)]


def linked_pairs(left: CoverTree, right: CoverTree, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a left and a right point with a cosine of at least ``threshold``."""
    reach = float(distances(np.array(threshold))) + SLACK
    # All pairs of the top level at once, as products of whole blocks.
    top, near = right.points[right.centres[0]].T, []
    for low in range(0, len(left.centres[0]), 512):
        rows = slice(low, low + 512)
        close = distances(left.points[left.centres[0][rows]] @ top) <= (
            left.radii[0][rows, None] + right.radii[0] + reach)
        i, j = np.nonzero(close)
        near.append((i + low, j))
    a, b = map(np.concatenate, zip(*near)) if near else (np.zeros(0, "i8"),) * 2
    for level in range(len(left.centres)):
        kept = []
        for low in range(0, len(a), 50_000):
            i, j = a[low:low + 50_000], b[low:low + 50_000]
            cosines = np.einsum("ij,ij->i", left.points[left.centres[level][i]], right.points[right.centres[level][j]])
            if level == len(RADII):
                kept.append(cosines >= threshold)
            else:
                kept.append(distances(cosines) <= left.radii[level][i] + right.radii[level][j] + reach)
        keep = np.concatenate(kept) if kept else np.zeros(0, bool)
        a, b = a[keep], b[keep]
        if level == len(RADII):
            return a, b
        # Every child of the one node with every child of the other.
        first_a, first_b = left.first[level], right.first[level]
        size_a, size_b = np.diff(first_a)[a], np.diff(first_b)[b]
        pair = np.repeat(np.arange(len(a)), size_a * size_b)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(size_a * size_b) - size_a * size_b, size_a * size_b)
        a, b = (left.children[level][first_a[a[pair]] + nth // size_b[pair]],
                right.children[level][first_b[b[pair]] + nth % size_b[pair]])
    return a, b


def unit_vectors(vectors: list) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of one length scaled to length 1, and which rows of the list they are."""
    usable = [k for k, v in enumerate(vectors) if v and None not in v]
    if not usable:
        return np.zeros((0, 1)), np.zeros(0, "i8")
    points = np.array([vectors[k] for k in usable], "f8")
    size = np.linalg.norm(points, axis=1)
    fine = np.isfinite(size) & (size > 0)
    return points[fine] / size[fine, None], np.array(usable)[fine]


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Links of every vector to others of its label with a cosine of at least ``threshold``.

    Returns per row ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable
    by links, itself included) and ``kept`` (it is that smallest id). Vectors that
    are NULL, empty, zero or hold NULL or non-finite components, and those with a
    NULL label or id, link with nothing. Vectors of a table have one length. Ids are
    expected to be unique; of rows with equal ids, each gets the links of all. An
    empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    # Zero vectors must not become pivots.
    usable = rows.where("vec_id is not null and label is not null and exists(vector, x -> x != 0)")
    # One row per label, and a few vectors of each large one.
    sizes = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    wanted = {label: min(PIVOTS, -(-n // BLOCK)) for label, n in sizes.items() if n > BLOCK}
    pivots: dict[str, np.ndarray] = {}
    if wanted:
        share = F.create_map(*(F.lit(x) for label, k in wanted.items() for x in (label, min(1.0, 4 * k / sizes[label]))))
        drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) / 1_000_000 < share[F.col("label")]
        sample: dict[str, list] = {}
        for r in usable.where(drawn).orderBy(F.xxhash64("vec_id")).collect():
            sample.setdefault(r["label"], []).append(r["vector"])
        drawn_vectors = ((label, np.unique(unit_vectors(v)[0], axis=0)) for label, v in sample.items())
        pivots = {label: points[:wanted[label]] for label, points in drawn_vectors if len(points)}

    def to_cells(batches):
        import pyarrow as pa

        for batch in batches:
            points, which = unit_vectors(batch.column(2).to_pylist())
            labels = batch.column(1).take(pa.array(which)).to_pylist()
            cells, reach = np.zeros(len(which), "i4"), np.full(len(which), 2.0)
            for label in set(labels) & set(pivots):
                of = np.flatnonzero([x == label for x in labels])
                cosines = points[of] @ pivots[label].T
                cells[of], reach[of] = cosines.argmax(axis=1), distances(cosines.max(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(which)), pa.array(labels, pa.string()), pa.array(cells), pa.array(reach),
                 pa.array([p.tobytes() for p in points], pa.binary()),
                 pa.array([hashlib.blake2b(p.tobytes(), digest_size=16, key=x.encode()[:64]).digest()
                           for p, x in zip(points, labels)], pa.binary())],
                ["vec_id", "label", "cell", "reach", "point", "same"])

    every = staged(usable.mapInArrow(
        to_cells, "vec_id long, label string, cell int, reach double, point binary, same binary"), "cells")
    # Equal vectors are all linked; the one with the smallest id stands for them.
    copies = every.groupBy("label", "same").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = staged(every.select("vec_id", "label", "same").join(copies, ["label", "same"]).select("vec_id", "first", "copies"),
                     "equal_vectors")
    placed = staged(every.drop("same").join(members.where("vec_id = first").select("vec_id", "copies").distinct(), "vec_id"),
                    "distinct_vectors")
    # At most PIVOTS rows per label.
    cells: dict[str, list] = {}
    blocks = 0
    for r in placed.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach")).orderBy(
            "label", "cell").collect():
        cells.setdefault(r["label"], []).append((r["cell"], blocks, -(-r["n"] // BLOCK), r["reach"]))
        blocks += -(-r["n"] // BLOCK)
    room = float(distances(np.array(threshold))) + SLACK

    def to_meetings(batches):
        """Send every vector to each pair of blocks in which it may have a link."""
        import pyarrow as pa

        for batch in batches:
            out = []
            for k, (vec_id, label, cell) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
                own = next(c for c in cells[label] if c[0] == cell)
                mine = own[1] + (vec_id * 0x9E3779B1 >> 16) % own[2]
                far = (distances(pivots[label] @ np.frombuffer(batch.column(4)[k].as_py()))
                       if len(cells[label]) > 1 else None)
                for other, start, count, reach in cells[label]:
                    # Any link there is nearer to that pivot than to this one.
                    if other == cell or far[other] <= min(reach + room, far[cell] + 2 * room):
                        out += [(min(mine, b), max(mine, b), mine <= b, k) for b in range(start, start + count)]
            low, high, is_low, row = zip(*out) if out else ((),) * 4
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(is_low, pa.bool_()),
                 *(batch.column(c).take(row) for c in (0, 4, 5))], ["low", "high", "is_low", "vec_id", "point", "copies"])

    def meet(table):
        import pyarrow as pa

        ids = table.column("vec_id").to_numpy()
        points = np.frombuffer(b"".join(table.column("point").to_pylist())).reshape(len(ids), -1)
        side = table.column("is_low").to_numpy().astype(bool)
        if table.column("low")[0] == table.column("high")[0]:
            tree = CoverTree(points)
            a, b = linked_pairs(tree, tree, threshold)
            a, b = a[a < b], b[a < b]
        elif side.all() or not side.any():
            a = b = np.zeros(0, "i8")
        else:
            a, b = linked_pairs(CoverTree(points[side]), CoverTree(points[~side]), threshold)
            a, b = np.flatnonzero(side)[a], np.flatnonzero(~side)[b]
        copies = table.column("copies").to_numpy()
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        # Each vector's smallest id within reach here stands for all its links.
        lowest, before = ids.copy(), None
        while before is None or (before != lowest).any():
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
        used = np.flatnonzero(links)
        return pa.table({"vec_id": ids[used], "n_links": links[used].astype("i8"), "lowest": lowest[used]})

    found = staged(placed.mapInArrow(to_meetings, "low long, high long, is_low boolean, vec_id long, point binary, copies long")
                   .groupBy("low", "high").applyInArrow(meet, "vec_id long, n_links long, lowest long"), "vector_links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b"))).toDF("first", "component_id")
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("n_links"))
    linked = (members.join(links, "first", "left").join(groups, "first", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.min(F.coalesce("component_id", "first")).alias("component_id")))
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
