"""Near-duplicate documents by DartMinHash signatures and exact verification.

A document is the multiset of its runs of five words; the similarity of two is
the weighted Jaccard measure (shared runs over all runs, with multiplicity).
Every run owns a region as high as its weight, and hashed darts fall into the
regions at hashed times. Each dart belongs to one coordinate, and the earliest
one per coordinate is the signature, so two documents agree in a coordinate
with a chance equal to their similarity. The number of darts doesn't depend on
the length of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import components
from blotter.llm.staging import id_and_text, staged
from blotter.llm.word_hash import mixed, window_hashes, word_hashes

SHINGLE_WORDS = 5

PARITY_BITS = 512


def shingles(texts: list[str], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of all word runs, each one's text, and a digest of every text's words.

    Case and white space don't matter. A text shorter than ``width`` words is
    one run; a text without words has none.
    """
    words, counts = word_hashes([t.lower().encode("utf-8", "replace") for t in texts])
    ends = np.cumsum(counts)
    runs, first = window_hashes(words, counts, width)
    owner = np.searchsorted(ends, first, "right")
    digests = [hashlib.blake2b(words[e - n:e].tobytes(), digest_size=16).digest() for e, n in zip(ends, counts)]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array([int.from_bytes(digests[k][:8], "little") for k in short], "u8")
        runs, owner = np.append(runs, whole), np.append(owner, short)
    order = np.lexsort((runs, owner))
    return runs[order], owner[order], digests


def signatures(runs: np.ndarray, owner: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Earliest dart of each coordinate, one row per text.

    ``runs`` are sorted within each text. Texts without a run keep zeros.
    """
    signature = np.zeros((texts, size), "u8")
    if not len(runs):
        return signature
    # A run that occurs n times has a region of height n, made of n unit regions.
    place = np.arange(len(runs))
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))
    regions = mixed(runs + (place - np.maximum.accumulate(np.where(new, place, 0))).astype("u8"), 2)
    weight = np.bincount(owner, minlength=texts)
    # Until this time about so many darts fall that every coordinate has one.
    until = size * (np.log(size) + 4) / np.maximum(weight, 1)
    waiting = np.flatnonzero(weight)
    while len(waiting):
        active = np.isin(owner, waiting) if len(waiting) < texts else np.ones(len(owner), bool)
        region, text = regions[active], owner[active]
        time, darts, round_ = np.zeros(len(region)), [], 0
        while len(region):
            dart = mixed(region, 3 + round_)
            time = time - np.log(((dart >> np.uint64(11)).astype("f8") + 0.5) / 2.0**53)
            falls = time < until[text]
            region, text, time, dart = region[falls], text[falls], time[falls], dart[falls]
            darts.append((time, text, mixed(dart, 1)))
            round_ += 1
        time, text, dart = map(np.concatenate, zip(*darts))
        slot = text * size + (dart % np.uint64(size)).astype("i8")
        latest_first = np.argsort(-time, kind="stable")
        signature.reshape(-1)[slot[latest_first]] = dart[latest_first]  # the earliest is written last
        waiting = waiting[(signature[waiting] == 0).any(axis=1)]
        until[waiting] *= 2
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring coordinates."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.zeros(parts.shape[:2], "u8")
    for k in range(parts.shape[2]):
        keys = mixed(keys * np.uint64(0xD6E8FEB86659FD93) + parts[:, :, k])
    return mixed(keys + np.arange(bands, dtype="u8")).view("i8")


def parities(runs: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Whether an odd number of a text's runs falls into each of ``PARITY_BITS`` places, as 64-bit integers.

    Two texts differ in at least as many runs as they differ in bits.
    """
    counts = np.bincount(owner * PARITY_BITS + (runs % np.uint64(PARITY_BITS)).astype("i8"), minlength=texts * PARITY_BITS)
    return np.packbits((counts & 1).astype("u1").reshape(texts, PARITY_BITS), axis=1).view("i8")


def signed_documents(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document its word digest, band keys, number of runs and parities; no keys without words."""
    def sign(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, len(batch), 200):
                texts = batch.column(1)[low:low + 200].to_pylist()
                runs, owner, digests = shingles(texts)
                keys = band_keys(signatures(runs, owner, len(texts), bands * rows), bands)
                weight = np.bincount(owner, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:low + 200], pa.array(digests, pa.binary()),
                     pa.array([k if w else [] for k, w in zip(keys, weight)], pa.list_(pa.int64())), pa.array(weight),
                     pa.array(list(parities(runs, owner, len(texts))), pa.list_(pa.int64()))],
                    ["doc_id", "words", "keys", "weight", "parity"])

    return docs.mapInArrow(sign, "doc_id long, words binary, keys array<long>, weight long, parity array<long>")


def word_runs(docs: DataFrame) -> DataFrame:
    """Sorted run hashes of every text, four bytes each."""
    def runs_of(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, len(batch), 200):
                texts = batch.column(1)[low:low + 200].to_pylist()
                runs, owner, _ = shingles(texts)
                parts = np.split(runs, np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:low + 200],
                     pa.array([(p >> np.uint64(32)).astype("<u4").tobytes() for p in parts],
                              pa.binary())], ["doc_id", "runs"])

    return docs.select("doc_id", "text").mapInArrow(runs_of, "doc_id long, runs binary")


def similar_pairs(runs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose similarity by :func:`word_runs` reaches ``threshold``."""
    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            kept = np.zeros(len(batch), bool)
            for k, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                left, right = (np.frombuffer(x.as_buffer(), "<u4") for x in (left, right))
                kept[k] = weighted_jaccard(left, right) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return (pairs.join(runs.toDF("a", "runs_a"), "a").join(runs.toDF("b", "runs_b"), "b")
            .select("a", "b", "runs_a", "runs_b").mapInArrow(compare, "a long, b long"))


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Shared over all elements of two sorted arrays, repeated ones counting each time."""
    if not len(left) or not len(right):
        return 0.0
    both = np.sort(np.concatenate([left, right]))
    values, starts = np.unique(both, return_index=True)
    total = np.diff(np.append(starts, len(both)))
    mine = np.searchsorted(left, values, "right") - np.searchsorted(left, values, "left")
    shared = np.minimum(mine, total - mine).sum()
    return float(shared / (len(both) - shared))


def own_runs(runs: DataFrame) -> DataFrame:
    """How many runs of each text (``doc_id``) occur in no other text, repeated ones counting each time."""
    def spread(batches):
        import pyarrow as pa

        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                found = [np.unique(np.frombuffer(x.as_buffer(), "<u4"), return_counts=True) for x in part.column(1)]
                owner = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(v) for v, _ in found])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([v for v, _ in found]).astype("i8")), owner,
                     pa.array(np.concatenate([n for _, n in found]).astype("i8"))], ["run", "doc_id", "n"])

    # A run with a single text names that text, so nothing has to be joined back.
    alone = (runs.mapInArrow(spread, "run long, doc_id long, n long").groupBy("run")
             .agg(F.count(F.lit(1)).alias("texts"), F.min("doc_id").alias("doc_id"), F.min("n").alias("n")).where("texts = 1"))
    return alone.groupBy("doc_id").agg(F.sum("n").alias("own"))


def band_links(banded: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all similar classes sharing a band, found through hubs.

    ``banded`` has ``doc_id``, ``key``, ``size`` (classes in the band), ``weight`` (runs of
    the text) and ``parity``. In the first round the hub of a band is the class that shares
    most bands with others, which is the common original where one was edited
    many times. A hub is compared with its whole band and then leaves it. Bands
    whose other classes are not all in one group by then get further hubs, more
    in every round, from outside their largest group. So each pair that could
    still join two groups is compared in the end, but a large group is never
    compared with itself.

    Texts that share one long passage and little else would make many pairs
    just below the threshold. So before further hubs, the runs that none of the
    other remaining texts has are counted (:func:`own_runs`): two texts share at
    most the rest of either, which rules out nearly all such pairs, and texts
    with too many runs of their own altogether.
    """
    popular = banded.groupBy("doc_id").agg(F.sum("size").alias("met"))
    best = banded.join(popular, "doc_id").groupBy("key").agg(
        F.max(F.struct("met", (-F.col("doc_id")).alias("low"))).alias("best"))
    rest = banded.join(best.select("key", (-F.col("best.low")).alias("first")), "key").select(
        *banded.columns, (F.col("doc_id") == F.col("first")).alias("is_hub")).withColumn("component", F.col("doc_id"))
    rest = rest.withColumn("common", F.col("weight"))
    links, hubs = None, 1
    while True:
        rest = staged(rest, "bands")
        if hubs > 1:
            remaining = runs.join(rest.select("doc_id").distinct(), "doc_id", "left_semi")
            rest = staged(rest.drop("common").join(own_runs(remaining), "doc_id", "left")
                          .withColumn("common", F.col("weight") - F.coalesce("own", F.lit(0))).drop("own")
                          .where(F.col("common") >= threshold * F.col("weight") - 1e-6), "bands")
        if rest.isEmpty():
            return links if links is not None else rest.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
        hub = rest.where("is_hub").select("key", F.col("doc_id").alias("hub"), F.col("component").alias("hub_component"),
                                          F.col("weight").alias("hub_weight"), F.col("parity").alias("hub_parity"),
                                          F.col("common").alias("hub_common"))
        # At least so many runs occur in one of the two texts only; similar ones have fewer.
        apart = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("hub_parity")[k])) for k in range(PARITY_BITS // 64))
        met = rest.join(hub, "key").where(
            (F.col("component") != F.col("hub_component"))
            & (F.least("weight", "hub_weight") >= F.greatest("weight", "hub_weight") * threshold)
            & (F.least("common", "hub_common") * (1 + threshold) >= (F.col("weight") + F.col("hub_weight")) * threshold - 1e-6)
            & (apart * (1 + threshold) <= (F.col("weight") + F.col("hub_weight")) * (1 - threshold) + 1e-6))
        pairs = staged(met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct(),
                       "candidate_pairs")
        found = staged(similar_pairs(runs, pairs, threshold), "similar_pairs")
        links = found if links is None else links.unionByName(found)
        # New links join the groups that were there before.
        known = rest.select("doc_id", "component").distinct()
        joined = found.join(known.toDF("a", "from"), "a").join(known.toDF("b", "to"), "b")
        groups = components(joined.select(F.col("from").alias("a"), F.col("to").alias("b"))).toDF("component", "now")
        left = (rest.where("not is_hub").join(groups, "component", "left")
                .withColumn("component", F.coalesce("now", "component")).drop("now", "is_hub"))
        groups = left.groupBy("key", "component").count().groupBy("key").agg(
            F.count(F.lit(1)).alias("groups"), F.max(F.struct("count", "component"))["component"].alias("largest"))
        hubs *= 32
        # The same texts become hubs in all their bands, so few pairs are compared twice.
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) * F.col("size")
        rest = left.join(groups.where("groups > 1").drop("groups"), "key").withColumn(
            "is_hub", (F.col("component") != F.col("largest")) & (turn < hubs)).drop("largest")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similarities of at least ``threshold``.

    Copies of the same words are one class from the start. Classes that share
    a band meet through the band's hubs (:func:`band_links`), and each such pair is
    verified on the full texts. With 20 bands of 4 coordinates, a pair of
    similarity 0.8 shares no band in 3 of 100,000 cases.

    Returns ``doc_id``, ``component_id`` (smallest id of the group, itself
    included), ``copies_of`` (smallest id with the same words) and ``kept``
    (the group's smallest id). NULL, empty and wordless texts link with
    nothing. Rows with equal ids count as one document; rows with a NULL id are
    kept and link with nothing. An empty table gives no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = staged(signed_documents(texts, bands, rows), "signatures")
    worded = signed.where(F.col("doc_id").isNotNull() & (F.size("keys") > 0))
    copies = worded.groupBy("words").agg(F.min("doc_id").alias("copies_of"))
    members = staged(worded.select("doc_id", "words").join(copies, "words").select("doc_id", "copies_of").distinct(),
                     "copies")
    firsts = worded.join(copies.select(F.col("copies_of").alias("doc_id")), "doc_id", "left_semi")

    spread = firsts.select("doc_id", "weight", "parity", F.explode("keys").alias("key"))
    # Only bands that two classes share matter.
    shared = spread.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    banded = staged(spread.join(shared, "key"), "shared_bands")
    runs = staged(word_runs(texts.join(banded.select("doc_id").distinct(), "doc_id", "left_semi")), "word_runs")
    links = band_links(banded, runs, threshold)
    # A document under several texts belongs to the classes of all of them.
    joined = components(links.unionByName(members.select(F.col("doc_id").alias("a"), F.col("copies_of").alias("b"))))
    copy = members.groupBy("doc_id").agg(F.min("copies_of").alias("copies_of"))
    return (signed.select("doc_id").join(copy, "doc_id", "left")
            .join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce("copies_of", "doc_id").alias("copies_of"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
