"""Benchmark items in training texts, also with other numbers, names or units.

Texts and items become templates: numbers, units and names are replaced by
typed placeholders. Runs of template words are joined by hash. A run with the
item's own values always counts; a changed value counts only if the text
repeats it wherever the item repeats the original. A capitalised word at the
start of a sentence may be a name or not, and neighbouring names may be one name
of several words, so runs are joined in each of these readings.

Runs made only of placeholders would meet every table of numbers. They are left
out, and an item with no other runs is looked up word for word.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.word_hash import mixed

WIDTH = 5

# Kinds of runs: template words, or that many words as they are.
TEMPLATE, EXACT = 0, tuple(range(1, WIDTH + 1))

# Words that count as a unit of measure or of money.
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce
ounces pound pounds lb lbs ton tons ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes
hour hours day days week weeks month months year years mph kmh degree degrees celsius fahrenheit percent dollar dollars
cent cents euro euros usd eur gbp watt watts volt volts joule joules byte bytes kb mb gb""".split())

PLAIN, NUMBER, UNIT, NAME = range(4)
_PLACEHOLDERS = np.array([0, 11, 13, 17], "u8")
_BASE = np.uint64(0xD6E8FEB86659FD93)

# Bits of the filter that tells which runs occur in the benchmark at all: 2 MB, whatever its size.
FILTER_BITS = 1 << 24

_EDGES = """.,;:!?"'()[]{}<>*#$%&@~_^|/\\+=-…«»“”‘’„¿¡"""


class Words(dict):
    """Maps a word to its hash; the lowest bits hold its kind, whether it ends a sentence, and punctuation on either side."""

    def __missing__(self, word: str) -> int:
        core = word.strip(_EDGES)
        lower = core.lower()
        if any(c.isdigit() for c in core):
            kind = NUMBER
        elif lower in UNITS:
            kind = UNIT
        else:
            kind = NAME if core[:1].isupper() else PLAIN
        ends = word.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":")
        # Python's own string hash differs between processes, so bytes are summed up here.
        value = 0
        for byte in lower.encode("utf-8", "replace"):
            value = (value ^ byte) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
        if len(self) >= 500_000:
            self.clear()
        opened, closed = word[:1] != core[:1], word[-1:] != core[-1:]
        self[word] = value = (value ^ value >> 29) & ~31 | opened << 4 | closed << 3 | kind << 1 | ends
        return value


_words = Words()


class Templates:
    """The template words of many texts.

    ``codes`` are their hashes, ``kinds`` their kinds and ``counts`` the words per
    text. A capitalised word is a name unless it starts a sentence. Where a
    longer name or one at a sentence start may begin, ``maybe`` is true, and
    ``stops`` is the index after the name's last word. ``level`` counts the words
    without a capital before each word: it is the same however long the names are.
    """

    def __init__(self, texts: list[str], inner: bool):
        """With ``inner``, names may also begin at the later words of a longer name."""
        split = [t.split() for t in texts]
        self.words = [w for s in split for w in s]
        self.counts, n = np.array([len(s) for s in split], "i8"), len(self.words)
        packed = np.fromiter(map(_words.__getitem__, self.words), "u8", n)
        self.kinds = (packed >> np.uint64(1) & np.uint64(3)).astype("i1")
        capital = self.kinds == NAME
        heads = np.append(True, packed[:-1] & np.uint64(1) > 0)[:n]
        heads[(np.cumsum(self.counts) - self.counts)[self.counts > 0]] = True
        # Does the name go on with the next word?
        goes_on = np.append(capital[:-1] & capital[1:] & ~heads[1:] & (packed[:-1] & np.uint64(8) == 0)
                            & (packed[1:] & np.uint64(16) == 0), False)[:n]
        self.stops = np.flatnonzero(~goes_on)[np.cumsum(~goes_on) - ~goes_on] + 1
        starts = capital & heads
        begins = ~np.append(False, goes_on[:-1] & ~starts[:-1])[:n] | inner
        self.maybe = starts | goes_on & begins
        self.level = np.cumsum(~capital) - ~capital
        self.kinds[starts] = PLAIN
        self.own = packed & ~np.uint64(31)
        self.codes = np.where(self.kinds == PLAIN, self.own, _PLACEHOLDERS[self.kinds])

    def starts(self, width: int) -> np.ndarray:
        """Where ``width`` words follow in the same text."""
        last = np.repeat(np.cumsum(self.counts), self.counts)
        return np.flatnonzero(np.arange(len(last)) + width <= last)

    def exact_runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``width`` words as they are, and the index of its first word."""
        first = self.starts(width)
        hashes = np.zeros(len(first), "u8")
        for k in range(width):
            hashes = hashes * _BASE + self.own[first + k]
        return mixed(hashes, width), first

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``WIDTH`` template words in each of its readings.

        Returns the hashes, the index of the first word, the reading (bit k
        is set if the name that may begin at template word k is taken as one)
        and whether the run is made only of placeholders.
        """
        last = np.repeat(np.cumsum(self.counts), self.counts)
        first = at = self.starts(WIDTH)
        hashes, reading, bare = np.zeros(len(first), "u8"), np.zeros(len(first), "i1"), np.ones(len(first), bool)
        for k in range(WIDTH):
            both = np.flatnonzero(self.maybe[at])
            hashes, bare = hashes * _BASE, np.append(bare & (self.kinds[at] != PLAIN), bare[both])
            hashes = np.append(hashes + self.codes[at], hashes[both] + _PLACEHOLDERS[NAME])
            reading = np.append(reading, reading[both] | 1 << k)
            first, at = np.append(first, first[both]), np.append(at + 1, self.stops[at[both]])
            if k < WIDTH - 1:
                inside = at < last[first]
                if not inside.all():
                    hashes, reading, bare, first, at = (x[inside] for x in (hashes, reading, bare, first, at))
        return mixed(hashes, TEMPLATE), first, reading, bare

    def slots(self, first: int, reading: int, place: int, width: int) -> list[dict]:
        """The values in a run that starts ``place`` words into its text."""
        found, at = [], first
        for k in range(width):
            stop = int(self.stops[at]) if reading >> k & 1 else at + 1
            if reading >> k & 1 or self.kinds[at]:
                value = " ".join(w.strip(_EDGES).lower() for w in self.words[at:stop])
                found.append({"spot": place + at - first, "value": value})
            at = stop
        return found


def text_runs(texts: Templates, kind: int, only: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first words and readings of the runs of one kind that the benchmark's :func:`run_filter` lets through."""
    if kind == TEMPLATE:
        hashes, first, reading, bare = texts.runs()
    else:
        hashes, first = texts.exact_runs(kind)
        reading, bare = np.zeros(len(first), "i1"), False
    bits = hashes % np.uint64(FILTER_BITS)
    there = ~np.asarray(bare) & (only[(bits >> np.uint64(6)).astype("i8")] >> (bits & np.uint64(63)) & np.uint64(1) > 0)
    return hashes[there], first[there], reading[there]


def item_runs(texts: Templates, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first words and readings of the runs by which items are found, and the number of places that each item has."""
    hashes, first, reading, bare = texts.runs()
    telling = np.zeros(len(texts.words), bool)
    telling[first] = True
    telling[first[bare]] = False
    owner = np.repeat(np.arange(len(texts.counts)), texts.counts)
    places = np.bincount(owner[telling], minlength=len(texts.counts))
    if kind == TEMPLATE:
        kept = telling[first]
        return hashes[kept], first[kept], reading[kept], places
    hashes, first = texts.exact_runs(kind)
    kept = ((places == 0) & (np.minimum(texts.counts, WIDTH) == kind))[owner[first]]
    return hashes[kept], first[kept], np.zeros(kept.sum(), "i1"), np.maximum(texts.counts - WIDTH + 1, 1)


def template_runs(table: DataFrame, only: Broadcast | None = None, kinds: tuple[int, ...] = (TEMPLATE, *EXACT)) -> DataFrame:
    """Runs of words of every text, with the places and values of their slots.

    ``table`` has ``id`` and ``text``. Without ``only`` these are the runs by which
    benchmark items are found (:func:`item_runs`), ``runs`` being their places. With
    it (the benchmark's :func:`run_filter`) they are a text's runs of the ``kinds``
    that occur there, and all others are left out where they arise.
    """
    def runs(batches):
        import pyarrow as pa

        slot_type = pa.list_(pa.struct([("spot", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            for low in range(0, len(batch), 500):
                texts = Templates(batch.column(1)[low:low + 500].to_pylist(), inner=only is None)
                total, places = np.cumsum(texts.counts), texts.counts
                for kind in kinds:
                    if only is None:
                        hashes, first, reading, places = item_runs(texts, kind)
                    else:
                        hashes, first, reading = text_runs(texts, kind, only.value)
                    owner = np.searchsorted(total, first, "right")
                    place = first - (total - texts.counts)[owner]
                    level = texts.level[first] - texts.level[first - place]
                    slots = [texts.slots(*run, kind or WIDTH) for run in zip(first.tolist(), reading.tolist(), place.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[low:low + 500].take(pa.array(owner)), pa.array(hashes.view("i8")), pa.array(place),
                         pa.array(level), pa.array(places[owner]), pa.array(slots, slot_type), pa.array(np.full(len(owner), kind))],
                        ["id", "run", "place", "level", "runs", "slots", "kind"])
        # The process goes on to other tasks, which need the memory.
        _words.clear()

    return table.mapInArrow(runs, "id long, run long, place long, level long, runs long, slots array<struct<spot:long,value:string>>, kind long")


def run_filter(runs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size of the runs that occur."""
    # The lowest bits of the hash, which are the same for signed and unsigned numbers.
    bit = F.col("run").bitwiseAND(FILTER_BITS - 1).cast("int")
    rows = runs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, bit & 63)")).alias("bits")).collect()
    found = np.zeros(FILTER_BITS // 64, "u8")
    found[[r["at"] for r in rows]] = np.array([r["bits"] for r in rows], "i8").view("u8")
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``share`` of an item's runs of five template words.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``found``
    (share of the item's runs) and ``verbatim`` (every slot found holds the item's own
    value). Items under five words, and those with nothing but numbers, names and
    units in each run, are found word for word only. NULL and empty texts hold
    nothing; rows with a NULL document or item id are ignored; rows with equal
    ids count as one text; an empty table on either side gives no rows.
    """
    def texts(table, key, text):
        return table.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(
            "id is not null and text is not null")

    items = template_runs(texts(benchmark, item_col, item_text_col))
    there = docs.sparkSession.sparkContext.broadcast(run_filter(items))
    # At most one row per kind.
    kinds = tuple(r["kind"] for r in items.select("kind").distinct().collect())
    found = template_runs(texts(docs, id_col, text_col), there, kinds)
    pairs = found.select(F.col("id").alias("doc_id"), "run", F.col("level").alias("at"), F.col("slots").alias("mine")).join(
        items.select(F.col("id").alias("item_id"), "run", "place", "level", "runs", F.col("slots").alias("theirs")), "run")
    fills = F.zip_with("theirs", "mine", lambda t, m: F.struct(
        t["spot"].alias("spot"), t["value"].alias("theirs"), m["value"].alias("mine")))
    # One occurrence of an item keeps the distance between its places and the text's, names not counted.
    occurrences = pairs.groupBy("doc_id", "item_id", "runs", (F.col("at") - F.col("level")).alias("shift")).agg(
        F.collect_set(F.struct("place", fills.alias("fills"))).alias("found"))
    occurrences = occurrences.withColumn("fills", F.array_distinct(F.flatten("found.fills")))

    def inconsistent(fill):
        """Is the item's value replaced by something else at another of its spots?"""
        alike = F.filter("fills", lambda f: f["theirs"] == fill["theirs"])
        return (fill["theirs"] != fill["mine"]) & (
            F.size(F.filter(alike, lambda f: f["mine"] == fill["mine"])) < F.size(F.array_distinct(alike["spot"])))

    return (occurrences.withColumn("wrong", F.filter("fills", inconsistent))
            .select("doc_id", "item_id", "runs", "wrong", F.explode("found").alias("run"))
            .groupBy("doc_id", "item_id", "runs", "run.place")
            .agg(F.bool_or(~F.arrays_overlap("run.fills", "wrong")).alias("counts"),
                 F.bool_or(F.forall("run.fills", lambda f: f["theirs"] == f["mine"])).alias("same"))
            .groupBy("doc_id", "item_id").agg((F.count_if("counts") / F.max("runs")).alias("found"),
                                              F.bool_and("same").alias("verbatim"))
            .where(F.col("found") >= share))
