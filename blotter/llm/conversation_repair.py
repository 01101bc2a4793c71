"""Conversation repair: the cheapest edits that bring turns into a regular order.

A regular conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. A dynamic program over the turns finds
the cheapest edits to get there. Its audits, the edits written as letters, are
kept as linked nodes that share their beginnings: each node knows its ancestors
at distances 1, 2, 4 and so on and a rolling hash of all letters before it, so
that two audits of equal cost are compared at the first letter in which they
differ without ever being written out.

Turns are sorted over all partitions, so a conversation of any length is spread
over many tasks. Each task solves its part of a conversation for every state in
which that part may begin; a short fold over the parts then picks the states.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import staged

# What a turn may be called, by the first letter of its role.
ROLES = {"u": "user", "a": "assistant"}
# Edits: keep a turn, change its role, delete it, insert an empty turn.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
# Added for every turn with a cut-off text that stays.
CUT_COST = 5
# States: nothing yet, after a system, user and assistant turn; each with the roles that may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# Inserted turns that end a conversation regularly, by state.
TAILS = ("", "II", "I", "")
BLANK, DUPLICATE, CUT = 1, 2, 3

# Turns and characters that one task handles at a time.
PART_TURNS, PART_CHARS = 10_000, 16 << 20
SPACE = " \t\n\x0b\x0c\r"


class Audits:
    """Edit sequences as nodes of one tree; node 0 is the empty sequence."""

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [()]

    def extend(self, node: int, letter: str) -> int:
        up = [node]
        while len(up) <= len(self.up[up[-1]]):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.up.append(tuple(up))
        return len(self.up) - 1

    def same(self, a: int, b: int) -> bool:
        """Equal sequences; equal hashes are checked letter by letter up to the shared beginning."""
        if self.depth[a] != self.depth[b] or self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def lifted(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether ``a`` comes first in the order of letters; a beginning comes before the whole."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.lifted(a, depth), self.lifted(b, depth)
        if self.same(x, y):
            return self.depth[a] < self.depth[b]
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and not self.same(self.up[x][k], self.up[y][k]):
                x, y = self.up[x][k], self.up[y][k]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


def cheapest(turns: tuple[tuple[str, int], ...], start: int = 0) -> dict[int, tuple[int, str]]:
    """Cost and audit of the best edits of all turns, by the state they end in.

    Each turn is the first letter of its role and its fault (0: none). Empty
    turns are inserted only in front of a turn, so no audit begins another one.
    """
    audits = Audits()
    paths = {start: (0, 0)}

    def offer(table, state, cost, node, letter):
        if state in table and table[state][0] < cost:
            return
        node = audits.extend(node, letter)
        if state not in table or cost < table[state][0] or audits.less(node, table[state][1]):
            table[state] = (cost, node)

    for initial, fault in turns:
        waiting = set(paths)
        while waiting:  # the cheapest state cannot be reached more cheaply by a further insertion
            state = min(waiting, key=lambda s: paths[s][0])
            waiting.remove(state)
            cost, node = paths[state]
            for role, to in FOLLOWS[state].items():
                if role in ROLES and (to not in paths or paths[to][0] >= cost + COSTS["I"]):
                    offer(paths, to, cost + COSTS["I"], node, "I")
                    waiting.add(to)
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in paths.items():
            offer(after, state, cost + COSTS["D"], node, "D")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += CUT_COST if fault == CUT else 0
            for role, to in FOLLOWS[state].items():
                if role == initial:
                    offer(after, to, cost + COSTS["K"], node, "K")
                elif role in ROLES:
                    offer(after, to, cost + COSTS["R"], node, "R")
        paths = after
    return {state: (cost, audits.text(node)) for state, (cost, node) in paths.items()}


def best_end(ends: dict[int, tuple[int, object]]) -> tuple[int, int]:
    """The cheapest way to end regularly: its total cost and its state; ties take the first audit."""
    return min((cost + COSTS["I"] * len(TAILS[s]), order, s) for s, (cost, order) in ends.items())[::2]


@lru_cache(100_000)
def audit_of(turns: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    ends = cheapest(turns)
    cost, state = best_end(ends)
    return cost, ends[state][1] + TAILS[state]


def applied(turns: list[tuple[str, str]], audit: str, state: int = 0) -> list[tuple[str, str]]:
    """The turns, as role and text, after the edits of an audit."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        letter = role[:1] if edit == "K" else next(r for r in FOLLOWS[state] if r in ROLES)
        out.append((role if edit == "K" else ROLES[letter], text))
        state = FOLLOWS[state][letter]
    return out


def fault_of(text: str, repeated: bool) -> int:
    end = text.rstrip(SPACE)[-1:]
    return BLANK if not end else DUPLICATE if repeated else 0 if end in ".!?" else CUT


def steps_between(before, after) -> int:
    """Turn numbers missing between two neighbours."""
    return 0 if before is None or after is None or before == after else after - before - 1


def regular(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PARTS = ("conv string, part long, whole boolean, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, "
         "repaired array<struct<role: string, text: string>>, first_turn long, last_turn long, first_role string, "
         "last_role string, costs array<long>, audits array<string>")


def _part(conv, number, rows, whole) -> dict:
    """One conversation, or a part of it, from rows of turn number, role, text and repetition."""
    codes = tuple((role[:1], fault_of(text, repeated)) for _, role, text, repeated in rows)
    faults = [fault for _, fault in codes]
    pairs = list(zip(rows, rows[1:]))
    turns = [(role, text) for _, role, text, _ in rows]
    out = {"conv": conv, "part": number, "whole": whole, "gaps": sum(steps_between(a[0], b[0]) for a, b in pairs),
           "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(CUT),
           "illegal": sum(not regular(a[1][:1], b[1][:1]) for a, b in pairs)}
    if whole:
        # Short conversations repeat the same few patterns.
        out["cost"], out["audit"] = audit_of(codes) if len(codes) < 50 else audit_of.__wrapped__(codes)
        turns = applied(turns, out["audit"])
    else:
        found = [cheapest(codes, start) for start in range(4)]
        ends = [found[start].get(end, (-1, "")) for start in range(4) for end in range(4)]
        out |= {"costs": [c for c, _ in ends], "audits": [a for _, a in ends], "first_turn": rows[0][0],
                "last_turn": rows[-1][0], "first_role": codes[0][0], "last_role": codes[-1][0]}
    return out | {"repaired": [{"role": r, "text": t} for r, t in turns]}


def _parts(batches):
    """Conversations of one sorted partition; those at its edges may go on elsewhere."""
    import pyarrow as pa
    from pyspark import TaskContext

    string, long, turn = pa.string(), pa.int64(), pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([
        ("conv", string), ("part", long), ("whole", pa.bool_()), *((c, long) for c in COUNTS), ("audit", string),
        ("repaired", pa.list_(turn)), ("first_turn", long), ("last_turn", long), ("first_role", string),
        ("last_role", string), ("costs", pa.list_(long)), ("audits", pa.list_(string))])
    number = TaskContext.get().partitionId() << 33
    rows, conv, size, edge, out = [], None, 0, True, []
    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
            ended = key != conv
            if rows and (ended or len(rows) >= PART_TURNS or size >= PART_CHARS):
                out.append(_part(conv, number, rows, ended and not edge))
                rows, size, number, edge = [], 0, number + 1, not ended
            conv = key
            rows.append(row)
            size += len(row[2])
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if rows:
        yield pa.RecordBatch.from_pylist([_part(conv, number, rows, False)], schema)


def _join_parts(table):
    """The states between the parts of one conversation, and what its counts lack at the cuts."""
    import pyarrow as pa

    parts = table.sort_by("part").to_pylist()
    paths, trail = {0: (0, 0)}, []
    for part in parts:
        after = {}
        for start, (cost, order) in paths.items():
            for end in range(4):
                more, rank = part["costs"][4 * start + end], part["ranks"][4 * start + end]
                if more >= 0:
                    offered = (cost + more, (order, rank), start)
                    after[end] = min(after.get(end, offered), offered)
        trail.append({end: start for end, (_, _, start) in after.items()})
        ranked = sorted(order for _, order, _ in after.values())
        paths = {end: (cost, ranked.index(order)) for end, (cost, order, _) in after.items()}
    _, state = best_end(paths)
    rows, tail, end = [], TAILS[state], state
    for k in reversed(range(len(parts))):
        start, part = trail[k][end], parts[k]
        before = [p["last_turn"] for p in parts[k - 1:k]]
        rows.append({"part": part["part"], "start": start, "chosen": 4 * start + end, "tail": tail,
                     "more_gaps": steps_between(before[0], part["first_turn"]) if before else 0,
                     "more_illegal": int(k > 0 and not regular(parts[k - 1]["last_role"], part["first_role"]))})
        tail, end = "", start
    return pa.Table.from_pylist(rows, pa.schema([
        ("part", pa.int64()), ("start", pa.int32()), ("chosen", pa.int32()), ("tail", pa.string()),
        ("more_gaps", pa.int64()), ("more_illegal", pa.int64())]))


def _apply_audits(batches):
    import pyarrow as pa

    for batch in batches:
        starts, audits, turns = (batch.column(c).to_pylist() for c in ("start", "audit", "repaired"))
        new = [[{"role": r, "text": t} for r, t in applied([(x["role"], x["text"]) for x in part], audit, start)]
               for start, audit, part in zip(starts, audits, turns)]
        at = batch.schema.get_field_index("repaired")
        kept = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
        yield kept.select([n for n in batch.schema.names if n != "start"])


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """Faults, edits and repaired turns of every conversation.

    Turns are taken by number, NULL first, and by role and text where numbers
    are equal. A turn is ``blank`` without visible text, else ``duplicate`` when
    its role and text occurred before, else ``truncated`` when it doesn't end in
    ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.

    Output: the conversation's id as text (``conv``), ``part``, ``whole``,
    ``gaps`` (missing turn numbers), fault counts, ``illegal`` (neighbours whose
    roles can't follow each other), ``cost``, ``audit`` (first letters of keep,
    rerole, delete and insert, in order; of equally cheap ones the first in
    alphabetical order) and ``repaired`` turns. A very long conversation, or one
    at the edge of a partition, has several rows with ``whole`` false: its
    counts add up, its audits and turns follow in the order of ``part``.

    NULL roles and texts count as empty, a NULL id as one conversation; other
    columns are ignored; an empty table gives no rows.
    """
    known = turns.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                           for c, n in ((role_col, "role"), (text_col, "text"))))
    same = F.sha2(F.concat_ws(":", F.coalesce("conv", F.lit("-")), F.length("role"), "role", "text").cast("binary"), 256)
    rows = staged(known.select("*", F.unhex(same).alias("same"), F.monotonically_increasing_id().alias("row")), "turns")
    earliest = F.min(F.struct("turn", "row")).alias("first")
    repeated = rows.groupBy("same").agg(earliest, F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "first.row")
    marked = rows.join(repeated.withColumnRenamed("row", "first_row"), "same", "left").withColumn(
        "repeated", F.col("first_row").isNotNull() & (F.col("first_row") != F.col("row")))
    # The last keys split even a run of equal turns between tasks; the first copy leads its run.
    keys = ["conv", F.asc_nulls_first("turn"), F.substring("role", 1, 16), F.substring("text", 1, 64), "same",
            "repeated", "row"]
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = marked.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    parts = staged(ordered.select("conv", "turn", "role", "text", "repeated").mapInArrow(_parts, PARTS), "conversation_parts")

    cut = parts.where(~F.col("whole"))
    # Rank of each audit among those with the same start.
    ranks = F.transform("audits", lambda a, i: F.size(F.filter(
        F.slice("audits", (F.floor(i / 4) * 4 + 1).cast("int"), 4), lambda b: b < a)))
    chosen = (cut.select("conv", "part", "costs", ranks.alias("ranks"), "first_turn", "last_turn", "first_role", "last_role")
              .groupBy("conv").applyInArrow(_join_parts, "part long, start int, chosen int, tail string, more_gaps long, "
                                                         "more_illegal long"))
    columns = ["conv", "part", "whole", *COUNTS, "audit", "repaired"]
    solved = cut.join(chosen, "part").select(
        "conv", "part", "whole", (F.col("gaps") + F.col("more_gaps")).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("more_illegal")).alias("illegal"),
        (F.element_at("costs", F.col("chosen") + 1) + COSTS["I"] * F.length("tail")).alias("cost"),
        F.concat(F.element_at("audits", F.col("chosen") + 1), "tail").alias("audit"), "repaired", "start")
    solved = solved.mapInArrow(_apply_audits, parts.select(*columns).schema)
    return parts.where("whole").select(*columns).unionByName(solved)


def _digests(batches):
    """One row per conversation from its parts, which arrive in order."""
    import pyarrow as pa

    conv, counts, audit, text = None, None, [], None

    def row():
        return pa.RecordBatch.from_pylist(
            [{"conv": conv, **dict(zip(COUNTS, counts)), "audit": "".join(audit), "repaired_sha256": text.hexdigest()}],
            pa.schema([("conv", pa.string()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()),
                       ("repaired_sha256", pa.string())]))

    for batch in batches:
        for part in batch.to_pylist():
            if counts is None or part["conv"] != conv:
                if counts is not None:
                    yield row()
                conv, counts, audit, text, begun = part["conv"], [0] * len(COUNTS), [], hashlib.sha256(), False
            counts = [n + part[c] for n, c in zip(counts, COUNTS)]
            audit.append(part["audit"])
            for turn in part["repaired"]:
                text.update(f"{chr(10) if begun else ''}{turn['role']}:{turn['text']}".encode("utf-8", "replace"))
                begun = True
    if counts is not None:
        yield row()


def listing(turns: str) -> Column:
    """Turns as lines of ``role:text``."""
    return F.concat_ws("\n", F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])))


def summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`, with a digest in place of its turns.

    The digest of a conversation in several parts is updated part by part, so
    its text is never held at once.
    """
    columns = ["conv", *COUNTS, "audit"]
    whole = repaired.where("whole").select(*columns, F.sha2(listing("repaired").cast("binary"), 256).alias("repaired_sha256"))
    partitions = int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = repaired.where("not whole").repartition(partitions, "conv").sortWithinPartitions("conv", "part")
    return whole.unionByName(cut.mapInArrow(_digests, whole.schema))
