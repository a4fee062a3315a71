"""Repair conversations so that a user and an assistant take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn. Turns may be kept (K), given to the other side (R), deleted (D)
or, without text, inserted (I); each edit has its cost, and the cheapest edits are
sought, among equally cheap ones those whose initials come first in ASCII order.

The edits are found by weighted interval parsing. The grammar has one symbol for each pair
of states between which a run of turns can lead, and rules that join two neighbouring
runs. A cell holds the least (cost, initials) of each symbol for one interval and is closed under
insertions at both ends. Cells are joined bottom-up, from single turns to
intervals of 2, 4, 8 turns and so on. As every symbol is kept, each way to split an
interval gives the same cell, and one split is enough. Blocks of turns are therefore parsed
where they lie, also when one conversation has more turns than a task can hold.

Of equally cheap edits of one interval, none begins with all of another: they delete, keep or
change the same number of turns, so the longer one would have more insertions and cost more.
So the first in ASCII order stays first whatever follows it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonledger.llm.columnar import SLICE_BYTES
from carbonledger.sources.sinks import materialize

BLANKS = " \t\n\v\f\r"
#: Turns that are parsed as one block.
BLOCK_TURNS = 512
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role, for each state before it.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Pairs of states between which turns can lead; between equal ones, deleted turns only.
SYMBOLS = [(p, q) for p in range(4) for q in range(4) if q >= p or (p, q) == (ASSISTANT, USER)]
RULES = [
    (SYMBOLS.index((p, q)), SYMBOLS.index((p, r)), SYMBOLS.index((r, q)))
    for p, q in SYMBOLS for r in range(4) if (p, r) in SYMBOLS and (r, q) in SYMBOLS
]
#: Faults of a turn. A blank or repeated one can only be deleted.
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
FAULTS = ("blank", "duplicate", "truncated")

Cell = tuple[tuple[int, str] | None, ...]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of an interval from those of its two parts."""
    best: list[tuple[int, str] | None] = [None] * len(SYMBOLS)
    for whole, first, second in RULES:
        if (a := left[first]) and (b := right[second]):
            found = (a[0] + b[0], a[1] + b[1])
            if best[whole] is None or found < best[whole]:
                best[whole] = found
    return tuple(best)


def _inserted() -> Cell:
    """The cheapest insertions that lead from one state to another."""
    step = {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"} | {(p, p): (0, "") for p in range(4)}
    once = tuple(step.get(symbol) for symbol in SYMBOLS)
    return join_cells(once, once)


INSERTED = _inserted()


@lru_cache(maxsize=None)
def turn_cell(role: str, fault: int) -> Cell:
    """The cell of one turn; ``role`` is an initial."""
    edits = {(p, p): [(DELETE, "D")] for p in range(4)}
    if fault in (SOUND, CUT_OFF):
        more = TRUNCATED if fault == CUT_OFF else 0
        for (p, taken), q in NEXT.items():
            if taken == role:
                edits.setdefault((p, q), []).append((more, "K"))
            elif taken != "s":
                edits.setdefault((p, q), []).append((RENAME + more, "R"))
    alone = tuple(min(edits[symbol]) if symbol in edits else None for symbol in SYMBOLS)
    return join_cells(join_cells(INSERTED, alone), INSERTED)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole run from those of its parts, interval by interval."""
    if not cells:
        return INSERTED
    while len(cells) > 1:
        pairs = [join_cells(*pair) for pair in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    return cells[0]


@lru_cache(maxsize=1 << 14)
def parse_turns(roles: str, faults: bytes) -> Cell:
    return parse([turn_cell(*turn) for turn in zip(roles, faults)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and initials of the edits that give a repaired conversation."""
    return min(c for c in (cell[SYMBOLS.index((START, START))], cell[SYMBOLS.index((START, ASSISTANT))]) if c)


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Equal turns as one row with their number, and the fault of the first of them."""
    def text(name):
        return F.coalesce(F.col(name), F.lit(" ")).alias(name)

    counted = turns.select("conv_id", "turn", text("role"), text("text")).groupBy("conv_id", "turn", "role", "text").agg(
        F.count("*").alias("copies")
    ).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    # The place is null-safe: turns without a number come first.
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"))
    said_again = (
        counted.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"), F.count("*").alias("times"))
        .where("times > 1").drop("times")
    )
    same = ["conv_id", "role", "digest"]
    joined = counted.alias("c").join(
        said_again.alias("s"), [F.col(f"c.{name}").eqNullSafe(F.col(f"s.{name}")) for name in same], "left"
    ).select("c.*", F.coalesce(F.col("s.first") < place, F.lit(False)).alias("again"))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(trimmed == "", BLANK).when(F.col("again"), REPEATED)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND)
    )
    return joined.select("conv_id", "turn", "role", "text", "copies", fault.cast("int").alias("fault"))


BLOCK_SCHEMA = """conv_id long, block long, roles array<string>, texts array<string>, copies array<long>, faults array<int>,
    first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long,
    first_role string, last_role string, costs array<int>, audits array<string>"""


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as blocks of one conversation each, with their faults and their cells."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"]
        changed = pc.not_equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
        changed |= (pc.is_null(ids[1:]).to_numpy(zero_copy_only=False) != pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
        # Long texts make shorter blocks.
        size = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // SLICE_BYTES
        begins = np.concatenate(([0], np.flatnonzero(changed | (size[1:] != size[:-1])) + 1, [batch.num_rows]))
        begins = np.concatenate([np.arange(a, b, block_turns) for a, b in zip(begins, begins[1:])] + [[batch.num_rows]])
        lists = {
            name: pa.ListArray.from_arrays(pa.array(begins, pa.int32()), batch[column])
            for name, column in (("roles", "role"), ("texts", "text"), ("copies", "copies"), ("faults", "fault"))
        }
        turns, roles = batch["turn"].to_pylist(), [role[:1] for role in batch["role"].to_pylist()]
        copies, faults = batch["copies"].to_pylist(), batch["fault"].to_pylist()
        rows = []
        for a, b in zip(begins, begins[1:]):
            own = [t for t in turns[a:b] if t is not None]
            # What is said again at once is a repeated turn too, unless it is blank.
            marks = b"".join(bytes([f]) + bytes([max(f, REPEATED)]) * (n - 1) for f, n in zip(faults[a:b], copies[a:b]))
            initials = "".join((role or " ") * n for role, n in zip(roles[a:b], copies[a:b]))
            cell = parse_turns(initials, marks)
            rows.append({
                "first_turn": own[0] if own else None, "last_turn": own[-1] if own else None, "turns": len(set(own)),
                "blank": marks.count(BLANK), "duplicate": marks.count(REPEATED), "truncated": marks.count(CUT_OFF),
                "illegal": illegal_steps(initials), "first_role": initials[0], "last_role": initials[-1],
                "costs": [c and c[0] for c in cell], "audits": [c and c[1] for c in cell],
            })
        blocks = len(begins) - 1
        found = pa.RecordBatch.from_pylist(rows, pa.schema([
            *((name, pa.int64()) for name in ("first_turn", "last_turn", "turns", *FAULTS, "illegal")),
            ("first_role", pa.string()), ("last_role", pa.string()), ("costs", pa.list_(pa.int32())), ("audits", pa.list_(pa.string())),
        ]))
        yield pa.RecordBatch.from_pydict(
            {"conv_id": ids.take(pa.array(begins[:-1])), "block": pa.array(np.arange(blocks) + number), **lists}
            | {name: found[name] for name in found.schema.names}
        )
        number += blocks


def illegal_steps(initials: str) -> int:
    """Neighbouring turns that no repaired conversation has."""
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def turn_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns in order, as stored blocks with everything that their repair needs.

    Sorting spreads a long conversation over several tasks.
    """
    ordered = _faulty_turns(turns).orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    blocks = ordered.mapInArrow(lambda batches: _blocks(batches, block_turns), BLOCK_SCHEMA)
    return materialize(turns.sparkSession, blocks, "conversations")


def find_edits(blocks: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation, and where each of its blocks finds its own edits.

    ``parts`` holds one entry a block: its number, the edits that end with its last
    turn, the turns that the repaired conversation has before it, and whether that
    begins with a system turn.
    """
    parts = [c for c in blocks.columns if c not in ("conv_id", "texts", "roles", "copies", "faults")]
    grouped = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parts))).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([_repair(*row) for row in zip(*batch.to_pydict().values())], EDITS)

    return grouped.mapInArrow(run, """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,
        cost long, audit string, parts array<struct<block: long, edits: string, before: long, system: boolean>>""")


EDITS = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string()),
    ("parts", pa.list_(pa.struct([("block", pa.int64()), ("edits", pa.string()), ("before", pa.int64()), ("system", pa.bool_())]))),
])


def _repair(conv_id: int | None, blocks: list[dict]) -> dict:
    cells = [tuple(None if c is None else (c, a) for c, a in zip(b["costs"], b["audits"])) for b in blocks]
    cost, audit = cheapest(parse(cells))
    numbered = [b for b in blocks if b["turns"]]
    turns = sum(b["turns"] for b in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    row = {name: sum(b[name] for b in blocks) for name in (*FAULTS, "illegal")}
    row["illegal"] += sum(illegal_steps(a["last_role"] + b["first_role"]) for a, b in zip(blocks, blocks[1:]))
    row["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - turns if numbered else 0
    letters = np.frombuffer(audit.encode(), np.uint8)
    # Each block has as many edits other than insertions as it has turns.
    own = np.flatnonzero(letters != ord("I"))
    stays = np.concatenate(([0], np.cumsum(letters != ord("D"))))
    parts, start, done = [], 0, 0
    for i, block in enumerate(blocks):
        done += len(next(a for a in block["audits"] if a is not None).replace("I", ""))
        end = len(audit) if i == len(blocks) - 1 else int(own[done - 1]) + 1
        # Without a system turn, the number of turns is even.
        parts.append({"block": block["block"], "edits": audit[start:end], "before": int(stays[start]), "system": bool(stays[-1] % 2)})
        start = end
    return {"conv_id": conv_id, "cost": cost, "audit": audit, "parts": parts, **row}


def repaired_turns(blocks: DataFrame, edits: DataFrame) -> DataFrame:
    """conv_id, position (from 0), role and text of every turn of the repaired conversations."""
    parts = edits.select(F.explode("parts").alias("part")).select("part.*")
    rows = blocks.select("block", "conv_id", "roles", "texts", "copies").join(parts, "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_of_blocks(batch):
                yield pa.RecordBatch.from_pylist([turn for block in part.to_pylist() for turn in _edited(block)], TURNS)

    return rows.mapInArrow(run, "conv_id long, position long, role string, text string")


TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def slices_of_blocks(batch: pa.RecordBatch, blocks: int = 64) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, blocks) for i in range(0, batch.num_rows, blocks))


def _edited(block: dict) -> Iterator[dict]:
    turns = (turn for *turn, n in zip(block["roles"], block["texts"], block["copies"]) for _ in range(n))
    position = block["before"]
    for edit in block["edits"]:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if (position - block["system"]) % 2 else "user"
        yield {"conv_id": block["conv_id"], "position": position, "role": role, "text": text}
        position += 1


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its turns, written ``role:text`` and joined by line ends.

    A conversation's text is read in order and never held as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is None or conv_id != now:
                    if digest is not None:
                        ids.append(now)
                        digests.append(digest.hexdigest())
                    now, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "sha256": pa.array(digests, pa.string())})
        if digest is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": pa.array([digest.hexdigest()])})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the result.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` the ids to report
    on, each once in the result, also those without turns. Turns are taken by number, those without one first,
    and at one number by role and text. A missing role or text counts as one blank, and turns
    without a conv_id as one conversation. ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault, ``illegal`` the neighbours that cannot follow each other, and ``gaps`` the numbers left out.
    Other columns are ignored.
    """
    blocks = turn_blocks(turns, block_turns)
    # Read by the repair of the turns and by the report.
    edits = materialize(turns.sparkSession, find_edits(blocks), "conversation-edits")
    digests = conversation_digests(repaired_turns(blocks, edits))
    found = edits.alias("e").join(digests.alias("d"), F.col("e.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    found = found.select("e.*", "d.sha256")
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    numbers = ("gaps", *FAULTS, "illegal", "cost")
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
