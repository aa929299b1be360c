"""Repair the structure of conversations with the fewest and smallest edits.

A sound conversation has an optional system turn, then pairs of user and assistant turns. Turns can be
kept, given the other role, deleted or inserted. What the rest of a conversation costs from each state
is a small vector, and only few vectors occur once their minimum is taken off. So their changes over
every block of ``BLOCK`` turns are computed once; a conversation is a chain of lookups, from its end to
its start. The edits are then read off forwards, each block expanded backwards into its turns.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits. Keeping a turn is free; a turn that breaks off costs more unless it is deleted.
INSERT, REROLE, DELETE, BROKEN_OFF = 3, 3, 4, 3
BLOCK = 4
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. Conversations may end in 0 and 3.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted or changed turn, which can only be the one that has to follow.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: The states that a kept turn leads to from each state; other roles cannot be kept.
KEEPS = {"system": {START: SYSTEM}, "user": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "assistant": {USER: ASSISTANT}, "": {}}
ROLES = tuple(KEEPS)
#: A turn's symbol is its role's number, plus ``len(ROLES)`` if it breaks off; or one of these.
MUST_GO, NO_TURN = 2 * len(ROLES), 2 * len(ROLES) + 1
SYMBOLS = NO_TURN + 1
FAR = 10**6

MARKED = "conv_id long, turn long, role string, text string, fault string, symbol int"
EFFECT = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("before", pa.list_(pa.int32())), ("after", pa.list_(pa.int32()))])
EDITS = (
    "conv_id long, position long, turn long, edit string, role string, text string, "
    "old_role string, fault string, cost long"
)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(4):
        costs = [min(c, INSERT + costs[FOLLOWS[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


#: What is still to pay at the end of a conversation, from each state.
AT_END = _with_inserts([0, FAR, FAR, 0])


def _choices(symbol: int, state: int, rest: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn: letter, next state and cost including the rest, by letter."""
    yield "D", state, DELETE + rest[state]
    if symbol != MUST_GO:
        role, broken = ROLES[symbol % len(ROLES)], BROKEN_OFF * (symbol >= len(ROLES))
        if state in KEEPS[role]:
            yield "K", KEEPS[role][state], broken + rest[KEEPS[role][state]]
        yield "R", FOLLOWS[state], broken + REROLE + rest[FOLLOWS[state]]


def _before(symbol: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    if symbol == NO_TURN:
        return rest
    return _with_inserts([min(cost for _, _, cost in _choices(symbol, state, rest)) for state in range(4)])


def _edits(symbol: int, state: int, rest: tuple[int, ...]) -> tuple[str, int]:
    """The least letters among the cheapest edits of one turn and of insertions before it; and the next state.

    A turn that becomes an assistant's by I or R has a small letter.
    """
    letters, costs, letter = "", _before(symbol, rest), "I"
    while symbol != NO_TURN and letter == "I":
        options = [*_choices(symbol, state, rest), ("I", FOLLOWS[state], INSERT + costs[FOLLOWS[state]])]
        letter, after, _ = min(o for o in options if o[2] == costs[state])
        letters += letter.lower() if letter in "IR" and after == ASSISTANT else letter
        state = after
    return letters, state


class BlockTables:
    """For each vector after a block and each block: the vector before it, and the state that each state leads to."""

    def __init__(self) -> None:
        number, self.vectors, one = {AT_END: 0}, [AT_END], []
        for vector in self.vectors:
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in number:
                    number[costs] = len(number)
                    self.vectors.append(costs)
                row.append(number[costs])
            one.append(row)
        first = np.array(one)
        leads = np.array([[[_edits(c, s, v)[1] for s in range(4)] for c in range(SYMBOLS)] for v in self.vectors], np.int8)
        before, after = np.arange(len(first))[:, None], np.broadcast_to(np.arange(4, dtype=np.int8), (len(first), 1, 4))
        for _ in range(BLOCK):
            # One more turn in front; its symbol is the last digit of the block's number.
            stepped = leads[before[:, :, None], np.arange(SYMBOLS)]
            blocks = np.arange(before.shape[1])[None, :, None, None]
            after = after[np.arange(len(first))[:, None, None, None], blocks, stepped].reshape(len(first), -1, 4)
            before = first[before].reshape(len(first), -1)
        self.before, self.after, self.lookup = before, after, before.tolist()


@cache
def tables() -> BlockTables:
    return BlockTables()


@lru_cache(1 << 17)
def expanded(vector: int, block: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a block that is entered in ``state``, and the state after it."""
    symbols = [block // SYMBOLS**k % SYMBOLS for k in range(BLOCK)]
    rest = [tables().vectors[vector]]
    for symbol in reversed(symbols):
        rest.append(_before(symbol, rest[-1]))
    letters = []
    for symbol, after in zip(symbols, rest[-2::-1]):
        edits, state = _edits(symbol, state, after)
        letters.append(edits)
    return tuple(letters), state


def blocks_of(symbols: np.ndarray) -> np.ndarray:
    """Numbers of the blocks that turns are cut into; the last one is filled up."""
    filled = np.full(-(-len(symbols) // BLOCK) * BLOCK, NO_TURN)
    filled[: len(symbols)] = symbols
    return filled.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)


def cheapest_edits(symbols: np.ndarray, vector: int = 0, state: int = START, ends: bool = True) -> list[str]:
    """For each turn the letters of its edits: insertions before it (I), then K, R or D; small for a new assistant turn.

    ``vector`` stands for the costs after these turns and ``state`` for the one before them. If the
    conversation ``ends`` here, the last turn's letters are followed by insertions after it.
    """
    blocks, vectors, lookup = blocks_of(symbols).tolist(), [], tables().lookup
    for block in reversed(blocks):
        vectors.append(vector)
        vector = lookup[vector][block]
    letters = []
    for block in blocks:
        edits, state = expanded(vectors.pop(), block, state)
        letters += edits
    letters = letters[: len(symbols)]
    while ends and AT_END[state]:
        state = FOLLOWS[state]
        letters[-1] += "i" if state == ASSISTANT else "I"
    return letters


def portion_effect(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """What a portion of a conversation does, as if it were one block: for each vector after it the
    vector before it, and for each vector and state the state after it."""
    vector, vectors, t = np.arange(len(tables().vectors)), [], tables()
    blocks = blocks_of(symbols).tolist()
    for block in reversed(blocks):
        vectors.append(vector)
        vector = t.before[vector, block]
    state = np.tile(np.arange(4), (len(vector), 1))
    for block in blocks:
        state = t.after[vectors.pop()[:, None], block, state]
    return vector.tolist(), state.ravel().tolist()


def _starts(ids: pa.Array) -> np.ndarray:
    """Where each conversation of sorted rows starts, and the end."""
    codes = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]])


def _in_whole_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut only between conversations."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = int(_starts(batch.column("conv_id"))[-2])
        if cut or (held and held[-1].column("conv_id")[-1].as_py() != batch.column("conv_id")[0].as_py()):
            if held or cut:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's first fault and its symbol. Equal turns lie side by side, so only the first of them is new."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(name) for name in ("conv_id", "turn", "role", "text")]
        last = [pa.array([k], c.type) for k, c in zip(before or [None] * 4, keys)]
        same = np.ones(len(batch), bool)
        for column, first in zip(keys, last):
            other = pa.concat_arrays([first, column.slice(0, len(batch) - 1)])
            equal = pc.or_(pc.fill_null(pc.equal(column, other), False), pc.and_(pc.is_null(column), pc.is_null(other)))
            same &= equal.to_numpy(zero_copy_only=False)
        same[0] &= before is not None
        before = [column[-1].as_py() for column in keys]
        blank, copy, broken = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("blank", "copy", "broken"))
        fault = np.select([blank, copy | same, broken], ["blank", "duplicate", "truncated"], "")
        role = pc.fill_null(pc.index_in(batch.column("role"), pa.array(ROLES)), ROLES.index("")).to_numpy()
        symbol = np.where(blank | copy | same, MUST_GO, role + len(ROLES) * broken)
        yield pa.RecordBatch.from_arrays([*keys, pa.array(fault.tolist(), pa.string()), pa.array(symbol, pa.int32())], ["conv_id", "turn", "role", "text", "fault", "symbol"])


def _edge_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Effects of the first and the last conversation of a task, which may go on in other tasks."""
    first = last = None
    for rows in _in_whole_portions(batches):
        ids, symbols = rows["conv_id"].combine_chunks(), rows["symbol"].to_numpy()
        starts = _starts(ids).tolist()
        if len(starts) > 2 or first:
            last = ids[starts[-2]].as_py(), symbols[starts[-2] :]
        first = first or (ids[0].as_py(), symbols[: starts[1]])
    for conv_id, symbols in filter(None, (first, last)):
        before, after = portion_effect(symbols)
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "part": TaskContext.get().partitionId(), "before": before, "after": after}], EFFECT)


def _chained(portions: pa.Table) -> pa.Table:
    """What surrounds each portion of one conversation: the costs after it and the state before it."""
    rows = portions.sort_by("part").to_pylist()
    vector, state = 0, START
    for row in reversed(rows):
        row["vector"], vector = vector, row["before"][vector]
    for row in rows:
        row["state"], state = state, row["after"][4 * row["vector"] + state]
        row["ends"] = row is rows[-1]
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("vector", pa.int32()), ("state", pa.int32()), ("ends", pa.bool_())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each turn, with the role and text that they leave."""
    position = TaskContext.get().partitionId() << 33
    for rows in _in_whole_portions(batches):
        starts = _starts(rows["conv_id"].combine_chunks())
        around = rows.select(["vector", "state", "ends"]).take(pa.array(starts[:-1])).to_pydict().values()
        symbols, letters = rows["symbol"].to_numpy(), []
        for a, b, vector, state, ends in zip(starts.tolist(), starts[1:].tolist(), *around):
            letters += cheapest_edits(symbols[a:b], vector, state, ends)
        codes = np.frombuffer("".join(letters).encode(), np.uint8)
        turns = rows.take(pa.array(np.repeat(np.arange(len(letters)), np.fromiter(map(len, letters), np.int64, len(letters)))))
        edit = codes & 0xDF
        inserted, deleted = edit == ord("I"), edit == ord("D")
        fresh, new_role = pa.array(inserted), pa.array(np.where(codes != edit, "assistant", "user").tolist(), pa.string())
        given = lambda name, instead=None: pc.if_else(fresh, pa.scalar(instead, turns[name].type), turns[name])
        broken = turns["fault"].to_numpy() == "truncated"
        cost = np.select([inserted, deleted], [INSERT, DELETE], REROLE * (edit == ord("R")) + BROKEN_OFF * broken)
        columns = [
            turns["conv_id"], pa.array(position + np.arange(len(codes))), given("turn"), pa.array([chr(c) for c in edit], pa.string()),
            pc.if_else(pa.array(inserted | (edit == ord("R"))), new_role, turns["role"]), given("text", ""), given("role"), given("fault", ""), pa.array(cost),
        ]
        position += len(codes)
        yield from pa.table(columns, [f.split()[0] for f in EDITS.split(", ")]).to_batches()


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id``, ``position``, ``turn``, ``edit``, ``role``, ``text``, ``old_role``, ``fault`` and ``cost``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The rows of a conversation count by
    turn (a missing number first), then role, then text; ``position`` keeps this order. ``edit`` is K (kept), R (given the
    other role), D (deleted) or I (inserted, with an empty text). All rows but the deleted ones form the
    repaired conversation. Of equally cheap repairs, the one whose letters come first alphabetically is taken.

    ``fault`` is the first of: ``blank`` (nothing but ASCII white space), ``duplicate`` (an earlier turn has the same role
    and text), ``truncated`` (does not end in a full stop, question or exclamation mark); else empty. Blank and duplicate turns are
    always deleted. A null role or text is empty. Roles other than system, user and assistant cannot stay.
    Missing ids are one conversation. The rows are sorted over all tasks, so a conversation of any length is shared
    between them: each passes on what its part does to the costs and states of the others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text.cast("binary")).alias("digest"),
    )
    place = F.coalesce("turn", F.lit(-(2**63)))
    said = F.col("conv_id").alias("said_in"), F.col("role").alias("said_by"), F.col("digest").alias("said")
    again = rows.groupBy(*said).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    same = F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("role") == F.col("said_by")) & (F.col("digest") == F.col("said"))
    judged = rows.join(again, same, "left").select(
        "conv_id", "turn", "role", "text", F.coalesce(place > F.col("first"), F.lit(False)).alias("copy"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken"),
    )
    ordered = judged.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    marked = ordered.mapInArrow(_marked, MARKED).checkpoint()

    effects = marked.select("conv_id", "symbol").mapInArrow(_edge_effects, "conv_id long, part int, before array<int>, after array<int>")
    # At most two rows per task.
    around = F.broadcast(effects.groupBy("conv_id").applyInArrow(_chained, "conv_id long, part int, vector int, state int, ends boolean"))
    here = marked.withColumn("part", F.spark_partition_id())
    met = here.join(around, (here["part"] == around["part"]) & here["conv_id"].eqNullSafe(around["conv_id"]), "left")
    known = met.select(
        here["conv_id"], "turn", "role", "text", "fault", "symbol", F.coalesce("vector", F.lit(0)).alias("vector"),
        F.coalesce("state", F.lit(START)).alias("state"), F.coalesce("ends", F.lit(True)).alias("ends"),
    )
    return known.mapInArrow(_repaired, EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and the repaired text of every ``conv_id`` of ``conversations``; those without turns have none.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles do not follow each
    other. Each row holds a digest of the whole repaired conversation, so its text must fit into memory.
    """
    initial = F.when(F.length("old_role") > 0, F.left("old_role", F.lit(1))).when(F.col("edit") != "I", "?").otherwise("")
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    edits = repair_turns(turns).select("conv_id", "cost", "fault", "turn", F.struct("position", "edit", initial.alias("initial"), line.alias("line"), "turn").alias("step"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    found = edits.groupBy("conv_id").agg(
        *map(count, ("blank", "duplicate", "truncated")), F.sum("cost").alias("cost"), F.sort_array(F.collect_list("step")).alias("steps"),
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    initials = F.array_join("steps.initial", "")
    pairs = sum((F.length("initials") - F.length(F.replace("initials", F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au"))
    turns_named = F.size(F.array_distinct(F.filter("steps.turn", lambda t: t.isNotNull())))
    described = found.withColumn("initials", initials).select(
        "conv_id", (F.col("span") - turns_named).alias("gaps"), "blank", "duplicate", "truncated",
        (F.length("initials") - 1 - pairs).cast("long").alias("illegal"), "cost", F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.line", "\n").cast("binary"), 256).alias("repaired_sha256"),
    )
    every = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    zero = {name: F.coalesce(name, F.lit(0)).cast("long") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return every.join(described, every["id"].eqNullSafe(described["conv_id"]), "left").withColumns(zero).select(
        F.col("id").alias("conv_id"), *zero, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
