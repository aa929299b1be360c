import itertools
import random
import re
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from nimbus.llm.turn_repair import BLOCK, MUST_GO, ROLES, START, cheapest_edits, portion_effect, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, part int, fault string"


def brute_force(symbols):
    """Cost and letters of the best edits, by trying every edit at every place."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserted):
        options = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        for new in "ua" if inserted < 2 else "":
            if new in follows[last]:
                options.append(add(3, "I", best(i, new, inserted + 1)))
        if i < len(symbols):
            options.append(add(4, "D", best(i + 1, last, 0)))
            role, extra = ROLES[symbols[i] % len(ROLES)][:1], 3 * (symbols[i] >= len(ROLES))
            for new in follows[last] if symbols[i] != MUST_GO else "":
                if new == role:
                    options.append(add(extra, "K", best(i + 1, new, 0)))
                if new in "ua":
                    options.append(add(3 + extra, "R", best(i + 1, new, 0)))
        return min(options, default=(10**9, ""))

    add = lambda cost, letter, rest: (cost + rest[0], letter + rest[1])
    return best(0, "", 0)


def test_edits_equal_brute_force():
    rng = random.Random(3)
    short = [s for n in range(1, 4) for s in itertools.product(range(MUST_GO + 1), repeat=n)]
    for symbols in [*short, *(rng.choices(range(MUST_GO + 1), k=rng.randrange(4, 14)) for _ in range(500))]:
        cost, audit = brute_force(symbols)
        got = "".join(cheapest_edits(np.array(symbols))).upper()
        assert got == audit, (symbols, cost)


def test_portions_chain_to_the_whole():
    rng = random.Random(4)
    for _ in range(100):
        symbols = np.array(rng.choices(range(MUST_GO + 1), k=rng.randrange(3, 40)))
        cut = rng.randrange(1, len(symbols))
        before, _ = portion_effect(symbols[cut:])
        _, after = portion_effect(symbols[:cut])
        middle = before[0]
        parts = cheapest_edits(symbols[:cut], middle, START, False) + cheapest_edits(symbols[cut:], 0, after[4 * middle + START], True)
        assert parts == cheapest_edits(symbols)


def made_up_turns():
    """Made-up chat turns with every fault, odd rows, and one conversation longer than all others together."""
    rng = random.Random(6)
    say = lambda: rng.choice(["Yes.", "No!  \n", "Why?", "", " \t", "and then", "Well. so"]) if rng.random() < 0.5 else f"Number {rng.randrange(10**6)}."
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "critic", None])
    rows = [(c, t if rng.random() < 0.9 else None, role(), say()) for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(99, t // 2, role(), say()) for t in range(300)] + [(None, 1, "user", None), (None, 2, "user", "Hi.")]
    return [(*r, 0, "x") for r in rows + rows[:20]]


def expected(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    seen, symbols, faults = set(), [], []
    for _, _, role, text, *_ in sorted(rows, key=key):
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        number = ROLES.index(role) if role in ROLES else ROLES.index("")
        symbols.append(MUST_GO if fault in ("blank", "duplicate") else number + len(ROLES) * (fault == "truncated"))
    return faults, brute_force(symbols)


def test_rows_of_long_conversations_are_shared_between_tasks(spark):
    rows = made_up_turns()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edits = repair_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)).orderBy("conv_id", "position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({e.position >> 33 for e in edits if e.conv_id == 99}) > 1
    for conv_id in {r[0] for r in rows}:
        own = [e for e in edits if e.conv_id == conv_id]
        faults, (cost, audit) = expected([r for r in rows if r[0] == conv_id])
        assert "".join(e.edit for e in own) == audit and sum(e.cost for e in own) == cost
        assert [e.fault for e in own if e.edit != "I"] == faults
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in own if e.edit != "D"))


def test_report(spark):
    """Made-up chat turns."""
    rows = [(1, 0, "user", "Hi."), (1, 3, "user", "Hello?"), (1, 4, "assistant", "Yes"), (2, None, "system", "")]
    turns = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, ids).withColumn("text", F.col("repaired_sha256")).collect()}
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text).cast("binary"), 256)).first()[0]
    assert tuple(got[1])[1:9] == (2, 0, 0, 1, 1, 6, "KIKK", digest("user:Hi.\nassistant:\nuser:Hello?\nassistant:Yes"))
    assert tuple(got[2])[1:9] == (0, 1, 0, 0, 0, 4, "D", digest("")) and tuple(got[3])[1:9] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_turns(empty).count() == 0 and repair_report(empty, empty).count() == 0
    assert BLOCK > 1
