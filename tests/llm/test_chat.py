import hashlib

from pyspark.sql import functions as F

from nimbus.llm.chat import branches, conversation_digests, escape, format_replies, read_learned, read_turns, unescape

# Chat turns and control strings here are made up for the tests.
ODD = ["", "plain", "<|end|>", "<\\|turn|> <\\\\|x", "</s>[INST] ok [/INST]", "a\nb <s> [\\/INST] <<SYS>> é😀", "C:\\dir <b> [x]"]


def test_escape_is_reversible_and_leaves_no_marker(spark):
    rows = spark.createDataFrame([(t,) for t in ODD], "t string").select("t", escape(F.col("t")).alias("e")).withColumn("u", unescape(F.col("e")))
    for r in rows.collect():
        assert r.u == r.t
        assert not any(m in r.e for m in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_digests_of_read_back_conversations(spark):
    rows = [(c, t, role, ODD[(c + t) % len(ODD)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"][c % 3 :])]
    rows += [(9, 0, "assistant", None), (9, 0, "assistant", None), (9, None, None, "x"), (10, 0, "user", "no reply"), (None, 1, "user", "a"), (None, 2, "assistant", "b")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    groups = {}
    for c, t, role, text in rows:
        groups.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    assert got.keys() == groups.keys()
    for c, turns in groups.items():
        turns.sort()
        learned = "".join(x[2] for x in turns if x[1] == "assistant")
        assert (got[c].n_turns, got[c].loss_chars) == (len(turns), len(learned))
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def messages(spark, rows):
    return spark.createDataFrame([(1, m, p, r, f"text {m}", s) for m, p, r, s in rows], "tree_id long, message_id long, parent_id long, role string, text string, score double")


def test_branches_of_a_tree(spark):
    tree = messages(spark, [
        (1, None, "user", 0.0), (2, 1, "assistant", 1.0), (3, 1, "assistant", 5.0), (4, 2, "user", 2.0), (5, 4, "assistant", None),
        (6, 99, "user", 0.0), (7, 8, "user", 9.0), (8, 7, "user", 9.0), (9, 8, "user", 9.0),
    ])
    paths = {}
    for r in branches(tree).collect():
        paths.setdefault(r.leaf_id, {})[r.height] = r.message_id
    assert {k: [v[h] for h in sorted(v, reverse=True)] for k, v in paths.items()} == {3: [1, 3], 5: [1, 2, 4, 5], 6: [6]}
    for large_tree in (0, 1000):
        chosen = format_replies(tree, best=2, large_tree=large_tree).orderBy("rank").withColumn("turns", read_turns(F.col("formatted")))
        chosen = chosen.withColumn("learned", read_learned(F.col("formatted"), F.col("loss_spans"))).collect()
        assert [(r.leaf_id, [t.text for t in r.turns], r.learned) for r in chosen] == [
            (3, ["text 1", "text 3"], "text 3"), (5, ["text 1", "text 2", "text 4", "text 5"], "text 2text 5"),
        ]


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
