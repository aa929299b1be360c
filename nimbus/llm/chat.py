"""Format reply trees as training conversations, and read them back.

Every path from a first message to a last reply is one branch. Branches are ranked by the scores of
their messages; each chosen one becomes a text in which markers set off turns, and spans say which
characters a model is trained on. Marker-like strings inside messages are escaped reversibly.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.session import new_work_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows "<" or "[" in control strings of this and other common chat templates.
_TAILS = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
#: Trees with more than one in so many of all turns are spread over several tasks.
LARGE_SHARE = 1000


def escape(text: Column) -> Column:
    """Break up control strings with one backslash after their bracket (``<|`` becomes ``<\\|``)."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash away again."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2")


def threads(turns: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as reply trees in which each turn answers the one before.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; no turn number counts as the smallest. Rows with the
    same turn are parts of one message, so repeated rows stay. Only numbers are sorted, never texts.
    """
    numbered = turns.select(
        F.col("conv_id").alias("tree_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("message_id"), "role", "text", F.lit(0.0).alias("score")
    )
    before = F.lag("message_id").over(Window.partitionBy("tree_id").orderBy("message_id"))
    return numbered.withColumn("parent_id", before).withColumn("parent_id", F.when(F.col("parent_id") < F.col("message_id"), F.col("parent_id")))


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows, read back from a table in the shared folder."""
    folder = new_work_dir(rows.sparkSession, "replies")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _climb(walks: DataFrame, jump: DataFrame) -> DataFrame:
    """``walks`` with ``above``, the message that ``jump`` leads to from each ``up``; others end here."""
    step = jump.select(F.col("tree_id").alias("tree"), F.col("message_id").alias("at"), F.col("up").alias("above"))
    return walks.join(step, walks["tree_id"].eqNullSafe(step["tree"]) & (walks["up"] == step["at"])).drop("tree", "at")


def _without(rows: DataFrame, column: str, others: DataFrame) -> DataFrame:
    """``rows`` whose tree and ``column`` are not among ``others`` (``tree`` and ``at``)."""
    return rows.join(others, rows["tree_id"].eqNullSafe(others["tree"]) & (rows[column] == others["at"]), "left_anti")


def branches(messages: DataFrame) -> DataFrame:
    """Every path from a root to a leaf: ``tree_id``, ``leaf_id``, ``message_id`` and ``height``.

    ``height`` counts the replies between a message and the leaf. Self-joins double the steps taken
    in each round, so long threads take few rounds. A message whose parent is missing is a root;
    messages that answer each other in a circle, and replies to them, belong to no path.
    """
    said = F.struct(F.col("message_id").alias("id"), F.col("parent_id").alias("up"), F.lit(True).alias("exists"))
    answered = F.struct(F.col("parent_id").alias("id"), F.lit(None).cast("long").alias("up"), F.lit(False).alias("exists"))
    found = _stored(
        messages.select("tree_id", F.inline(F.array(said, answered))).where("id IS NOT NULL")
        .groupBy("tree_id", F.col("id").alias("message_id"))
        .agg(F.min("up").alias("up"), F.max("exists").alias("exists"), F.min("exists").alias("leaf"))
    )
    nodes, missing = found.where("exists"), found.where("NOT exists").select(F.col("tree_id").alias("tree"), F.col("message_id").alias("at"))
    jumps = [nodes.where("up IS NOT NULL").select("tree_id", "message_id", "up")]
    if not missing.isEmpty():
        jumps = [_stored(_without(jumps[0], "up", missing))]
    rounds = 1 + math.ceil(math.log2(1 + nodes.count()))
    while len(jumps) <= rounds and not jumps[-1].isEmpty():
        jumps.append(_stored(_climb(jumps[-1], jumps[-1]).select("tree_id", "message_id", F.col("above").alias("up"))))
    paths = nodes.where("leaf").select("tree_id", F.col("message_id").alias("leaf_id"), F.col("message_id").alias("up"), F.lit(0).cast("long").alias("height"))
    endless = jumps.pop()
    if not endless.isEmpty():
        paths = _without(paths, "leaf_id", endless.select(F.col("tree_id").alias("tree"), F.col("message_id").alias("at")))
    for k, jump in enumerate(jumps):
        further = _climb(paths, jump).select("tree_id", "leaf_id", F.col("above").alias("up"), (F.col("height") + 2**k).alias("height"))
        paths = _stored(paths.unionByName(further))
    return paths.withColumnRenamed("up", "message_id")


def _formatted(turns: DataFrame) -> DataFrame:
    """One row per branch, from one row per turn with ``height``, ``role``, ``text``, ``learn`` and ``score``."""
    order = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"), "role", "text")
    turns = turns.withColumn("body", escape(F.col("text"))).withColumn(
        "content", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), "body", F.lit(END))
    )
    after = F.sum(F.length("content")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turns = turns.withColumn("end", after - len(END)).withColumn("start", F.col("end") - F.length("body"))
    parts = F.sort_array(F.collect_list(F.struct("end", "start", "learn", "content")))
    return turns.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), parts.alias("parts")).select(
        "tree_id", "leaf_id", "score",
        F.array_join(F.col("parts.content"), "").alias("formatted"),
        F.transform(F.filter("parts", lambda p: p.learn), lambda p: F.struct(p.start.alias("start"), p.end.alias("end"))).alias("loss_spans"),
    )


def _ranked(scored: DataFrame) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))


def format_replies(messages: DataFrame, best: int | None = None, learn_role: str = "assistant", large_tree: int = 1000) -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``leaf_id``, ``rank``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null for a root), ``role``, ``text`` and
    ``score``; other columns are ignored. Rows with the same id are one message of several turns, by role
    and text, that answers its smallest parent; rows without an id are in no branch. Branches rank by
    their mean score, ties by the smaller leaf; ``best`` keeps so many of each tree, None all.
    ``loss_spans`` are the start and end, in characters of ``formatted``, of the texts by
    ``learn_role``. A null role or text is empty, a null score 0.

    Texts are shuffled once, by tree. Trees with over ``large_tree`` turns on their branches and
    over 1 / ``LARGE_SHARE`` of all turns (so there are fewer than ``LARGE_SHARE``) are instead dealt by
    message and then by branch, so that no task gets one whole.
    """
    paths = branches(messages)
    sizes = paths.groupBy("tree_id").agg(F.count("*").alias("turns"))
    most = (sizes.agg(F.sum("turns")).first()[0] or 0) / LARGE_SHARE
    large = [r.tree_id for r in sizes.where((F.col("turns") > max(most, large_tree)) & F.col("tree_id").isNotNull()).collect()]
    is_large = F.coalesce(F.col("tree_id").isin(large), F.lit(False))
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    said = messages.select("tree_id", "message_id", F.struct(role, text, F.coalesce("score", F.lit(0.0)).alias("score")).alias("said"))
    turn = ["tree_id", "leaf_id", "height", "said.*", (F.col("said.role") == learn_role).alias("learn")]

    both = said.unionByName(paths, allowMissingColumns=True).where(~is_large).repartition("tree_id")
    on_path = F.col("leaf_id").isNotNull()
    texts_first = Window.partitionBy("tree_id", "message_id").orderBy(on_path.cast("int")).rangeBetween(Window.unboundedPreceding, -1)
    met = both.withColumn("all_said", F.collect_list("said").over(texts_first)).where(on_path)
    done = _ranked(_formatted(met.select("tree_id", "leaf_id", "height", F.explode("all_said").alias("said")).select(*turn)))
    if large:
        turns = paths.where(is_large).join(said.where(is_large), ["tree_id", "message_id"]).select(*turn)
        ranks = _ranked(turns.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))).drop("score")
        done = done.unionByName(_formatted(turns).join(ranks, ["tree_id", "leaf_id"]))
    if best is not None:
        done = done.where(F.col("rank") <= best)
    return done.select("tree_id", "leaf_id", "rank", "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(t, r"<\|text\|>|<\|end\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, end to end."""
    cut = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    return F.array_join(cut, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the formatted text.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Returns per conversation the number of turns, a
    digest of roles and texts, the length and digest of the text under the loss, and the length.
    """
    done = format_replies(threads(turns))
    read = done.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    content = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(content).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars",
    )
