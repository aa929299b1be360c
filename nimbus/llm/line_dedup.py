"""Remove lines that an earlier line already says, word for word or but for one word.

Equal lines meet by a digest. Near-equal ones meet in a deletion-neighbourhood join: each line emits a
hashed key for every way of leaving one word out, lines with an equal key are one edit apart, and
the edit is verified on the words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import new_work_dir
from nimbus.sources.tables import read_table

#: Shorter lines are never removed.
MIN_WORDS = 3
#: Lines are also removed when one word differs, if both lines have this many words or more.
NEAR_WORDS = 10
#: Chosen lines are sent to every task while they take no more bytes than this; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one word inserted, deleted or replaced turns one array of words into the other."""
    shorter = F.least(F.size(a), F.size(b))
    differs = F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x != y)
    first = F.array_position(differs, F.lit(True)).cast("int")
    at = F.when(first > 0, first).otherwise(shorter + 1)
    after = lambda words, place: F.slice(words, place, F.greatest(F.size(words) - place + 1, F.lit(0)))
    return (a != b) & (
        (after(a, at + 1) == after(b, at + 1)) | (after(a, at + 1) == after(b, at)) | (after(a, at) == after(b, at + 1))
    )


def _running_xor(numbers: Column) -> Column:
    """For each place of an array, the exclusive-or of the numbers up to it, in passes of doubling reach."""
    none = F.lit(0).cast("long")
    before = lambda found, i, k: F.coalesce(F.get(found, i - F.call_function("shiftleft", F.lit(1), k)), none)
    add = lambda found, k: F.transform(found, lambda x, i: x.bitwiseXOR(before(found, i, k)))
    return F.aggregate(F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers))).cast("int")), numbers, add)


def _keys(candidates: DataFrame) -> DataFrame:
    """Keys under which lines one edit apart meet: ``number``, ``key`` and ``side``.

    The exclusive-or of hashes, each of a word and its place, stands for a row of words. Lines with one
    word replaced meet when both leave out the word at that place (side 0); a line with a word more
    meets the shorter one when it leaves that word out and later words move up a place (side 1), and
    the other is whole (side 2). So all lines that leave out the same place are one edit apart, as are
    a whole line and all that meet it, and the earliest partner is enough.
    """
    none = F.lit(0).cast("long")
    hashed = candidates.select(
        "number", F.transform("words", lambda x, i: F.xxhash64(x, i)).alias("hashes"),
        F.transform("words", lambda x, i: F.xxhash64(x, i).bitwiseXOR(F.xxhash64(x, i - 1))).alias("moves"),
    )
    summed = hashed.select(
        "number", F.size("hashes").alias("n"), F.aggregate("hashes", none, lambda total, h: total.bitwiseXOR(h)).alias("whole"),
        F.aggregate("moves", none, lambda total, h: total.bitwiseXOR(h)).alias("all_moves"),
        F.concat("hashes", F.array(none)).alias("hash"), F.concat(_running_xor(F.col("moves")), F.array(none)).alias("moves"),
    )
    left_out = summed.select("number", "n", "whole", "all_moves", F.posexplode(F.arrays_zip("hash", "moves")).alias("i", "word"))
    rest, n, i = F.col("whole").bitwiseXOR(F.col("word.hash")), F.col("n"), F.col("i")
    moved_up = rest.bitwiseXOR(F.col("all_moves")).bitwiseXOR(F.col("word.moves"))
    entry = lambda side, *parts: F.struct(F.xxhash64(*parts).alias("key"), F.lit(side).alias("side"))
    entries = F.when(i < n, F.array(entry(0, rest, n, i), entry(1, moved_up, n - 1))).otherwise(F.array(entry(2, rest, n)))
    return left_out.select("number", F.inline(entries))


def _anchors(words: Column, n: Column) -> Column:
    """Hashes of the first and last words that lines one edit apart have in common.

    An edit leaves the first or the last ``2**k`` words alone when the shorter line has more than
    twice as many; a line takes part as the shorter and as the longer one.
    """
    width = lambda size: F.call_function("shiftleft", F.lit(1), F.floor(F.log2((size - 1) / 2)).cast("int"))
    ends = lambda size: [F.xxhash64(F.lit(0), F.slice(words, 1, width(size))), F.xxhash64(F.lit(1), F.slice(words, -width(size), width(size)))]
    return F.when(n >= NEAR_WORDS, F.array_distinct(F.array(*ends(n), *ends(n - 1))))


def _near_copies(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """``digest`` of the distinct lines that are one edit away from an earlier one.

    Only lines that share an anchor with another can be; the others emit no keys.
    """
    anchors = distinct.select(F.col("digest.a").alias("line_key"), F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("lines")).where("lines > 1")
    keys = anchors.join(shared, "anchor", "left_semi").select("line_key").distinct()
    chosen = distinct.select("place", "digest", F.col("digest.a").alias("line_key")).join(keys, "line_key").drop("line_key").checkpoint()
    small = chosen.count() * 80 <= BROADCAST_BYTES
    numbered = (
        lines.select("place", "content").join(F.broadcast(chosen) if small else chosen, "place")
        .orderBy("place").select(F.monotonically_increasing_id().alias("number"), "digest", "content").checkpoint()
    )
    candidates = numbered.select("number", "digest", _words(F.col("content")).alias("words"))
    keys = _keys(candidates)
    earliest = keys.groupBy("key").agg(
        F.min(F.when(F.col("side") == 2, F.col("number"))).alias("whole"), F.min(F.when(F.col("side") != 2, F.col("number"))).alias("part"),
        F.count("*").alias("lines"),
    ).where("lines > 1").drop("lines")
    other = F.when(F.col("side") == 1, F.col("whole")).otherwise(F.col("part"))
    pairs = keys.join(earliest, "key").select("number", other.alias("other")).where("other < number").distinct()
    others = candidates.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
    near = pairs.join(others, "other").join(candidates, "number").where(one_edit_apart(F.col("words"), F.col("other_words")))
    return near.select("digest").distinct()


def _words(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda x: x != "")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows and columns of ``docs``, their texts without lines that an earlier line repeats.

    Lines end at a line feed, words at a space. Earlier means in a document with a smaller id, or
    higher up in the same one. A line of ``MIN_WORDS`` words or more goes when an earlier one has the
    same words, and also when an earlier one is one inserted, deleted or replaced word away and the
    shorter of the two has ``NEAR_WORDS`` words or more. What counts is the input, so removed lines still remove later ones.
    Every document stays, if need be with empty text; null stays null. Rows with the same id and
    text count as one document and change alike; an id of null comes before all others.
    """
    folder = new_work_dir(docs.sparkSession, "lines")
    own = F.xxhash64(F.col(doc_id), F.col(text))
    lines = docs.select(
        F.col(doc_id).cast("long").alias("doc"), own.alias("own"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "content")
    ).select(F.struct("doc", "own", "line").alias("place"), "content")
    words, n = F.col("words"), F.size("words")
    digest = F.struct(F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"))
    (
        lines.select("place", _words(F.col("content")).alias("words")).where(n >= MIN_WORDS)
        .select("place", digest.alias("digest"), _anchors(words, n).alias("anchors"))
        .groupBy("digest").agg(F.min("place").alias("place"), F.first("anchors").alias("anchors")).write.parquet(folder)
    )
    distinct = docs.sparkSession.read.parquet(folder)
    stay = distinct.select("digest", "place").join(_near_copies(distinct, lines), "digest", "left_anti")
    kept = stay.groupBy(F.col("place.own").alias("line_owner")).agg(F.collect_set("place.line").alias("kept_lines"))
    joined = docs.join(kept, own == kept["line_owner"], "left")
    content, enough = F.split(docs[text], "\n"), " +".join(["[^ ]+"] * (MIN_WORDS - 1) + ["[^ ]"])
    short = F.filter(F.transform(content, lambda x, i: F.when(~x.rlike(enough), i)), lambda i: i.isNotNull())
    stays = F.sort_array(F.array_union(F.coalesce(kept["kept_lines"], F.array().cast("array<int>")), short))
    rebuilt = F.array_join(F.transform(stays, lambda i: F.get(content, i)), "\n")
    return joined.select(*(rebuilt.alias(text) if c == text else docs[c] for c in docs.columns))


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without their repeated lines."""
    return drop_repeated_lines(read_table(spark, tables, "documents")).select("doc_id", "text")
