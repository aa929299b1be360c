"""Find credentials in text: known shapes, and strings too random to be anything else.

Besides values assigned to secret-sounding names, cloud access keys and long hexadecimal strings, every
long unbroken string is a candidate. Its encoding is inferred from the characters it uses; then three
tests ask whether it looks like random data in that encoding. Strings that pass are reported as far as
their evidence against ordinary text keeps the share of false discoveries bounded, for each length.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.sources.tables import read_table

#: Kinds of a known shape in the order of reports: pattern, and the group that has a least length.
SHAPES = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Kind of the strings that are found by their randomness, and their shape.
RANDOM, CANDIDATE = "random", r"[A-Za-z0-9+/_-]{20,}"

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in the order of their values. A string is read in the first that has all of its characters.
ENCODINGS = (
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
    _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_", _UPPER + _LOWER + _DIGITS + "+/-_",
)
#: Shares of each character in long unbroken strings that people write; they add up to less than 1.
ORDINARY = {"aeionrst": 0.07, "cdfhlmpu": 0.03, "bgkvwy": 0.012, "jqxz": 0.002, _DIGITS: 0.004, _UPPER: 0.002, "-_/+": 0.005}
#: A string is not random if a test result is so many standard deviations off.
DEVIATIONS = 4.0
#: Evidence beyond so many nats counts as this many.
MOST_EVIDENCE = 100


def _all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _located(text: Column, pattern: str, matches: Column) -> Column:
    """``start``, ``end`` (in characters) and ``value`` of each match, from the lengths of the texts between them."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    items = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int,value:string>>)").alias("found"))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["value"])
        found = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.when(F.size(matches) > 0, F.reduce(items, none, add, lambda s: s["found"])).otherwise(none["found"])


def _times(value: Column, part: str) -> Column:
    """How often ``part``, which cannot overlap itself, occurs in ``value``."""
    return (F.length(value) - F.length(F.replace(value, F.lit(part), F.lit("")))) / len(part)


def _quarters(alphabet: str) -> str:
    """The quarter of the alphabet, 0 to 3, that each of its characters lies in."""
    return "".join(str(4 * i // len(alphabet)) for i in range(len(alphabet)))


def deviations(value: Column) -> Column:
    """How far a string is from random data in its encoding, in standard deviations, by the worst of three tests.

    Chi-squared: all characters of the alphabet are equally frequent. Runs: the string changes between the
    lower and the upper half of the alphabet every other time. Serial correlation: the squared distance between
    neighbours, counted in quarters of the alphabet, is twice the variance.
    """
    n = F.length(value).cast("double")
    tests = F.lit(None).cast("double")
    for alphabet in reversed(ENCODINGS):
        k, code = len(alphabet), F.translate(value, alphabet, _quarters(alphabet))
        squares = F.reduce(F.split(F.lit(alphabet), ""), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
        uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        half = F.translate(code, "0123", "0011")
        runs = (_times(half, "01") + _times(half, "10") - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        steps = sum((a - b) ** 2 * _times(code, f"{a}{b}") for a in range(4) for b in range(4) if a != b)
        serial = (steps - 2.5 * (n - 1)) / F.sqrt(8.25 * (n - 1) + 2 * (n - 2))
        fits = F.length(F.translate(value, alphabet, "")) == 0
        tests = F.when(fits, F.greatest(uneven, F.abs(runs), F.abs(serial))).otherwise(tests)
    return tests


def evidence(value: Column) -> Column:
    """How much likelier a string is as random data in its encoding than as ordinary text, in nats."""
    size = F.coalesce(*(F.when(F.length(F.translate(value, a, "")) == 0, F.lit(math.log(len(a)))) for a in ENCODINGS))
    rare = sum((F.length(value) - F.length(F.translate(value, group, ""))) * -math.log(share) for group, share in ORDINARY.items())
    return rare - F.length(value) * size


def _least_evidence(tested: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class (a power of two), the evidence from which on strings are reported.

    Ordinary text reaches an evidence of e nats with a chance of at most exp(-e). So among m strings tested,
    m * exp(-e) false discoveries are expected; the least e is taken at which these are at most
    ``false_share`` of the strings found. Strings are counted by whole nats, so few rows reach the driver.
    """
    counts = tested.groupBy("class", "nats").agg(F.count("*").alias("tested"), F.count_if("random").alias("random"))
    more = Window.partitionBy("class").orderBy(F.desc("nats"))
    found = counts.select("class", "nats", F.sum("random").over(more).alias("found"), F.sum("tested").over(Window.partitionBy("class")).alias("tested"))
    kept = found.where(F.col("tested") * F.exp(-F.col("nats")) <= false_share * F.col("found"))
    return {r["class"]: r["nats"] for r in kept.groupBy("class").agg(F.min("nats").alias("nats")).collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id`` and ``secrets``, an array of ``start``, ``end`` (exclusive, in characters) and ``kind``.

    Kinds are those of ``SHAPES``, each found from left to right without overlaps, and ``RANDOM``. Each kind is sought by
    itself, so one string can be of several. They come by start, then in the order of kinds.
    ``false_share`` bounds the expected share of ordinary strings among random ones of one length class;
    all strings of the table count for it. A null or empty text has none. Repeated rows stay. Texts are not
    shuffled; only places and test results are kept between the two passes.
    """
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = {kind: pattern for kind, (pattern, _, _) in SHAPES.items()} | {RANDOM: CANDIDATE}
    matched = chosen.select("*", *(_all_matches(F.col("text"), pattern).alias(f"{kind}_values") for kind, pattern in patterns.items()))
    located = matched.select("doc_id", *(_located(F.col("text"), pattern, F.col(f"{kind}_values")).alias(kind) for kind, pattern in patterns.items()))

    known = []
    for order, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        part = (lambda v: F.regexp_extract(v, pattern, group)) if group else (lambda v: v)
        long = F.filter(kind, lambda m: F.length(part(m["value"])) >= least)
        known.append(F.transform(long, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"))))
    nats = lambda v: F.least(F.floor(evidence(v)), F.lit(MOST_EVIDENCE)).cast("int")
    tested = F.transform(RANDOM, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.floor(F.log2(m["end"] - m["start"])).cast("int").alias("class"),
        nats(m["value"]).alias("nats"), (deviations(m["value"]) <= DEVIATIONS).alias("random"),
    ))
    scanned = located.select("doc_id", F.concat(*known).alias("known"), tested.alias("tested")).checkpoint()

    least = _least_evidence(scanned.select(F.inline("tested")), false_share)
    needed = F.array(*(F.lit(least.get(length_class, MOST_EVIDENCE + 1)) for length_class in range(32)))
    is_random = lambda m: m["random"] & (m["nats"] >= F.get(needed, m["class"]))
    random = F.transform(F.filter("tested", is_random), lambda m: F.struct(m["start"].alias("start"), F.lit(len(SHAPES)).alias("order"), m["end"].alias("end")))
    kinds = F.array(*map(F.lit, patterns))
    ordered = F.transform(F.array_sort(F.concat("known", random)), lambda m: F.struct(m["start"], m["end"], kinds[m["order"]].alias("kind")))
    return scanned.select("doc_id", ordered.alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those of known shape, and all places as text."""
    found = find_secrets(read_table(spark, tables, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != RANDOM)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, SHAPES), F.sha2(places(known).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )
