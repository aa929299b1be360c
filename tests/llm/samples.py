"""Small document tables made up for the tests: copies, near copies, odd rows, shared passages."""

import random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [a + b for a in ("ka", "lo", "Mi", "ré", "su", "ТА") for b in ("n", "ra", "to", "x", "vü", "s,")]


def prose(rng: random.Random, words: int) -> str:
    """Random words with spaces, tabs and line breaks between them."""
    return "".join(rng.choice(VOCABULARY) + rng.choice(["", "", rng.choice(VOCABULARY)]) + rng.choice("    \n\t") for _ in range(words))


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    passage = prose(rng, 70)
    out = [prose(rng, rng.randrange(1, 200)) for _ in range(count)]
    out[5] = out[9] = out[3]
    out[7] = out[2] + " end"
    out[11] = out[12] + passage + out[13]
    out[14] = passage + passage
    out[15] = out[16][:40] + " " + passage
    return [*out, None, "", " \n\t ", "one", "one", "a b c", "x" * 3000, prose(rng, 4000), "</s> & <|endoftext|> it's DON'T 12"]


def documents(spark: SparkSession, rows: list[str | None], first_id: int = 10) -> DataFrame:
    """Documents with extra columns whose names operators use themselves."""
    data = [(first_id + 3 * k, text, "en", 1, 2) for k, text in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, lang string, ids int, component_id int").repartition(3)
