"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from centroidal.session import create_local_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "ids",
    "score",
    "fingerprint",
    "removed",
    "rest",
    "words",
    "count",
    "shard",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def make_sentences(seed: int, n_sentences: int, words: int = 9) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(random_word(rng) for _ in range(words)).capitalize() + "."
        for _ in range(n_sentences)
    ]


def make_prose(seed: int, n_sentences: int = 8) -> str:
    return " ".join(make_sentences(seed, n_sentences))


EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n "),
    (3, "One"),
    (4, "Two  WORDS"),
    (
        5,
        "It's ÉTÉ, we'll say:\r\n\n  42 apples… and 🙂🙂 中文，没有空格。<|endoftext|>\x00\x1f\x85 end  ",
    ),
    (6, make_prose(6)),
    (6, make_prose(6)),
    (7, make_prose(70)),
    (7, make_prose(71)),
    (None, make_prose(8)),
    (None, None),
    (-9, make_prose(6)),
    (10, "\n".join(make_prose(1000 + line_no, 5) for line_no in range(600))),
]


def documents_frame(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding each of `CLASHING_COLUMNS` with its name as the value."""
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    return docs.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMNS)
    ).repartition(n_partitions)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, sorted by `repr` to be null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def with_clashing_values(rows: list[tuple]) -> list[tuple]:
    """Return the expected filter output for `rows`, including the columns added by `documents_frame`."""
    return sorted_rows((*row, *CLASHING_COLUMNS) for row in rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
