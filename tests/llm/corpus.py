"""Small test corpora. All text, chat turns and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.operators.frames import create_local_df

COMMON_WORDS = "the of and to a in is it for with".split()
RARE_WORDS = [
    "".join(syllables)
    for syllables in product("ba ke fi vo zu na we gi ho ju pe xa".split(), repeat=3)
]

# Null and duplicate IDs, duplicate rows, blank text, unusual whitespace, non-Latin scripts and a very long token.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9004, "another text under that id"),
    (None, "no id at all"),
    (None, None),
    (
        9005,
        "  Ünï code \x0bÉCOLE\x0c 日本語のテキスト 🙂🙂 \x00 nul\x1fx\x85y ▁mark end  ",
    ),
    (9006, "x" * 100_000),
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "found",
    "node",
    "row",
    "group",
    "line",
    "tokens",
    "version",
    "size",
    "count",
    "a.b",
]


def generate_words(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        rng.choice(COMMON_WORDS if rng.random() < 0.35 else RARE_WORDS)
        for _ in range(words)
    ]


def text(seed: int, words: int) -> str:
    return " ".join(generate_words(seed, words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for column name collisions."""
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame) -> None:
    assert result_df.columns[: 2 + len(CLASHING_COLUMNS)] == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        dtype == "string"
        for name, dtype in result_df.dtypes
        if name in CLASHING_COLUMNS
    )


def ascii_words(value: str | None, lower: bool = True) -> list[bytes]:
    encoded = (value or "").encode()
    return (encoded.lower() if lower else encoded).split()


def build_shingles(words: list, width: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }
