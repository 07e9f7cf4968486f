"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STOP_WORDS = "the of and to a in is that for it".split()
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(
    seed: int,
    num_words: int,
    stop_words: list[str] = STOP_WORDS,
    syllables: list[str] = SYLLABLES,
) -> str:
    """Generate random text in which about a third of the words are stop words and the rest are synthetic."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "ONE  two\n\nONE  two\nONE  two\n \n \n",
    "a a a a a",
    "no\xa0break\u2003space\x1c\x85 \x00 nul",
    "Éé İ ß 日本語のテキスト 😀😀 it's we'll 'd <|endoftext|> #*$%&|<>",
    "x" * 200_000,
    prose(1, 60_000),
]


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
