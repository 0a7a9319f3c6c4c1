"""Helpers for building small document tables. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ÉCOLE école İstanbul ß",
    "no break    space 　 wide  line \x85 next \x1c sep",
    "nul\x00 byte ﻿ mark",
    "日本語 の 文章 🙂 🙂🙂 x",
    "it's   we'll\n\n 'tis <|endoftext|> a<|endoftext|>  <|endoftext|> ",
    "123 456 !!! ...",
]

# Names that collide with the operators' temporary columns or require quoting.
CLASHING_COLUMNS = [
    "row",
    "block",
    "bucket",
    "section",
    "start",
    "number",
    "group",
    "draw",
    "name",
    "pooled",
    "a.b",
    "c`d",
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples. The last two fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(f"my {name}").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CLASHING_COLUMNS
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def run_reference_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(statement).to_arrow_table()
