"""Builders for small test corpora. All texts are synthetic."""

import re
import string
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "naïve 日本語 😀 a\xa0b",
    "nul\x00byte",
    "x" * 100_000,
    "a\n\na\n \n \na",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id label score kept count key row size copies ids secrets n_words cutoffs bucket position _salt".split()

_VOCABULARY = [
    "".join(Random(n).choices(string.ascii_lowercase, k=3 + n % 7)) for n in range(5000)
]


def prose(seed: int, words: int = 80) -> str:
    rng = Random(seed)
    sampled_words = rng.choices(_VOCABULARY, k=words)
    return " ".join(
        word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in sampled_words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return table(
        spark,
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        }
    )


def assert_matches_definition(result: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL on the columns the SQL returns."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    assert_same_rows(result.select(*expected.columns).collect(), expected.fetchall())
