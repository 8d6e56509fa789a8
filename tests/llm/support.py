"""Helpers for building small synthetic test corpora."""

from collections import Counter
from random import Random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(count)
    ]


def random_text(count: int, seed: int, vocabulary: int = 50_000) -> str:
    return " ".join(words(count, seed, vocabulary))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Über ÜBER über İstanbul 東京 🏃 \x00 \x1c end"),
    (9005, random_text(40_000, 1)),
    (9006, "x" * 100_000),
    (9007, "A repeated row"),
    (9007, "A repeated row"),
    (9008, "One id"),
    (9008, "with two texts"),
    (None, "A text that has no id"),
    (None, None),
    (-5, "a REPEATED row"),
]
CONFLICTING_COLUMNS = (
    "row row_key key_of_doc_id size count score group item bucket word words kept keep_id offset"
    " length held_out scan found language payload digest record_id labels spans n_chars"
).split()


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame with extra columns that collide with operator columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    return df.selectExpr(
        "*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS]
    ).repartition(3)


def row_multiset(df, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
