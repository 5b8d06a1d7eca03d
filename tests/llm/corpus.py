"""Document builders and test data. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE ",
    "Two wörds  É é\x00",
    "日本語のテキスト 😀😀 é",
    "x" * 70_000,
    "again " * 30_000,
]
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    score evidence passages fields matches document copies copy rate tokens bucket word size digest group row rows
    shard slot curve_index curve_rank key_range n_tokens offset toxic component_id value domain odd.name
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefgh"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(n_words)]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from `(doc_id, text, lang, source)` tuples, where `lang` and `source` are optional."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    rows_with_length = (
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    )
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows_with_length], SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(documents_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return a row per edge-case text, a pair of duplicate rows, and a row with a null id."""
    duplicate_row = (first_id + 100, "a row that comes twice")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, "a row that has no id"),
    ]
