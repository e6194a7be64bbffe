"""Small synthetic test corpora, including edge-case texts."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and trailing  \n",
    "no break and\x1cseparator\x00nul",
    "Größe 😀 naïve 日本語のテキスト é 𝒳 İ",
    "same line\nsame line\n\n\nsame line\r\nother",
    "echo " * 60,
    "x" * 30_000,
]


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ke di mo ru sa te vi no lu pa ge fi zo hu".split()

    def build_word(word_id: int) -> str:
        return syllables[word_id % 15] + (
            build_word(word_id // 15) if word_id >= 15 else ""
        )

    words = [build_word(rng.randrange(vocabulary)) for _ in range(n_words)]
    return " ".join(
        word + "." * (position % 11 == 10) for position, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's columns, plus one that needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def collect_rows_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows as dictionaries indexed by ``key``, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_column_by_key(
    data_dir: str, table_name: str, column_name: str = "text"
) -> dict:
    """Read one column of a Parquet table, keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))
