"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "band block component count digest first found group host item key leaf lot n part rank row "
    "rule size slot score target tokens verdict weight words"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa b ÉA",
    "a\x1fb \x00 c\x85d",
    None,
]


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra `CONFLICTING_COLUMN_NAMES` columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a test DataFrame from `(doc_id, text)` rows."""
    return table(spark, rows, "doc_id long, text string")


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random words from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` after `num_edits` random replacements, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(3))
    return words


def runs_python(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
