"""Builders for small synthetic text corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba ke di lo mu ra se ti no vu".split()
# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "cuts",
    "left",
    "size",
    "draw",
    "origin",
    "count",
    "order",
    "stripe",
    "start",
    "spans",
    "score",
    "out",
    "run",
    "copy",
    "epochs",
    "class_id",
    "kept",
    "quality",
    "a.b",
)


def random_sentence(rng: Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def prose(seed: int, sentences: int = 12) -> str:
    rng = Random(seed)
    parts = (
        random_sentence(rng, rng.randint(4, 18)) + rng.choice("   \n")
        for _ in range(sentences)
    )
    return "".join(parts).rstrip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows. ``source`` defaults to "web"."""
    row_type = pa.struct(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = pa.array([(*row, "web")[:3] for row in rows], row_type)
    return spark.createDataFrame(pa.Table.from_struct_array(records)).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select("*", *extra_cols, create_map(lit("k"), lit(1)).alias("tags"))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long text, and duplicate rows and IDs."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "blank"),
        (4, prose(4), "web"),
        (4, prose(4), "web"),
        (5, prose(5), "books"),
        (5, prose(55), "books"),
        (None, prose(6), None),
        (-7, prose(7, sentences=40_000), "books"),
        (8, "x" * 300_000, "web"),
        (9, "Ça va? é 😀 中文。\x00 <b>İ</b> 'S\r\nÇa va?", "web"),
    ]


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
