"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import line_dedup, packing, quality, simhash, toxicity
from sensorlake.session import fresh_dir

# Each stage takes (spark, docs, tables) and returns documents; the last returns the places of their pieces.
STAGES = [
    ("quality rules", quality.keep_good),
    ("toxicity", toxicity.keep_civil),
    ("line dedup", line_dedup.drop_repeated_lines),
    ("near-duplicates", simhash.keep_one_each),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
