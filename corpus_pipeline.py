"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage
before it kept. ``run`` writes every result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import stages
from tabulon.sources.staging import staged
from tabulon.sources.tables import read_table

STAGES = [
    ("language", stages.identify_language),
    ("near_duplicates", stages.drop_near_duplicates),
    ("mix", stages.mix_sources),
    ("pack", stages.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
