"""The operators as stages of a corpus pipeline.

A stage takes ``(spark, docs, folder)``. All but the last return the columns they got, whatever
their names are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import jobs, language_id, mixing, near_duplicates
from tabulon.operators.row_index import with_row_index
from tabulon.sources.staging import staged


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every document with its language and drop those without one, such as bare numbers.

    The labels that came with the documents teach the prototypes. Without any label no
    language can be told, and the documents stay as they are.
    """
    prototypes = language_id.learn_prototypes(docs)
    if not prototypes:
        return docs
    # Numbered names, so that none is the same as that of a result.
    names = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    found = language_id.predict_language(docs, prototypes, keep={at: F.col(f"`{name}`") for at, name in names.items()})
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(
        *[F.col("lang_pred" if name == "lang" else at).alias(name) for at, name in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text count as one document; rows that share only an id do not.
    """
    key, rows = "doc_id", docs
    if docs.groupBy("doc_id").count().where("count > 1").take(1):
        # The ids do not tell the rows apart, so places in the order of the ids stand in for them.
        key = "_".join(["place", *docs.columns])
        once = staged(docs.dropDuplicates(["doc_id", "text"]), "documents-once")
        rows, _ = with_row_index(once, [F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")], name=key)
    found = near_duplicates.near_duplicates(rows, doc_id=key)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct()
    return rows.join(dropped, key, "left_anti").select(*[f"`{name}`" for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources' words come near their target weights."""
    sized = jobs.sized_documents(docs)
    plan = mixing.mixing_plan(sized, jobs.weighted_sources(sized)).select("source", "repeats", "rules")
    size, place = mixing.word_count(F.col("doc.text")), mixing.document_hash(F.col("doc.doc_id"), F.col("doc.text"))
    copies = mixing.copies(size, place, F.col("repeats"), F.col("rules"))
    rows = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.source").eqNullSafe(F.col("source")))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and pack these into sequences of 4096 tokens."""
    return jobs.pack_documents(docs)
