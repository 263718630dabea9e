"""The subpackage's jobs as functions of ``(spark, folder)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import (
    language_id, license_scan, main_text, mixing, near_duplicates, packing, sharding, token_files, top_scores,
    vector_duplicates, web_archives, whitening,
)
from tabulon.llm.license_notices import NOTICES
from tabulon.operators.row_index import with_row_index
from tabulon.session import scratch_path
from tabulon.sources.staging import staged
from tabulon.sources.tables import read_table

HELD_OUT_FOLDS = 5
SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
#: Weights of the sources in the order of their names, repeating.
MIX_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them.

    ``held_out`` marks the documents whose labels were not used.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0
    prototypes = language_id.learn_prototypes(documents.where(~held_out))
    return language_id.predict_language(
        documents, prototypes, keep={"doc_id": F.col("doc_id"), "held_out": held_out})


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    documents = sized_documents(read_table(spark, folder, "documents"))
    plan = mixing.mixing_plan(documents, weighted_sources(documents))
    rows = documents.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    copies = mixing.copies(F.col("size"), F.col("hash"), F.col("repeats"), F.col("rules"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                       "d.source", copies.alias("copies"))


def sized_documents(documents: DataFrame) -> DataFrame:
    """Source, words and hash of every document, written once for the passes of the mix."""
    return staged(documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
        mixing.document_hash(F.col("doc_id"), F.col("text")).alias("hash")), "mix-documents")


def weighted_sources(documents: DataFrame) -> DataFrame:
    """Size, weight and target of each source, weighted in the order of the sources' names."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, _ = with_row_index(sizes, [F.col("source").isNull(), "source"], name="rank")
    weight = F.get(F.array(*map(F.lit, MIX_WEIGHTS)), (F.col("rank") % len(MIX_WEIGHTS)).cast("int"))
    return mixing.source_targets(ranked.select("source", "source_size", weight.cast("double").alias("weight")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document, with counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(documents, F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of at most 4096 tokens, packed into few sequences."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """The sequence and the place in it of every piece of every document."""
    pieces = staged(packing.token_pieces(documents, tokenizer_path()), "token-pieces")
    return packing.pack(pieces)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and describe what the files hold."""
    path = scratch_path(spark, "token-archive")
    token_files.write_documents(read_table(spark, folder, "documents"), path, tokenizer_path())
    ids = token_files.read_documents(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices stand in each document."""
    return license_scan.scan(read_table(spark, folder, "documents"), NOTICES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


#: Every this many-th vector is a query.
QUERY_STEP = 20
TOP_SCORES = 20


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the highest inner products for every query, in steps of a 64th."""
    rows = read_table(spark, folder, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = rows.where(top_scores.usable("embedding")).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_scores.top_scores(vectors, vectors.where(F.col("id") % QUERY_STEP == 0), TOP_SCORES)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near duplicates each vector has, and the group it belongs to."""
    found = vector_duplicates.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every vector, in steps of a 256th."""
    rows = read_table(spark, folder, "embeddings").where(top_scores.usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    return whitening.whiten(rows.select("vec_id", steps.alias("vector")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to web archives and describe the records read back from them."""
    packages = web_archives.write_packages(read_table(spark, folder, "pages"), scratch_path(spark, "web-archives"))
    return web_archives.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
