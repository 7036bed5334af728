"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm.chunk_dedup import remove_repeated_passages
from panewise.llm.decontaminate import find_leaks
from panewise.llm.html_text import extract_text
from panewise.llm.language import identify_languages, learn_languages
from panewise.llm.packing import pack_documents
from panewise.llm.sharding import shard_documents
from panewise.llm.simhash import near_duplicates
from panewise.llm.suffix_dedup import remove_repeated_strings
from panewise.llm.vector_dedup import near_vectors
from panewise.llm.warc import archive_index
from panewise.llm.whitening import whiten
from panewise.llm.word_runs import periodic_runs
from panewise.session import fresh_dir
from panewise.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, root, "documents"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once 100-byte strings that occurred
    earlier in the corpus are removed, as sizes and a digest."""
    return remove_repeated_strings(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occurred earlier."""
    return remove_repeated_passages(_table(spark, root, "documents"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(_table(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold passages of the benchmark."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in WARC files and list the archives' records."""
    return archive_index(_table(spark, root, "pages"), fresh_dir(spark, "archives"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document.  A fifth of them, by a
    checksum of the id, is held out of the training."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_components(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the first four principal components."""
    return whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal size."""
    return shard_documents(_table(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests
    of all runs and of the text without their repetitions."""
    found = periodic_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -F.col("top.col2"), F.col("top.length"), -F.col("top.col3")
    return found.withColumn("top", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
