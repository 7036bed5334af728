"""Prepare the documents of a table folder for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the
last return the columns of ``documents``.  ``run`` writes each stage's result
to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm import chunk_dedup, decontaminate, language, packing, simhash
from panewise.llm.jobs import tokenizer_file
from panewise.session import materialize
from panewise.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language."""
    found = language.identify_languages(docs, language.learn_languages(docs), rows=True)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before; drop documents with nothing left."""
    cut = chunk_dedup.remove_repeated_passages(docs, rest=True).filter("text <> ''")
    columns = [F.col("text") if c == "text" else F.char_length("text").cast("long").alias(c) if c == "n_chars"
               else F.col("rest")[c].alias(c) for c in docs.columns]
    return cut.select(*columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
