"""From raw documents to token ids: filter, remove duplicates, mix and encode.

Each stage takes (spark, docs, data_dir) and returns the documents for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.curriculum import mix_sources
from roadwatch.llm.near_duplicates import keep_distinct
from roadwatch.llm.quality import keep_good
from roadwatch.llm.repeated_passages import remove_repeats
from roadwatch.llm.tables import free_names, read_table, stored
from roadwatch.llm.vocabulary import vocabulary_file
from roadwatch.llm.word_encoding import encode_texts


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_distinct(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 35 words and more that occur more than once."""
    cleaned = remove_repeats(docs, window=35)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their weights, in training order."""
    return mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document, and decode the ids again.

    Sorting by ``position`` gives the training order.  Spark reads files in any order, so it
    comes from the number of the stored part that a document is in and its place there.
    """
    place, = free_names(docs, "position")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    placed = docs.withColumn(place, F.shiftleft(part, 40) + F.col("_metadata.row_index"))
    return encode_texts(placed, vocabulary_file("word_bpe_49k.json"), position=place)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", fresh_passages),
    ("source mixture", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each is stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
