"""Each corpus operator over the tables of a data folder, with its usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.collocations import collocations
from roadwatch.llm.curriculum import mixture_sizes
from roadwatch.llm.near_duplicates import near_duplicates
from roadwatch.llm.nearest_vectors import nearest_vectors
from roadwatch.llm.quality import score_quality
from roadwatch.llm.repeated_passages import remove_repeats
from roadwatch.llm.shards import shard_documents
from roadwatch.llm.similar_vectors import link_similar
from roadwatch.llm.tables import read_table
from roadwatch.llm.token_alignment import align_tokens
from roadwatch.llm.token_counts import count_tokens
from roadwatch.llm.toxicity import score_toxicity
from roadwatch.llm.url_rules import filter_urls
from roadwatch.llm.vocabulary import vocabulary_file
from roadwatch.llm.word_encoding import encode_texts


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, searched among all."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, window=35, digest=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=16)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of the sources takes of each document."""
    return mixture_sizes(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), total=1.5, most=2.0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return link_similar(read_table(spark, data_dir, "embeddings"), least=0.9)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary: str = "piece_bpe_32k.model") -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_file(vocabulary), limit=4096)


def document_ids(spark: SparkSession, data_dir: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """Digests of all documents encoded and decoded again."""
    return encode_texts(read_table(spark, data_dir, "documents"), vocabulary_file(vocabulary), digest=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, and whether to keep it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 3-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover all documents."""
    return align_tokens(read_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"),
                        vocabulary_file("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations(read_table(spark, data_dir, "documents"), least=100, longest=5, covered=100, top=2000)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules block or allow."""
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    return filter_urls(read_table(spark, data_dir, "pages"), spark.createDataFrame(rules, "rule string, verdict string"))
