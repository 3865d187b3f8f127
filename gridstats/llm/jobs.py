"""The operators applied to the tables of a folder: each job takes (spark, tables_dir) and returns a DataFrame.

Text tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality).  Vector table: ``embeddings`` (vec_id, embedding).  Token jobs read
the vocabulary ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR,
piece jobs the model ``piece_bpe_32k.model`` there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.llm import jaccard, language, mixing, neighbours, packing, pieces, quality, sharding, suffixes, topk, whitening
from gridstats.llm.tables import read
from gridstats.llm.tokens import Vocabulary, load_vocabulary


def vocabulary() -> Vocabulary:
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth vector."""
    return neighbours.nearest_vectors(read(spark, tables_dir, "embeddings"), k=10, every=100)


def run_highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest inner products, in whole numbers, for every fiftieth vector."""
    return topk.highest_products(read(spark, tables_dir, "embeddings"), k=5, every=50)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with documents of smaller id, in strings of 50 bytes."""
    return suffixes.repeated_passages(read(spark, tables_dir, "documents"), length=50)


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents sharing 90 % of their three-word shingles."""
    return jaccard.similar_documents(read(spark, tables_dir, "documents"), words=3, percent=90)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048 tokens."""
    return packing.packed_documents(read(spark, tables_dir, "documents"), vocabulary(), longest=2048)


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from those that name it."""
    return language.document_languages(read(spark, tables_dir, "documents"))


def run_mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which documents appear in a mix of sources weighted by the 0.7th power of their size.

    Returns mix_position (from 0), mix_epoch, source and doc_id.
    """
    documents = read(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents, ["doc_id"]).select("mix_position", "mix_epoch", "source", "doc_id")


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return quality.document_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal size."""
    return sharding.document_shards(read(spark, tables_dir, "documents"), shards=24)


def run_encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and back: their number, and digests of the ids and of the decoded text."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encoded_texts(read(spark, tables_dir, "documents"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = [F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), *digests)


def run_whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every vector."""
    return whitening.whitened_components(read(spark, tables_dir, "embeddings"), components=32)
