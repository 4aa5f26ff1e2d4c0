"""One job for each operator: read the tables of a folder, apply it, return its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitloom.llm.ball_tree import largest_products
from fitloom.llm.hash_search import nearest_neighbours
from fitloom.llm.line_quality import fit_quality, score_quality
from fitloom.llm.mixing import mix_sources
from fitloom.llm.near_duplicates import near_duplicates
from fitloom.llm.packing import pack_documents
from fitloom.llm.sharding import shard_documents
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm.suffix_dedup import remove_repeated_strings
from fitloom.llm.token_counts import read_pieces, token_counts
from fitloom.llm.web_archives import follow_revisits, read_archives, write_archives
from fitloom.sources.storage import fresh_folder

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
QUERY_STEP = 50


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates(_read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of each document, with the tokenizer in the folder TOKENIZER_DIR."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(_read(spark, folder, "documents"), pieces)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 words."""
    return pack_documents(_read(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    found = remove_repeated_passages(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels."""
    documents = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"), "n_lines")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    found = shard_documents(_read(spark, folder, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    found = remove_repeated_strings(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product with every vector whose id is divisible by 50."""
    vectors = _read(spark, folder, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    found = mix_sources(_read(spark, folder, "documents"), SOURCE_WEIGHTS)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal payloads once, and read back."""
    path = write_archives(_read(spark, folder, "pages"), fresh_folder(spark, "archives"))
    return follow_revisits(read_archives(spark, path, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
