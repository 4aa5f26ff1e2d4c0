"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables. Between stages the documents are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitloom.llm.grouping import written
from fitloom.llm.line_quality import fit_quality, keep_good
from fitloom.llm.mixing import mix_sources
from fitloom.llm.near_duplicates import near_duplicates
from fitloom.llm.packing import pack_documents
from fitloom.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS
from fitloom.llm.substring_dedup import remove_repeated_passages


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, as learned from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return keep_good(docs, fit_quality(docs, labels), QUALITY_THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates; rows that share an id stay or go together."""
    later = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any keep their text as it is."""
    found = remove_repeated_passages(docs, carry=docs.columns)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("carried.text"))
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[own.get(c, F.col("carried")[c]).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    copies = mix_sources(docs, SOURCE_WEIGHTS).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 words."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicates", keep_distinct),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through every stage and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
