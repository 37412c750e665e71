"""From raw documents to token ids ready for training.

Each stage calls one operator of ``claimlens.llm`` and takes ``(spark, docs, sf_dir)``.  Its result is
written as Parquet and read again as the next stage's documents, so a run that is cut short loses one
stage at most.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, exact_dedup, language_id, pieces, simhash
from claimlens.llm.places import written
from claimlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts unlike any language learned from the labelled ones.

    The language found replaces a missing ``lang``; a given one stays.
    """
    found = language_id.identify(language_id.fit(docs), F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found")).where("not found.rejected")
    return rows.select(F.col("row").withField("lang", F.coalesce("row.lang", "found.lang")).alias("row")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those whose texts are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by fingerprints of at most two differing bits."""
    return simhash.drop_near_duplicates(docs, words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or lightly edited."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids and what they decode to."""
    found = pieces.encode(pieces.load_vocabulary(), F.col("text"))
    return docs.withColumn("found", found).select(*docs.columns, "found.*")


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
