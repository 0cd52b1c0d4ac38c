"""From raw documents to token ids for training, in stages that are stored one after another.

Each stage takes the session, the documents that the stage before it kept and the folder of the tables.
Documents that fail the quality rules go, then lines that many documents share, except where they come first,
then all but one of each group of near copies.  What is left is mixed to target weights by source and encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import lines, mixing, neardup, pieces, quality
from tripmart.session import fresh_work_dir


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge_quality(docs, keep=docs.columns).filter("kept").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that ten or more of them hold stays only in the first, so one of many equal texts is left whole."""
    found = lines.drop_shared_lines(docs, min_docs=10, keep_first=True).select("doc_id", "text", "row.*")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its five-word shingles."""
    return neardup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: whole turns, and one more by chance for a part of a turn."""
    found = mixing.mixed_words(docs, keep=docs.columns).filter("taken > 0")
    chance = F.pmod(F.xxhash64("row.doc_id", "row.text", F.lit("turn")), F.lit(1 << 20)) / float(1 << 20)
    turns = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return found.withColumn("turns", turns).filter("turns > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("turns")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they stand for."""
    return pieces.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
