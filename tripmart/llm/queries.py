"""Jobs over the tables ``documents``, ``embeddings`` and ``labels`` of a folder, with digests of long outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import fmindex, language, lines, mixing, neardup, packing, pieces, pivots, quality, radix, toxicity, variants, whitening


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents hold."""
    found = lines.drop_shared_lines(_table(spark, data_dir, "documents", "doc_id", "text"), min_docs=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings that an earlier document holds."""
    found = radix.remove_repeated_bytes(_table(spark, data_dir, "documents", "doc_id", "text"), length=50)
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages that an earlier document holds."""
    found = fmindex.remove_repeated_words(_table(spark, data_dir, "documents", "doc_id", "text"), length=50)
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids and the text decoded from them.

    Without a path, the model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_and_decode(_table(spark, data_dir, "documents", "doc_id", "text"), model_path)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to their target weights takes."""
    found = mixing.mixed_words(_table(spark, data_dir, "documents", "doc_id", "text", "source"), keep=["doc_id"])
    return found.select("row.doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over each document and whether it passes the quality rules."""
    found = quality.judge_quality(_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document: 4-word shingles, at least 85 percent of them in common."""
    found = neardup.link_documents(_table(spark, data_dir, "documents", "doc_id", "text"), length=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to others with a cosine of 0.9 or more, and its group."""
    return pivots.link_embeddings(_table(spark, data_dir, "embeddings", "vec_id", "embedding"), cosine=0.9)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a language model that one document in seven is kept from."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    return language.score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labels that one document in three is kept from."""
    docs, labels = _table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "labels", "doc_id", "toxic")
    found = toxicity.score_toxicity(docs, labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the documents, with the form that it is a variant of.

    One word in 97 loses a letter before it is counted, so that there are misspellings to find.
    """
    return variants.group_variants(_table(spark, data_dir, "documents", "doc_id", "text"), shortest=5, least=3, ratio=2, slip=97)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of each embedding, whitened: a row for each embedding and component.

    A ``deviation`` too large for a long is null here.
    """
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    found = whitening.whiten(vectors.select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x")), components=32)
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "value")
    found = found.select("vec_id", "n", F.expr("try_cast(deviation AS BIGINT)").alias("deviation"), "identity_error", both)
    return found.select("vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 tokens.

    Without a path, the tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pack_documents(_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_path, length=2048, end=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
