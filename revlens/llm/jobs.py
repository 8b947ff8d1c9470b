"""Jobs that run the operators over the tables ``documents`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_bpe, curve_shards, jaccard_join, language_id, line_dedup, lm_scores, mixing, secret_scan, token_alignment, token_files, vector_dedup, vector_search, whitening
from revlens.llm.tables import saved
from revlens.session import new_run_dir

#: Word-end tokenizer and the id that ends a document in its files.
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    kept = line_dedup.drop_shared_lines(_documents(spark, root), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(_embeddings(spark, root), query_every=20, k=20)


def byte_token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to byte-level tokens and decode it again; digests of both."""
    ranks = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix with weights 3, 1, 2 by source takes."""
    return mixing.mix_sources(_documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document along the metadata curve."""
    placed = curve_shards.curve_shards(_documents(spark, root), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_file_positions(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report where each one lies in them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), tokenizer_file(WORD_TOKENIZER, tokenizer_dir), path, END_ID)
    return token_files.token_positions(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, models).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_credentials(spark: SparkSession, root: str, labelled: DataFrame) -> DataFrame:
    """Credentials in all documents, told from look-alikes by what ``labelled`` findings (``text``, ``is_secret``) teach."""
    return secret_scan.find_secrets(_documents(spark, root), secret_scan.train_filter(labelled))


def vector_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each vector belongs to."""
    return vector_dedup.near_copies(_embeddings(spark, root))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a model of four fifths of them."""
    docs = _documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return lm_scores.score(docs, lm_scores.train(docs.where(~held_out))).withColumn("held_out", held_out)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The vectors on their 32 strongest principal components, scaled to variance one."""
    return whitening.whiten(_embeddings(spark, root), components=32)


def tokenizer_agreement(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where a byte-level and a piece tokenizer agree on each document's tokens, and how usual the links between them are."""
    files = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    aligned = saved(token_alignment.align(_documents(spark, root), *files), "aligned")
    totals = token_alignment.with_link_totals(aligned, token_alignment.link_counts(aligned))
    return totals.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                         F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
