"""From raw documents to a mixed, deduplicated and tokenized corpus, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_bpe, jaccard_join, language_id, line_dedup, mixing
from revlens.llm.jobs import BYTE_RANKS, tokenizer_file
from revlens.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text reads like one of the languages in the corpus.

    Null texts and those without a letter go.  If no document names its
    language there is nothing to compare with, and all stay.
    """
    models = language_id.train(docs)
    if models is None:
        return docs
    return language_id.identify(docs, models, carry=tuple(docs.columns)).where("accepted").select("carried.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that ten or more documents share; a document that loses all its text stays, empty.

    A null text becomes an empty one.
    """
    others = tuple(column for column in docs.columns if column not in ("text", "n_chars"))
    kept = line_dedup.drop_shared_lines(docs, min_docs=10, carry=others).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*[F.col(column if column in ("text", "n_chars") else f"carried.`{column}`").alias(column) for column in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Empty texts resemble nothing and stay.  Rows that repeat an id stay or go
    together.
    """
    first = jaccard_join.similar_groups(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first"))
    return _packed(docs).join(first, F.col("id").eqNullSafe(F.col("first")), "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document that the budget cuts stays whole; one taken twice has two rows.
    Documents without words are no part of a mix.
    """
    times = F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int")
    taken = mixing.mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(times.alias("times"))
    joined = _packed(docs).join(taken, F.col("id").eqNullSafe(F.col("taken_id")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' byte-level token ids; none for a null or empty text."""
    return byte_bpe.encode(docs, tokenizer_file(BYTE_RANKS))


def _packed(docs: DataFrame) -> DataFrame:
    """Each document's columns in one, ``doc``, next to its id: joins then never clash with a column's name."""
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_shared_lines),
    ("near-copy removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
