"""From raw documents to training data: five stages, each written as Parquet and read back by the next.

``run(spark, tables_dir)`` applies them to the table ``documents``. Results of the
stages go to a new folder under ``spark.checkpoint.dir``, so a stage that loses
executors repeats its own work only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwise.llm.exact_dedup import drop_exact_duplicates
from stepwise.llm.language import learn_languages, recognised
from stepwise.llm.mixing import mix_documents
from stepwise.llm.ngram_join import drop_near_duplicates
from stepwise.llm.pieces import PieceModel, default_model, encode_pieces
from stepwise.session import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised, however short they are."""
    return recognised(docs, learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, shuffled."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, PieceModel.load(default_model()))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage, read from its files."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
