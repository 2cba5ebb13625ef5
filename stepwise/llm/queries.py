"""One function for each corpus query: (spark, tables_dir) -> DataFrame over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm.exact_dedup import mark_exact_duplicates
from stepwise.llm.language import identify_languages, learn_languages
from stepwise.llm.language_model import score_texts
from stepwise.llm.mixing import mix_shares
from stepwise.llm.ngram_join import near_duplicates
from stepwise.llm.packing import pack_documents
from stepwise.llm.personal_data import KINDS, find_personal_data
from stepwise.llm.pieces import PieceModel, default_model, encode_pieces
from stepwise.llm.quality import score_quality
from stepwise.llm.vector_search import top_k
from stepwise.llm.warc import read_records, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(parts: int, part: int, doc_id: str = "doc_id") -> Column:
    """Whether a row is kept out of learning: one of ``parts`` parts by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of them."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(4, 2))
    scored = score_quality(_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the hash of every text."""
    return mark_exact_duplicates(_table(spark, tables_dir, "documents"), hash_all=True)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the languages of two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(3, 1)))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    return mix_shares(_table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_texts(docs, ~held_out(10, 0))
    return scored.withColumn("held_out", held_out(10, 0))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing three quarters of their five-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as a WARC record, written to archives and read back from them."""
    found = read_records(write_archives(_table(spark, tables_dir, "pages")), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    return encode_pieces(_table(spark, tables_dir, "documents"), PieceModel.load(default_model()))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the four kinds found by form, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    seeds = F.filter("spans", lambda s: s["seed"])
    counts = [count(kind) for kind in range(len(KINDS))]
    return found.select("doc_id", *counts, F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, in whole 256ths."""
    rows = _table(spark, tables_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    found = top_k(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
