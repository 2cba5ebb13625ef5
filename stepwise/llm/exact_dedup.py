"""Exact duplicate texts by progressive refinement: length, then prefix hash, then full hash.

Rows are first grouped by the byte length of their text; rows whose length is
shared are grouped by a hash of the first characters; only the texts that
still share both are read and hashed whole. Text never leaves the scan of a row
that cannot have a copy.

Defined cases: a NULL text counts as the empty text; texts are equal when
identical without any change; the row with the largest id stays (NULL ids are
smaller than all others), and of fully repeated rows exactly one stays; an empty
table gives an empty result; extra columns are never looked at by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint

PREFIX_CHARS = 256
#: Most (length, prefix hash) groups that are sent to every executor, at 16 bytes each.
BROADCAST_GROUPS = 1_000_000
#: Parts into which the rows of one text are dealt when they look up their group.
SALTS = 32


def _content(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def _candidates(texts: DataFrame, prefix_chars: int) -> DataFrame | None:
    """(n_bytes, head) of texts that share both with another row; None if these are too many to send around."""
    spark = texts.sparkSession
    sized = texts.select(
        F.octet_length("content").alias("n_bytes"), F.xxhash64(F.substring("content", 1, prefix_chars)).alias("head")
    )
    lengths = sized.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    heads = sized.groupBy("n_bytes", "head").count().where("count > 1").select("n_bytes", "head")
    shared = reliable_checkpoint(spark, heads.join(lengths, "n_bytes", "left_semi"))
    return shared if shared.count() <= BROADCAST_GROUPS else None


def _flagged(rows: DataFrame, prefix_chars: int) -> DataFrame:
    """``rows`` (with ``content``) plus ``shared``: whether length and prefix occur in another row too.

    Beyond ``BROADCAST_GROUPS`` groups every row counts as shared: hashing a
    text where it is read costs less than moving it to its group.
    """
    groups = _candidates(rows.select("content"), prefix_chars)
    if groups is None:
        return rows.withColumn("shared", F.lit(True))
    keyed = rows.withColumns(
        {"n_bytes": F.octet_length("content"), "head": F.xxhash64(F.substring("content", 1, prefix_chars))}
    )
    found = keyed.join(F.broadcast(groups.withColumn("hit", F.lit(True))), ["n_bytes", "head"], "left")
    return found.withColumn("shared", F.col("hit").isNotNull()).drop("n_bytes", "head", "hit")


def mark_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS, hash_all: bool = False
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    ``text_sha256`` is NULL for texts whose length or prefix is already unique,
    unless ``hash_all`` asks for the hash of every text.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), _content(docs[text_col]).alias("content"))
    hashed = _flagged(rows, prefix_chars).select(
        "id",
        "shared",
        F.when(F.col("shared") | F.lit(hash_all), F.sha2("content", 256)).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = reliable_checkpoint(spark, hashed)  # the row numbers must not change between the two uses
    groups = (
        hashed.where("shared")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("n"))
        .where("n > 1")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    return (
        hashed.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
        .join(groups, ["text_sha256", "salt"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("top.id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("row") == F.col("top.row"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """``docs`` with one whole row for each text, that with the largest id (then the last one read).

    Rows that cannot have a copy pass straight through; only the others move,
    and each task sends at most one row per text.
    """
    others = [docs[c] for c in docs.columns if c != id_col]
    rows = docs.select(F.struct(docs[id_col], *others).alias("row"), _content(docs[text_col]).alias("content"))
    flagged = _flagged(rows, prefix_chars).withColumn("nth", F.monotonically_increasing_id())
    single = flagged.where(~F.col("shared")).select("row")
    winners = flagged.where("shared").groupBy(F.sha2("content", 256).alias("sha")).agg(F.max_by("row", F.struct(F.col("row").getField(id_col), "nth")).alias("row")).select("row")
    return single.unionByName(winners).select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
