"""Spelling variants: words one edit apart, each led to the form that is far more common.

Letters are hashed to a few symbols, so that a word becomes a short reduced one. If one
inserted, deleted or replaced letter turns a word into another, the same edit or
none turns the one's reduced word into the other's. So words generate the full one-edit
neighbourhood of their reduced words and meet the vocabulary there (each pair from one
side, as the other's half would repeat it); what meets is verified on the words themselves. The number of symbols grows with the vocabulary, so
that a reduced word stands for few words however many there are.

Neighbourhoods are generated as hashes: a reduced word is a polynomial in its symbols,
from which each edit's hash follows without writing the edited word down.

Defined cases: NULL and empty texts have no words; repeated rows count again; a word as
long as a whole text is compared like any other; ties between forms go to the first in
code-point order; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import mixed
from stepwise.session import stored_table

#: Runs of these characters are words.
LETTERS = "[A-Za-zÀ-ÿ]+"
BASE = 0x9E3779B97F4A7C15
#: Symbols of the words that are edited together.
AT_ONCE = 50_000


def symbols_for(words: int) -> int:
    """Symbols that leave few words to each reduced word of the usual lengths."""
    return max(8, round(words ** (2 / 13)))


def reduced(words: list[str], symbols: int) -> list[np.ndarray]:
    """Each word's letters as numbers from 1 to ``symbols``."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return np.split(points % np.uint64(symbols) + np.uint64(1), np.cumsum(sizes)[:-1])


def neighbourhoods(rows: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of reduced words of equal length, one in each row, and of all words one edit away.

    Of two neighbours one generates the other, so a word leaves longer neighbours and
    those with a smaller symbol in one place to them.
    """
    n, size = rows.shape
    with np.errstate(over="ignore"):
        power = np.cumprod(np.array([1] + [BASE] * size, np.uint64), dtype=np.uint64)[:size]
        value = rows * power
        own = value.sum(axis=1, dtype=np.uint64)[:, None]
        before = np.cumsum(value, axis=1, dtype=np.uint64)
        shorter = before - value + (own - before) * np.uint64(pow(BASE, -1, 1 << 64))
        out = [mixed(shorter + np.uint64(size - 1))]
        for s in range(2, symbols + 1):
            larger = np.where(rows < s, np.uint64(s) - rows, np.uint64(0))
            out.append(mixed(own + larger * power + np.uint64(size)))
        return mixed(own + np.uint64(size)), np.concatenate(out, axis=1)


def _keys(words: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """(key, id, same): words (id, word) by the hash of their reduced word, with ``edits`` also by those of its neighbours."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            if not texts:
                continue
            codes = reduced(texts, symbols)
            by_size: dict[int, list[int]] = {}
            for i, code in enumerate(codes):
                by_size.setdefault(len(code), []).append(i)
            for size, members in by_size.items():
                step = max(1, AT_ONCE // size)
                for first in range(0, len(members), step):
                    part = np.array(members[first : first + step])
                    own, others = neighbourhoods(np.stack([codes[i] for i in part]), symbols)
                    keys, rows = own[:, 0], part
                    if edits:
                        others = np.sort(others, axis=1)
                        new = others != own
                        new[:, 1:] &= others[:, 1:] != others[:, :-1]
                        keys, rows = np.concatenate([keys, others[new]]), np.concatenate([part, np.repeat(part, new.sum(axis=1))])
                    same = np.arange(len(keys)) < len(part)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(same)], ["key", "id", "same"])

    return words.select("id", "word").mapInArrow(generate, "key long, id long, same boolean")


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each word occurs over whole texts, with A-Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    text = F.translate(docs[text_col].cast("string"), upper, upper.lower())
    return docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"({letters})"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """One row for each word of ``least_length`` letters that occurs ``least_count`` times.

    ``n`` counts it and ``n_near`` the words one edit away. ``form`` is the most frequent of
    those if it is ``ratio`` times as frequent as the word, ``form_n`` its count; ``root`` is
    where forms of forms lead to, the word itself if it has none.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    spark = docs.sparkSession
    words = count_words(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = stored_table(spark, words.withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    size, most = words.agg(F.count("*"), F.max("n")).first()
    symbols = symbols_for(size)

    own = _keys(words, symbols, edits=False).select("key", F.col("id").alias("other_id"))
    met = _keys(words.repartition("id"), symbols, edits=True).hint("merge").join(own, "key").where("NOT same OR id < other_id")
    ones, others = (words.select(F.col("id").alias(i), F.struct("word", "n").alias(c)) for i, c in (("id", "one"), ("other_id", "other")))
    near = met.select("id", "other_id").join(ones, "id").join(others, "other_id").where(F.levenshtein("one.word", "other.word", 1) == 1)
    sides = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    near = near.select(F.explode(sides).alias("pair")).select("pair.one.word", F.struct((-F.col("pair.other.n")).alias("n"), F.col("pair.other.word").alias("other")).alias("other"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    form = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best.other"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), -F.col("best.n")).alias("form_n"))
    found = stored_table(spark, found, "forms")

    # Each form is ``ratio`` times as frequent as the last, so chains are short; every join doubles how far a word looks.
    roots, reach = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while least_count * ratio ** (reach + 1) <= (most or 0):
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        reach *= 2
    out = found.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
