"""Language of a text, word by word, with character n-grams for unseen words.

A known word adds its log frequency in every language. An unseen word falls back
to the longest character n-grams of which any is known, then to shorter ones.
Word and n-gram frequencies come from a sample of labelled documents per
language, so the model keeps its size while the corpus grows.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0;
rows without a language are not learnt from, only scored; without any labelled
row everything is ``und``; ties go to the language first in order; repeated rows
are scored alike; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
LONGEST = 4
#: Rows that a task hands back at once: they carry their texts, and Spark holds them outside its heap.
ROWS_BACK = 500
_LETTERS = re.compile(r"[^\W\d_]+")


def _grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Scores words from ``counts``: (language, kind, term) -> count, kind 0 for words, else the n-gram length."""

    def __init__(self, counts: dict[tuple[str, int, str], int], cache_words: int = 400_000):
        self.languages = sorted({lang for lang, _, _ in counts})
        self.cache_words = cache_words
        place = {lang: i for i, lang in enumerate(self.languages)}
        #: For each kind, the row of ``logs`` that holds a term's log frequencies.
        self.terms: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        tables = []
        for kind, terms in enumerate(self.terms):
            own = [(lang, term, n) for (lang, k, term), n in counts.items() if k == kind]
            first = sum(map(len, tables))
            for _, term, _ in own:
                terms.setdefault(term, first + len(terms))
            table = np.zeros((len(terms), len(place)))
            for lang, term, n in own:
                table[terms[term] - first, place[lang]] = n
            logs = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(1, len(table))))
            tables.append(logs - logs.max(axis=1, keepdims=True) if len(logs) and place else logs)
        self.logs = np.vstack(tables)
        self._reset()

    def _reset(self) -> None:
        self.rows = np.zeros((self.cache_words, len(self.languages)))
        self.seen: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "seen")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def _terms_of(self, word: str) -> list[int]:
        """Rows of ``logs`` whose mean scores the word: its own, or those of its longest known n-grams."""
        known = self.terms[0].get(word)
        if known is not None:
            return [known]
        for n in range(LONGEST, 0, -1):
            table = self.terms[n]
            if found := [table[g] for g in _grams(word, n) if g in table]:
                return found
        return []

    def _learn_words(self, words: list[str]) -> None:
        """Scores new words into ``rows``; a word of which nothing is known scores 0 in every language."""
        found = list(map(self._terms_of, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.seen)
        self.seen.update(zip(words, range(first, first + len(words)), strict=True))
        some = np.flatnonzero(sizes)
        if len(some):
            flat = np.fromiter((i for ids in found for i in ids), np.int64, int(sizes.sum()))
            starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
            self.rows[first + some] = np.add.reduceat(self.logs[flat], starts, axis=0) / sizes[some, None]

    def score(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability, judged from as much evidence as 20 words give."""
        words = _LETTERS.findall((text or "").lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):  # signs such as a half are no letters
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for start in range(0, len(words), 50_000):
            part = words[start : start + 50_000]
            new = set(part).difference(self.seen)
            if len(self.seen) + len(new) > self.cache_words:
                self._reset()
                new = set(part)
            self._learn_words(list(new))
            total += self.rows[np.fromiter(map(self.seen.__getitem__, part), np.int64, len(part))].sum(axis=0)
        odds = np.exp((total - total.max()) * min(1, 20 / len(words)))
        best = int(total.argmax())
        return self.languages[best], float(1 / odds.sum())


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows_per_language: int = 1500, terms: int = 40_000
) -> LanguageModel:
    """From about ``rows_per_language`` documents of each language, chosen by a hash of the id.

    The commonest ``terms`` words and n-grams of each language and length reach the driver.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"), docs[lang_col].cast("string").alias("lang"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel({})
    chosen = F.lit(False)
    for lang, n in sizes.items():
        limit = int(min(1, rows_per_language / n) * 1_000_000)
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("id", F.lit(6)), F.lit(1_000_000)) < limit))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[lang].update(_LETTERS.findall(text.lower()))
        for lang, found in words.items():
            for kind in range(LONGEST + 1):
                if kind:
                    grams: Counter = Counter()
                    for w, n in found.items():
                        for g in _grams(w, kind):
                            grams[g] += n
                else:
                    grams = found
                yield pa.RecordBatch.from_pydict(
                    {"lang": [lang] * len(grams), "kind": pa.array([kind] * len(grams), pa.int32()), "term": list(grams), "n": list(grams.values())}
                )

    counted = rows.where(chosen).select("text", "lang").mapInArrow(count, "lang string, kind int, term string, n long")
    counted = counted.groupBy("lang", "kind", "term").agg(F.sum("n").alias("n"))
    top = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term"))
    kept = counted.withColumn("top", top).where(F.col("top") <= terms).select("lang", "kind", "term", "n")
    return LanguageModel({(r.lang, r.kind, r.term): r.n for r in kept.toLocalIterator()})


def scored_rows(batches: Iterator[pa.RecordBatch], model: LanguageModel, place: int) -> Iterator[pa.RecordBatch]:
    """(row, lang_pred, lang_score) from batches of whole rows that hold their text at ``place``, ``ROWS_BACK`` at a time.

    Words are remembered in a copy that shares the tables of ``model``: Python workers keep
    a broadcast model while they wait for their next task, and should not keep the words.
    """
    model = copy(model)
    for whole in batches:
        for start in range(0, len(whole), ROWS_BACK):
            batch = whole.slice(start, ROWS_BACK)
            found = [model.score(t.as_py()) for t in batch.column(0).field(place)]
            langs, scores = [x[0] for x in found], [x[1] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["row", "lang_pred", "lang_score"])
        pa.default_memory_pool().release_unused()


def _identified(docs: DataFrame, model: LanguageModel, text_col: str) -> DataFrame:
    """(row, lang_pred, lang_score): every row of ``docs`` as one column, apart from what is found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("row"))
    place = docs.columns.index(text_col)  # the text is read where it is, as a second copy would take as much memory again

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return scored_rows(batches, shared.value, place)

    return rows.mapInArrow(identify, T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus lang_pred and lang_score, for every row; its own columns of these names are replaced."""
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return _identified(docs, model, text_col).select(*kept, "lang_pred", "lang_score")


def recognised(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Those rows of ``docs`` whose language is recognised, with the columns they have."""
    found = _identified(docs, model, text_col).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
