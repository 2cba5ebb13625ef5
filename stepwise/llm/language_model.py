"""Hashed maximum-entropy language model with class-factored softmax.

A word's probability is that of its class after the words before it, times that
of the word within the class. The commonest words are classes of their own, all
others are classed by their ending. The class softmax has features for the last
word's class, for the one before it with the last skipped, and for both, hashed
into a fixed table; it is trained by gradient steps that Spark sums over
everything learnt from. Within a class, two more softmaxes of 16 branches each
lead to a group of words. They have the same three features of the real words
before, hashed into a table of fixed size; every task takes gradient steps over
its own texts, and Spark averages the weights by how often each was used. Within
its group a word has its smoothed frequency.

Word counts come from the whole corpus. Texts are held in blocks; each block asks
for the counts of its own words only, so no task holds the whole table.

Defined cases: NULL and empty texts consist of the end token; words never learnt
share one outcome of their group; without anything to learn from, all counts are
0; repeated rows are scored alike; extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stepwise.llm.words import WordHashes, corpus_counts, joined_counts, mixed, parts_for, split_words
from stepwise.session import reliable_checkpoint, shuffles_removed, stored_table

CLASSES = 256
#: Words that are classes of their own; class 0 is the end of a text.
NAMED = 127
#: Rows of the table into which pairs of classes are hashed.
PAIRS = 4096
BLOCK_TOKENS = 1_000_000
SMOOTH = 0.1
#: Different words that a task counts before it passes their counts on.
HELD_WORDS = 500_000
#: Branches of both softmaxes within a class.
BRANCHES = 16
#: Tokens of one gradient step within classes.
STEP_TOKENS = 1024
#: Parts in which the weights of all tasks are averaged.
SLICES = 16
END = b"\n"


class Classes(dict):
    """Class of every word asked for."""

    def __init__(self, named: list[bytes]):
        super().__init__({END: 0} | {w: i for i, w in enumerate(named, 1)})

    def __missing__(self, word: bytes) -> int:
        return NAMED + 1 + crc32(word[-2:]) % (CLASSES - NAMED - 1)


class Block:
    """Texts of about ``BLOCK_TOKENS`` tokens as numbers into their own list of words."""

    def __init__(self) -> None:
        self.numbers = _Numbers({END: 0})
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str | None) -> None:
        words = split_words(text)
        words.append(END)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.size += len(words)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def preceding(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last and the skipped token before each token; 0, the end, where a text has none."""
    last, skipped = np.roll(tokens, 1), np.roll(tokens, 2)
    last[starts] = skipped[starts] = 0
    skipped[np.minimum(starts + 1, len(tokens) - 1)] = 0
    return last, skipped


class ClassModel:
    """Weights of the class softmax: for the last class, the skipped one, and hashed pairs of both."""

    def __init__(self, totals: np.ndarray):
        self.bias = np.log((totals + 1) / (totals + 1).sum()).astype(np.float32)
        self.weights = [np.zeros((n, CLASSES), np.float32) for n in (CLASSES, CLASSES, PAIRS)]

    @staticmethod
    def features(context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of each weight table for numbers made of the skipped and the last class."""
        return context & 255, context >> 8, (mixed(context.astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)

    def log_odds(self, context: np.ndarray) -> np.ndarray:
        """Log probability of every class after each context."""
        x = self.bias + sum(w[f] for w, f in zip(self.weights, self.features(context), strict=True))
        x -= x.max(axis=1, keepdims=True)
        return x - np.log(np.exp(x).sum(axis=1, keepdims=True))

    def score(self, tokens: np.ndarray) -> np.ndarray:
        """Log10 probability of each token's class; each context that occurs is solved once."""
        found, place = np.unique(tokens, return_inverse=True)
        context, first = np.unique(found >> 8, return_inverse=True)
        out = np.zeros(len(found), np.float32)
        for start in range(0, len(context), 4096):
            inside = slice(*np.searchsorted(first, [start, start + 4096]))
            out[inside] = self.log_odds(context[start : start + 4096])[first[inside] - start, found[inside] & 255]
        return (out / np.log(10))[place]

    def gradient(self, tokens: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Seen less expected count of every feature and class."""
        context, first = np.unique(tokens >> 8, return_inverse=True)
        seen = np.zeros((len(context), CLASSES), np.float32)
        seen[first, tokens & 255] = counts
        seen -= seen.sum(axis=1, keepdims=True) * np.exp(self.log_odds(context))
        out = [np.zeros_like(w) for w in self.weights]
        for table, rows in zip(out, self.features(context), strict=True):
            order = np.argsort(rows, kind="stable")
            own, starts = np.unique(rows[order], return_index=True)
            table[own] = np.add.reduceat(seen[order], starts, axis=0)
        return out


class WordModel:
    """Weights of the softmaxes that lead from a class to one of its groups of words.

    A word is a hash with its class in the lowest byte and its group in the next:
    four bits for the first branch, four for the second.
    """

    def __init__(self, totals: np.ndarray):
        """``totals``: tokens of each group and class."""
        n = totals.reshape(BRANCHES, BRANCHES, CLASSES).transpose(2, 1, 0) + 1 / BRANCHES
        first = n.sum(axis=2)
        first, second = first / first.sum(axis=1, keepdims=True), n / first[:, :, None]
        self.bias = np.log(np.concatenate([first, second.reshape(-1, BRANCHES)])).astype(np.float32)
        self.weights = np.zeros((1 << 16, BRANCHES), np.float32)

    @staticmethod
    def steps(own: np.ndarray, last: np.ndarray, skipped: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For both softmaxes: where each word stands, the branch it takes, and the weights of its three features."""
        kind, first, second = (own & np.uint64(255)).astype(np.int64), (own >> np.uint64(8) & np.uint64(15)).astype(np.int64), (own >> np.uint64(12) & np.uint64(15)).astype(np.int64)
        before = [skipped | np.uint64(1), mixed(last), mixed(mixed(skipped) + last)]
        for node, branch in ((kind, first), (CLASSES + BRANCHES * kind + first, second)):
            at = mixed(node.astype(np.uint64) + np.uint64(1))
            yield node, branch, [((b ^ at) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16) for b in before]

    def odds(self, node: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of every branch."""
        x = self.bias.take(node, axis=0)
        for r in rows:
            x += self.weights.take(r, axis=0)
        np.exp(x, out=x)
        x /= (x @ np.ones(BRANCHES, np.float32))[:, None]
        return x

    def score(self, own: np.ndarray, last: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """Log10 probability of each word's group in its class."""
        out = np.zeros(len(own))
        for i in range(0, len(own), 8 * STEP_TOKENS):
            part = slice(i, i + 8 * STEP_TOKENS)
            for node, branch, rows in self.steps(own[part], last[part], skipped[part]):
                out[part] += np.log10(self.odds(node, rows)[np.arange(len(node)), branch])
        return out


class WordTrainer:
    """Gradient steps of one task, from a model of its own."""

    def __init__(self, model: WordModel, rate: float):
        self.model, self.rate = model, rate
        self.squares = np.ones(len(model.weights), np.float32)
        self.uses = np.zeros(len(model.weights), np.float32)

    def learn(self, own: np.ndarray, last: np.ndarray, skipped: np.ndarray) -> None:
        for i in range(0, len(own), STEP_TOKENS):
            part = slice(i, i + STEP_TOKENS)
            for node, branch, rows in self.model.steps(own[part], last[part], skipped[part]):
                missed = -self.model.odds(node, rows)
                missed.reshape(-1)[np.arange(0, missed.size, BRANCHES) + branch] += 1
                rows = np.concatenate(rows)
                order = np.argsort(rows, kind="stable")
                rows = rows[order]
                edges = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1], [True]]))
                starts = edges[:-1]
                found = rows[starts]
                step = np.add.reduceat(missed.take(order % len(node), axis=0), starts, axis=0)
                squares = self.squares.take(found) + np.einsum("ij,ij->i", step, step)
                self.squares[found] = squares
                step *= (self.rate / np.sqrt(squares))[:, None]
                step += self.model.weights.take(found, axis=0)
                self.model.weights[found] = step
                self.uses[found] += edges[1:] - starts


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[Block, list[tuple]]]:
    """Blocks of texts, with the other columns of their rows."""
    block, rows = Block(), []
    for batch in batches:
        others = [c.to_pylist() for i, c in enumerate(batch.columns) if i != column]
        for i, text in enumerate(batch.column(column)):
            block.add(text.as_py())
            rows.append(tuple(c[i] for c in others))
            if block.size >= BLOCK_TOKENS:
                yield block, rows
                block, rows = Block(), []
    if rows:
        yield block, rows


def common_words(texts: DataFrame) -> list[bytes]:
    """The commonest words of ``texts`` (text), by their counts over all of them."""

    def counted_words(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(split_words(text.as_py()))
            if len(found) > HELD_WORDS:
                yield counted_words(found)
                found = Counter()
        yield counted_words(found)

    counted = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in counted.orderBy(F.desc("n"), "word").limit(NAMED).collect()]


def _words(row: dict[str, bytes], learnt: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(own, last, skipped) word of the tokens of a block, only learnt ones with ``learnt``, and the start of each text."""
    sizes, tokens, terms = np.frombuffer(row["sizes"], np.uint32), np.frombuffer(row["tokens"], np.uint32), np.frombuffer(row["terms"], np.uint64)
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    found = (tokens, *preceding(tokens, starts))
    if learnt:
        keep = np.repeat(np.frombuffer(row["learn"], bool), sizes)
        found = tuple(x[keep] for x in found)
    return *(terms[x] for x in found), starts


def _triples(own: np.ndarray, last: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """Classes of the skipped, the last and the own word as one number."""
    own, last, skipped = ((x & np.uint64(255)).astype(np.int64) for x in (own, last, skipped))
    return skipped << 16 | last << 8 | own


def _learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):
            own, last, skipped, _ = _words({c: batch.column(c)[i].as_py() for c in batch.schema.names}, learnt=True)
            if len(own):
                yield own, last, skipped


def fixed_tables(found: DataFrame) -> list[pa.ChunkedArray]:
    """The columns of ``found``, whose size does not depend on the corpus.

    They come in one job and in Arrow's form, as the driver's JVM copies long
    binary values many times when it makes rows of them.
    """
    return found.toArrow().columns


def train_words(held: DataFrame, totals: np.ndarray, rate: float = 1.0) -> WordModel:
    """The softmaxes within classes, averaged over the tasks that read ``held`` (sizes, learn, tokens, terms)."""
    model = WordModel(totals)
    shared = held.sparkSession.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = WordTrainer(deepcopy(shared.value), rate)
        for words in _learnt(batches):
            at = np.flatnonzero((words[0] & np.uint64(255)) > NAMED)
            trainer.learn(*(x[at] for x in words))
        sums = np.column_stack([trainer.model.weights * trainer.uses[:, None], trainer.uses])
        if trainer.uses.any():
            yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)), "sums": [part.tobytes() for part in np.split(sums, SLICES)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found[number] = found.get(number, 0) + np.frombuffer(sums.as_py(), np.float32).astype(float)
        if found:
            yield pa.RecordBatch.from_pydict({"slice": list(found), "sums": [x.tobytes() for x in found.values()]})

    kind = "slice long, sums binary"
    parts = held.mapInArrow(train, kind).repartition(SLICES, "slice").mapInArrow(add, kind)
    for number, found in zip(*fixed_tables(parts), strict=True):
        sums = np.frombuffer(found.as_py()).reshape(-1, BRANCHES + 1)
        np.split(model.weights, SLICES)[number.as_py()][:] = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return model


def added(gradients: DataFrame) -> DataFrame:
    """One row with the sum of all ``gradients`` (g), few tables of one fixed size; so the driver gets a single one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(g.as_py(), np.float32).astype(float) for batch in batches for g in batch.column(0))
        yield pa.RecordBatch.from_pydict({"g": [total.astype(np.float32).tobytes()]})

    return gradients.repartition(1).mapInArrow(add, "g binary")


def train_classes(held: DataFrame, totals: np.ndarray, steps: int = 25, rate: float = 0.5) -> ClassModel:
    """The class softmax from ``held`` (sizes, learn, tokens, terms) and the tokens of each class.

    The corpus is reduced to counts of class triples, at most ``CLASSES`` cubed of
    them at any size; each step sums their gradient on the executors.
    """
    spark = held.sparkSession
    model = ClassModel(totals)
    if not totals.any():
        return model

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _learnt(batches):
            tokens, n = np.unique(_triples(*words).astype(np.uint32), return_counts=True)
            own, starts = np.unique(tokens >> 18, return_index=True)
            parts = list(zip(starts, [*starts[1:], len(tokens)], strict=True))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(own, pa.int64()),
                    "tokens": pa.array([tokens[a:b].tobytes() for a, b in parts], pa.binary()),
                    "counts": pa.array([n[a:b].astype(np.int64).tobytes() for a, b in parts], pa.binary()),
                }
            )

    def add(table: pa.Table) -> pa.Table:
        tokens, place = np.unique(np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32), return_inverse=True)
        n = np.bincount(place, np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)).astype(np.int64)
        return pa.table({"tokens": [tokens.tobytes()], "counts": [n.tobytes()]})

    counted = held.mapInArrow(count, "part long, tokens binary, counts binary")
    counted = reliable_checkpoint(spark, counted.groupBy("part").applyInArrow(add, "tokens binary, counts binary"))
    triples = reliable_checkpoint(spark, counted.coalesce(8))
    squares = [np.full_like(w, 1e-8) for w in model.weights]
    for _ in range(steps):
        shared = spark.sparkContext.broadcast(model)

        def gradient(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                for tokens, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    own = shared.value.gradient(np.frombuffer(tokens, np.uint32).astype(np.int64), np.frombuffer(n, np.int64))
                    sums = own if sums is None else [a + b for a, b in zip(sums, own, strict=True)]
            if sums:
                yield pa.RecordBatch.from_pydict({"g": [np.concatenate(sums).tobytes()]})

        with shuffles_removed(spark):
            (found,) = fixed_tables(added(triples.mapInArrow(gradient, "g binary")))
            step = np.frombuffer(found[0].as_py(), np.float32).reshape(-1, CLASSES)
        cuts = np.cumsum([len(w) for w in model.weights])[:-1]
        for weights, square, g in zip(model.weights, squares, np.split(step, cuts), strict=True):
            g = g - weights  # a normal prior of variance 1
            square += g**2
            weights += rate * g / np.sqrt(square)
        shared.destroy()
    return model


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens, n_known, train_tokens, base_score and score (log10).

    Only rows for which ``learn`` holds are learnt from. ``base_score`` is that of
    the smoothed word frequencies alone.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    shared_classes = spark.sparkContext.broadcast(Classes(common_words(rows.where("learn").select("text"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block."""
        classes, hashes = shared_classes.value, WordHashes()
        for number, (block, own) in enumerate(_blocks(batches, 1)):
            words = list(block.numbers)
            kinds = np.fromiter(map(classes.__getitem__, words), np.uint64, len(words))
            terms = hashes.of(words) & np.uint64(0xFFFFFFFFFFFFFF00) | kinds
            sizes = np.fromiter(map(len, block.texts), np.uint32, len(own))
            learn = np.fromiter((learn for _, learn in own), bool, len(own))
            numbers = np.concatenate(block.texts)
            counts = np.bincount(numbers[np.repeat(learn, sizes)], minlength=len(words)).astype(np.uint32)
            arrays = {"sizes": sizes, "learn": learn, "tokens": numbers, "terms": terms, "counts": counts}
            row = {"block": pa.array([number], pa.int64()), "ids": pa.array([[i for i, _ in own]], pa.list_(id_type))}
            yield pa.RecordBatch.from_pydict(row | {k: pa.array([a.tobytes()], pa.binary()) for k, a in arrays.items()})

    id_type = to_arrow_type(rows.schema["id"].dataType)
    kind = rows.schema["id"].dataType.simpleString()
    held = rows.mapInArrow(read, f"block long, ids array<{kind}>, sizes binary, learn binary, tokens binary, terms binary, counts binary")
    held = stored_table(spark, held.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")), "words")
    size = held.agg(F.sum(F.octet_length("counts") / 4)).first()[0]
    answers = stored_table(spark, corpus_counts(held.select("block", "terms", "counts"), parts_for(int(size or 0)), endings=1 << 16), "counts")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"totals": [sum((np.frombuffer(t.as_py(), np.int64) for b in batches for t in b.column(0)), np.zeros(2 << 16, np.int64)).tobytes()]})

    (summed,) = fixed_tables(answers.where("block < 0").select("totals").coalesce(8).mapInArrow(add, "totals binary"))
    distinct, seen = np.split(sum((np.frombuffer(t.as_py(), np.int64) for t in summed), np.zeros(2 << 16, np.int64)), 2)
    total = int(seen.sum())
    whole = np.log10(total + SMOOTH * (distinct.sum() + 1))
    learnt = held.select("sizes", "learn", "tokens", "terms")
    model = train_classes(learnt, seen.reshape(-1, CLASSES).sum(axis=0))
    shared = spark.sparkContext.broadcast((model, train_words(learnt, seen), np.log10(seen + SMOOTH * (distinct + 1))))

    def finish(table: pa.Table, answered: pa.Table) -> pa.Table:
        model, groups, within = shared.value
        row = {c: table.column(c)[0].as_py() for c in ("sizes", "tokens", "terms")}
        own, last, skipped, starts = _words(row, learnt=False)
        tokens, words = np.frombuffer(row["tokens"], np.uint32), np.frombuffer(row["terms"], np.uint64)
        terms, totals = joined_counts(answered)
        n = totals[np.searchsorted(terms, words)]
        logs = np.log10(n + SMOOTH)
        scores = model.score(_triples(own, last, skipped)) + (logs - within[(words & np.uint64(0xFFFF)).astype(np.int64)])[tokens]
        at = np.flatnonzero((own & np.uint64(255)) > NAMED)
        scores[at] += groups.score(own[at], last[at], skipped[at])
        lengths = np.frombuffer(row["sizes"], np.uint32)
        out = {
            "id": table.column("ids").combine_chunks().flatten(),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat((n > 0)[tokens].astype(np.int64), starts),
            "base_score": np.add.reduceat(logs[tokens], starts) - whole * lengths,
            "score": np.add.reduceat(scores, starts),
        }
        return pa.table(out)

    scored = held.drop("counts", "learn").groupBy("block").cogroup(answers.where("block >= 0").groupBy("block"))
    scored = scored.applyInArrow(finish, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
