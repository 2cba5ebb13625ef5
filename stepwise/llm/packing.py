"""Documents packed into as few training sequences as possible, by bin completion.

A document is its token ids and an end id. One longer than a sequence is cut into
whole sequences, with the shorter rest in front. How pieces fit together depends on
their lengths alone, so the search works on how many pieces have each length: at
most one number for each length, however many documents there are.

The search takes the longest piece left and lists the fillings of the room beside it,
least waste first, without those that another one dominates (some piece left outside
could stand in for some inside and use more of the room). A filling is used as often
as the pieces last. Best fit gives the first solution to beat, and its filling is taken
wherever it wastes next to nothing; branches end where the room wasted so far rules
out fewer sequences than the best solution has.

Pieces then find their place by their number among those of equal length, which
comes from counts for each task: no piece is ordered or gathered.

Defined cases: a NULL or empty text is the end id alone; texts of any length are cut
whole; repeated rows and NULL ids are packed like others; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import stored_table

#: Fillings that one pass of the search looks at before it settles for the best solution so far.
STEPS = 1_500
#: Fillings of one room among which the search branches.
BRANCHES = 3
#: Room that a best-fit filling may waste before the search branches, one pass for each.
ACCEPTED = (8, 3)
#: How byte-level vocabularies split texts before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Stock:
    """How many pieces of each length are left, with the lengths as bits of one number."""

    def __init__(self, counts: Sequence[int]):
        self.counts = list(counts)
        self.size = len(self.counts) - 1
        self.lengths = sum(1 << n for n, c in enumerate(self.counts) if c)
        self.mirrored = sum(1 << self.size - n for n, c in enumerate(self.counts) if c)
        self.total = sum(n * c for n, c in enumerate(self.counts))

    def copy(self) -> Stock:
        other = object.__new__(Stock)
        other.__dict__.update(self.__dict__, counts=self.counts.copy())
        return other

    def longest(self, room: int) -> int:
        """The longest piece of at most ``room``, 0 if there is none."""
        return (self.lengths & (2 << room) - 1).bit_length() - 1 if room > 0 and self.lengths & (2 << room) - 1 else 0

    def take(self, filling: Mapping[int, int], times: int) -> None:
        for length, n in filling.items():
            self.counts[length] -= n * times
            self.total -= length * n * times
            if not self.counts[length]:
                self.lengths ^= 1 << length
                self.mirrored ^= 1 << self.size - length

    def pairs(self, total: int, most: int) -> Iterator[tuple[int, int]]:
        """Lengths a >= b with a sum of ``total``, a at most ``most``, longest first."""
        found = self.lengths & (self.mirrored >> self.size - total) & (2 << min(most, total)) - 1
        while found:
            a = found.bit_length() - 1
            if 2 * a < total:
                return
            yield a, total - a
            found ^= 1 << a

    def holds(self, filling: Mapping[int, int]) -> bool:
        return all(self.counts[length] >= n for length, n in filling.items())


def _dominated(stock: Stock, inside: Counter, gap: int) -> bool:
    """Whether a piece left outside could stand in for one or two inside and use more of the room."""
    left = stock.lengths
    for length, n in inside.items():
        if stock.counts[length] == n:
            left &= ~(1 << length)
    parts = list(inside.elements())[-8:]
    for i, a in enumerate(parts):
        if gap and left >> a + 1 & (1 << gap) - 1:
            return True
        for b in parts[:i]:
            if left >> a + b & (2 << gap) - 1:
                return True
    return False


def fillings(stock: Stock, first: int, capacity: int, below: int, most: int = BRANCHES) -> list[Counter]:
    """Undominated ways to fill a sequence that holds a piece of length ``first`` and waste less than ``below``, least waste first."""
    base, room = Counter([first]), capacity - first
    own = stock.copy()
    own.take(base, 1)
    while room and own.lengths.bit_length() - 1 <= room // 4 and (top := own.longest(room)):
        n = min(own.counts[top], max(1, room // top - 3))  # short pieces: fill up, choose among the last ones
        own.take({top: n}, 1)
        base[top] += n
        room -= top * n
    found: list[Counter] = []
    for gap in range(min(below, room)):
        target = room - gap
        for sums in (own.pairs(target, target), _triples(own, target)):
            for lengths in sums:
                inside = Counter(lengths)
                if own.holds(inside) and not _dominated(own, inside, gap):
                    found.append(base + inside)
                    if len(found) == most:
                        return found
    return found


def _triples(stock: Stock, total: int) -> Iterator[tuple[int, int, int]]:
    a = stock.longest(total - 2)
    while 3 * a >= total:
        for b, c in stock.pairs(total - a, a):
            yield a, b, c
            break
        a = stock.longest(a - 1)


def best_filling(stock: Stock, first: int, capacity: int) -> Counter:
    """A piece of length ``first`` and, as long as one fits, the piece that leaves the least room."""
    inside, room = Counter([first]), capacity - first
    top = stock.longest(room)
    while top:
        n = min(stock.counts[top] - inside[top], room // top)
        if n:
            inside[top] += n
            room -= n * top
        top = stock.longest(min(top - 1, room))
    return inside


def _uses(stock: Stock, filling: Mapping[int, int]) -> int:
    return min(stock.counts[length] // n for length, n in filling.items())


def least_sequences(counts: Sequence[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For any k up to half a sequence: pieces longer than capacity - k stay alone, those
    above half one need a sequence each, and the rest from k on needs what room they lack.
    """
    n = np.array([*counts, *[0] * (capacity + 1 - len(counts))], dtype=object)
    length = np.arange(capacity + 1, dtype=object)
    number, total = np.cumsum(n), np.cumsum(n * length)
    best, half = -(-total[capacity] // capacity), capacity // 2
    for k in range(half + 1):
        alone = number[capacity] - number[capacity - k]
        large = number[capacity - k] - number[half]
        room = large * capacity - (total[capacity - k] - total[half])
        small = total[half] - (total[k - 1] if k else 0)
        best = max(best, alone + large + max(0, -(-(small - room) // capacity)))
    return int(best)


def complete_bins(counts: Sequence[int], capacity: int, steps: int = STEPS) -> list[tuple[Counter, int]]:
    """(lengths in a sequence, number of such sequences) for ``counts[n]`` pieces of each length n.

    ``steps`` bounds the search, never the pieces: all of them are placed.
    """
    start, least = Stock(counts), least_sequences(counts, capacity)
    best, most = [], start.total + 1
    for accepted in (capacity, *ACCEPTED):  # the first pass is plain best fit
        stack: list[tuple[Stock, list[tuple[Counter, int]], int]] = [(start, [], 0)]
        left = steps
        while stack and left and most > least:
            stock, done, used = stack.pop()
            left -= 1
            if used - (-stock.total // capacity) >= most:
                continue  # the room wasted so far leaves no better solution
            if not stock.lengths:
                best, most = done, used
                continue
            first = stock.lengths.bit_length() - 1
            choices = [best_filling(stock, first, capacity)]
            waste = capacity - sum(length * n for length, n in choices[0].items())
            if waste > accepted:
                choices = fillings(stock, first, capacity, waste) + choices
            for filling in reversed(choices):
                times = _uses(stock, filling)
                rest = stock.copy()
                rest.take(filling, times)
                stack.append((rest, [*done, (filling, times)], used + times))
    return best


class TokenIds:
    """Token ids of texts under a byte-level vocabulary file of the tokenizers library.

    The vocabulary is handed to tiktoken, which gives the same ids several times faster.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves; the others are numbered from 256
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, w)): i for w, i in found["model"]["vocab"].items() if w not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def of(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """One row per piece with its task and its number among the task's pieces of equal length."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kinds = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType(), "nth": T.LongType()}
    schema = T.StructType([rows.schema["id"], *(T.StructField(name, kind) for name, kind in kinds.items())])
    if keep_ids:
        schema = schema.add("ids", T.BinaryType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, met = TokenIds(tokenizer), Counter()
        for batch in batches:
            for first in range(0, len(batch), 100):
                part = batch.slice(first, 100)
                row, out, held = [], [], []
                for at, text in enumerate(part.column(1)):
                    ids = np.append(tokens.of(text.as_py() or ""), np.uint32(end_id))
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    start = 0
                    for piece, end in enumerate(ends):
                        raw = ids[start:end].astype("<u4").tobytes()
                        row.append(at)
                        out.append((piece, start, end - start, zlib.crc32(raw), met[end - start]))
                        held.append(raw)
                        met[end - start] += 1
                        start = end
                columns = np.array(out, np.int64).reshape(-1, 5)
                arrays = [part.column(0).take(pa.array(row, pa.int64())), pa.array(columns[:, 0], pa.int32()), *(pa.array(columns[:, i]) for i in range(1, 5))]
                yield pa.RecordBatch.from_arrays(arrays + [pa.array(held, pa.binary())] * keep_ids, schema.names)

    return rows.mapInArrow(cut, schema).withColumn("task", F.spark_partition_id())


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Where each piece of each document goes: id, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level vocabulary for the tokenizers library. With
    ``keep_ids`` there is also ``ids``, the piece's ids as little-endian 32-bit numbers, for
    ``packed_sequences``.
    """
    spark = docs.sparkSession
    pieces = stored_table(spark, cut_documents(docs, tokenizer, capacity, end_id, id_col, text_col, keep_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = counts.select("task", "length", "n", earlier.alias("first"))
    by_length = [0] * (capacity + 1)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length, at most capacity
        by_length[row["length"]] = row["n"]

    places, taken, sequence = {}, Counter(), 0
    for filling, times in complete_bins(by_length, capacity):
        offset = 0
        for length, n in filling.items():
            places.setdefault(length, []).append((taken[length], times, sequence, offset))
            taken[length] += n * times
            offset += length * n
        sequence += times
    plan = spark.createDataFrame(list(places.items()), "length long, places array<struct<rank: long, times: long, sequence: long, offset: long>>")

    ranked = pieces.join(firsts.drop("n"), ["task", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
    placed = ranked.join(F.broadcast(plan), "length")
    placed = placed.withColumn("place", F.element_at(F.filter("places", lambda p: p["rank"] <= F.col("rank")), -1))
    nth = F.col("rank") - F.col("place.rank")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("place.sequence") + nth % F.col("place.times")).alias("sequence_id"),
        (F.col("place.offset") + F.floor(nth / F.col("place.times")) * F.col("length")).alias("offset"),
        *(["ids"] if keep_ids else []),
    )


def packed_sequences(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(sequence_id, ids, documents): the whole ids of each sequence, and the documents in it in order."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids", F.col(id_col).alias("document"))))
    joined = pieces.groupBy("sequence_id").agg(inside.alias("inside"))
    ids = F.aggregate("inside", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
    return joined.select("sequence_id", ids.alias("ids"), F.col("inside.document").alias("documents"))
