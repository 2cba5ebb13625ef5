"""Near duplicates by n-gram Jaccard similarity, with token-combination prefixes.

The tokens of a document are the hashes of its distinct word n-grams (shingles).
Two documents of n and m tokens that reach the threshold share at least
threshold * max(n, m) of them. Two prefixes use that:

* In order of their hashes, the first tokens of a document (all that may be
  unshared, and some more) must hold several tokens that other documents have
  too. Documents without them have no partner and are done.
* For the rest, all tokens are ordered from rare to frequent. Those in the prefix
  that may be unshared are indexed: a rare token by itself. Frequent tokens fall
  into classes, and the prefix is extended by one token for each class, so that
  partners that share no rare token share two tokens of one class: only such
  pairs are indexed.

Documents with equal token sets are one node. Nodes that share an index key are
compared with some nodes of that key, drawn anew in each round, and those linked
then count as one; whatever is left of a key in different components is compared
exhaustively, but for pairs that the parities of their token groups rule out.
Every link is verified on whole token sets.

Defined cases: A-Z count as lower case; a text with fewer than ``size`` words is
one shingle; NULL texts and texts without words have none and are linked with
nothing; repeated rows are linked with each other; a component without any id is
NULL; rows that repeat an id each get a row; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.words import WordHashes, corpus_counts, folded, joined_counts, mixed, parts_for, split_words
from stepwise.operators.components import connected_components
from stepwise.session import in_few_parts, reliable_checkpoint

#: Share of a document's tokens by which the first prefix is extended.
EXTENSION = 0.05
#: Documents from which a token counts as frequent.
FREQUENT = 64
#: Tokens of the documents that ask for counts together.
BLOCK_TOKENS = 1_000_000
#: log2 of the whole token sets that do so.
BLOCK_BITS = 11
ROUNDS = 3
#: Documents of each key that the others are compared with in a round.
PARTNERS = 4
#: Rows of the table that tells which texts or token sets are needed, 16 bytes each.
SLOTS = 1 << 17
#: Keys of a document by which repeated pairs are recognised.
EARLIER = 64


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = mixed(total + words[i : len(words) - size + 1 + i] + np.uint64(size))
    return np.unique(total)


class Prefixes:
    """Lengths that a threshold of ``percent`` gives to a document of n tokens."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("the threshold must be above 50 percent")
        self.percent = percent
        self.levels = [2]
        while self.levels[-1] < 1 << 40:  # partners are of one level or of neighbouring ones
            self.levels.append(-(-self.levels[-1] * 105 // percent) + 1)

    def overlap(self, n: int) -> int:
        """Tokens that a partner shares at least."""
        return -(-n * self.percent // 100)

    def extra(self, n: int) -> int:
        return min(self.overlap(n), max(int(n * EXTENSION), 4))

    def length(self, n: int) -> int:
        """Tokens of the first prefix."""
        return n - self.overlap(n) + self.extra(n)

    def common(self, n: int) -> int:
        """Tokens that the first prefixes of a document and any partner have in common at least."""
        return self.extra(self.overlap(n))

    def classes(self, n: int) -> list[tuple[int, int]]:
        """(level, classes of frequent tokens) for partners of the document's own level and of the one below."""
        own = int(np.searchsorted(self.levels, n, side="right")) - 1
        return [(k, max(1, min(self.overlap(self.levels[k]) - 1, self.levels[k] // 4))) for k in (own, own - 1) if k >= 0]


def index_keys(tokens: np.ndarray, counts: np.ndarray, n: int, rules: Prefixes) -> np.ndarray:
    """Keys of a document of n tokens from those of them that other documents have too."""
    spare = len(tokens) - rules.overlap(n)  # so many of them may be unshared with a partner
    if n < 2 or spare < 0:
        return np.zeros(0, np.uint64)
    order = np.lexsort((tokens, counts))
    tokens, frequent = tokens[order], counts[order] >= FREQUENT
    keys = [tokens[: spare + 1][~frequent[: spare + 1]]]
    for level, classes in rules.classes(n):
        often = tokens[: spare + classes + 1][frequent[: spare + classes + 1]]
        kind = mixed(often + np.uint64(level)) % np.uint64(classes)
        order = np.lexsort((often, kind))
        often, kind = often[order], kind[order]
        for step in range(1, len(often)):
            same = kind[step:] == kind[:-step]
            if not same.any():
                break
            keys.append(mixed(mixed(often[:-step][same]) + often[step:][same] + np.uint64(level)))
    return np.unique(np.concatenate(keys))


def _token_sets(rows: DataFrame, size: int, rules: Prefixes, whole: bool) -> DataFrame:
    """(row, block, id, n, digest, tokens) of every row (id, text): the whole set or its first prefix, in order of the hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, block, held = WordHashes(), 0, 0
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingles(hashes.of(split_words(t.as_py())), size) for t in part.column(1)]
                blocks = []
                for s in sets:
                    blocks.append(block)
                    held += len(s)
                    if held > BLOCK_TOKENS:
                        block, held = block + 1, 0
                digests = [mixed(s + np.uint64(k)).sum() for s in sets for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(blocks, pa.int64()),
                        pa.array([len(s) for s in sets], pa.int32()),
                        pa.array([int(a).to_bytes(8, "little") + int(b).to_bytes(8, "little") for a, b in zip(digests[::2], digests[1::2], strict=True)], pa.binary()),
                        pa.array([(s if whole else s[: rules.length(len(s))]).tobytes() for s in sets], pa.binary()),
                    ],
                    ["id", "block", "n", "digest", "tokens"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(read, f"id {kind}, block long, n int, digest binary, tokens binary")
    block = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")
    return found.withColumns({"block": block, "row": F.monotonically_increasing_id()})


def _shared_tokens(sets: DataFrame, use: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(key, row, n): what ``use`` makes of each document of ``sets`` (block, row, n, tokens).

    It gets n, those tokens that other documents have too, and in how many
    documents each of them is.
    """
    total = sets.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0
    parts = parts_for(total // 8)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def request(block: int, held: list[bytes]) -> pa.RecordBatch:
            terms, counts = np.unique(np.frombuffer(b"".join(held), np.uint64), return_counts=True)
            return pa.RecordBatch.from_pydict({"block": [block], "terms": [terms.tobytes()], "counts": [counts.astype(np.uint32).tobytes()]})

        now, held = None, []
        for batch in batches:
            for block, tokens in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if block != now and held:
                    yield request(now, held)
                    held = []
                now = block
                held.append(tokens)
        if held:
            yield request(now, held)

    asked = sets.select("block", "tokens").mapInArrow(ask, "block long, terms binary, counts binary")
    answers = corpus_counts(asked, parts, least=2, fold=True).where("block >= 0")

    def answer(table: pa.Table, answered: pa.Table) -> pa.Table:
        out, rows, sizes = [], [], []
        terms, totals = joined_counts(answered)
        if len(terms):
            for row, n, tokens in zip(*(table.column(c).to_pylist() for c in ("row", "n", "tokens")), strict=True):
                own = folded(np.frombuffer(tokens, np.uint64), parts)
                place = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                shared = terms[place] == own
                found = use(n, own[shared], totals[place[shared]])
                out.append(found)
                rows.append((row, n))
                sizes.append(len(found))
        rows = np.array(rows, np.int64).reshape(-1, 2).repeat(sizes, axis=0)
        keys = np.concatenate([np.zeros(0, np.uint64), *out]).view(np.int64)
        return pa.table({"key": keys, "row": rows[:, 0], "n": rows[:, 1]})

    held = sets.select("block", "row", "n", "tokens").groupBy("block")
    return held.cogroup(answers.groupBy("block")).applyInArrow(answer, "key long, row long, n long")


def _passed(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is in ``wanted``, and few others.

    A table of at most ``SLOTS`` rows with a bit for each value passes over them where they are read.
    """
    h = F.xxhash64(column)
    slot, bit = F.pmod(h, F.lit(SLOTS)).cast("int"), F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64({column}), 40), 64) AS int))")
    bits = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("slot", slot).join(F.broadcast(bits), "slot").where(F.col("bits").bitwiseAND(bit) != 0).select(*rows.columns)


def _whole_sets(rows: DataFrame, nodes: DataFrame, size: int, rules: Prefixes) -> DataFrame:
    """(block, row, n, tokens) of ``nodes`` (node, id, digest, n), read again from their texts."""
    few = _passed(rows, "id", nodes)
    sets = _token_sets(few.select("id", "text"), size, rules, whole=True).select("digest", "n", "tokens")
    found = sets.join(nodes.select(F.col("node").alias("row"), "digest", "n"), ["digest", "n"])
    # Nodes are unique by digest and n, so this grouping reuses the join's partitioning and token sets move once.
    found = found.groupBy("digest", "n").agg(F.any_value("row").alias("row"), F.any_value("tokens").alias("tokens"))
    return found.select("row", "n", "tokens", F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole token sets reach the threshold.

    ``sets`` stay where they are; only the sets of the pairs move.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (one, other))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ones, others = (_passed(sets.select(F.col("row").alias(c), F.col("tokens").alias(f"{c}_tokens")), c, pairs) for c in "ab")
    return pairs.join(ones, "a").join(others, "b").select("a", "b", "a_tokens", "b_tokens").mapInArrow(compare, "a long, b long")


def _parities(sets: DataFrame) -> DataFrame:
    """(row, p0 ... p7): for each of 512 groups of tokens, whether the document has an odd number of them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd = np.zeros((len(batch), 512), np.uint8)
            for i, tokens in enumerate(batch.column(1)):
                odd[i] = np.bincount((np.frombuffer(tokens.as_py(), np.uint64) & np.uint64(511)).astype(np.int64), minlength=512) & 1
            packed = np.packbits(odd, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(packed[:, i]) for i in range(8))], ["row", *(f"p{i}" for i in range(8))])

    return sets.select("row", "tokens").mapInArrow(read, "row long, " + ", ".join(f"p{i} long" for i in range(8)))


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """``keys`` without those that the very same rows have as another one: they would only repeat its pairs."""
    members = [F.sum(F.xxhash64("row", F.lit(i)).cast("decimal(38,0)")).alias(f"sum{i}") for i in range(2)]
    groups = keys.groupBy("key").agg(F.count("*").alias("size"), *members).where("size > 1")
    return keys.join(groups.groupBy("size", "sum0", "sum1").agg(F.min("key").alias("key")).select("key"), "key")


def _links(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) over all links between the rows of ``keys`` (key, row, n)."""
    spark = keys.sparkSession
    parities = reliable_checkpoint(spark, _parities(sets))
    unshared = " + ".join(f"bit_count(p{i} ^ p{i}_2)" for i in range(8))  # at least
    may = f"{100 + percent} * (n + n_2 - ({unshared})) >= {2 * percent} * (n + n_2)"
    open_keys, links, groups = _distinct_keys(keys).withColumn("component", F.col("row")), None, None
    for turn in range(ROUNDS + 1):
        ends = open_keys.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 <> c2")
        open_keys = reliable_checkpoint(spark, open_keys.select("key", "row", "n", "component").join(ends.select("key", "size"), "key"))
        rows, met_twice = open_keys.agg(F.count("*"), F.sum(F.col("size") - 1)).first()
        if not rows and groups is not None:
            break
        open_keys = in_few_parts(open_keys.drop("size"), rows)
        whole = turn == ROUNDS or (met_twice or 0) <= 2 * PARTNERS * rows  # all pairs are no more than a round has
        if not whole:
            drawn = [F.min(F.struct(F.xxhash64("row", F.lit(PARTNERS * turn + i)), "row", "component")) for i in range(PARTNERS)]
            drawn = open_keys.groupBy("key").agg(F.array(*drawn).alias("drawn"))
            met = open_keys.join(drawn, "key").select("row", "component", F.explode(F.array_distinct("drawn")).alias("its"))
            met = in_few_parts(met.where("component <> its.component").select("row", F.col("its.row").alias("row_2")), rows).distinct()
            ns = open_keys.select("row", "n").distinct().join(parities, "row")
            others = ns.toDF(*(f"{c}_2" for c in ns.columns))
            # Token sets are long, so each document is compared with few; those first in one order for all, that they may meet in them.
            near = F.sort_array(F.collect_list(F.struct(F.xxhash64("row_2", F.lit(turn)), "row_2")))
            near = met.join(others, "row_2").join(ns, "row").where(may).groupBy("row").agg(F.slice(near, 1, PARTNERS).alias("near"))
            pairs = near.select("row", F.explode("near.row_2").alias("row_2"))
            pairs = in_few_parts(pairs.select(F.least("row", "row_2").alias("a"), F.greatest("row", "row_2").alias("b")), rows).distinct()
        else:
            # Pairs meet under many keys; all but the first of them know an earlier one.
            first = open_keys.groupBy("row").agg(F.slice(F.sort_array(F.collect_set("key")), 1, EARLIER).alias("first"))
            marked = open_keys.select("key", "row", "n", "component").join(first, "row").join(parities, "row")
            marked = marked.withColumn("earlier", F.filter("first", lambda k: k < F.col("key"))).drop("first")
            marked = in_few_parts(reliable_checkpoint(spark, marked), rows)
            others = marked.toDF(*(c if c == "key" else f"{c}_2" for c in marked.columns))
            met = marked.join(others, (marked["key"] == others["key"]) & F.expr(f"row < row_2 AND component <> component_2 AND {may} AND NOT arrays_overlap(earlier, earlier_2)"))
            pairs = met.select(F.col("row").alias("a"), F.col("row_2").alias("b")).distinct()
        found = reliable_checkpoint(spark, _linked(in_few_parts(reliable_checkpoint(spark, pairs), rows), sets, percent))
        links = found if links is None else links.unionByName(found)
        groups = connected_components(in_few_parts(links, rows))
        if whole:
            break
        open_keys = open_keys.select("key", "row", "n").join(groups.withColumnRenamed("node", "row"), "row", "left")
        open_keys = open_keys.withColumn("component", F.coalesce("component", "row"))
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id that links lead to."""
    spark = docs.sparkSession
    rules = Prefixes(percent)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    prefixes = reliable_checkpoint(spark, _token_sets(texts, size, rules, whole=False))
    rows = prefixes.select("row", "id", "n", "digest")
    nodes = rows.where("n > 0").groupBy("digest", "n").agg(F.min(F.struct("row", "id")).alias("first"), F.min("id").alias("least"))
    nodes = reliable_checkpoint(spark, nodes.select("digest", "n", "first.*", "least").withColumnRenamed("row", "node"))

    def partnered(n: int, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.zeros(int(len(tokens) >= rules.common(n)), np.uint64)

    def keys(n: int, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return index_keys(tokens, counts, n, rules)

    left = _shared_tokens(prefixes.where("n > 1"), partnered).select(F.col("row").alias("node"))
    left = reliable_checkpoint(spark, nodes.join(left, "node", "left_semi"))
    sets = reliable_checkpoint(spark, _whole_sets(texts, left, size, rules))
    groups = _links(reliable_checkpoint(spark, _shared_tokens(sets, keys)), sets, percent)
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.select("digest", "n", "component").join(least, "component").select("digest", "n", "component_id")
    out = rows.join(named, ["digest", "n"], "left")
    return out.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id.

    Rows that repeat an id are told apart by their text; rows that repeat both
    count as one document and stay together.
    """
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text"))
    groups = near_duplicates(docs.select(key.alias("key"), docs[text_col].alias("text")), "key", "text", size, percent)
    dropped = groups.where("key <> component_id").select("key").distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(dropped, rows["key"].eqNullSafe(dropped["key"]), "left_anti").select("row.*")
