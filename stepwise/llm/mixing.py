"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Each source is cut into at most ``blocks`` blocks of documents by a hash of the
id. Its target number of words fixes an exact quota of block draws: whole passes
over the source plus blocks taken in a random order until the rest is filled.
A binary tree then splits the quotas of all sources among the output shards:
each node draws, without replacement, how many blocks of each source its left
half gets. Shards take disjoint runs of each source's randomly permuted draws,
and rows are shuffled inside their shard. Every random choice is a hash of
``seed`` and keys, so reruns agree. All tables beside the documents have a row
per source, block or shard.

Defined cases: a NULL text has no words; rows without a source form a source of
their own, last in order; NULL ids are dealt like any other id; repeated rows
are mixed as rows of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint

#: Words that one task writes, about 64 MB of text; a shard with more is written in parts.
PART_WORDS = 10_000_000
WORD = r"[^\x20\x09-\x0D]+"


def _uniform(*keys: str) -> str:
    """SQL for a number in (0, 1) that depends on the keys alone."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), 11) + 0.5D) / 9007199254740992D)"


def hypergeometric(good: str, bad: str, draws: str, uniform: str) -> str:
    """SQL for the number of good items among ``draws`` taken without replacement.

    Exact inversion: outcomes are visited from the most likely one upwards, then
    downwards, each with its probability relative to the most likely one.
    """
    names = f"{good} AS g, {bad} AS b, {draws} AS d, {uniform} AS u"
    fields = ", ".join(f"'{x.rpartition(' AS ')[2]}', {x.rpartition(' AS ')[0]}" for x in names.split(", ", 3))
    low, high = "greatest(0L, p.d - p.b)", "least(p.d, p.g)"
    mode = f"greatest({low}, least({high}, cast(floor((p.d + 1D) * (p.g + 1) / (p.g + p.b + 2)) AS bigint)))"
    up = "((p.g - k) * 1D * (p.d - k)) / ((k + 1D) * (p.b - p.d + k + 1))"
    down = "(k * 1D * (p.b - p.d + k)) / ((p.g - k + 1D) * (p.d - k + 1))"
    rising = f"if({high} > m, sequence(m, {high} - 1), array())"
    falling = f"if(m > {low}, sequence(m, {low} + 1, -1L), array())"

    def total(steps: str, ratio: str) -> str:
        return (
            f"aggregate({steps}, named_struct('w', 1D, 's', 0D), "
            f"(a, k) -> named_struct('w', a.w * {ratio}, 's', a.s + a.w * {ratio}), a -> a.s)"
        )

    def walk(steps: str, ratio: str, start: str, to: str) -> str:
        """Goes on while probability is left over; ``k`` ends at the outcome where it is used up."""
        return (
            f"aggregate({steps}, {start}, (a, k) -> if(a.left <= 0D, a, "
            f"named_struct('w', a.w * {ratio}, 'left', a.left - a.w * {ratio}, 'k', {to})))"
        )

    rest = f"p.u * (1D + {total(rising, up)} + {total(falling, down)}) - 1D"
    first = walk(rising, up, f"named_struct('w', 1D, 'left', {rest}, 'k', m)", "k + 1")
    second = walk(falling, down, "named_struct('w', 1D, 'left', f.left, 'k', f.k)", "k - 1")
    return (
        f"transform(array(named_struct({fields})), p -> transform(array({mode}), m -> "
        f"transform(array({first}), f -> {second}.k)[0])[0])[0]"
    )


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """(shard, source_key, n): the quotas (source_key, n) of all sources dealt to 2**levels shards of equal size."""
    node = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("source_key", "n"))).alias("quotas"))
    node = node.select(F.lit(0).cast("long").alias("shard"), "quotas")
    draw = hypergeometric("q.n", "acc.rest - q.n", "acc.todo", _uniform(str(seed), "level", "shard", "q.source_key"))
    left = (
        "aggregate(quotas, named_struct('rest', total, 'todo', total div 2, 'out', cast(array() AS array<bigint>)), "
        f"(acc, q) -> transform(array({draw}), t -> named_struct('rest', acc.rest - q.n, 'todo', acc.todo - t, "
        "'out', array_append(acc.out, t)))[0], acc -> acc.out)"
    )
    for level in range(levels):
        node = (
            node.withColumn("level", F.lit(level))
            .withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q.n)"))
            .withColumn("left", F.expr(left))
            .selectExpr(
                "shard",
                "explode(array("
                "named_struct('side', 0L, 'quotas', transform(quotas, (q, i) -> named_struct('source_key', q.source_key, 'n', left[i]))), "
                "named_struct('side', 1L, 'quotas', transform(quotas, (q, i) -> named_struct('source_key', q.source_key, 'n', q.n - left[i])))"
                ")) AS half",
            )
            .selectExpr("2 * shard + half.side AS shard", "half.quotas AS quotas")
        )
    return node.selectExpr("shard", "inline(quotas)")


def source_targets(sources: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """(source_key, words) plus ``target``: shares by weight, none above ``max_repeat`` times its source.

    With sources in order of the level at which they fill up, the common level
    is the largest of what is left over the weights that are left.
    """
    kinds = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("source_key"))
    rows = sources.withColumn("weight", F.element_at(kinds, F.pmod(place - 1, F.lit(len(weights))) + 1))
    rows = rows.withColumn("most", F.col("words") * max_repeat)
    fills = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    spent, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("most", "weight"))
    level = (F.sum("words").over(everything) * total_share - spent) / (F.sum("weight").over(everything) - used)
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return rows.select("source_key", "words", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _block_draws(blocks: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """(source_key, words, target, block, copies): whole passes, then blocks in random order wherever they still fit."""
    order = F.xxhash64(F.lit(seed), "source_key", "block")
    listed = blocks.groupBy("source_key").agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), "block", "words"))).alias("blocks"))
    fit = (
        "aggregate(blocks, named_struct('room', target - passes * words, 'out', cast(array() AS array<int>)), "
        "(a, b) -> if(b.words > 0 AND b.words <= a.room, named_struct('room', a.room - b.words, 'out', array_append(a.out, 1)), "
        "named_struct('room', a.room, 'out', array_append(a.out, 0))), a -> a.out)"
    )
    return (
        listed.join(targets, "source_key")
        .withColumn("passes", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(F.lit(1)))
        .withColumn("extra", F.expr(fit))
        .selectExpr("source_key", "words", "target", "passes", "posexplode(arrays_zip(blocks, extra)) AS (i, b)")
        .selectExpr("source_key", "words", "target", "b.blocks.block AS block", "cast(passes + b.extra AS int) AS copies")
    )


def plan_mix(
    sizes: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
    levels: int = 4,
    seed: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Shares (source_key, words, target, block, copies) and draws (source_key, block, shard) of ``sizes`` (source_key, block, words)."""
    spark = sizes.sparkSession
    blocks = reliable_checkpoint(spark, sizes.groupBy("source_key", "block").agg(F.sum("words").alias("words")))
    sources = blocks.groupBy("source_key").agg(F.sum("words").alias("words"))
    shares = reliable_checkpoint(spark, _block_draws(blocks, source_targets(sources, weights, total_share, max_repeat), seed))
    permuted = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed + 1), "source_key", "block", "copy"), "block", "copy")
    draws = shares.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    draws = draws.withColumn("place", F.row_number().over(permuted))
    draws = reliable_checkpoint(spark, draws.select("source_key", "block", F.col("place").cast("long").alias("place")))
    quotas = draws.groupBy("source_key").agg(F.count("*").alias("n"))
    runs = Window.partitionBy("source_key").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    shards = (
        split_quotas(quotas, levels, seed + 2)
        .where("n > 0")
        .withColumn("end", F.sum("n").over(runs))
        .selectExpr("source_key", "shard", "explode(sequence(end - n + 1, end)) AS place")
    )
    return shares, draws.join(shards, ["source_key", "place"]).select("source_key", "block", "shard")


def _source_key(source: Column) -> Column:
    """Sorts by code point with NULL last, and is never NULL."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def _block(doc_id: Column, text: Column, blocks: int, seed: int) -> Column:
    """The length keeps rows without an id apart."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, F.length(text)), F.lit(blocks)).cast("int")


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_shares(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", blocks: int = 1024, seed: int = 20, **plan
) -> DataFrame:
    """One row per document: id, size, source_size, target of its source, and taken (its words in the mix)."""
    rows = docs.select(
        docs[id_col].alias("id"),
        _source_key(docs[source_col]).alias("source_key"),
        _block(docs[id_col], docs[text_col], blocks, seed).alias("block"),
        _words(docs[text_col]).alias("size"),
    )
    rows = reliable_checkpoint(docs.sparkSession, rows)  # texts are read once
    shares, draws = plan_mix(rows.withColumnRenamed("size", "words"), seed=seed, **plan)
    dealt = draws.groupBy("source_key", "block").agg(F.count("*").alias("dealt"))
    blocks = reliable_checkpoint(docs.sparkSession, shares.join(dealt, ["source_key", "block"], "left"))
    return rows.join(blocks, ["source_key", "block"]).select(
        F.col("id").alias(id_col),
        "size",
        F.col("words").alias("source_size"),
        "target",
        (F.col("size") * F.coalesce("dealt", F.lit(0))).cast("long").alias("taken"),
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", blocks: int = 1024, seed: int = 20, levels: int = 4, **plan
) -> DataFrame:
    """The mix itself: whole rows of ``docs``, as often as drawn, dealt to 2**levels shards and shuffled inside each."""
    rows = docs.select(
        F.struct("*").alias("row"), _source_key(docs[source_col]).alias("source_key"), _block(docs[id_col], docs[text_col], blocks, seed).alias("block")
    )
    sizes = rows.select("source_key", "block", _words(F.col("row").getField(text_col)).alias("words"))
    shares, draws = plan_mix(sizes, seed=seed, levels=levels, **plan)
    draws = reliable_checkpoint(docs.sparkSession, draws)
    total = shares.select("source_key", "target").distinct().agg(F.sum("target")).first()[0] or 0
    parts = 1 + int(total / 2**levels / PART_WORDS)
    place = F.xxhash64(F.lit(seed + 3), "shard", F.col("row").getField(id_col), "block")
    drawn = rows.join(draws, ["source_key", "block"]).withColumn("place", place).withColumn("part", F.pmod("place", F.lit(parts)))
    return drawn.repartition(parts * 2**levels, "shard", "part").sortWithinPartitions("shard", "part", "place").select("row.*")
