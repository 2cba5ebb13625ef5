"""A Merkle manifest of a dataset: one root hash that vouches for every record, and a proof for each.

Records of a group are ordered by id. Every 16 consecutive nodes become the hash of
their digests joined as hex text (the last run can be shorter, even a single node)
until one is left; those of all groups, in order of the groups' names, are joined in
the same way into the root.

Nodes are kept in append logs. A builder takes 256 records, aligned, hashes them in
one pass and writes each node when its last child is complete: in postorder. So the
place of a node in its log follows from the sizes of the subtrees before it, and a
proof reads the siblings it needs by their places, without links or a search. The
last nodes of the logs are the records of the next tier of logs, until a group has a
single one; a group of any size is hashed by as many tasks as it has aligned parts.

Defined cases: a NULL group is a group of its own and comes first; NULL columns are
part of a record's digest; records that repeat an id are ordered by their digests;
texts are hashed whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.session import stored_table

#: Nodes that are hashed together.
FAN = 16
#: Levels above the records of a log; a full one has FAN ** LEVELS records.
LEVELS = 2
LOG = "tree string, block long, single boolean, size int, nodes binary"
PATH = "array<struct<before: binary, after: binary>>"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record: of each value ``-`` if it is NULL, else its bytes in UTF-8, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined(digests: Sequence[bytes]) -> bytes:
    """Hash of nodes, which are joined as hex text."""
    return sha256(b"".join(digests).hex().encode()).digest()


def place(level: int, index: int, size: int) -> int:
    """Place of a node in the log of ``size`` records: after all nodes that are complete before it."""
    last = min((index + 1) * FAN**level, size) - 1
    return last + sum(last // FAN**k for k in range(1, LEVELS + 1)) + level


def append_log(digests: Sequence[bytes], single: bool) -> bytes:
    """The log of up to FAN ** LEVELS records; a ``single`` one ends as soon as one node is left."""
    levels = LEVELS
    if single:
        levels = next(k for k in range(LEVELS + 1) if len(digests) <= FAN**k)
    log, open_nodes = bytearray(), [[] for _ in range(levels + 1)]
    for at, digest in enumerate(digests, 1):
        for level in range(levels + 1):
            log += digest
            open_nodes[level].append(digest)
            if level == levels or (len(open_nodes[level]) < FAN and at < len(digests)):
                break
            digest = joined(open_nodes[level])
            open_nodes[level] = []
    return bytes(log)


def siblings(nodes: bytes, size: int, at: int) -> list[tuple[bytes, bytes]]:
    """For each level of a log, the nodes before and after that on the way from record ``at``."""
    out, level = [], 0
    top = len(nodes) // 32 - 1
    while place(level, at, size) < top:
        first, count = at // FAN * FAN, -(-size // FAN**level)
        run = [nodes[32 * p : 32 * p + 32] for p in (place(level, i, size) for i in range(first, min(first + FAN, count)))]
        out.append((b"".join(run[: at - first]), b"".join(run[at - first + 1 :])))
        at, level = at // FAN, level + 1
    return out


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the number of each in its tree, and ``single``: whether the tree fits into one log.

    Rows are sorted in ranges, so a tree of any size spreads over tasks; what each
    range has of a tree is added up.
    """
    spark = rows.sparkSession
    place_in_task = F.monotonically_increasing_id()
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored_table(spark, rows.withColumns({"task": F.shiftright(place_in_task, 33), "nth": place_in_task.bitwiseAND((1 << 33) - 1)}), "ranges")
    parts = rows.groupBy("tree", "task").agg(F.min("nth").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    parts = parts.select("tree", "task", (earlier - F.col("first")).alias("shift"), (F.sum("n").over(tree) <= FAN**LEVELS).alias("single"))
    return rows.join(parts, ["tree", "task"]).withColumn("at", F.col("nth") + F.col("shift")).drop("task", "nth", "shift")


def write_logs(rows: DataFrame) -> DataFrame:
    """One log for each aligned part of each tree of ``rows`` (tree, at, single, digest), kept as a table."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        digests, single = table.column("digest").to_pylist(), table.column("single")[0].as_py()
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "single": [single], "size": pa.array([len(digests)], pa.int32()), "nodes": [append_log(digests, single)]})

    parts = rows.select("tree", F.floor(F.col("at") / FAN**LEVELS).alias("block"), "at", "single", "digest")
    return stored_table(rows.sparkSession, parts.groupBy("tree", "block").applyInArrow(build, LOG), "logs")


def _paths(logs: DataFrame, above: DataFrame | None) -> DataFrame:
    """(tree, at, path): for each record of ``logs``, the siblings on its whole way up; ``above``: (tree, at, path) of the logs."""
    if above is None:
        logs = logs.withColumn("path", F.array().cast(PATH))
    else:
        logs = logs.join(above.withColumnRenamed("at", "block"), ["tree", "block"], "left").withColumn("path", F.coalesce("path", F.array().cast(PATH)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, size, nodes, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = [[*({"before": b, "after": a} for b, a in siblings(nodes, size, at)), *path] for at in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * size, pa.string()), pa.array(range(block * FAN**LEVELS, block * FAN**LEVELS + size), pa.int64()), pa.array(own, batch.column(4).type)],
                    ["tree", "at", "path"],
                )

    return logs.select("tree", "block", "size", "nodes", "path").mapInArrow(walk, f"tree string, at long, path {PATH}")


def _climb(rows: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of logs over ``rows`` (tree, at, single, digest), and (tree, digest): what remains of each tree."""
    last = F.expr("substring(nodes, -32)").alias("digest")
    tiers, tops = [write_logs(rows)], []
    while True:
        tops.append(tiers[-1].where("single").select("tree", last))
        rest = tiers[-1].where("NOT single")
        if rest.isEmpty():
            break
        count = F.count("*").over(Window.partitionBy("tree"))
        tiers.append(write_logs(rest.select("tree", F.col("block").alias("at"), (count <= FAN**LEVELS).alias("single"), last)))
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return tiers, found


def audit(records: DataFrame, group_col: str, id_col: str, digest_col: str = "digest", shown_col: str | None = None) -> DataFrame:
    """A manifest of ``records`` and the check of each one against it.

    ``digest_col`` is a record's digest (hex) when the manifest is written, ``shown_col``
    that of the record as it is shown later, by default the same. Returns id, leaf,
    subroot, root, proof_sha256 (hash of all siblings on the way up), folded_root (the root
    that the shown record leads to) and verified.
    """
    named = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))  # NULL comes first
    shown = F.unhex(F.col(shown_col or digest_col))
    rows = records.select(named.alias("tree"), F.col(id_col).alias("id"), F.unhex(F.col(digest_col)).alias("digest"), shown.alias("shown"))
    rows = numbered(rows, ["id", "digest"])
    tiers, subroots = _climb(rows)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper, top = _climb(groups)
    root = top.first()
    above = None
    for logs in reversed(upper):
        above = _paths(logs, above)
    heads = groups.join(above.drop("tree"), "at").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top_path"))
    above = None
    for logs in reversed(tiers[1:]):
        above = _paths(logs, above)

    logs = tiers[0].select("tree", "block", "size", "nodes")
    logs = logs.withColumn("path", F.array().cast(PATH)) if above is None else logs.join(above.withColumnRenamed("at", "block"), ["tree", "block"], "left")
    logs = logs.join(heads, "tree").withColumn("root", F.lit(root["digest"] if root else bytearray()))
    held = rows.withColumn("block", F.floor(F.col("at") / FAN**LEVELS)).select("tree", "block", "at", "id", "shown")
    kind = rows.schema["id"].dataType

    def check(own: pa.Table, log: pa.Table) -> pa.Table:
        (known,) = log.to_pylist()
        upper_path = [(p["before"], p["after"]) for p in [*(known["path"] or []), *known["top_path"]]]
        own = own.sort_by("at")
        out = []
        for at, node in enumerate(own.column("shown").to_pylist()):
            path = siblings(known["nodes"], known["size"], at) + upper_path
            spot = place(0, at, known["size"])
            proof = sha256(b"".join(b + a for b, a in path).hex().encode())
            for before, after in path:
                node = joined([before, node, after])
            leaf = known["nodes"][32 * spot : 32 * spot + 32]
            out.append((leaf.hex(), known["subroot"].hex(), known["root"].hex(), proof.hexdigest(), node.hex(), node == known["root"]))
        columns = [pa.array(c) for c in zip(*out, strict=True)]
        return pa.table([own.column("id"), *columns], names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    schema = T.StructType([T.StructField("id", kind), *(T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")), T.StructField("verified", T.BooleanType())])
    found = held.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(check, schema)
    return found.withColumnRenamed("id", id_col)
