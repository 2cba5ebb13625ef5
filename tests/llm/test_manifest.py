"""The manifest against a plain recursive Merkle tree."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from stepwise.llm.manifest import FAN, LEVELS, append_log, audit, place, record_digest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each node its siblings from the bottom up."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, spots, strict=True):
            first = i // 16 * 16
            path.append("".join(n for k, n in enumerate(nodes[first : first + 16], first) if k != i))
        nodes = [h("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
        spots = [i // 16 for i in spots]
    return nodes[0], paths


def test_places_in_a_log_are_those_where_nodes_were_written():
    for size in (1, 2, 15, 16, 17, 32, 33, 255, 256):
        digests = [sha256(bytes([i])).digest() for i in range(size)]
        for single in (True, False):
            nodes = append_log(digests, single)
            level, row = 0, digests
            while True:
                for i, digest in enumerate(row):
                    assert nodes[32 * place(level, i, size) :][:32] == digest
                if (single and len(row) == 1) or level == LEVELS:
                    break
                row = [sha256(b"".join(row[k : k + FAN]).hex().encode()).digest() for k in range(0, len(row), FAN)]
                level += 1
            assert len(nodes) == 32 * (place(level, 0, size) + 1)


def test_audit_equals_a_plain_tree(spark):
    """Groups of one record to several tiers of logs; every seventh record is altered after the manifest."""
    sizes = {None: 3, "a": 1, "é": 17, "b": 5000, "B": 257, "": 16}
    rows = [(g, 10 * i + k, f"{g}{i}") for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "grp string, id long, text string").repartition(5)
    shown = F.when(F.col("id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    docs = docs.select("*", record_digest(F.col("id"), F.col("text")).alias("digest"), record_digest(F.col("id"), shown).alias("shown"), F.lit(1).alias("at"))
    found = {r["id"]: r for r in audit(docs, "grp", "id", shown_col="shown").collect()}
    assert len(found) == len(rows)

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted((i, h(f"{len(str(i))}:{i}{len(t.encode())}:{t}")) for x, i, t in rows if x == g) for g in groups}
    trees = {g: tree([leaf for _, leaf in leaves[g]]) for g in groups}
    root, tops = tree([trees[g][0] for g in groups])
    for g, top in zip(groups, tops, strict=True):
        for (i, leaf), path in zip(leaves[g], trees[g][1], strict=True):
            r = found[i]
            assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf, trees[g][0], root, h("".join(path + top)))
            assert r["verified"] == (i % 7 != 0) == (r["folded_root"] == root)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "source string, doc_id long, digest string")
    assert audit(empty, "source", "doc_id").collect() == []
    twice = spark.createDataFrame([("s", 1, h("x")), ("s", 1, h("x")), ("s", None, h("y"))], "source string, doc_id long, digest string")
    found = audit(twice, "source", "doc_id").collect()
    assert len(found) == 3 and all(r["verified"] for r in found)
    assert found[0]["root"] == tree([h("y"), h("x"), h("x")])[0]
