"""Near duplicates against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from stepwise.llm import ngram_join
from stepwise.llm.ngram_join import near_duplicates


def brute_force(rows: list[tuple[int, str | None]], size: int = 5) -> dict[int, tuple[int, int]]:
    """Components over all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, x in sets.items():
        for j, y in sets.items():
            if i < j and x and y and 100 * len(x & y) >= 75 * len(x | y):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(x), find(i)) for i, x in sets.items()}


def result(spark, rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def varied(rng: random.Random, words: list[str], edits: int) -> list[str]:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"e{rng.randrange(10**6)}"
    return out


def test_equals_brute_force_on_copies_chains_and_shared_passages(spark):
    """Texts are made up here: chains of edits, frequent passages, short texts and odd rows."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "one two three", "One two THREE", "é É", "É é", "a b c d e", "a b c d e f"]
    passages = [[f"p{k}w{i}" for i in range(60)] for k in range(3)]
    for size in (6, 9, 20, 45, 120, 700):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):
            words = varied(rng, words, max(1, size // 60))
            texts.append(" ".join(words))
    for _ in range(90):  # frequent passages with some words of their own
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([2, 5, 10, 14, 20, 40]))]
        texts.append(" ".join(rng.choice(passages) + own + rng.choice([[], passages[0]])))
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    texts += [" ".join(varied(rng, base, rng.choice([0, 1, 2, 3, 5]))) for _ in range(150)]  # more than a rare token has
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert result(spark, rows) == brute_force(rows)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    docs = spark.createDataFrame([(None, "a b c", 1, "x"), (4, "A b c", 2, "y"), (4, "d", 3, "z")], "doc_id long, text string, n int, row string")
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()) == [(0, 1, 4), (4, 1, 4), (4, 1, 4)]


def test_each_document_is_compared_with_few_in_a_large_group(spark, monkeypatch):
    """Made-up near copies that share many keys: whole token sets move for each pair, so pairs must grow with the documents."""
    rng = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(varied(rng, base, 2))) for i in range(250)]
    compared, linked = [], ngram_join._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(ngram_join, "_linked", counted)
    assert {component for _, component in result(spark, rows).values()} == {0}
    assert 0 < compared[0] <= ngram_join.PARTNERS * len(rows)
