"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from stepwise.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts: list[str | None], least_length: int = 7, least_count: int = 2, ratio: int = 10) -> dict[str, tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= ratio * words[w] else None for w, v in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def result(found) -> dict[str, tuple]:
    rows = found.collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_equals_comparison_of_all_pairs(spark):
    """Made-up words with typing errors, chains of ever more frequent forms, ties and very long words."""
    rng, texts = random.Random(4), [None, "", " ", "x" * 9000, "x" * 9000 + " " + "x" * 8999 + "y", "x" * 8999 + "y"]
    for _ in range(60):
        word = "".join(rng.choice("abcdeéÿÉ") for _ in range(rng.randint(6, 12)))
        texts.append(f"{word.upper()} " * rng.choice([2, 25, 300]))
        for _ in range(6):
            i, letter = rng.randrange(len(word)), rng.choice(["", "a", "é", "bb"])
            texts.append(f"{word[:i]}{letter}{word[i + 1:]}," * rng.choice([1, 2, 3, 20]))
    texts += ["chainaaa " * 2, "chainaab " * 30, "chainabb " * 400, "chainbbb " * 5000]
    docs = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, word string").repartition(4)
    assert result(spelling_variants(docs)) == plain(texts)
    assert result(spelling_variants(docs))["chainaaa"][1] == "chainbbb"


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
