"""Language model: base scores against plain counting, probabilities that sum to 1, gain over word frequencies."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.llm.language_model import BRANCHES, CLASSES, NAMED, ClassModel, WordModel, WordTrainer, added, common_words, score_texts, train_classes, train_words
from tests.test_session import shuffle_files


def made_up_rows() -> list[tuple[int, str | None]]:
    """Two invented languages: a word is mostly followed by words of its own."""
    rng = random.Random(3)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "Word\tword\x0bWORD É é"), (3, "xa " * 3000)]
    for i in range(4, 300):
        ending = rng.choice(["na", "ok"])
        rows.append((i, " ".join(rng.choice("bcdfghklm") * rng.randint(1, 3) + ending for _ in range(rng.randint(1, 80)))))
    return rows


def test_scores(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*"".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split(), None] for i, t in rows}
    counts = Counter(t for i, words in tokens.items() if i % 5 for t in words)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for i, words in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[t] > 0 for t in words), total)
        assert got[i].base_score == pytest.approx(base)
    unseen = [r for i, r in got.items() if i % 5 == 0 and i > 3]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.15 * sum(r.n_tokens for r in unseen)


@pytest.mark.parametrize(("between", "gain"), [(False, 0.8), (True, 0.4)])
def test_rare_words_are_learnt_from_the_words_before_them(spark, between, gain):
    """Made-up words in fixed pairs, all of one class but the commonest; with ``between``, a random word parts each pair."""
    rng = random.Random(7)
    words = [f"{a}{b}{c}na" for a in "bcdfghklmp" for b in "aeiou" for c in "bcdfghklmprst"]
    rng.shuffle(words)
    pairs, rest = list(zip(words[:200], words[200:400], strict=True)), words[400:]
    texts = [" ".join(w for a, b in rng.choices(pairs, k=20) for w in ([a, rng.choice(rest), b] if between else [a, b])) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    unseen = [r for r in score_texts(docs, F.col("doc_id") % 5 != 0).collect() if r.doc_id % 5 == 0]
    assert sum(r.score - r.base_score for r in unseen) > gain * sum(r.n_tokens for r in unseen)


def test_groups_of_a_class_sum_to_one_and_are_learnt():
    """One word of class 200 always follows another; the model starts from how frequent its group is."""
    totals = np.zeros((BRANCHES**2, CLASSES), np.int64)
    totals[:, 200] = np.arange(BRANCHES**2)
    model = WordModel(totals.ravel())
    groups = np.arange(BRANCHES**2, dtype=np.uint64) << np.uint64(8) | np.uint64(200)
    last, skipped = (np.full(len(groups), x << 8 | 201, np.uint64) for x in (5, 6))
    before = 10 ** model.score(groups, last, skipped)
    assert before == pytest.approx((totals[:, 200] + 1 / BRANCHES) / (totals.sum() + BRANCHES), rel=1e-4)
    WordTrainer(model, 0.5).learn(np.full(50, groups[37]), last[:50], skipped[:50])
    after = 10 ** model.score(groups, last, skipped)
    assert after.sum() == pytest.approx(1, rel=1e-4)
    assert after[37] > 5 * before[37]


def test_common_words_do_not_depend_on_tasks(spark, monkeypatch):
    """A word that is nowhere among the commonest of its task but is in all tasks counts in full."""
    monkeypatch.setattr("stepwise.llm.language_model.HELD_WORDS", 50)
    texts = [f"{own}{i}na " * 2 + "everywhere" for own in "abcd" for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = common_words(docs.repartition(4))
    assert found == common_words(docs.coalesce(1))
    assert (found[0], len(found)) == (b"everywhere", NAMED)


def test_gradient_agrees_with_differences():
    model = ClassModel(np.arange(CLASSES))
    tokens, counts = np.array([5 << 16 | 3 << 8 | 7, 5 << 16 | 3 << 8 | 9, 3 << 8 | 7]), np.array([4, 1, 2])
    found = model.gradient(tokens, counts)
    before = (model.score(tokens) * counts).sum() * math.log(10)
    for table, row in enumerate(f[0] for f in model.features(tokens >> 8)):
        model.weights[table][row, 7] += 0.01
        after = (model.score(tokens) * counts).sum() * math.log(10)
        assert (after - before) / 0.01 == pytest.approx(found[table][row, 7], rel=0.05, abs=0.02)
        model.weights[table][row, 7] -= 0.01
    assert np.exp(model.log_odds(np.arange(9))).sum(axis=1) == pytest.approx(np.ones(9), rel=1e-5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, score string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert score_texts(docs.where("false"), F.lit(True)).collect() == []


def test_gradients_are_added_before_they_reach_the_driver(spark):
    rows = [(np.array([i, 0.5, -i], np.float32).tobytes(),) for i in range(6)]
    found = added(spark.createDataFrame(rows, "g binary").repartition(4)).collect()
    assert [np.frombuffer(r.g, np.float32).tolist() for r in found] == [[15.0, 3.0, -15.0]]


def held_text(spark):
    """One text of four tokens, as training reads it."""
    own = {"sizes": np.array([4], np.uint32), "learn": np.array([True]), "tokens": np.array([1, 2, 1, 0], np.uint32), "terms": np.array([0, 130, 131], np.uint64)}
    return spark.createDataFrame([tuple(bytearray(x.tobytes()) for x in own.values())], "sizes binary, learn binary, tokens binary, terms binary")


def test_averaged_weights_come_in_one_piece(spark):
    """The driver keeps records of every job, so there must not be one for each part of the weights."""
    seen = np.zeros(CLASSES * BRANCHES**2, np.int64)
    seen[[130, 131]] = 2, 1
    spark.sparkContext.setJobGroup("weights", "")
    try:
        assert train_words(held_text(spark), seen).weights.any()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("weights")) <= 3


def test_gradient_steps_leave_no_shuffle_files(spark):
    """Every step shuffles tables of some megabytes, which would add up on the disks."""
    held = held_text(spark)
    totals = np.bincount([130, 131, 130, 0], minlength=CLASSES)
    before = shuffle_files(spark)
    train_classes(held, totals, steps=2)
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left
