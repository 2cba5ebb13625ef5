"""Exact duplicates, mixing, languages, quality and piece encoding on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from stepwise.llm import mixing
from stepwise.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from stepwise.llm.language import ROWS_BACK, LanguageModel, identify_languages, learn_languages, recognised, scored_rows
from stepwise.llm.mixing import mix_documents, mix_shares
from stepwise.llm.pieces import PieceModel, decode_pieces, encode_pieces, encoded_rows
from stepwise.llm.quality import score_quality

SCHEMA = "doc_id long, text string, source string, lang string, n_bytes int, row string"


def docs_of(spark, rows):
    """``rows`` (id, text, source, lang) with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("hash_all", [True, False])
def test_exact_duplicates_equal_grouping_by_text(spark, hash_all):
    rng = random.Random(1)
    long = "same start " * 60
    texts = [None, "", "a", "a ", "A", "b" * 100_000, *(long + str(rng.randrange(6)) for _ in range(60)), *["hot copy"] * 90]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = mark_exact_duplicates(docs_of(spark, rows), hash_all=hash_all).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    hashes = {i: hashlib.sha256(t.encode()).hexdigest() for t, g in groups.items() for i in g}
    assert all(r.text_sha256 == hashes[r.doc_id] for r in found if hash_all or r.group_size > 1)
    kept = drop_exact_duplicates(docs_of(spark, rows))
    assert kept.columns == docs_of(spark, rows[:1]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_fully_repeated_rows_keep_one(spark):
    found = mark_exact_duplicates(docs_of(spark, [(7, "t", None, None)] * 3 + [(None, "t", None, None)])).collect()
    assert sorted(r.kept for r in found) == [False, False, False, True]
    assert mark_exact_duplicates(docs_of(spark, [(1, "t", None, None)]).where("false")).collect() == []


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    names = ["hot"] * 300 + ["b"] * 150 + ["Z"] * 60 + [None] * 60
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), s, None) for i, s in enumerate(names)] + [(None, None, "b", None)]
    docs = docs_of(spark, rows)
    shares = [tuple(r) for r in mix_shares(docs, blocks=64).collect()]
    assert sorted(shares, key=str) == sorted((tuple(r) for r in mix_shares(docs.repartition(5), blocks=64).collect()), key=str)
    assert len(shares) == len(rows)
    sources, taken = {r[0]: r[2] for r in rows}, defaultdict(int)
    targets, sizes = {}, {}
    for doc_id, size, source_size, target, words in shares:
        source = sources[doc_id]
        taken[source] += words
        targets[source], sizes[source] = target, source_size
        assert words <= 2 * size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = ["Z", "b", "hot", None]
    free = [s for s in order if targets[s] < 2 * sizes[s] - 1e-6]
    weights = dict(zip(order, (3, 1, 2, 3), strict=True))
    assert len({round(targets[s] / weights[s], 6) for s in free}) == 1
    assert all(0 <= targets[s] - taken[s] <= 0.1 * sizes[s] + 40 for s in order)
    mixed = mix_documents(docs, blocks=64, levels=2).collect()
    words = defaultdict(int)
    for r in mixed:
        words[r.source] += len((r.text or "").split())
    assert words == taken


def test_words_taken_are_those_dealt_to_shards(spark, monkeypatch):
    docs = docs_of(spark, [(i, "w w w", "a", None) for i in range(200)])
    whole = sum(r.taken for r in mix_shares(docs, blocks=64).collect())
    split = mixing.split_quotas
    monkeypatch.setattr(mixing, "split_quotas", lambda *args: split(*args).where("shard < 8"))
    assert 0 < sum(r.taken for r in mix_shares(docs, blocks=64).collect()) < 0.8 * whole


def test_languages_of_unseen_documents(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "ñe", "que"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(30))

    rows = [(i, text(lang), None, lang) for i, lang in enumerate(list(parts) * 40)]
    model = learn_languages(docs_of(spark, rows))
    odd = [(200, None, None, "aa"), (201, "", None, None), (202, "12 34 !?", None, None)]
    found = identify_languages(docs_of(spark, [(300 + i, text(lang), None, lang) for i, lang in enumerate(list(parts) * 20)] + odd), model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found if r.doc_id >= 300)
    assert {(r.lang_pred, r.lang_score) for r in found if r.doc_id < 300} == {("und", 0.0)}
    nothing = learn_languages(docs_of(spark, rows).where("false"))
    assert {r.lang_pred for r in identify_languages(docs_of(spark, rows[:3]), nothing).collect()} == {"und"}


def test_rows_come_back_in_small_batches():
    rows = pa.array([{"doc_id": i, "text": "na" if i % 2 else "ok"} for i in range(2 * ROWS_BACK + 1)])
    found = list(scored_rows(iter([pa.RecordBatch.from_arrays([rows], ["row"])]), LanguageModel({("a", 0, "na"): 9, ("b", 0, "ok"): 9}), 1))
    assert [len(b) for b in found] == [ROWS_BACK, ROWS_BACK, 1]
    assert [(r["row"]["doc_id"], r["lang_pred"]) for b in found for r in b.to_pylist()] == [(i, "a" if i % 2 else "b") for i in range(len(rows))]


def test_short_texts_of_several_languages_stay(spark):
    rows = [(i, f"taxi {lang}{lang}", None, lang) for i, lang in enumerate(["ka", "lo", "mi", "su"] * 20)]
    docs = docs_of(spark, [*rows, (100, "taxi", None, "ka"), (101, "12 !?", None, "ka")])
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(80), 100}


def test_quality_separates_junk_it_has_not_seen(spark):
    rng = random.Random(6)

    def text(good: bool) -> str:
        n = rng.randint(30, 200)
        if good:
            return ". ".join(" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(9)).capitalize() for _ in range(n // 9))
        return " ".join(rng.choice(["BUY", "$$$", "now!!!", "1234"]) for _ in range(n))

    rows = [(i, text(i % 2 == 0), None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(300)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs_of(spark, [*rows, (1000, None, None, None), (1001, "", None, None)]), labels).collect()}
    assert sum((found[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)) >= 97
    assert 0 <= found[1000] == found[1001] <= 1
    assert {r.score for r in score_quality(docs_of(spark, rows[:4]), labels.where("false")).collect()} == {0.5}


def best_score(model: PieceModel, pieces: dict[bytes, float], word: bytes) -> float:
    """Highest sum over all segmentations, by plain recursion from the left."""
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            best[end] = max(best[end], best[start] + pieces.get(word[start:end], float("-inf")))
    return best[-1]


def test_pieces_are_the_best_segmentation():
    rng = random.Random(8)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(40)} | set("abc▁")
    scored = {w: (i, -rng.random() * 9) for i, w in enumerate(sorted(words))}
    model = PieceModel(scored, range(100, 356))
    by_id, pieces = {i: s for i, s in scored.values()}, {w.encode(): s for w, (_, s) in scored.items()}
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        ids = model.encode_all([text])[0]
        assert sum(by_id[int(i)] for i in ids) == pytest.approx(best_score(model, pieces, f"▁{text}".encode()))
        assert model.decode(ids) == text


def test_texts_come_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = PieceModel.load(os.path.join(folder, "piece_bpe_32k.model"))
    texts = [None, "", " ", "  two  spaces ", "tab\tand\nlines\r\n", "日本語 ñ 👩‍👩‍👧 \x00", "x" * 50_000, "<s> </s> <0x41>"]
    encoded = encode_pieces(docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)]), model)
    found = {r.doc_id: r for r in decode_pieces(encoded, model).collect()}
    assert {i: r.text for i, r in found.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.restored and r.n_pieces == len(r.piece_ids) for r in found.values())


def test_stages_keep_tables_with_other_columns(spark):
    """A map, names with blanks and columns named like the results; signs that are no letters have no language."""
    texts = [(i, "the cat sat on the mat" if i % 2 else "der hund lag auf dem bett", "en" if i % 2 else "de") for i in range(8)] + [(8, "½ ² ①", "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string").withColumns(
        {"lang_pred": F.lit("own"), "a b:c": F.lit(1), "tags": F.create_map(F.lit("k"), F.col("doc_id"))}
    )
    kept = recognised(docs, learn_languages(docs))
    assert kept.columns == docs.columns and {r["lang_pred"] for r in kept.collect()} == {"own"}
    assert {r["doc_id"] for r in kept.collect()} == set(range(8))
    assert {r["lang_pred"] for r in identify_languages(docs, learn_languages(docs)).where("doc_id = 8").collect()} == {"und"}
    found = drop_exact_duplicates(kept).collect()
    assert sorted((r["doc_id"], r["tags"]) for r in found) == [(6, {"k": 6}), (7, {"k": 7})]


def test_models_that_workers_keep_do_not_fill_with_words():
    """A Python worker holds a broadcast model until its next task, so the words of a task must not stay in it."""
    texts = pa.array(["one two three", "four"])
    pieces = PieceModel({p: (i, -1.0) for i, p in enumerate("▁ o n e".split())}, range(4, 260))
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["id", "text"])
    assert [r["restored"] for b in encoded_rows(iter([batch]), pieces) for r in b.to_pylist()] == [True, True]
    languages = LanguageModel({("en", 0, "one"): 3, ("de", 0, "eins"): 3})
    rows = pa.RecordBatch.from_arrays([pa.StructArray.from_arrays([texts], ["text"])], ["row"])
    assert [r["lang_pred"] for b in scored_rows(iter([rows]), languages, 0) for r in b.to_pylist()][0] == "en"
    assert not pieces.seen and not languages.seen
