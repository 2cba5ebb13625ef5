"""Archives, vector search and personal data against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from stepwise.llm.personal_data import find_personal_data
from stepwise.llm.vector_search import top_k
from stepwise.llm.warc import read_records, seek_table, write_archives


def test_pages_come_back_from_their_archives(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u\r\nX: y", "\r\n\r\n" + "z" * 300_000)]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    index = write_archives(rows, frame_bytes=2000)
    found = {r.page_id: r for r in read_records(index).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert page_id == 1 or bytes(r.payload) == payload
    places = {(r.path, r.frame): (r.frame_start, r.frame_bytes) for r in index.collect()}
    for (path, frame), place in places.items():
        assert seek_table(path)[frame][:2] == place
    assert write_archives(rows.where("false")).collect() == []


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist(), 0) for i in range(400)]
    rows += [(400, None, 0), (410, [None] * 6, 0), (420, [float("nan")] * 6, 0), (430, [], 0), (440, [1.0], 0), (None, [1.0] * 6, 0)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>, block int").repartition(3), F.col("vec_id") % 10 == 0)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect())
    expected = []
    for i, q, _ in rows[:400:10]:
        best = sorted((-float(np.dot(q, v)), j) for j, v, _ in rows[:400] if j != i)[:5]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert got == expected


def test_contexts_find_identifiers_without_a_known_form(spark):
    """All identifiers are made up for the test."""
    rng = random.Random(5)
    rows = [(i, f"please call us: +49 30 {rng.randrange(10**6, 10**7)} today {i}", "x") for i in range(40)]
    rows += [(100, "please call us: 030-5551234 today", "x"), (101, "room 030-5551234", "x"), (102, None, "x"), (103, "", "x")]
    rows += [(104, "a@b.co, 300.1.1.1 10.0.0.1, 4111 1111 1111 1111", "x")]
    found = {r.doc_id: [(s.start, s.end, s.kind, s.seed) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()}
    assert all(len(found[i]) == 1 and found[i][0][2:] == (3, True) for i in range(40))
    assert found[100] == [(16, 27, 3, False)]
    assert found[101] == found[102] == found[103] == []
    assert [s[2] for s in found[104]] == [0, 1, 2]


def test_contexts_find_spaced_numbers_and_addresses_without_digits(spark):
    """All identifiers are made up for the test."""
    rng = random.Random(6)
    learnt = [f"please call us: +49 30 {rng.randrange(10**6, 10**7)} or write to: {''.join(rng.choices('abcdef', k=9))}@example.org" for _ in range(40)]
    expected = [
        ("please call us: ", "030 555 1234", " today", 3),
        ("please call us: ", "(030) 555-1234", ".", 3),
        ("please call us: ", "030.555.1234", "", 3),
        ("please call us: ", "4111 1111 1111 1112", " 20 times", 3),
        ("please call us: ", "030 555 1234", " 10.0.0.1", 3),
        ("or write to: ", "someone@localhost", ".", 0),
        ("or write to: ", "some.one [at] example.org", " now", 0),
    ]
    rows = [*enumerate(learnt), *((100 + i, a + b + c) for i, (a, b, c, _) in enumerate(expected)), (200, "room 030 555 1234")]
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if not s.seed] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[100 + i] for i in range(len(expected))} == {i: [(len(a), len(a + b), kind)] for i, (a, b, _, kind) in enumerate(expected)}
    assert found[200] == []
