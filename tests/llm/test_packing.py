"""Packing: nothing lost, no sequence overfull, as few sequences as an exhaustive search finds."""

from __future__ import annotations

import functools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stepwise.llm.packing import TokenIds, complete_bins, least_sequences, pack_documents, packed_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every sequence for every piece."""
    lengths = sorted(lengths, reverse=True)

    @functools.cache
    def place(at: int, rooms: tuple[int, ...]) -> int:
        if at == len(lengths):
            return len(rooms)
        options = [place(at + 1, tuple(sorted((*rooms, capacity - lengths[at]))))]
        for i, room in enumerate(rooms):
            if room >= lengths[at] and room not in rooms[:i]:
                options.append(place(at + 1, tuple(sorted((*rooms[:i], room - lengths[at], *rooms[i + 1 :])))))
        return min(options)

    return place(0, ())


def test_search_finds_the_fewest_sequences():
    rng, above = random.Random(3), 0
    for _ in range(150):
        capacity = rng.choice([10, 16, 30])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 10))]
        counts = [lengths.count(n) for n in range(capacity + 1)]
        found = complete_bins(counts, capacity)
        placed = [n for filling, times in found for n in filling.elements() for _ in range(times)]
        assert sorted(placed) == sorted(lengths)
        assert all(sum(filling.elements()) <= capacity for filling, _ in found)
        best, number = fewest(lengths, capacity), sum(times for _, times in found)
        assert least_sequences(counts, capacity) <= best <= number
        above += number - best
    assert above == 0


def test_ids_are_those_of_the_tokenizers_library():
    """Random strings of letters, signs, white space and an end marker."""
    rng, signs = random.Random(1), [*"ab'st 1,!\n\t \x1c\x85\xa0é汉🙂\r", "  ", "'ll", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(3000)]
    own, library = TokenIds(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert own.of(text).tolist() == ids.ids


def test_pieces_join_to_their_documents_and_sequences_have_no_gaps(spark):
    """Made-up texts: empty, NULL, repeated and long ones, with clashing columns."""
    rng = random.Random(2)
    texts = [None, "", "a", "a", "word " * 500, *(" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(20))) for _ in range(80))]
    docs = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, task string").repartition(3)
    packed = pack_documents(docs, VOCABULARY, capacity=64, keep_ids=True)
    library = Tokenizer.from_file(VOCABULARY)
    expected = sorted((i // 2, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in enumerate(texts))
    by_sequence, starts = defaultdict(list), []
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        starts.append((r["doc_id"], r["piece"], r["start"], ids))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(len(ids) for *_, ids in starts) == sum(len(ids) for _, ids in expected)
    whole = {tuple(ids) for _, ids in expected if len(ids) <= 64}
    assert whole == {tuple(ids) for _, piece, start, ids in starts if piece == 0 and ids[-1] == 2}
    cut = sorted((start, ids) for _, piece, start, ids in starts if piece or ids[-1] != 2)  # pieces of the only long document
    (long_one,) = (ids for _, ids in expected if len(ids) > 64)
    assert [i for start, ids in cut for i in ids] == long_one and [start for start, _ in cut[1:]] == list(range(len(cut[0][1]), len(long_one), 64))
    sequences = packed_sequences(packed).collect()
    assert {len(s["ids"]) // 4 for s in sequences} <= set(range(1, 65)) and len(sequences) == len(by_sequence)
    assert sum(len(s["documents"]) for s in sequences) == len(starts)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).collect() == []
