"""Words of a text as 64-bit hashes, and counts of hashed terms over all blocks of a corpus.

Text is read as UTF-8 with A-Z in lower case; words are what stands between
spaces, tabs and line breaks. Hashes agree between processes and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Words that a process remembers, at about 200 bytes each.
REMEMBERED = 500_000
#: (term, block) pairs that one task adds up, at 16 bytes each while it works.
TERMS_PER_TASK = 1_000_000


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


class WordHashes(dict):
    """64-bit hash of every word asked for; starts anew when it has grown too large."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def folded(terms: np.ndarray, parts: int) -> np.ndarray:
    """Part of each term in the upper half, its lower 32 bits below: as distinct as the number of terms needs."""
    return part_of(terms, parts).astype(np.uint64) << np.uint64(32) | (terms & np.uint64(0xFFFFFFFF))


def part_of(terms: np.ndarray, parts: int) -> np.ndarray:
    return ((terms >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def parts_for(terms: int) -> int:
    """Parts among which ``terms`` terms are added up."""
    return 12 + terms // TERMS_PER_TASK


def corpus_counts(requests: DataFrame, parts: int, least: int = 0, fold: bool = False, endings: int = 0) -> DataFrame:
    """(block, terms, totals): what the terms of each block sum to over all blocks.

    ``requests`` has (block long, terms binary, counts binary): the terms of a
    block as 64-bit numbers, each once, and their counts in it as 32-bit numbers.
    A frequent term is one entry for each block, however many texts have it. A
    block gets an answer from each part, without terms whose total is below
    ``least``; with ``fold``, terms come back as ``folded`` makes them. With
    ``endings``, a power of two, block -1 has for each part how many different terms
    with a total above 0 have each remainder by it, then what these sum to.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, terms, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, n = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.uint32)
                part = part_of(found, parts)
                order = np.argsort(part, kind="stable")
                own, starts = np.unique(part[order], return_index=True)
                found, n = found[order].astype(np.uint32 if fold else np.uint64), n[order]
                ends = [*starts[1:], len(part)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(own, pa.int64()),
                        "block": pa.array([block] * len(own), pa.int64()),
                        "terms": pa.array([found[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                        "counts": pa.array([n[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    }
                )

    def add(key: tuple, table: pa.Table) -> pa.Table:
        terms, counts = (table.column(c).to_pylist() for c in ("terms", "counts"))
        sizes = [len(n) // 4 for n in counts]
        asked, n = np.frombuffer(b"".join(terms), np.uint32 if fold else np.uint64), np.frombuffer(b"".join(counts), np.uint32)
        distinct, place = np.unique(asked, return_inverse=True)
        total = np.bincount(place, n, len(distinct)).astype(np.int64)
        ends = (distinct & (max(endings, 1) - 1)).astype(np.int64)
        ends = np.concatenate([np.bincount(ends[total > 0], minlength=endings), np.bincount(ends, total, endings)]).astype(np.int64)[: 2 * endings]
        total = total[place]
        if fold:
            asked = asked | np.uint64(key[0].as_py() << 32)
        out_terms, out_totals, start = [b""], [ends.tobytes()], 0
        for size in sizes:
            keep = total[start : start + size] >= least
            out_terms.append(asked[start : start + size][keep].tobytes())
            out_totals.append(total[start : start + size][keep].tobytes())
            start += size
        blocks = pa.array([-1, *table.column("block").to_pylist()], pa.int64())
        return pa.table({"block": blocks, "terms": pa.array(out_terms, pa.binary()), "totals": pa.array(out_totals, pa.binary())})

    dealt = requests.select("block", "terms", "counts").mapInArrow(deal, "part long, block long, terms binary, counts binary")
    found = dealt.repartition(parts, "part").groupBy("part").applyInArrow(add, "block long, terms binary, totals binary")
    return found.where("octet_length(totals) > 0")


def joined_counts(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted terms and totals of one block from the answers of all parts."""
    terms = np.frombuffer(b"".join(answers.column("terms").to_pylist()), np.uint64)
    totals = np.frombuffer(b"".join(answers.column("totals").to_pylist()), np.int64)
    order = np.argsort(terms)
    return terms[order], totals[order]
