"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

Text is written with a leading and spaces turned into the whitespace marker; the
segmentation with the highest sum of piece log scores wins. A character that no
piece covers becomes its UTF-8 bytes. No piece reaches over the start of a word,
so each word is solved once and remembered; all new words of a batch are solved
together, one step of the trie at a time for all of them.

Defined cases: NULL and empty texts have no pieces and decode to the empty text;
ties go to the segmentation whose last piece starts first; a text that itself
holds the whitespace marker decodes with spaces in its place, the one case that
does not come back as it was; very long words are solved like any other; extra
columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MARKER = "▁"


class DoubleArray:
    """Trie over bytes: the child of ``state`` by byte ``c`` is ``base[state] + c`` if ``check`` there names ``state``."""

    def __init__(self, keys: Sequence[bytes]):
        tree: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, key in enumerate(keys):
            node = 0
            for c in key:
                if c not in tree[node]:
                    tree[node][c] = len(tree)
                    tree.append({})
                node = tree[node][c]
            ends[node] = number
        size = 2 * len(tree) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        free, wide, queue = 256, 1, [(0, 0)]  # single children fill the gaps that wide nodes leave
        for node, state in queue:
            children = sorted(tree[node])
            if not children:
                continue
            if len(children) == 1:
                free = taken.index(0, free)
                base = free - children[0]
            else:
                while any(taken[wide + c] for c in children):
                    wide += 1
                base = wide
            if max(base, free) + 1024 > len(taken):
                more = len(taken)
                taken.extend(bytes(more))
                self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
                self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
                self.value = np.concatenate([self.value, np.full(more, -1, np.int32)])
            self.base[state] = base
            for c in children:
                taken[base + c] = 1
                self.check[base + c] = state
                self.value[base + c] = ends.get(tree[node][c], -1)
                queue.append((tree[node][c], base + c))
        self.base = np.append(self.base, np.zeros(256, np.int32))
        self.check = np.append(self.check, np.full(256, -1, np.int32))


class PieceModel:
    """Pieces with log scores; ``byte_ids`` are the ids of the 256 byte pieces."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: Sequence[int], cache_words: int = 500_000):
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("a piece reaches over the start of a word")
        self.ids = np.array([i for i, _ in pieces.values()], np.int32)
        self.scores = np.array([s for _, s in pieces.values()])
        self.trie = DoubleArray([p.encode() for p in pieces])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.fallback = float(self.scores.min()) - 10
        self.alone = {p.encode() for p in pieces if len(p) == 1}
        size = 1 + max(int(self.ids.max()), max(byte_ids))
        self.texts = [b""] * size
        for p, (i, _) in pieces.items():
            self.texts[i] = p.replace(MARKER, " ").encode()
        for b, i in enumerate(byte_ids):
            self.texts[i] = bytes([b])
        line = "" if any("\n" in p for p in pieces) else r"\n"
        self.words = re.compile((line and r"\n|") + f"{MARKER}+[^{MARKER}{line}]*|[^{MARKER}{line}]+")
        self.cache_words = cache_words
        self._reset()

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """From a SentencePiece model file.

        A vocabulary of merges holds ranks in place of log scores; these become
        the log frequencies that Zipf's law gives to the ranks.
        """
        import sentencepiece

        with open(path, "rb") as file:
            source = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = source.get_piece_size()
        plain = [i for i in range(size) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        scores = np.array([source.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            ranks = 1 - scores + scores.max()
            scores = -np.log(ranks) - np.log((1 / ranks).sum())
        pieces = {source.id_to_piece(i): (i, float(s)) for i, s in zip(plain, scores, strict=True)}
        return cls(pieces, [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _reset(self) -> None:
        self.seen: dict[str, int] = {}
        self.starts, self.flat, self.used = np.zeros(self.cache_words + 1, np.int64), np.zeros(4 * self.cache_words, np.int32), 0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("seen", "starts", "flat", "used")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._reset()

    def solve(self, words: list[bytes]) -> list[np.ndarray]:
        """Best pieces of every word; words of like length are solved together."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
        first = 0
        while first < len(order):
            longest, last = max(16, 2 * len(words[order[first]])), first
            while last < len(order) and len(words[order[last]]) <= longest and (last - first) * longest < 2_000_000:
                last += 1
            for i, ids in zip(order[first:last], self._solve([words[i] for i in order[first:last]]), strict=True):
                out[i] = ids
            first = last
        return out

    def _solve(self, words: list[bytes]) -> list[np.ndarray]:
        trie, n = self.trie, len(words)
        sizes = np.fromiter(map(len, words), np.int64, n)
        width = int(sizes.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        best = np.full((width + 1, n), -np.inf)
        best[0] = 0
        came, piece = np.zeros((width + 1, n), np.int32), np.full((width + 1, n), -1, np.int32)
        for i in range(width):
            rows = np.flatnonzero((sizes > i) & (best[i] > -np.inf))
            state, at, covered = np.zeros(len(rows), np.int32), i, np.zeros(n, bool)
            begun = rows
            lead = text[begun, i]
            length = np.where(lead < 0x80, 1, np.where(lead < 0xE0, 2, np.where(lead < 0xF0, 3, 4)))
            span = np.zeros(n, np.int64)
            span[begun] = np.minimum(length, sizes[begun] - i)
            while len(rows):
                to = trie.base[state] + text[rows, at]
                ok = trie.check[to] == state
                rows, state, at = rows[ok], to[ok], at + 1
                number = trie.value[state]
                hit = number >= 0
                if hit.any():
                    ends, ids = rows[hit], number[hit]
                    covered[ends[span[ends] == at - i]] = True
                    score = best[i, ends] + self.scores[ids]
                    up = score > best[at, ends]
                    ends, ids = ends[up], ids[up]
                    best[at, ends], came[at, ends], piece[at, ends] = score[up], i, ids
                inside = sizes[rows] > at
                rows, state = rows[inside], state[inside]
            bare = begun[~covered[begun]]  # no piece for this character alone: its bytes
            to = i + span[bare]
            score = best[i, bare] + self.fallback
            up = score > best[to, bare]
            best[to[up], bare[up]], came[to[up], bare[up]], piece[to[up], bare[up]] = score[up], i, -1
        found: list[list[np.ndarray]] = []
        at, rows, steps = sizes.copy(), np.flatnonzero(sizes), []
        while len(rows):
            start, number = came[at[rows], rows], piece[at[rows], rows]
            steps.append((rows, number, start, at[rows]))
            at[rows] = start
            rows = rows[start > 0]
        counts = np.zeros(n, np.int64)
        for rows, number, start, end in steps:
            counts[rows] += np.where(number >= 0, 1, end - start)
        place = np.cumsum(counts)
        flat, ends = np.zeros(int(place[-1]) if n else 0, np.int32), place.copy()
        for rows, number, start, end in steps:
            whole = number >= 0
            ends[rows[whole]] -= 1
            flat[ends[rows[whole]]] = self.ids[number[whole]]
            for r, s, e in zip(rows[~whole], start[~whole], end[~whole], strict=True):
                ends[r] -= e - s
                flat[ends[r] : ends[r] + e - s] = self.byte_ids[text[r, s:e]]
        found = np.split(flat, place[:-1]) if n else []
        return found

    def _remember(self, words: list[str]) -> None:
        solved = self.solve([w.encode("utf-8", "replace") for w in words])
        sizes = np.fromiter(map(len, solved), np.int64, len(solved))
        first, total = len(self.seen), int(sizes.sum())
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat[: self.used], np.zeros(self.used + total, np.int32)])
        self.flat[self.used : self.used + total] = np.concatenate(solved)
        self.starts[first + 1 : first + 1 + len(words)] = self.used + np.cumsum(sizes)
        self.used += total
        self.seen.update(zip(words, range(first, first + len(words)), strict=True))

    def encode_all(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece ids of whole texts; their new words are solved together."""
        split = [self.words.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        new = set().union(*split).difference(self.seen)
        if len(self.seen) + len(new) > self.cache_words:
            if len(texts) > 1:  # halves have fewer words at once
                half = len(texts) // 2
                return self.encode_all(texts[:half]) + self.encode_all(texts[half:])
            self._reset()
            new = set(split[0])
            self.starts = np.zeros(max(self.cache_words, len(new)) + 1, np.int64)
        if new:
            self._remember(sorted(new))
        return [self._look_up(words) for words in split]

    def _look_up(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int32)
        at = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        start, size = self.starts[at], self.starts[at + 1] - self.starts[at]
        shift = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return self.flat[shift + np.arange(len(shift))]

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text of piece ids: markers become spaces, byte pieces join to characters, the leading space goes."""
        raw = b"".join(map(self.texts.__getitem__, ids.tolist() if isinstance(ids, np.ndarray) else ids))
        return raw.decode("utf-8", "replace")[1:] if raw[:1] == b" " else raw.decode("utf-8", "replace")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_rows(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    """(id, piece_ids, n_pieces, restored) from batches of ids and texts.

    Words are remembered in a copy that shares the tables of ``model``: Python workers keep
    a broadcast model while they wait for their next task, and should not keep the words.
    """
    names = ["id", "piece_ids", "n_pieces", "restored"]
    own = copy(model)
    for batch in batches:
        for first in range(0, len(batch), 200):
            part = batch.slice(first, 200)
            texts = [t.as_py() or "" for t in part.column(1)]
            ids = own.encode_all(texts)
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            same = pa.array([own.decode(i) == t for i, t in zip(ids, texts, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(sizes), same], names)
        pa.default_memory_pool().release_unused()


def encode_pieces(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece_ids, n_pieces, restored) per row; ``restored``: decoding the ids gives the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_rows(batches, shared.value)

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, piece_ids array<int>, n_pieces int, restored boolean")
    return encoded.withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: PieceModel, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` plus ``text``, decoded from the piece ids; NULL ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    from pyspark.sql import functions as F

    rows = encoded.select(F.struct("*").alias("row"), encoded[ids_col].alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([shared.value.decode(ids.as_py() or []) for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["row", "text"])

    return rows.mapInArrow(decode, f"row {rows.schema['row'].dataType.simpleString()}, text string").select("row.*", "text")
