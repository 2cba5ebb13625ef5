"""Personal data in text: fixed patterns as seeds, then contexts learnt from them.

Seeds are e-mail addresses, IP addresses, payment cards and phone numbers found
by their form. What stands before a seed is a lexical pattern (the two words
before it, or a label such as ``card:``). Spark builds the graph of patterns and
the identifiers (tokens with digits, digit groups written apart, and addresses of
any form) that follow them, and scores it in turns: a
pattern is as reliable as the share of its identifiers already known to be of
one kind, and an identifier is as sure as its best reliable pattern. Identifiers
found that way are added to the seeds; seeds always stay.

Defined cases: NULL and empty texts have no spans; an identifier that overlaps a
seed is no find of its own; digit groups that follow each other are one identifier,
up to the 19 digits of the longest card, but four groups of four end there; repeated rows each get their spans; an identifier
that patterns claim for two kinds gets the surer one, then the first in order;
positions count code points, the end is exclusive; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PART = r"[^\s=:\"'<>,;()]"
#: Four groups of four digits; digit groups joined by spaces, dots, hyphens, slashes or brackets; names around an @ or (at); any token with a digit.
_IDENTIFIER = re.compile(
    rf"(?<!{_PART})[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}(?=[.!?]*(?!{_PART}))"
    rf"|(?P<groups>(?<!{_PART})(?:\+|\((?=[0-9]+\)))?[0-9]++(?:(?:[./-]|\)?[ \xa0]?[(/-]?[ \xa0]?)[0-9]++){{1,8}}(?=[.!?]*(?!{_PART})))"
    rf"|(?P<address>(?<![^\s=:\"'<>,;()\[\]@])[^\s=:\"'<>,;()\[\]@]++(?:@| ?[\[(](?:at|AT)[\])] ?){_PART}+)"
    rf"|(?<!{_PART})(?:(?![0-9]){_PART})*+[0-9]{_PART}*"
)
_SPACE = re.compile(r"[ \xa0]")
MOST_DIGITS = 19
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that a long run of letters is passed over once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def find_seeds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end), in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _patterns(text: str, start: int) -> list[str]:
    """What stands before ``start``: the last two words, and a label if one ends there."""
    before = text[max(0, start - 80) : start].lower().split()
    out = [" ".join(before[-2:])] if len(before) > 1 else []
    if before and before[-1].rstrip("\"'")[-1:] in (":", "="):
        out.append(before[-1])
    return out


def _candidates(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, whether it is an address) of all that may be an identifier."""
    at = 0
    while m := _IDENTIFIER.search(text, at):
        found = m[0]
        if m["groups"]:
            while sum(map(str.isdigit, found)) > MOST_DIGITS and (spaces := list(_SPACE.finditer(found))):
                found = found[: spaces[-1].start()].rstrip(" \xa0(/-")
        at = m.start() + len(found)
        yield m.start(), m.start() + len(found.rstrip(".!?")), bool(m["address"])


def find_identifiers(text: str, seeds: list[tuple[int, int, int]], shortest: int, digits: int) -> list[dict]:
    """Seeds and other identifiers, each with the patterns before it."""
    out = [{"start": s, "end": e, "kind": k, "value": text[s:e][:200], "patterns": _patterns(text, s)} for s, k, e in seeds]
    taken = [(s, e) for s, _, e in seeds]
    rest, last = [], 0
    for start, end in taken:  # digits beside a seed must not be joined with it
        rest += [text[last:start], "x" * (end - max(start, last))]
        last = max(last, end)
    for start, end, address in _candidates("".join([*rest, text[last:]])):
        if end - start < shortest or not address and sum(map(str.isdigit, text[start:end])) < digits:
            continue
        if any(s < end and start < e for s, e in taken):
            continue
        out.append({"start": start, "end": end, "kind": -1, "value": text[start:end][:200], "patterns": _patterns(text, start)})
    return out


def _learn(seen: DataFrame, support: int, reliable: float, turns: int) -> DataFrame:
    """(pattern, kind, trust) of reliable patterns in ``seen`` (pattern, value, kind or -1)."""
    spark = seen.sparkSession
    edges = reliable_checkpoint(spark, seen.groupBy("pattern", "value").agg(F.max("kind").alias("seed")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    sure = edges.where("seed >= 0").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    patterns = None
    for _ in range(turns):
        shares = edges.join(sure, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("mass"), F.count("*").alias("known"))
        patterns = shares.where(F.col("known") >= support).join(sizes, "pattern")
        patterns = patterns.select("pattern", "kind", (F.col("mass") / F.col("n")).alias("trust")).where(F.col("trust") >= reliable)
        patterns = reliable_checkpoint(spark, patterns)
        found = edges.where("seed < 0").join(patterns, "pattern").groupBy("value").agg(F.max(F.struct("trust", -F.col("kind"))).alias("best"))
        found = found.select("value", (-F.col("best").getField("col2")).alias("kind"), F.col("best.trust").alias("trust"))
        sure = edges.where("seed >= 0").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct().unionByName(found)
    return patterns


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    support: int = 5,
    reliable: float = 0.8,
    turns: int = 2,
    shortest: int = 6,
    digits: int = 4,
) -> DataFrame:
    """One row per input row: id and ``spans``, an array of (start, kind number, end, seed) in order.

    A pattern needs ``support`` different known identifiers and a share of
    ``reliable`` of all that follow it.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch.column(1):
                text = t.as_py() or ""
                out.append(find_identifiers(text, find_seeds(text), shortest, digits))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(item))], ["id", "items"])

    items = rows.mapInArrow(find, f"id {kind}, items array<struct<start:int,end:int,kind:int,value:string,patterns:array<string>>>")
    items = reliable_checkpoint(spark, items.withColumn("row", F.monotonically_increasing_id()))
    each = items.select("row", F.explode("items").alias("i")).select("row", "i.*")
    seen = each.select(F.explode("patterns").alias("pattern"), "value", "kind")
    patterns = _learn(seen, support, reliable, turns)
    best = F.row_number().over(Window.partitionBy("row", "start", "end").orderBy(F.desc("trust"), "kind"))
    more = (
        each.where("kind < 0")
        .select("row", "start", "end", F.explode("patterns").alias("pattern"))
        .join(patterns, "pattern")
        .withColumn("best", best)
        .where("best = 1")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end", F.lit(False).alias("seed"))).alias("more"))
    )
    seeds = F.transform(
        F.filter("items", lambda i: i["kind"] >= 0),
        lambda i: F.struct(i["start"].alias("start"), i["kind"].alias("kind"), i["end"].alias("end"), F.lit(True).alias("seed")),
    )
    spans = F.array_sort(F.concat(seeds, F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int,seed:boolean>>"))))
    return items.join(more, "row", "left").select(F.col("id").alias(id_col), spans.alias("spans"))
