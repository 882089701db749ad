"""Passages of benchmark texts inside training texts, found by one scan with an Aho-Corasick automaton.

The automaton holds every window of 13 consecutive words of the benchmark items, with words
numbered by the benchmark's own vocabulary. Texts are normalised byte for byte, so the position of
a word in the normalised text is its position in the original.
"""

from __future__ import annotations

import hashlib
import math
import re
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerline.llm.texts import per_text, rows_where

#: Lower-case ASCII letters, digits and everything beyond ASCII make words; the rest separates them.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")

#: Benchmark text held by one automaton, which takes about 150 times as much memory; more text is scanned
#: for in further passes.
BLOCK_BYTES = 1 << 20
_PASSAGES = "array<struct<start: bigint, end: bigint, first: bigint, last: bigint>>"


class Passages:
    """An automaton over the word windows of benchmark items, given as ``(item_id, text)``."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = 13):
        self.number: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[start : start + window]), set()).update([str(item)] if item is not None else [])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in windows.items():
            self.automaton.add_word(key, (len(key), found))
        self.any = bool(windows)
        if self.any:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Ranges of words inside windows, in order and without overlap, and the items they come from."""
        ranges: list[list[int]] = []
        items: set[str] = set()
        if words and self.any:
            numbers = tuple(map(self.number.get, words, repeat(0)))
            for last, (length, found) in self.automaton.iter(numbers):
                start, end = last + 1 - length, last + 1
                items |= found
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append([start, end])
        return ranges, items


def words_of(text: str | bytes | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_NORMAL).split()


def original_spans(text: bytes, ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Ranges of words as ranges of characters of the original text."""
    if not ranges:
        return []
    at = [m.span() for m in _WORD.finditer(text.translate(_NORMAL))]
    spans, before, characters = [], 0, 0
    for first, end in ranges:
        start, stop = at[first][0], at[end - 1][1]
        characters += len(text[before:start].decode())
        length = len(text[start:stop].decode())
        spans.append((characters, characters + length))
        characters, before = characters + length, stop
    return spans


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about ``block_bytes`` of text; items with equal texts are spread by their ids."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    items = benchmark.select(item_col, text_col)
    return [items.where(F.pmod(F.xxhash64(item_col, text_col), F.lit(n)) == k) for k in range(n)]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Words of every whole text that lie in a passage of the benchmark.

    A passage is a window of ``window`` consecutive words of an item, or all words of a shorter item.
    Returns ``id_col, n_words, n_hit, n_items, items_sha256, contaminated, passages``, one row per row
    of ``docs``; ``passages`` are the hit ranges in characters of the original text. A text is
    contaminated if a twentieth of its words or more are hit.

    Null texts have no words. An item without an id still makes words hit, but is not counted. Repeated
    items count once. Repeated documents and null ids stay; empty tables are fine; other columns are
    ignored. A benchmark larger than ``block_bytes`` is looked for in several passes, which are joined
    by id and text; the result is the same.
    """
    blocks = _blocks(benchmark, item_col, item_text_col, block_bytes)
    if len(blocks) == 1:
        found = _scan(docs, [id_col], text_col, blocks[0], window)
    else:
        keyed = docs.select(docs[id_col], docs[text_col], F.xxhash64(docs[text_col]).alias("_hash"))
        scans = [_scan(keyed, [id_col, "_hash"], text_col, block, window) for block in blocks]
        hits = scans[0].where(F.size("hits") > 0)
        for scan in scans[1:]:
            hits = hits.unionByName(scan.where(F.size("hits") > 0))
        merged = hits.groupBy(F.col(id_col).alias("_id"), F.col("_hash").alias("_h")).agg(
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("all_hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("all_items"),
            _joined(F.array_sort(F.flatten(F.collect_list("passages")))).alias("all_passages"),
        )
        none = F.array().cast("array<string>")
        found = scans[0].join(merged, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_h")), "left").select(
            id_col,
            "n_words",
            F.coalesce("all_hits", "hits").alias("hits"),
            F.coalesce("all_items", none).alias("items"),
            F.coalesce("all_passages", "passages").alias("passages"),
        )
    n_hit = F.size("hits").cast("long")
    return found.select(
        id_col,
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.transform("passages", lambda p: F.struct(p["start"], p["end"])).alias("passages"),
    )


def _joined(passages: Column) -> Column:
    """Sorted passages, with those that overlap or follow each other word by word made one."""

    def add(done: Column, p: Column) -> Column:
        last, rest = F.element_at(done, -1), F.slice(done, 1, F.size(done) - 1)
        both = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], p["end"]).alias("end"),
            last["first"].alias("first"),
            F.greatest(last["last"], p["last"]).alias("last"),
        )
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= p["first"])
        return F.when(joins, F.concat(rest, F.array(both))).otherwise(F.concat(done, F.array(p)))

    return F.aggregate(passages, F.array().cast(_PASSAGES), add)


def _once(shared, window: int) -> Passages:
    """The automaton for broadcast items, built by the first task of a worker that needs it and kept for the others."""
    known = shared.value
    if "passages" not in known:
        known["passages"] = Passages(known.pop("items"), window)
    return known["passages"]


def _scan(docs: DataFrame, keys: list[str], text_col: str, items: DataFrame, window: int) -> DataFrame:
    """Word count, places of hit words, items and original ranges, for one block of the benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast({"items": [tuple(r) for r in items.distinct().collect()]})  # one block

    def measure():
        passages = _once(shared, window)

        def of_text(text: bytes | None) -> tuple:
            words = words_of(text)
            ranges, found = passages.find(words)
            hits = [i for start, end in ranges for i in range(start, end)]
            spans = original_spans(text or b"", ranges)
            placed = [{"start": s, "end": e, "first": a, "last": b} for (s, e), (a, b) in zip(spans, ranges, strict=True)]
            return len(words), hits, list(found), placed

        return of_text

    span = StructType([StructField(c, LongType()) for c in ("start", "end", "first", "last")])
    fields = StructType(
        [
            StructField("n_words", LongType()),
            StructField("hits", ArrayType(LongType())),
            StructField("items", ArrayType(StringType())),
            StructField("passages", ArrayType(span)),
        ]
    )
    return per_text(docs, keys, text_col, measure, fields, raw=True)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_contamination`` calls clean.

    Null and empty texts are clean. Without a benchmark all rows stay.
    """
    blocks = _blocks(benchmark, "item_id", "text", BLOCK_BYTES)
    if len(blocks) > 1:
        hashed = F.xxhash64(docs[text_col])
        keyed = docs.select(hashed.alias("_id"), docs[text_col].alias("_text"))
        dirty = find_contamination(keyed, benchmark, window, "_id", "_text").where("contaminated").select("_id").distinct()
        unused = "_" * (1 + max(map(len, docs.columns)))  # no column of docs has this name
        return docs.join(dirty.toDF(unused), hashed == F.col(unused), "left_anti")
    shared = docs.sparkSession.sparkContext.broadcast({"items": [tuple(r) for r in blocks[0].distinct().collect()]})  # one block

    def judge():
        passages = _once(shared, window)

        def clean(text: bytes | None) -> bool:
            words = words_of(text)
            hit = sum(end - start for start, end in passages.find(words)[0])
            return not hit or 20 * hit < len(words)

        return clean

    return rows_where(docs, text_col, judge, raw=True)
