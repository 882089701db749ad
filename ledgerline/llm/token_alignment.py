"""Alignment of two tokenizers over the same texts: which tokens of one stand where tokens of the other do.

One tokenizer is a byte-level BPE, the other a SentencePiece model. The bytes of a text's tokens, one after
the other, are the text again, so the lengths of the tokens tell where each ends, also inside a character.
Bytes where tokens of both end cut the tokens into groups. Tokens of one group are linked.

Neither tokenizer joins a space to what stands before it. So each batch of texts is cut at single
spaces, and every different word is tokenized once. The links of each text are then written to the
shared folder, counted over all texts, and looked up.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ledgerline.llm.texts import ROWS_AT_ONCE
from ledgerline.session import work_path

#: Words that are tokenized in one call, and characters whose words are gathered before that.
WORDS_AT_ONCE, CHARACTERS_AT_ONCE = 1024, 8_000_000
#: Pairs whose counts are sent to every executor; the counts of rarer pairs are joined.
SENT_PAIRS = 4_000_000

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes as: printable ones as themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Words:
    """What is known of each of some words, in arrays; the links of word ``i`` start at ``link_at[i]``."""

    sound: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    written: list[str]
    links: np.ndarray
    link_at: np.ndarray


class Aligner:
    """Both tokenizers, and the bytes of all their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        of = _byte_characters()
        self.a_bytes = [bytes(of[c] for c in self.a.id_to_token(i) or "" if c in of) for i in range(self.a.get_vocab_size())]
        named = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(named)]
        self.sizes = [np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes)]
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.lengths = np.array([len(x) for x in self.written])

    def line(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and ends of the tokens of a space and ``text``; None if the tokens' bytes are not the text's."""
        spaced = " " + text
        raw = spaced.encode()
        a_ids = self.a.encode(spaced, add_special_tokens=False).ids
        b_ids = self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != raw or b"".join(map(self.b_bytes.__getitem__, b_ids)) != raw:
            return None
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        return a_ids, np.cumsum(self.sizes[0][a_ids]), b_ids, np.cumsum(self.sizes[1][b_ids])

    def words(self, words: Sequence[str]) -> Words:
        """Align each word, as it stands after a space. Words with bytes that a tokenizer changes are unsound."""
        parts, sound = [], np.ones(len(words), bool)
        open_ends = [i for i, w in enumerate(words) if not w or w[-1].isspace()]  # what follows would change their tokens
        alone = set(open_ends)
        joined = [i for i in range(len(words)) if i not in alone]
        lines = [joined[k : k + WORDS_AT_ONCE] for k in range(0, len(joined), WORDS_AT_ONCE)] + [[i] for i in open_ends]
        while lines:
            line = lines.pop()
            found = self.line(" ".join([words[i] for i in line]))
            if found is None and len(line) > 1:
                half = len(line) // 2
                lines += [line[:half], line[half:]]
            elif found is None:
                sound[line] = False
            else:
                ends = np.cumsum([len(words[i].encode()) + 1 for i in line])
                parts.append((np.array(line), ends, *found))
        return self._gathered(parts, sound)

    def _gathered(self, parts: list[tuple], sound: np.ndarray) -> Words:
        """Groups, links and the written form of every word, from the aligned lines."""
        n = len(sound)
        counts = np.zeros((3, n), np.int64)
        n_links, written, links, order = np.zeros(n, np.int64), [""] * n, [], []
        for line, word_ends, a_ids, a_ends, b_ids, b_ends in parts:
            cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
            if not np.isin(word_ends, cuts).all():
                raise ValueError("a token joins a space to the character before it")
            a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
            word = np.searchsorted(word_ends, cuts)  # of each group
            for k, of in enumerate((word[a_group], word[b_group], word)):
                counts[k, line] = np.bincount(of, minlength=len(line))
            in_a, in_b = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
            times = in_b[a_group]
            first = (np.cumsum(in_b) - in_b)[a_group]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            links.append(np.repeat(a_ids, times) * len(self.b_bytes) + b_ids[np.repeat(first, times) + nth])
            n_links[line] = np.bincount(word, in_a * in_b, len(line)).astype(np.int64)
            order.append(line)

            side = np.concatenate([2 * a_group, 2 * b_group + 1])
            placed = np.argsort(side, kind="stable")
            side, ids = side[placed], np.concatenate([a_ids, b_ids])[placed]
            following = np.append(side[1:], side[-1] + 1)
            mark = np.where(side == following, 0, np.where(side % 2 == 0, 1, 2))
            shown = mark * (len(self.written) // 3) + ids
            text = "".join([self.written[i] for i in shown.tolist()])
            upto = np.cumsum(np.bincount(word[side // 2], self.lengths[shown], len(line)).astype(np.int64)).tolist()
            for i, start, end in zip(line.tolist(), [0, *upto], upto, strict=False):
                written[i] = text[start:end]
        order = np.concatenate(order) if order else np.zeros(0, np.int64)
        at = np.zeros(n, np.int64)
        at[order] = np.cumsum(n_links[order]) - n_links[order]
        return Words(sound, *counts, written, np.concatenate(links) if links else order, np.stack([at, n_links]))


def _measured(aligner: Aligner, texts: list[str | None]) -> Iterator[tuple]:
    """Of each text: its counts, the hash of its groups, and its different links with how often each occurs."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    cut = [list(map(numbers.__getitem__, _BETWEEN_WORDS.split(t))) if t else [] for t in texts]
    known = aligner.words(list(numbers))
    for ids in cut:
        if not ids or not known.sound[ids].all():
            yield 0, 0, 0, 0, "", [], []
            continue
        written = "".join([known.written[i] for i in ids])[:-1]
        words, times = np.unique(ids, return_counts=True)
        at, n = known.link_at[:, words]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        pairs, back = np.unique(known.links[np.repeat(at, n) + inside], return_inverse=True)
        often = np.bincount(back, np.repeat(times, n)).astype(np.int64)
        sums = (int(x[words] @ times) for x in (known.n_a, known.n_b, known.n_groups))
        yield *sums, int(often.sum()), hashlib.sha256(written.encode()).hexdigest(), pairs, often


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of about ``CHARACTERS_AT_ONCE``, so that a word is tokenized once in each."""
    for batch in batches:
        start = size = 0
        for end in range(ROWS_AT_ONCE, batch.num_rows + ROWS_AT_ONCE, ROWS_AT_ONCE):
            size += batch.slice(end - ROWS_AT_ONCE, ROWS_AT_ONCE).column(1).nbytes
            if size >= CHARACTERS_AT_ONCE or end >= batch.num_rows:
                yield batch.slice(start, end - start)
                start, size = end, 0


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def link_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, the counts and ``groups_sha256`` of every text, with its different links in ``pairs`` and ``times``.

    A pair is the first token's id times the size of the second vocabulary, plus the second token's id.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    subject = docs.select(docs[id_col], docs[text_col].alias("_text"))
    schema = StructType(
        [
            subject.schema[0],
            *[StructField(c, LongType()) for c in _COUNTS],
            StructField("groups_sha256", StringType()),
            StructField("pairs", ArrayType(LongType())),
            StructField("times", ArrayType(IntegerType())),
        ]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for part in _pieces(batches):
            measured = zip(*_measured(aligner, part.column(1).to_pylist()), strict=True)
            columns = [pa.array(v, f.type) for v, f in zip(measured, list(arrow)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return subject.mapInArrow(run, schema)


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    pieces_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sent_pairs: int = SENT_PAIRS,
) -> DataFrame:
    """How the tokens of two vocabularies align in every whole text, and how common its links are.

    Returns ``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one row per row of
    ``docs``. A pair of token ids counts once for each text that links it. ``count_sum`` adds these
    counts over the links of a text, and ``n_best`` counts the links whose pair is the most common one of
    its first token, ties included. The hash is that of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have zeros and an
    empty hash. Repeated rows count as texts of their own; an empty table gives an empty result; other
    columns are ignored. The ``sent_pairs`` most common pairs at most are sent to every executor. The rest
    is joined, so the result doesn't depend on the limit.
    """
    spark = docs.sparkSession
    path = work_path(spark, "alignment")
    linked = link_tokens(docs, byte_level_path, pieces_path, id_col, text_col)
    linked.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/links")
    stored = spark.read.parquet(f"{path}/links")

    size = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    counted = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.floor(F.col("pair") / size)
    highest = Window.partitionBy(first)
    counted.withColumn("best", F.col("n") == F.max("n").over(highest)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    least = _least_count(counts, sent_pairs)
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    sent = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    looked_up = _look_up(stored, sent)
    rare = (
        looked_up.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("_row", "link.*")
        .join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair"))
        .groupBy("_row")
        .agg(F.sum(F.col("times") * F.col("n")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"))
    )
    whole = looked_up.join(rare, "_row", "left") if least > 1 else looked_up.withColumns({"_sum": F.lit(0), "_best": F.lit(0)})
    texts = stored.select("_row", id_col, *_COUNTS, "groups_sha256")
    return texts.join(whole, "_row").select(
        id_col,
        *_COUNTS,
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count such that at most ``most`` pairs have it or a higher one."""
    above = F.sum("pairs").over(Window.orderBy(F.desc("n")))
    steps = counts.groupBy("n").agg(F.count("*").alias("pairs")).withColumn("above", above)
    too_many = steps.where(F.col("above") > most).agg(F.max("n")).first()[0]
    return 1 if too_many is None else too_many + 1


def _look_up(stored: DataFrame, sent) -> DataFrame:
    """Sums over the links whose counts were sent, and the other links, by ``_row``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch in batches:
            rows = []
            for row, pairs, times in zip(*[batch.column(i) for i in range(3)], strict=True):
                pairs, times = pairs.values.to_numpy(), times.values.to_numpy().astype(np.int64)
                at = np.searchsorted(pair, pairs)
                known = np.zeros(len(pairs), bool)
                inside = at < len(pair)
                known[inside] = pair[at[inside]] == pairs[inside]
                at, often = at[known], times[known]
                rows.append((row.as_py(), int(n[at] @ often), int(best[at] @ often), pairs[~known], times[~known]))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ["_row", "count_sum", "n_best", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, kinds, strict=True)], names)

    fields = "_row long, count_sum long, n_best long, pairs array<long>, times array<long>"
    return stored.select("_row", "pairs", "times").mapInArrow(run, fields)
