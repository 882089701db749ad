"""Log-probabilities of texts under a word bigram model with deleted interpolation.

The chance of a word mixes three estimates: equal chances for all words, the word's share of all
words, and its share of the words that follow the word before it. The mixture weights depend on how
often that word before occurs. Expectation-maximisation learns them on a tenth of the training
documents, each with its own words deleted from the counts.

Counts of all words and pairs are too large for one machine. So texts are gathered into blocks, and
each block asks for the counts of its distinct words and pairs, by 64-bit hash. The questions are
dealt out by hash, added up where they meet, and the totals return to the blocks that asked. A
frequent word costs one entry per block, wherever it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from ledgerline.llm.texts import as_bytes, slices
from ledgerline.session import work_path

#: The token that ends a text, and that comes before its first word.
END = b"\n"
END_HASH = np.uint64(xxhash.xxh64_intdigest(END))
#: Bytes of text in a block, and behind each share of the questions.
BLOCK_BYTES, SHARE_BYTES = 6 << 20, 10 << 20
#: One training document in this many is held out to learn the weights.
HELD_OUT_PART = 10
#: Steps in which the logarithms of the estimates are counted for learning, and the mark of a zero.
STEP, ZERO = 0.2, -(1 << 20)
ROUNDS = 60


def in_training(id_col: Column) -> Column:
    """Whether the model may learn from a document: the CRC-32 of its id, as text, leaves no 2 when divided by 7."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % 7 != 2


def _gather(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents: their ids, whether they train, and their lower-case words as one compressed text."""
    learns = in_training(docs[id_col])
    tuning = learns & (F.pmod(F.xxhash64(docs[id_col]), F.lit(HELD_OUT_PART)) == 0)
    rows = docs.select(docs[id_col].alias("id"), learns.alias("learns"), tuning.alias("tuning"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    arrow_id = to_arrow_type(rows.schema["id"].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[bool, tuple[list, list, list]] = {k: ([], [], []) for k in (False, True)}
        held, made = {False: 0, True: 0}, TaskContext.get().partitionId() << 32

        def block(tuning: bool) -> pa.RecordBatch:
            ids, learns, texts = pending[tuning]
            columns = [
                pa.array([made]),
                pa.array([tuning]),
                pa.array([ids], pa.list_(arrow_id)),
                pa.array([learns], pa.list_(pa.bool_())),
                pa.array([zstandard.compress(b" ".join(texts), 3)], pa.binary()),
            ]
            pending[tuning], held[tuning] = ([], [], []), 0
            return pa.RecordBatch.from_arrays(columns, ["block", "tuning", "ids", "learns", "body"])

        for part in slices(batches):
            columns = [part.column(i).to_pylist() for i in range(3)]
            for identity, learns, tuning, text in zip(*columns, as_bytes(part.column(3)), strict=True):
                words = b" ".join([*(text or b"").lower().split(), END])
                for column, value in zip(pending[tuning], (identity, learns, words), strict=True):
                    column.append(value)
                held[tuning] += len(words)
                if held[tuning] >= BLOCK_BYTES:
                    yield block(tuning)
                    made += 1
        for tuning in pending:
            if pending[tuning][0]:
                yield block(tuning)
                made += 1

    return rows.mapInArrow(run, f"block long, tuning boolean, ids array<{id_type}>, learns array<boolean>, body binary")


def hashes(words: list[bytes]) -> np.ndarray:
    """The 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


class Block:
    """The tokens of a block: their documents, and their places among its distinct words and pairs."""

    def __init__(self, learns: list[bool], body: bytes):
        texts = zstandard.decompress(body).split(END)[:-1]
        tokens = np.concatenate([hashes([*text.split(), END]) for text in texts])
        del texts
        ends = tokens == END_HASH
        self.document = np.cumsum(ends) - ends
        self.learns = np.array(learns, bool)
        before = np.concatenate([[END_HASH], tokens[:-1]])
        pairs = before * np.uint64(0x9E3779B97F4A7C15) + tokens
        self.keys, self.places = zip(*(np.unique(x, return_inverse=True) for x in (tokens, pairs)), strict=True)

    def counts(self, order: int) -> np.ndarray:
        """How often the training documents of the block hold each of its words (0) or pairs (1)."""
        learnt = self.places[order][self.learns[self.document]]
        return np.bincount(learnt, minlength=len(self.keys[order])).astype(np.uint32)

    def own(self, order: int) -> np.ndarray:
        """For each token, how often its own document holds its word or pair."""
        keys = self.document * len(self.keys[order]) + self.places[order]
        _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
        return count[place]


def _ask(blocks: DataFrame, shares: int) -> DataFrame:
    """The distinct words and pairs of each block with their counts, dealt out by hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, tuning, learns, body = (c[row].as_py() for c in batch.columns)
                block = Block(learns, body)
                for order, keys in enumerate(block.keys):
                    share = ((keys >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)
                    cuts, counts = np.searchsorted(share, np.arange(shares + 1)).tolist(), block.counts(order)
                    held = [k for k in range(shares) if cuts[k] < cuts[k + 1]]
                    spans = [(cuts[k], cuts[k + 1]) for k in held]
                    columns = [
                        pa.array([order * shares + k for k in held], pa.int32()),
                        pa.array([number] * len(held), pa.int64()),
                        pa.array([tuning] * len(held), pa.bool_()),
                        pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["share", "block", "tuning", "keys", "counts"])

    asked = blocks.select("block", "tuning", "learns", "body")
    return asked.mapInArrow(run, "share int, block long, tuning boolean, keys binary, counts binary")


def _answer(asked: DataFrame) -> DataFrame:
    """The totals of the words and pairs that each block asked for; once per share, also its number of distinct ones and their sum."""

    def add_up(table: pa.Table) -> pa.Table:
        lengths = pc.binary_length(table.column("keys")).to_numpy() // 8
        cuts = np.cumsum([0, *lengths]).tolist()
        keys, counts = (b"".join(table.column(c).to_pylist()) for c in ("keys", "counts"))
        _, place = np.unique(np.frombuffer(keys, np.uint64), return_inverse=True)
        totals = np.bincount(place, np.frombuffer(counts, np.uint32)).astype(np.uint64)
        del keys, counts
        rest = [0] * (len(lengths) - 1)
        columns = {
            "share": table.column("share"),
            "block": table.column("block"),
            "tuning": table.column("tuning"),
            "totals": pa.array([totals[place[a:b]].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            "known": pa.array([int((totals > 0).sum()), *rest]),
            "sum": pa.array([int(totals.sum()), *rest]),
        }
        return pa.table(columns)

    return asked.groupBy("share").applyInArrow(
        add_up, "share int, block long, tuning boolean, totals binary, known long, sum long"
    )


def _with_totals(blocks: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block, and for each of its tokens the totals of its word, of the word before, and of the pair."""
    block = Block(blocks.column("learns")[0].as_py(), blocks.column("body")[0].as_py())
    totals = np.frombuffer(b"".join(answers.sort_by("share").column("totals").to_pylist()), np.uint64).astype(np.int64)
    words, pairs = np.split(totals, [len(block.keys[0])])
    word = words[block.places[0]]
    first = words[np.searchsorted(block.keys[0], END_HASH)]
    return block, word, np.concatenate([[first], word[:-1]]), pairs[block.places[1]]


def frequency_class(before: np.ndarray) -> np.ndarray:
    """The class of a context: the number of binary digits of its count."""
    return np.frexp(before.astype(float))[1]


def _share_of(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.where(part > 0, part / np.maximum(whole, 1), 0.0)


def _events(blocks: DataFrame, answers: DataFrame, known: int, tokens: int) -> DataFrame:
    """How many held-out tokens have each combination of context class and estimates, relative to equal chances."""

    def steps(estimate: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(estimate > 0, np.rint(np.log(estimate * (known + 1)) / STEP), ZERO).astype(np.int64)

    def run(mine: pa.Table, totals: pa.Table) -> pa.Table:
        block, word, before, pair = _with_totals(mine, totals)
        own_word, own_pair = block.own(0), block.own(1)
        own_before = np.concatenate([[1], own_word[:-1]])
        own_before[1:][np.diff(block.document) > 0] = 1  # the end before a document's first word stands for its own
        left = tokens - np.bincount(block.document)[block.document]
        single, double = _share_of(word - own_word, left), _share_of(pair - own_pair, before - own_before)
        seen, n = np.unique(np.stack([frequency_class(before - own_before), steps(single), steps(double)]), axis=1, return_counts=True)
        return pa.table([*map(pa.array, seen.astype(np.int64)), pa.array(n)], ["class", "single", "double", "n"])

    grouped = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return grouped.applyInArrow(run, "class long, single long, double long, n long").groupBy("class", "single", "double").agg(
        F.sum("n").alias("n")
    )


def learn_weights(events: np.ndarray) -> np.ndarray:
    """Mixture weights by context class, from rows of class, both estimates in steps, and number."""
    weights = np.tile([0.1, 0.6, 0.3], (65, 1))
    relative = np.where(events[:, 1:3] == ZERO, 0.0, np.exp(np.maximum(events[:, 1:3], -4000) * STEP))
    for k in range(65):
        mine = events[:, 0] == k
        estimates = np.column_stack([np.ones(mine.sum()), relative[mine]])
        if k:
            weights[k] = weights[k - 1]  # a class without events keeps the weights of the one below
        for _ in range(ROUNDS if mine.any() else 0):
            parts = estimates * weights[k]
            expected = (parts / parts.sum(axis=1, keepdims=True) * events[mine, 3:]).sum(axis=0)
            weights[k] = (expected + (1, 0, 0)) / (events[mine, 3].sum() + 1)  # unseen words keep a chance
    return weights


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn the model from the training documents (``in_training``), and score all.

    Words are runs of anything but ASCII white space, with ASCII letters in lower case; every text ends
    with one more token. Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``,
    one row per row of ``docs``. ``score`` is the model's log10 probability of the text, and ``base_score``
    that of a unigram model with add-one smoothing. A null text counts as empty, and a null id as a
    training document. Repeated rows stay; an empty table gives an empty result; other columns are
    ignored. Blocks and totals are written once to the shared checkpoint folder, so that a lost executor
    costs no more than its own blocks.
    """
    spark = docs.sparkSession
    path = work_path(spark, "language-model")
    _gather(docs, id_col, text_col).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    size = blocks.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    _answer(_ask(blocks, max(1, math.ceil(3 * size / SHARE_BYTES)))).write.parquet(f"{path}/totals")
    answers = spark.read.parquet(f"{path}/totals")
    shares = answers.agg(F.max("share")).first()[0]
    of_words = answers.where(F.col("share") < ((shares or 0) + 1) // 2)
    known, tokens = of_words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("sum"), F.lit(0))).first()
    totals = answers.select("block", "share", "totals", "tuning")
    events = _events(blocks.where("tuning"), totals.where("tuning"), known, tokens).toArrow()  # a bounded grid
    weights = learn_weights(np.column_stack([c.to_numpy() for c in events.columns]).astype(np.int64).reshape(-1, 4))

    schema = StructType(
        [docs.schema[id_col], StructField("held_out", BooleanType())]
        + [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
        + [StructField(c, DoubleType()) for c in ("base_score", "score")]
    )
    arrow = to_arrow_schema(schema)

    def run(mine: pa.Table, totals: pa.Table) -> pa.Table:
        block, word, before, pair = _with_totals(mine, totals)
        mixed = weights[frequency_class(before)]
        chance = mixed[:, 0] / (known + 1) + mixed[:, 1] * _share_of(word, tokens) + mixed[:, 2] * _share_of(pair, before)
        base = np.log10((word + 1) / (tokens + known + 1))
        n = len(block.learns)
        columns = [
            mine.column("ids")[0].values,
            pa.array(~block.learns),
            pa.array(np.bincount(block.document, minlength=n)),
            pa.array(np.bincount(block.document, word > 0, n).astype(np.int64)),
            pa.array(np.full(n, tokens)),
            pa.array(np.bincount(block.document, base, n)),
            pa.array(np.bincount(block.document, np.log10(chance), n)),
        ]
        return pa.table([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)
