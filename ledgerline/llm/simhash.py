"""Near-duplicate groups by SimHash, found through the anchor points of a covering code.

Two fingerprints with at most four differing bits differ by at most two bits in their first half or
by at most one in their second. Each half is searched on its own. Its anchors are the words of a
Hamming code on 31 bits, with the last bit free: every half is at most one bit (the covering radius)
from exactly one anchor, its home. A fingerprint goes to its home, and copies of it go to every
anchor within the covering radius plus the half's threshold. So two fingerprints that are close in a
half meet at the home of either, where all their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.texts import per_text
from ledgerline.operators.graph import connected_components
from ledgerline.session import work_path

SEED = 42
HALF, CODE_LENGTH, COVERING_RADIUS = 32, 31, 1
#: Fingerprints turned into their copies at once.
AT_ONCE = 4096


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text: each bit is set if it is set in over half the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    of = xxhash.xxh64_intdigest
    hashes = [of(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").tobytes(), "little")


def signed(number: int) -> int:
    """A 64-bit number as Spark's signed long."""
    return number - (1 << 64) if number >> 63 else number


# The parity checks of the Hamming code: check j covers the bits whose place, from 1, has bit j.
_CHECKS = [sum(1 << i for i in range(CODE_LENGTH) if (i + 1) >> j & 1) for j in range(5)]


def syndrome(halves: np.ndarray) -> np.ndarray:
    """Per half, the place (from 1) of the bit to flip to reach its home anchor; 0 if it is an anchor."""
    parities = [(np.bitwise_count(halves & np.uint64(check)) & 1).astype(np.int64) << j for j, check in enumerate(_CHECKS)]
    return sum(parities)


def home(halves: np.ndarray) -> np.ndarray:
    """The only anchor within the covering radius of each half."""
    flips = np.array([0, *(1 << i for i in range(CODE_LENGTH))], np.uint64)
    return halves ^ flips[syndrome(halves)]


def flips_to_anchors(radius: int) -> list[np.ndarray]:
    """By syndrome, the flips of at most ``radius`` of a half's bits that lead to an anchor."""
    flips = np.array([sum(1 << i for i in c) for r in range(radius + 1) for c in combinations(range(HALF), r)], np.uint64)
    led = syndrome(flips)
    return [flips[led == s] for s in range(CODE_LENGTH + 1)]


def _keys(anchors: np.ndarray, half: int) -> np.ndarray:
    return (anchors | np.uint64(half << HALF)).astype(np.int64)


def _halves(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return fingerprints & np.uint64((1 << HALF) - 1), fingerprints >> np.uint64(HALF)


def _meetings(fingerprints: DataFrame, max_distance: int, copies: bool) -> DataFrame:
    """``anchor, fp`` rows: every fingerprint at the homes of its halves, or its copies around them."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)  # one half at least is as close as this
    around = [flips_to_anchors(COVERING_RADIUS + t) if t >= 0 else None for t in thresholds] if copies else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                fps = batch.column(0).slice(at, AT_ONCE).to_numpy(zero_copy_only=False).view(np.uint64)
                for k, half in enumerate(_halves(fps)):
                    if thresholds[k] < 0:
                        continue
                    if around is None:
                        yield _batch(_keys(home(half), k), fps)
                        continue
                    led = syndrome(half)
                    for s in np.unique(led):
                        mine, flips = led == s, around[k][s]
                        anchors = (half[mine][:, None] ^ flips[None, :]).ravel()
                        yield _batch(_keys(anchors, k), np.repeat(fps[mine], len(flips)))

    return fingerprints.mapInArrow(run, "anchor long, fp long")


def _batch(anchors: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(fps.view(np.int64))], ["anchor", "fp"])


def close_pairs(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs ``u, v`` of different fingerprints, from distinct ``fp`` rows, with at most ``max_distance`` differing bits.

    A larger distance widens the radius of the copies, so their number grows steeply with it.
    """
    # Few bytes of fingerprints make many copies, so they are spread over all tasks by number, not by size.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = fingerprints.repartition(tasks, "fp")
    homes = _meetings(fingerprints, max_distance, copies=False).withColumnRenamed("fp", "u")
    copies = _meetings(fingerprints, max_distance, copies=True).withColumnRenamed("fp", "v")
    near = (F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_distance)
    return copies.join(homes, (copies["anchor"] == homes["anchor"]) & near).select("u", "v")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The fingerprint of every whole text, and the smallest id that links of close fingerprints reach.

    Returns ``id_col, fingerprint, component_id``, one row per row of ``docs``. Texts without words
    (null ones too) have fingerprint zero and are linked like any other. Repeated rows get equal
    results. A null id is never a component's id unless all its ids are null. An empty table gives an
    empty result; other columns are ignored. Fingerprints are written once to the shared checkpoint
    folder, so that a lost executor doesn't cause texts to be hashed again.
    """
    found = _grouped(docs, shingle_words, max_distance, id_col, [id_col], text_col)
    return found.select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def _grouped(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, keys: list[str], text_col: str
) -> DataFrame:
    """The ``keys`` of every row, with its ``fp``, its ``component`` and the smallest id in that, ``component_id``."""
    spark = docs.sparkSession
    path = work_path(spark, "fingerprints")
    fields = StructType([StructField("fp", LongType())])
    per_text(
        docs, keys, text_col, lambda: lambda text: (signed(fingerprint(text, shingle_words)),), fields, raw=True
    ).write.parquet(path)
    marked = spark.read.parquet(path)

    smallest = marked.groupBy("fp").agg(F.min(id_col).alias("first"))
    pairs = close_pairs(smallest.select("fp"), max_distance).checkpoint()
    linked = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    groups = connected_components(linked, pairs).withColumnRenamed("node", "fp")
    named = smallest.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    reached = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(reached, "component").select("fp", "component", "component_id")
    return marked.join(labels, "fp").select(*keys, "fp", "component", "component_id")


def keep_one_each(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of near duplicates.

    It is a row with the group's smallest id, or any row if none has an id. Of several such rows, the
    one whose text has the smallest hash stays.
    """
    keyed = docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"), F.xxhash64(docs[text_col]).alias("_hash"))
    found = _grouped(keyed, shingle_words, max_distance, "_id", ["_id", "_hash"], "_text").checkpoint()
    first = F.col("_id").eqNullSafe(F.col("component_id"))
    several = found.where(first).groupBy("component").count().where("count > 1").select("component")
    tied = found.where(first).join(several, "component").select("_id", "_hash", F.col("component").alias("_group")).distinct()
    extra = found.where(~first).select("_id", "_hash").union(tied.select("_id", "_hash")).distinct()
    own, text_hash, group, rank = (name + "_" * max(map(len, docs.columns)) for name in ("id", "hash", "group", "rank"))
    tied, extra = tied.toDF(own, text_hash, group), extra.toDF(own, text_hash)  # names that no column of docs has

    def same(keys: DataFrame):
        return docs[id_col].eqNullSafe(keys[own]) & (F.xxhash64(docs[text_col]) == keys[text_hash])

    by_hash = Window.partitionBy(group).orderBy(text_hash)
    rows = docs.join(tied, same(tied)).select(*[docs[c] for c in docs.columns], group, text_hash)
    one_each = rows.withColumn(rank, F.row_number().over(by_hash)).where(F.col(rank) == 1).select(*docs.columns)
    return docs.join(extra, same(extra), "left_anti").union(one_each)
