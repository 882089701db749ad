"""The trie of conversations that begin alike, with totals over the subtree of every node.

A node is a distinct sequence of first turns. Each turn is reduced to hashes of its place and content, so
the exclusive or of the hashes up to a turn names the node it leads to. Conversations may be long: they
are dealt out in ranges of turns, and what is gathered up to a turn is worked out within the ranges first.

Subtree totals come from a centroid decomposition of the edges to parents. The weight of a node is the
number of turns in conversations from it on, which one aggregation gives. The centroid of a component is
its lowest node that holds at least half of the component's weight. What is at and below it is added up
once, added to each node on the path from there to the component's top, and taken out. The parts that
are left have at most half the weight each, and are split in the same way. Large components are split by
joins, all in one round, and small ones inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root, work_path

#: The weight from which on a component is split by joins, and up to which a task splits it.
TASK_WEIGHT = 100_000
#: Conversation ids whose text forms are joined before they reach the task that hashes them all.
IDS_JOINED = 10_000
ROOT = "0.0"


def _in_order(turns: DataFrame) -> DataFrame:
    """Hashes and length of every turn, with its place in its conversation (from 1) in ``pos``.

    Ties go by role, then text. ``part`` numbers the ranges that the turns were dealt out in.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = [F.asc_nulls_first("turn"), "role", "start", "a", "b"]
    path = work_path(turns.sparkSession, "turns")
    turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(64)).alias("start"),
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), text, role).alias("b"),
        F.char_length(text).cast("long").alias("chars"),
    ).repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = _running(turns.sparkSession.read.parquet(path), order, {"pos": F.lit(1)}, F.sum, lambda x, y: x + y)
    return placed.select("conv_id", "part", "pos", "a", "b", "chars")


def _running(rows: DataFrame, order: list, of: dict[str, Column], gather, combine) -> DataFrame:
    """``rows`` with columns gathered over the rows of their conversation up to each, part by part."""
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[gather(c).alias(name) for name, c in of.items()])
    before = parts.select("conv_id", "part", *[F.coalesce(gather(n).over(earlier), F.lit(0)).alias(f"_{n}") for n in of])
    local = rows.withColumns({name: gather(c).over(within) for name, c in of.items()})
    both = local.join(before, ["conv_id", "part"])
    return both.withColumns({n: combine(F.col(n), F.col(f"_{n}")) for n in of}).drop(*[f"_{n}" for n in of])


def rebuild(turns: DataFrame, shared: int = 100, most_shared: int = 6) -> tuple[DataFrame, DataFrame]:
    """Every conversation with its first turns replaced by those of the first one in its block of ids.

    ``shared`` is the number of ids in a block. A conversation takes fewer than ``most_shared`` turns, a
    number that its id's CRC-32 gives. Returns the turns as ``_in_order`` does, and ``conv_id, length``.
    """
    placed = _in_order(turns).checkpoint()
    base = F.col("conv_id") - F.col("conv_id") % shared
    sizes = placed.groupBy("conv_id").agg(F.max("pos").alias("own"))
    wanted = sizes.select("*", base.alias("base"), (F.crc32(F.col("conv_id").cast("string")) % most_shared).alias("wanted"))
    bases = sizes.select(F.col("conv_id").alias("base"), F.col("own").alias("there"))
    convs = wanted.join(bases, "base", "left").withColumn("taken", F.least("wanted", F.coalesce("there", F.lit(0))))
    convs = convs.withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("wanted"), F.lit(0))).checkpoint()

    heads = placed.where((F.col("conv_id") == base) & (F.col("pos") < most_shared)).withColumnRenamed("conv_id", "base")
    taken = convs.join(heads, "base").where("pos <= taken").withColumn("part", F.lit(-1))
    own = placed.join(convs, "conv_id").where("pos > wanted").withColumn("pos", F.expr("pos - wanted + taken"))
    columns = ["conv_id", "length", "part", "pos", "a", "b", "chars"]
    return taken.select(*columns).union(own.select(*columns)), convs.select("conv_id", "length")


def _name(a: Column, b: Column) -> Column:
    return F.concat_ws(".", F.hex(a), F.hex(b))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn of every conversation, the node it leads to and that node's parent."""
    hashed = turns.withColumns({"a": F.xxhash64(F.lit(1), "pos", "a", "b"), "b": F.xxhash64(F.lit(2), "pos", "a", "b")})
    of = {"x": F.col("a"), "y": F.col("b")}
    led = _running(hashed, ["pos"], of, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    parent = _name(F.col("x").bitwiseXOR(F.col("a")), F.col("y").bitwiseXOR(F.col("b")))
    return led.select("conv_id", "length", F.col("pos").alias("depth"), _name(F.col("x"), F.col("y")).alias("node"), parent.alias("parent"), "chars")


def roll_up(parents: list[int], weights: list[int], values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parents`` has -1 for a top. ``weights`` has the weight of each node's subtree.
    """
    children: list[set[int]] = [set() for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (children[parent].add if parent >= 0 else tops.append)(node)
    weights, gathered = list(weights), np.zeros_like(values)
    while tops:
        path, half = [tops[-1]], weights[tops[-1]] / 2
        while (heavy := next((c for c in children[path[-1]] if weights[c] >= half), None)) is not None:
            path.append(heavy)
        centroid = path.pop()
        below = [centroid]
        for node in below:
            below.extend(children[node])
        total = values[below].sum(axis=0)
        gathered[centroid] += total
        if path:
            gathered[path] += total
            for node in path:
                weights[node] -= weights[centroid]
            children[path[-1]].remove(centroid)
        else:
            tops.pop()
        tops.extend(children[centroid])
    return gathered


def _split_large(nodes: DataFrame, prefixes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Take out centroids until no component weighs over ``most``: their final rows, and the rest of the nodes."""
    done = []
    while True:
        large = nodes.groupBy("top").agg(F.max("weight").alias("whole")).where(F.col("whole") > most)
        if large.isEmpty():
            return done, nodes
        holds_half = nodes.join(large, "top").where("2 * weight >= whole")
        lowest = F.min_by(F.struct("node", "depth", "weight"), "weight").alias("centroid")
        centroids = holds_half.groupBy("top").agg(F.first("whole").alias("whole"), lowest).checkpoint()

        # The way down to each node leads through one child of the centroid, or misses the centroid.
        ways = prefixes.select("conv_id", F.col("depth").alias("_depth"), F.col("node").alias("_child"), F.col("parent").alias("_from"))
        here = nodes.join(centroids, "top").withColumn("_depth", F.col("centroid.depth") + 1)
        under = (F.col("depth") >= F.col("_depth")) & (F.col("_from") == F.col("centroid.node"))
        here = here.join(ways, ["conv_id", "_depth"], "left").withColumns(
            {"_is": F.col("node") == F.col("centroid.node"), "_under": F.coalesce(under, F.lit(False))}
        )
        totals = here.where("_is or _under").groupBy("top").agg(F.sum("leaf").alias("_leaves"), F.sum("saved").alias("_saved"))
        on_path = F.expr("not _under and 2 * weight >= whole")
        here = here.join(totals, "top").withColumns(
            {
                "leaves": F.col("leaves") + F.when(on_path, F.col("_leaves")).otherwise(0),
                "saved_below": F.col("saved_below") + F.when(on_path, F.col("_saved")).otherwise(0),
                "weight": F.col("weight") - F.when(on_path & ~F.col("_is"), F.col("centroid.weight")).otherwise(0),
                "top": F.when(F.col("_under"), F.col("_child")).otherwise(F.col("top")),
            }
        )
        here = here.select(*nodes.columns, "_is").checkpoint()
        done.append(here.where("_is").select("node", "leaves", "saved_below"))
        nodes = nodes.join(centroids, "top", "left_anti").unionByName(here.where("not _is").drop("_is")).checkpoint()


def _split_small(nodes: DataFrame, most: int) -> DataFrame:
    """The final rows of all nodes whose components weigh at most ``most``, several components to a task."""
    weight = nodes.where("node = top").agg(F.sum("weight")).first()[0] or 0
    bins = F.pmod(F.xxhash64("top"), F.lit(weight // most + 1))

    def split(part: pd.DataFrame) -> pd.DataFrame:
        at = {node: i for i, node in enumerate(part["node"])}
        parents = [-1 if node == top else at[up] for node, top, up in zip(part["node"], part["top"], part["parent"], strict=True)]
        found = roll_up(parents, part["weight"].tolist(), part[["leaf", "saved"]].to_numpy())
        return pd.DataFrame({"node": part["node"], "leaves": part["leaves"] + found[:, 0], "saved_below": part["saved_below"] + found[:, 1]})

    return nodes.groupBy(bins).applyInPandas(split, "node string, leaves long, saved_below long")


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids, in ascending order."""
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    some = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_JOINED).alias("block")).agg(text.alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            nodes, hashes = [], []
            for node, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1)], strict=True):
                if node == current:
                    digest.update(b",")
                else:
                    if digest:
                        nodes.append(current)
                        hashes.append(digest.hexdigest())
                    current, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.string()), "ends_sha256": pa.array(hashes, pa.string())})
        if digest:
            yield pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})

    ordered = some.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(run, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, lengths: DataFrame, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """All nodes of the trie of conversations, given their turns and lengths as ``rebuild`` returns them.

    Returns, for each node, ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` (of its subtree), ``saved_tokens`` (characters of
    turns in its subtree that are stored once in place of several times) and ``ends_sha256``, the hash of
    the comma-joined ids of the conversations that end there. Conversations without turns end at the
    root. Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    path = work_path(spark, "prefixes")
    _prefixes(turns).write.parquet(path)
    prefixes = spark.read.parquet(path)

    sized = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = lengths.agg(*sized, F.sum(F.col("length") + 1).alias("weight")).where("n_convs > 0")
    root = root.withColumns({"node": F.lit(ROOT), "depth": F.lit(0).cast("long"), "parent": F.lit(None).cast("string"), "chars": F.lit(0).cast("long")})
    weight = F.sum(F.col("length") - F.col("depth") + 1).alias("weight")
    named = prefixes.groupBy("node").agg(*sized, weight, *[F.max(c).alias(c) for c in ("depth", "parent", "chars")])
    nodes = named.unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn("top", F.lit(ROOT)).checkpoint()

    start = nodes.select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "weight",
        "top",
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.lit(0).cast("long").alias("leaves"),
        F.lit(0).cast("long").alias("saved_below"),
    )
    done, rest = _split_large(start, prefixes, task_weight)
    totals = _split_small(rest, task_weight)
    for part in done:
        totals = totals.union(part)

    ends = prefixes.where("depth = length").select("node", "conv_id")
    ends = ends.union(lengths.where("length = 0").select(F.lit(ROOT), "conv_id"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node")
        .join(_hashed_ends(ends), "node", "left")
        .join(above, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved_below").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
