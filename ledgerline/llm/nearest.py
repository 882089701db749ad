"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is projected on Gaussian (2-stable) directions, and each projection is cut into slots of equal
width. The slots of one table's directions form a bucket. The projections of a query and of a neighbour at
distance d differ by a normal variable of deviation d. This gives the chance that a neighbour lies in any
bucket. A query visits buckets in the order of that chance until the chances add up to what the wanted
recall needs. The distance that counts is that of the k-th neighbour, measured on a sample of queries.
The farther neighbours are, the fewer directions are used, so that a query visits few buckets in a table of
any size. The vectors of a bucket pass by its queries, which keep only the best.

The largest inner product becomes the smallest distance once all vectors are scaled into the unit ball and
lifted onto the sphere by one more coordinate. Candidates are compared by their original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_path

#: Vectors that a bucket holds on average, if a query then visits at most so many buckets on average. Every
#: visit sends a query and brings back its neighbours, so their number must not grow with the table.
BUCKET_ROWS, MOST_VISITS = 4096, 6
#: Vectors compared at once with all queries that a task holds.
BLOCK_ROWS = 2048
#: The queries of a bucket are dealt into ``PARTS`` parts if these have enough queries, and into more if they
#: have too many. Each part needs all vectors of the bucket.
PARTS, FEWEST_QUERIES, MOST_QUERIES = 4, 256, 2**15
#: Queries whose neighbours are found exactly, to learn how far away neighbours are.
SAMPLE = 64
#: Slots are this many times as wide as the deviation of the projections.
SLOT_WIDTH = 2.5
#: Queries compared with a block at once, and scores of which only the best is looked at first.
_AT_ONCE, _STRIDE = 32, 16


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _bound(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, a number that its ``k`` best scores reach and few others do."""
    groups = scores.shape[1] // _STRIDE
    if groups >= 4 * k:  # the k-th of the groups' best scores can't exceed the k-th of all
        scores = scores[:, : groups * _STRIDE].reshape(len(scores), _STRIDE, groups).max(axis=1)
    last = max(0, scores.shape[1] - k)
    return np.partition(scores, last, axis=1)[:, last]


def best_of(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query, the scores and ids of its ``k`` best vectors but itself; ties go to the smaller id.

    The fast product of matrices only selects. Scores are summed row by row, so that equal vectors get
    equal scores wherever they stand.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    slack = 1e-12 * np.linalg.norm(vectors, axis=1).max(initial=0)
    for at in range(0, len(queries), _AT_ONCE):
        some, mine = queries[at : at + _AT_ONCE], own[at : at + _AT_ONCE]
        rough = some @ vectors.T
        place = np.minimum(np.searchsorted(ids, mine), len(ids) - 1)
        itself = np.flatnonzero(ids[place] == mine)
        rough[itself, place[itself]] = -np.inf
        least = _bound(rough, k) - slack * np.linalg.norm(some, axis=1)
        row, column = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        score = (some[row] * vectors[column]).sum(axis=1)
        order = np.lexsort((column, -score, row))
        starts = np.searchsorted(row, np.arange(len(some) + 1))
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            kept = order[start : min(end, start + k)]
            yield score[kept], ids[column[kept]]


@dataclass(frozen=True)
class Hashes:
    """Some tables of p-stable hash functions for vectors of at most length ``longest``."""

    directions: np.ndarray  # table, coordinate, function
    offsets: np.ndarray  # table, function
    mixers: np.ndarray  # table, function
    longest: float
    distance: float
    chance: float  # that a table must find a neighbour at this distance

    @classmethod
    def drawn(cls, dims: int, rows: int, longest: float, distance: float, tables: int, recall: float, seed: int) -> Hashes:
        chance = 1 - (1 - recall) ** (1 / tables)
        rng = np.random.default_rng(seed)
        functions = cls._affordable(math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)), distance, chance, rng)
        directions = rng.standard_normal((tables, dims + 1, functions))
        mixers = rng.integers(-(2**62), 2**62, (tables, functions)) * 2 + 1
        return cls(directions, rng.uniform(size=(tables, functions)), mixers, longest, distance, chance)

    @classmethod
    def _affordable(cls, most: int, distance: float, chance: float, rng: np.random.Generator) -> int:
        """The number of functions, up to ``most``, with which queries visit at most ``MOST_VISITS`` buckets of a table."""
        none = np.zeros(0)
        trial = cls(none, none, none, 1.0, distance, chance)
        slots = [[] for _ in range(SAMPLE)]
        for functions in range(most):
            for known, place in zip(slots, rng.standard_normal(SAMPLE) / SLOT_WIDTH + rng.uniform(size=SAMPLE), strict=True):
                known.append(trial._slots(place))
            if sum(1 for known in slots for _ in trial._likely(known)) > MOST_VISITS * SAMPLE:
                return functions
        return max(0, most)

    def _projected(self, vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
        points = np.column_stack([vectors, lift])
        return np.einsum("nd,tdf->tnf", points, self.directions) / SLOT_WIDTH + self.offsets[:, None, :]

    def _bucket(self, table: int, slots: np.ndarray) -> np.ndarray:
        """One number for a combination of slots. Should two combinations share it, a bucket is only larger."""
        return (slots * self.mixers[table]).sum(axis=-1) + table

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = vectors / self.longest
        lift = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        slots = np.floor(self._projected(scaled, lift)).astype(np.int64)
        return np.stack([self._bucket(t, s) for t, s in enumerate(slots)])

    def visits(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Query and bucket, best bucket first, until a neighbour is found with the wanted chance."""
        scaled = queries / np.linalg.norm(queries, axis=1)[:, None]
        for table, places in enumerate(self._projected(scaled, np.zeros(len(queries)))):
            for query, place in enumerate(places):
                slots = [self._slots(x) for x in place]
                for combination in self._likely(slots):
                    chosen = np.array([slots[f][0][r] for f, r in enumerate(combination)], np.int64)
                    yield query, int(self._bucket(table, chosen))

    def _slots(self, place: float) -> tuple[list[int], list[float]]:
        """The slots of one function around a query's place, and their chances, in falling order."""
        deviation = max(self.distance, 1e-6) / SLOT_WIDTH
        reach = math.ceil(5 * deviation) + 1
        near = range(math.floor(place) - reach, math.floor(place) + reach + 1)
        upto = [math.erf((edge - place) / deviation / math.sqrt(2)) / 2 for edge in [*near, near[-1] + 1]]
        chances = sorted(((b - a, slot) for a, b, slot in zip(upto, upto[1:], near, strict=False) if b > a), reverse=True)
        return [slot for _, slot in chances], [chance for chance, _ in chances]

    def _likely(self, slots: list[tuple[list[int], list[float]]]) -> Iterator[tuple[int, ...]]:
        """Ranks of slots for all functions, in falling order of the product of their chances."""
        first = (0,) * len(slots)
        heap, found = [(-math.prod(c[0] for _, c in slots), first, 0)], 0.0
        while heap and found < self.chance:
            chance, ranks, last = heappop(heap)
            found -= chance
            yield ranks
            for f in range(last, len(slots)):  # each combination follows from one other only
                chances, rank = slots[f][1], ranks[f]
                if rank + 1 < len(chances):
                    heappush(heap, (chance / chances[rank] * chances[rank + 1], (*ranks[:f], rank + 1, *ranks[f + 1 :]), f))


_FOUND = "array<struct<away: double, id: long>>"


def _as_found(results: Iterable[tuple]) -> pa.Array:
    """Scores and ids as lists that sort from the nearest on."""
    scores, ids = zip(*results, strict=True)
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(-np.concatenate(scores)), pa.array(np.concatenate(ids))], ["away", "id"])
    return pa.ListArray.from_arrays(pa.array(ends), pairs)


def exact_nearest(vectors: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """``query, rank, id, away`` for a few queries held by the caller, compared with all of ``id, vector``."""
    own, sought = np.array([q for q, _ in queries]), np.array([v for _, v in queries], np.float64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                found = best_of(sought, own, matrix(part.column(1)), part.column(0).to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(own), _as_found(found)], ["query", "found"])

    return _merged(vectors.select("id", "vector").mapInArrow(run, f"query long, found {_FOUND}"), k)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """``query, rank, id, away`` for the ``k`` nearest of all that was found for each query, each once."""
    nearest_first = Window.partitionBy("query").orderBy("away", "id")
    ranked = found.select("query", F.inline("found")).withColumn("rank", F.dense_rank().over(nearest_first))
    return ranked.where(F.col("rank") <= k).select("query", "rank", "id", "away").distinct()


def _taking_part(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of each id, for vectors whose components are numbers and not all zero."""
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    valid = vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    tables: int = 1,
    seed: int = 11,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The vectors with the largest inner products with each query, but for those with the query's own id.

    Returns ``query_id, rank, id_col, score``, nearest first, ties to the smaller id. ``recall`` is the share
    of true neighbours to expect. All vectors are indexed. Up to ``BUCKET_ROWS`` vectors form one
    bucket, and the result is exact.

    Vectors that are null, empty or zero, or that hold a null, an infinity or a NaN take no part, and
    neither do rows without an id or vectors of another length than most. Of rows with the same id, the
    smallest vector counts. Without vectors or queries the result is empty; other columns are ignored.
    """
    spark = vectors.sparkSession
    path = work_path(spark, "vectors")
    _taking_part(vectors, id_col, vector_col).write.parquet(f"{path}/all")
    stored = spark.read.parquet(f"{path}/all")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usual = stored.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.max(length).alias("longest"))
    usual = usual.orderBy(F.desc("n"), F.desc("dims")).first()
    if usual is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    stored = stored.where(F.size("vector") == usual.dims)
    sought = _taking_part(queries, id_col, vector_col).where(F.size("vector") == usual.dims)

    distance = _usual_distance(stored, sought, k, usual.longest)
    hashes = Hashes.drawn(usual.dims, usual.n, usual.longest, distance, tables, recall, seed)
    homes, visits = _homes(stored, hashes), _visits(sought, hashes)
    found = _merged(_compared(homes, visits, k), k)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), (0 - F.col("away")).alias("score"))


def _usual_distance(vectors: DataFrame, queries: DataFrame, k: int, longest: float) -> float:
    """The median distance, on the sphere, of the ``k``-th neighbour of ``SAMPLE`` queries."""
    sample = [(q.id, q.vector) for q in queries.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()]
    if not sample:
        return 1.0
    lengths = {q: np.linalg.norm(np.array(v, np.float64)) for q, v in sample}
    last = exact_nearest(vectors, sample, k).groupBy("query").agg(F.max("away").alias("away")).collect()
    away = [math.sqrt(max(0.0, 2 + 2 * r.away / lengths[r.query] / longest)) for r in last]
    return float(np.median(away)) if away else 1.0


def _homes(vectors: DataFrame, hashes: Hashes) -> DataFrame:
    """``bucket, id, vector`` for every vector and table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for buckets in hashes.homes(matrix(batch.column(1))):
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), *batch.columns], ["bucket", "id", "vector"])

    return vectors.select("id", "vector").mapInArrow(run, f"bucket long, id long, vector {vectors.schema['vector'].dataType.simpleString()}")


def _visits(queries: DataFrame, hashes: Hashes) -> DataFrame:
    """``bucket, id, vector`` for every bucket that a query visits."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                query, bucket = zip(*hashes.visits(matrix(part.column(1))), strict=True)
                for start in range(0, len(query), BLOCK_ROWS):
                    taken = part.take(pa.array(query[start : start + BLOCK_ROWS]))
                    yield pa.RecordBatch.from_arrays([pa.array(bucket[start : start + BLOCK_ROWS]), *taken.columns], ["bucket", "id", "vector"])

    return queries.select("id", "vector").mapInArrow(run, f"bucket long, id long, vector {queries.schema['vector'].dataType.simpleString()}")


class Search:
    """The ``k`` best vectors of some queries, among all that have passed by."""

    def __init__(self, own: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = own, queries, k
        self.scores, self.ids = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)

    def compare(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores, found = zip(*best_of(self.queries, self.own, vectors, ids, self.k), strict=True)
        filled = np.arange(self.k) < np.array([len(x) for x in found])[:, None]
        more, which = np.full(filled.shape, -np.inf), np.zeros(filled.shape, np.int64)
        more[filled], which[filled] = np.concatenate(scores), np.concatenate(found)
        scores, ids = np.hstack([self.scores, more]), np.hstack([self.ids, which])
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores, self.ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def found(self) -> pa.RecordBatch:
        ends = (self.scores > -np.inf).sum(axis=1)
        best = ((s[:n], i[:n]) for s, i, n in zip(self.scores, self.ids, ends, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(self.own), _as_found(best)], ["query", "found"])


def _alike(batch: pa.RecordBatch, columns: int) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``BLOCK_ROWS`` neighbouring rows that agree in the first ``columns``."""
    keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(columns)]
    changes = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
    for start, end in zip([0, *changes], [*changes, batch.num_rows], strict=True):
        for at in range(start, end, BLOCK_ROWS):
            yield batch.slice(at, min(BLOCK_ROWS, end - at))


def _compared(homes: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``query, found`` for every visited bucket."""
    n = F.count("*")
    parts = F.greatest(F.ceil(n / MOST_QUERIES), F.least(F.lit(PARTS), F.ceil(n / FEWEST_QUERIES))).cast("int")
    dealt = F.broadcast(visits.groupBy("bucket").agg(parts.alias("parts")))
    mine, each = F.pmod(F.xxhash64("id"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    seeking = visits.join(dealt, "bucket").select("bucket", mine.alias("part"), F.lit(False).alias("home"), "id", "vector")
    near = homes.join(dealt, "bucket").select("bucket", each.alias("part"), F.lit(True).alias("home"), "id", "vector")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries come before the vectors of their bucket."""
        cell, waiting, search = None, [], None
        for batch in batches:
            for rows in _alike(batch, 3) if batch.num_rows else ():
                bucket, part, home = (rows.column(i)[0].as_py() for i in range(3))
                if cell != (bucket, part):
                    if search:
                        yield search.found()
                    cell, waiting, search = (bucket, part), [], None
                if not home:
                    waiting.append(rows)
                    continue
                if waiting:
                    held = pa.Table.from_batches(waiting)
                    waiting, search = [], Search(held["id"].to_numpy(), matrix(held["vector"]), k)
                if search:
                    search.compare(matrix(rows.column(4)), rows.column(3).to_numpy())
        if search:
            yield search.found()

    cells = seeking.unionByName(near).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "home")
    return cells.mapInArrow(run, f"query long, found {_FOUND}")
