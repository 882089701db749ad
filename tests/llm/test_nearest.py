"""Approximate neighbours against an exhaustive search."""

import numpy as np
import pytest

from ledgerline.llm import nearest as ann

SCHEMA = "vec_id long, embedding array<float>, found string"


def exhaustive(rows, wanted, k):
    """Ids and scores of the best vectors of each query, ties to the smaller id."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for q in np.flatnonzero(np.isin(ids, wanted)):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), float(scores[i])) for i in order]
    return out


def searched(found):
    out = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(out[row.query_id])
    return out


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).round(1).tolist(), "x") for i in range(60)]
    rows += [(100 + i, rows[3][1], "x") for i in range(30)]  # ties
    odd = [(200, None, "x"), (201, [0.0] * 4, "x"), (202, [1.0, None, 1.0, 1.0], "x"), (203, [float("nan")] * 4, "x")]
    odd += [(204, [float("inf"), 1.0, 1.0, 1.0], "x"), (205, [1.0], "x"), (206, [], "x"), (None, [1.0] * 4, "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    found = searched(ann.nearest(df, df.where("vec_id % 20 = 0"), k=7))
    want = exhaustive(rows, [i for i, *_ in rows if i % 20 == 0], 7)
    assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    assert all(np.allclose([s for _, s in found[q]], [s for _, s in want[q]], atol=1e-12) for q in want)


def test_fewer_candidates_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], "")], SCHEMA)
    assert searched(ann.nearest(df, df.where("vec_id = 0"))) == {0: [(1, 1.0)]}
    assert ann.nearest(df.limit(0), df).collect() == []
    assert ann.nearest(df, df.limit(0)).collect() == []


@pytest.mark.parametrize("stretch", [0.0, 0.5])
def test_recall_with_many_small_buckets(spark, monkeypatch, stretch):
    """Also with vectors of unequal length, where the nearest by angle is not the best."""
    monkeypatch.setattr(ann, "BUCKET_ROWS", 300)
    monkeypatch.setattr(ann, "BLOCK_ROWS", 256)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 16))
    points = centres[rng.integers(0, 40, 4000)] + 0.4 * rng.normal(size=(4000, 16))
    points *= np.exp(stretch * rng.normal(size=4000))[:, None] / np.linalg.norm(points, axis=1)[:, None]
    rows = [(i, p.astype(np.float32).tolist(), None) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = exhaustive(rows, range(0, 4000, 20), 10)
    found = searched(ann.nearest(df, df.where("vec_id % 20 = 0"), k=10))
    shares = [len({i for i, _ in found.get(q, [])} & {i for i, _ in near}) / 10 for q, near in want.items()]
    assert np.mean(shares) >= 0.9


def test_buckets_are_visited_in_order_of_their_chances():
    hashes = ann.Hashes.drawn(8, 4096 * 8, 1.0, 0.7, 1, 0.9999, 3)
    slots = [hashes._slots(x) for x in (0.2, 1.7, -0.4)]
    chances = [np.prod([slots[f][1][r] for f, r in enumerate(ranks)]) for ranks in hashes._likely(slots)]
    assert chances == sorted(chances, reverse=True)
    assert 0.9999 <= sum(chances) <= 1.0001


def test_large_tables_have_few_buckets_and_so_few_visits():
    """A query sends its vector to every bucket it visits, and brings its neighbours back from each."""
    hashes = ann.Hashes.drawn(8, 4_000_000, 1.0, 1.1, 1, 0.95, 3)
    queries = np.random.default_rng(5).normal(size=(20, 8))
    assert len(list(hashes.visits(queries))) / len(queries) < 100


def test_visits_do_not_grow_with_the_table():
    """Far neighbours may lie in most buckets, so there must be few."""
    queries = np.random.default_rng(5).normal(size=(100, 8))
    small, large = (len(list(ann.Hashes.drawn(8, n, 1.0, 1.1, 1, 0.95, 3).visits(queries))) for n in (10_000, 500_000))
    assert large <= 1.5 * small


def test_a_visit_brings_back_one_list_however_large_the_bucket(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_ROWS", 50)
    monkeypatch.setattr(ann, "FEWEST_QUERIES", 4)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist(), None) for i in range(900)]
    homes = spark.createDataFrame([(i % 2, i, v) for i, v, _ in rows], "bucket long, id long, vector array<float>")
    found = ann._compared(homes, homes.where("id % 90 = 0"), 5).collect()
    want = exhaustive([r for r in rows if r[0] % 2 == 0], range(0, 900, 90), 5)
    assert len(found) == 10
    assert {r.query: [n.id for n in r.found] for r in found} == {q: [i for i, _ in near] for q, near in want.items()}


def test_neighbours_found_twice_count_once(spark):
    found = spark.createDataFrame([(7, [(-0.9, 1), (-0.5, 2)]), (7, [(-0.9, 1), (-0.9, 3)])], f"query long, found {ann._FOUND}")
    assert sorted(map(tuple, ann._merged(found, 2).collect())) == [(7, 1, 1, -0.9), (7, 2, 3, -0.9)]
