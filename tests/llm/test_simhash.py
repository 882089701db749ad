import random
import re

import xxhash

from ledgerline.llm.simhash import close_pairs, fingerprint, keep_one_each, near_duplicates, signed
from tests.llm.conftest import prose


def plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable from each (id, fingerprint) row, over all pairs."""
    label = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= 4 and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    return [min((p[0] for p, x in zip(prints, label, strict=True) if x == mine and p[0] is not None), default=None) for mine in label]


def test_all_close_pairs_are_found(spark):
    pick = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        base = pick.getrandbits(64)
        for _ in range(6):
            prints.add(base)
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                base ^= 1 << bit
    table = spark.createDataFrame([(signed(p),) for p in prints], "fp long").repartition(3)
    for distance in (0, 1, 2, 3, 4, 5):
        pairs = {frozenset(r) for r in close_pairs(table, distance).collect()}
        assert pairs == {frozenset((signed(a), signed(b))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance}


def test_groups_equal_brute_force(make_docs, odd_rows):
    long = prose(30, 900).split()
    near = [(40 + k, " ".join([*long[: k * 90], f"new{k}", *long[k * 90 + 1 :]])) for k in range(8)]
    rows = [*odd_rows, *near, (60, "Three Words Only"), (61, "three  words\nonly")]
    prints = [(i, plain(t)) for i, t in rows]
    assert [fingerprint((t or "").encode()) for _, t in rows] == [p for _, p in prints]
    expected = [(i, f"{p:016x}", c) for (i, p), c in zip(prints, components(prints), strict=True)]
    found = near_duplicates(make_docs(rows)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    kept = keep_one_each(make_docs(rows))
    smallest = {(i, t) for (i, t), (_, _, c) in zip(rows, expected, strict=True) if i == c}
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, smallest))
    assert near_duplicates(make_docs([])).count() == 0


def test_one_row_of_each_group_stays(make_docs):
    texts = [prose(k, 60) for k in range(6)]
    once = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[0]), (5, texts[4]), (6, texts[4])]
    docs = make_docs(once * 2)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    expected = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (5, texts[4])]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(repr, expected))
