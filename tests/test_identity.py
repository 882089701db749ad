"""Likely duplicate customers against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ledgerline.plans.identity import likely_duplicates


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def full_name(row):
    return " ".join((part or "").strip(" ").lower() for part in row[1:3])


@pytest.mark.parametrize("few", [1, 50])
def test_pairs_equal_a_comparison_of_all(spark, few):
    """Made-up people whose names differ by a few letters, many of them with one phone."""
    rng = random.Random(9)
    rows = []
    for ssn in range(1, 150):
        name = list(rng.choice(["Annabel", "Bo", "Maximilian", " anna", "É"]))
        for _ in range(rng.randint(0, 3)):
            name.insert(rng.randint(0, len(name)), rng.choice("abx"))
            del name[rng.randrange(len(name))]
        phone = rng.choice([5550001, 5550001, 5550001, 5550000 + ssn % 9, None])
        email = rng.choice([None, "", " ", f" A{ssn % 20}@example.org", f"a{ssn % 20}@EXAMPLE.org "])
        rows.append((ssn, "".join(name), rng.choice(["Lee", "Leigh", None, ""]), phone, email, "more"))
    expected = set()
    for a, b in combinations(rows, 2):
        distance = edits(full_name(a), full_name(b))
        same_phone = a[3] is not None and a[3] == b[3]
        emails = [(r[4] or "").strip().lower() for r in (a, b)]
        same_email = bool(emails[0]) and emails[0] == emails[1]
        if distance <= 2 and (same_phone or same_email):
            expected.add((a[0], b[0], distance, same_phone, same_email))
    df = spark.createDataFrame(rows, "ssn long, first_name string, last_name string, cust_phone long, cust_email string, name string")
    found = [tuple(r) for r in likely_duplicates(df, few).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
