"""Small document tables, with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

WORDS = "the of river stone light carries over morning and a green window quiet garden into paper with train".split()


def prose(seed: int, n: int) -> str:
    """Invented words in a fixed order that depends on ``seed``."""
    state, out = seed + 1, []
    for i in range(n):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(state >> 8) % len(WORDS)] + ("." if i % 11 == 10 else ""))
    return " ".join(out)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (id, text) rows, with more columns whose names the operators use themselves."""
    extra = "text_ string, fp long, anchor long, block long, score double, n_words long, kept boolean, start long, id long, _text string"
    extra += ", _hash long, _group long, _text_hash long"

    def make(rows):
        filled = [(i, t, "x", 1, 2, 3, 0.5, 4, True, 5, 6, "y", 7, 8, 9) for i, t in rows]
        return spark.createDataFrame(filled, f"doc_id long, text string, {extra}").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space, repeated rows, a null id, and a very long text without spaces."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, prose(4, 80)), (4, prose(4, 80)), (5, prose(4, 80)), (None, prose(6, 70)),
        (7, "ab1" * 40_000), (8, "Grüße an alle — 日本 \u0000 end"), (9, prose(9, 9000)),
    ]
