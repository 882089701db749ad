import math
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.language_model import ZERO, learn_weights, score_texts
from tests.llm.conftest import WORDS


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def trains(identity):
    return zlib.crc32(str(identity if identity is not None else "").encode()) % 7 != 2


def test_base_score_equals_its_definition(make_docs, odd_rows):
    counts = Counter(t for i, text in odd_rows if trains(i) for t in tokens_of(text))
    total, known = sum(counts.values()), len(counts)
    expected = sorted(
        (repr((i, not trains(i), len(t), sum(w in counts for w in t), total)), sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in t))
        for i, t in ((i, tokens_of(text)) for i, text in odd_rows)
    )
    rows = sorted((repr(tuple(r[:5])), r.base_score, r.score) for r in score_texts(make_docs(odd_rows)).collect())
    assert [r[0] for r in rows] == [e[0] for e in expected]
    assert [r[1] for r in rows] == pytest.approx([e[1] for e in expected])
    assert all(math.isfinite(r[2]) and r[2] < 0 for r in rows)
    assert score_texts(make_docs([])).count() == 0


def test_held_out_texts_are_likelier_under_the_mixed_model(make_docs):
    # Each word has one usual follower, which only pairs can tell.
    texts = [(i, " ".join(WORDS[(i * 7 + k) % len(WORDS)] for k in range(40))) for i in range(300)]
    held_out = [r for r in score_texts(make_docs(texts)).collect() if r.held_out]
    assert len(held_out) > 20
    assert sum(r.score for r in held_out) > 0.3 * sum(r.base_score for r in held_out)


def test_weights_favour_the_estimate_that_explains_the_events():
    weights = learn_weights(np.array([[3, ZERO, 100, 90], [3, 60, ZERO, 10]]))
    assert weights[3].sum() == pytest.approx(1) and weights[3][2] == pytest.approx(0.9, abs=0.05)
    assert (weights[5] == weights[3]).all() and (weights[:, 0] > 0).all()
