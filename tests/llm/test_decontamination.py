import hashlib
import re

import pytest

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import _blocks, drop_contaminated, find_contamination
from tests.llm.conftest import prose


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain(text, items):
    """Words, hit words, and items found, by comparing every window with every place."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        known = words_of(passage)
        for at in range(max(1, len(known) - 12) if known else 0):
            window = known[at : at + 13]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


ITEMS = [(2, prose(50, 30)), (10, prose(51, 14)), (11, "Grüße, alle!"), (12, None), (13, "..."), (2, prose(50, 30)), (14, prose(50, 20))]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_equals_brute_force(spark, make_docs, odd_rows, block_bytes):
    inside = prose(50, 30).upper().replace(" ", " -- ")
    rows = [*odd_rows[:8], odd_rows[8], (20, f"{prose(1, 40)} {inside} {prose(2, 9)}"), (21, prose(51, 13)), (22, prose(51, 12)), (23, "grüße\nALLE " * 3)]
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_contamination(make_docs(rows), benchmark, block_bytes=block_bytes).collect()
    assert sorted(repr(tuple(r[:5])) for r in found) == sorted(repr((i, *plain(t, ITEMS))) for i, t in rows)
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in found)
    spans = {r.doc_id: r.passages for r in found}
    found_in_20 = [dict(rows)[20][s.start : s.end] for s in spans[20]]
    assert found_in_20 == [inside.removesuffix(".")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_clean_rows_stay_and_empty_tables_are_fine(spark, make_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = make_docs([(1, prose(50, 30)), (2, prose(7, 30)), (3, None)])
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == {2, 3}
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_contamination(make_docs([]), benchmark).count() == 0


def test_items_with_equal_texts_are_spread_over_the_blocks(spark, make_docs):
    copies = spark.createDataFrame([(i, prose(50, 30)) for i in range(200)], "item_id long, text string")
    size = len(prose(50, 30)) * 50
    counts = [block.count() for block in _blocks(copies, "item_id", "text", size)]
    assert sum(counts) == 200 and max(counts) < 100
    found = find_contamination(make_docs([(1, prose(50, 30))]), copies, block_bytes=size).first()
    assert (found.n_words, found.n_hit, found.n_items) == (30, 30, 200)
