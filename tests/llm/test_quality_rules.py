import random
import re
from collections import Counter

import numpy as np

from ledgerline.llm.quality_rules import COMMON_WORDS, Rules, distance, judge_quality, keep_good
from tests.llm.conftest import WORDS, prose


def plain(text):
    """The base counts, straight from their definitions."""
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), repeated, len(inside)


def test_counts_equal_their_definitions(make_docs, odd_rows):
    rows = [*odd_rows, (20, "a b c a b c\nx|y #1\nx|y #1\n\n\n x"), (21, "w " * 60)]
    found = judge_quality(make_docs(rows)).collect()
    assert sorted(repr((r[0], *r[1:6])) for r in found) == sorted(repr((i, *plain(t))) for i, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert judge_quality(make_docs([])).count() == 0


def test_unusual_characters_and_words_are_rejected(make_docs):
    good = [(i, prose(i, 120)) for i in range(40)]
    symbols = (100, " ".join(f"{w}$$$" for w in prose(3, 120).split()))
    capitals = (101, prose(5, 120).upper())
    docs = make_docs([*good, symbols, capitals])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(40))


def test_long_tables_are_rejected_and_short_prose_stays(make_docs):
    rare = [w for w in WORDS if w not in COMMON_WORDS["en"].split()]
    pick = random.Random(5)
    good = [(i, " ".join(pick.choices([*COMMON_WORDS["en"].split()[:20], *rare * 4], k=60 if i < 20 else 400))) for i in range(60)]
    # Cells of a made-up menu, with few of the usual function words.
    menu = (100, " | ".join(pick.choices([*rare * 4, "the", "of"], k=400)))
    found = {r.doc_id: r for r in judge_quality(make_docs([*good, menu])).collect()}
    assert {i for i, r in found.items() if r.kept} == set(range(60))


def test_texts_in_other_languages_do_not_change_verdicts(make_docs):
    """Made-up German, with its usual function words, next to three times as many texts in Russian letters."""
    pick = random.Random(6)
    words = [*COMMON_WORDS["de"].split(), *"Haus Wasser Brücke Garten Straße Fenster Morgen Zeitung Wagen Stein".split() * 5]
    german = [(i, " ".join(pick.choices(words, k=150))) for i in range(50)]
    russian = [(1000 + i, " ".join(pick.choices("дом вода мост сад улица окно утро газета камень и в на de".split(), k=150))) for i in range(150)]
    alone = {r.doc_id for r in keep_good(make_docs(german)).collect()}
    assert alone == set(range(50))
    found = judge_quality(make_docs(german + [(i, t.replace("de", "где")) for i, t in russian])).collect()
    assert {r.doc_id for r in found if r.kept} == alone
    assert {r.language for r in found} == {"de", None}


def test_distance():
    assert distance(np.array([1, 1]), np.array([5, 5])) == 0
    assert distance(np.array([1, 0]), np.array([0, 9])) == 1
    assert distance(np.array([0, 0]), np.array([0, 9])) == 1
    assert Rules().min_words == 50
