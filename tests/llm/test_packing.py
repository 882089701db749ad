import random
from collections import defaultdict

import sentencepiece

from ledgerline.llm.jobs import tokenizer_path
from ledgerline.llm.packing import LENGTHS, cost, measure_documents, pack, pack_documents


def test_best_fit_and_downsizing():
    bins, offsets, lengths = pack([60, 40, 30, 70, 100], lengths=(50, 100))
    assert lengths.count(100) == 3 and bins[0] == bins[1] and bins[3] == bins[2]
    assert pack([60, 5], (50, 100))[2] == [100]
    assert pack([10], (50, 100))[2] == [50]
    assert pack([], (50, 100)) == ([], [], [])


def test_every_position_has_one_place(make_docs, odd_rows):
    rows = [*odd_rows, *((i, "x" * (i * 37 % 5000)) for i in range(100, 500))]
    placed = pack_documents(make_docs(rows)).collect()
    assert sum(r.length for r in placed) == sum(len((t or "").encode()) + 1 for _, t in rows)
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in placed:
        pieces[r.doc_id] += r.length
        sequences[r.sequence_id].append(r)
    assert pieces[7] == 120_001 and pieces[1] == 1
    room = 0
    for group in sequences.values():
        end = 0
        for r in sorted(group, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert {r.sequence_length for r in group} == {min(x for x in LENGTHS if x >= end)}
        room += group[0].sequence_length
    assert sum(r.length for r in placed) > 0.95 * room
    assert pack_documents(make_docs([])).count() == 0
    assert pack_documents(make_docs([(1, None), (2, "ab")]), marks=0).count() == 1
    assert {r.length for r in pack_documents(make_docs([(1, "abc")]), size_col="n_words").collect()} == {5}


def plain_pack(sizes, lengths):
    """Lengths of the bins and the bin of each item, by looking through all bins for each item."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins, placed = [], {}
    for rank, i in enumerate(order):
        fitting = [b for b in bins if b["room"] >= sizes[i]]
        if fitting:
            least = min(b["room"] for b in fitting)
            chosen = [b for b in fitting if b["room"] == least]
        else:

            def value(length, size=sizes[i], rank=rank):
                rest = sum(sizes[j] for j in order[rank + 1 :] if sizes[j] <= length - size)
                return cost(length) / (size + min(length - size, rest)), length

            bins.append({"room": min(value(x) for x in lengths if x >= sizes[i])[1], "items": []})
            chosen = [bins[-1]]
        placed[i] = chosen
        chosen[-1]["room"] -= sizes[i]
        chosen[-1]["items"].append(i)
    return sorted(sum(sizes[i] for i in b["items"]) for b in bins)


def test_bins_match_a_plain_search():
    pick = random.Random(8)
    for _ in range(60):
        sizes = pick.sample(range(1, 101), k=pick.randint(1, 40))
        bins, _, lengths = pack(sizes, (30, 60, 100))
        filled = [sum(s for s, b in zip(sizes, bins, strict=True) if b == k) for k in range(len(lengths))]
        assert sum(lengths) == sum(min(x for x in (30, 60, 100) if x >= f) for f in filled)
        assert len(filled) == len(plain_pack(sizes, (30, 60, 100)))


def test_token_sizes_equal_the_library(make_docs, odd_rows):
    texts = ["  two  spaces ", "a\u2581b c", "tab\tand\nline \n", "\u2581", " "]
    rows = [*odd_rows, *enumerate(texts, 50)]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    found = measure_documents(make_docs(rows), tokenizer_path()).collect()
    assert sorted(repr(tuple(r)) for r in found) == sorted(repr((i, len(library.encode(t or "")))) for i, t in rows)
    assert measure_documents(make_docs([]), tokenizer_path()).count() == 0
