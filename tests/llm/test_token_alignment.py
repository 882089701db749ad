"""Token alignment against one that works through whole texts byte by byte."""

import hashlib
import random
from collections import Counter
from types import SimpleNamespace

from ledgerline.llm.jobs import BYTE_LEVEL_FILE, tokenizer_path
from ledgerline.llm.token_alignment import Aligner, align_tokenizers

PATHS = (tokenizer_path(BYTE_LEVEL_FILE), tokenizer_path())
ODD = [None, "", " ", "  ", "a", "a  b", "a b  ", "\n", "foo\n bar", "foo \nbar", "日本 鿃鿃 x", "▁a b", "<|endoftext|> <s>", "\x00 a"]


def groups_of(aligner, text):
    """Token ids of both sides between the bytes where both have a token's end; none if the text isn't given back."""
    if not text:
        return []
    raw = (" " + text).encode()
    sides = (aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text), aligner.b_bytes)
    if any(b"".join(known[i] for i in ids) != raw for ids, known in sides):
        return []
    ends = []
    for ids, known in sides:
        at, found = 0, {}
        for i in ids:
            at += len(known[i])
            found[at] = i
        ends.append(found)
    cuts = sorted(ends[0].keys() & ends[1].keys())
    return [[[i for at, i in side.items() if low < at <= high] for side in ends] for low, high in zip([0, *cuts], cuts, strict=False)]


def expected(texts):
    aligner = Aligner(open(PATHS[0]).read(), open(PATHS[1], "rb").read())
    groups = [groups_of(aligner, t) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        yield (
            i,
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            sum(n for pair, n in found.items() if counts[pair] == highest[pair[0]]),
            sum(n * counts[pair] for pair, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if g else "",
        )


def test_alignment_matches_whole_texts(spark):
    """Made-up texts of words, spaces, letters of several bytes and characters without a token."""
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("ab 日\n é'1.,鿃👩 th", k=rng.randint(1, 60))) for _ in range(150)] + ["the same text"] * 3
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    want = set(expected(texts))
    assert {tuple(r) for r in align_tokenizers(df, *PATHS).collect()} == want
    assert {tuple(r) for r in align_tokenizers(df, *PATHS, sent_pairs=40).collect()} == want


def test_token_ids_alone_give_the_ends():
    """Neither tokenizer has to work out where its tokens stand, which takes longer than finding them."""
    aligner = Aligner(open(PATHS[0]).read(), open(PATHS[1], "rb").read())
    text = "鿃鿃 two words"
    a_ids, b_ids = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    aligner.a = SimpleNamespace(encode=lambda *_, **__: SimpleNamespace(ids=a_ids))
    aligner.b = SimpleNamespace(encode=lambda *_, **__: b_ids)
    found = aligner.line(text)
    assert found[0].tolist() == a_ids and found[2].tolist() == b_ids
    for ids, ends, known in ((a_ids, found[1], aligner.a_bytes), (b_ids, found[3], aligner.b_bytes)):
        assert ends.tolist() == [len(b"".join(known[i] for i in ids[: n + 1])) for n in range(len(ids))]


def test_no_texts_give_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []
