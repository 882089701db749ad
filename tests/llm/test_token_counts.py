import os
import random

import pytest
import sentencepiece

from ledgerline.llm.token_counts import Vocabulary, WordCounts, count_merged, count_tokens


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library_on_random_strings(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    counts = WordCounts(Vocabulary.load(model_path))
    pick = random.Random(5)
    parts = [" ", "  ", "\n", "▁", "a", "the", "ing", "☃", "é", "日本", "<s>", "</s>", "<0x0A>", "<unk>", "\x00", "😀", "of", "12"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 15)))
        assert counts.of_text(text) == len(library.encode(text)), repr(text)


def test_the_lowest_rank_merges_first():
    vocabulary = Vocabulary({"bc": 0, "ab": 1, "abc": 2}, frozenset("abc"), True)
    assert count_merged("abc", vocabulary) == 1  # bc, then a+bc
    assert count_merged("abab", vocabulary) == 2
    assert count_merged("aé", vocabulary) == 3  # é has no piece, so it counts as two bytes


def test_odd_rows(make_docs, odd_rows, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = count_tokens(make_docs(odd_rows), model_path).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in odd_rows]
    assert sorted(map(repr, ((r[0], r[1], r[2]) for r in rows))) == sorted(map(repr, expected))
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows)
    assert count_tokens(make_docs([]), model_path).count() == 0
