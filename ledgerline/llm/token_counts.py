"""Token counts of texts under a SentencePiece BPE vocabulary, without producing token ids.

A text starts as its characters. The adjacent pair whose joined piece ranks first is merged, again
and again, until no adjacent pair is a piece. Pairs wait in a heap, and the symbols form a linked
list, so a text of n characters takes O(n log n). The number of tokens is the number of characters
minus the number of merges. A character without a piece counts as its UTF-8 bytes.

No piece holds a space after another character, so a text is merged word by word, and each task
remembers the counts of the words it has met.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerline.llm.texts import per_text

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: Words whose counts a task remembers, and the longest of them; both only bound its memory.
REMEMBERED, LONGEST = 800_000, 48

_CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of the pieces of two or more characters, and the single characters with a piece."""

    ranks: dict[str, int]
    characters: frozenset[str]
    by_word: bool

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Read the pieces of a SentencePiece BPE model file; a better score means a lower rank."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        order = {s: r for r, s in enumerate(sorted({s for p, s in scores.items() if len(p) > 1}, reverse=True))}
        ranks = {p: order[s] for p, s in scores.items() if len(p) > 1}
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        return cls(ranks, frozenset(p for p in scores if len(p) == 1), not any(map(crossing.search, ranks)))


def count_merged(chunk: str, vocabulary: Vocabulary) -> int:
    """Tokens of ``chunk``, in which every space is already written as ``SPACE``."""
    rank_of, n = vocabulary.ranks.get, len(chunk)
    heap = [r * n + i for i in range(n - 1) if (r := rank_of(chunk[i : i + 2])) is not None]
    heapify(heap)
    symbols: list[str | None] = list(chunk)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tokens = n
    while heap:
        rank, left = divmod(heappop(heap), n)
        right = after[left]
        if right == n or symbols[left] is None or rank_of(joined := symbols[left] + symbols[right]) != rank:
            continue  # one of the two symbols has been merged since
        symbols[left], symbols[right] = joined, None
        tokens -= 1
        following = after[left] = after[right]
        if following < n:
            before[following] = left
            if (r := rank_of(joined + symbols[following])) is not None:
                heappush(heap, r * n + left)
        if (previous := before[left]) >= 0 and (r := rank_of(symbols[previous] + joined)) is not None:
            heappush(heap, r * n + previous)
    if not vocabulary.characters.issuperset(chunk):
        tokens += sum(len(s.encode()) - 1 for s in symbols if s and len(s) == 1 and s not in vocabulary.characters)
    return tokens


class WordCounts(dict):
    """Tokens of a space and the word after it, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> int:
        tokens = count_merged(SPACE + word, self.vocabulary)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = tokens
        return tokens

    def of_text(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if not self.vocabulary.by_word:
            return count_merged(SPACE + text.replace(" ", SPACE), self.vocabulary)
        words = text.split(" ")
        if "" in words or SPACE in text:
            words = [c[1:] for c in _CHUNK.findall(SPACE + text.replace(" ", SPACE))]
        return sum(map(self.__getitem__, words))


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    Returns ``id_col, n_bytes, n_tokens, over_limit``, one row per row of ``docs``. No begin or end
    token is counted, and strings that spell a special token count as ordinary text. A null text
    counts as empty: 0 bytes, 0 tokens. Repeated rows and null ids stay; an empty table gives an
    empty result; other columns are ignored.
    """
    vocabulary = Vocabulary.load(model_path)
    parts = (vocabulary.ranks, vocabulary.characters, vocabulary.by_word)
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def measure():
        counts = WordCounts(Vocabulary(*shared.value))

        def of_text(text: str | None) -> tuple[int, int, bool]:
            tokens = counts.of_text(text or "")
            return len((text or "").encode()), tokens, tokens > limit

        return of_text

    fields = StructType(
        [
            StructField("n_bytes", LongType()),
            StructField("n_tokens", LongType()),
            StructField("over_limit", BooleanType()),
        ]
    )
    return per_text(docs, [id_col], text_col, measure, fields)
