"""Quality rules for texts: repetition and length limits, then distance from the usual language.

Two histograms describe a text: its characters by class, and its words by the common words of its
language. The whole corpus gives the reference histograms of each language. A text whose
Jensen-Shannon distance from the reference of its language is too large is not ordinary prose.
Short texts give noisy histograms, so a minimum number of words guards both the references and
the verdict, and the limit for words falls with the length of the text, as the noise does.
Texts with hardly any common word are in no known language. They enter no reference, and are rejected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from ledgerline.llm.texts import as_bytes, per_text, rows_where, slices

#: Frequent function words by language, in lower case.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "en": "the of and to a in is that for it as was with be by on not he this are or his from at which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce",
}
LANGUAGES = list(COMMON_WORDS)
_COMMON = [[w.encode() for w in words.split()] for words in COMMON_WORDS.values()]

# Classes of UTF-8 bytes. The first bytes of longer characters stand for the whole character.
CLASSES = ("lower", "upper", "other letter", "digit", "space", "punctuation", "symbol", "rest")
_REST, _CONTINUED = CLASSES.index("rest"), len(CLASSES)
_CLASS = np.full(256, _REST, np.uint8)
_CLASS[0xC0:], _CLASS[0x80:0xC0] = 2, _CONTINUED
for _k, _bytes in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"", b"0123456789", b" \t\n\v\f\r", b".,;:!?'\"()-/", b"#*$%&|<>")
):
    _CLASS[list(_bytes)] = _k
_SPACE, _SYMBOL = CLASSES.index("space"), CLASSES.index("symbol")

#: Lower case, with everything that isn't part of a word turned into a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Rules:
    """Limits: fewest words, smallest percentage of them that are common words of the language, largest
    percentage of words in repeated windows, largest distances.

    The word distance may reach ``max_word_noise`` times what chance alone gives at the text's length, or
    ``max_word_distance`` where that is more: long texts differ by subject and style, too.
    """

    min_words: int = 50
    min_common_percent: int = 5
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    max_word_distance: float = 0.2
    max_word_noise: float = 1.5


def class_counts(text: bytes) -> np.ndarray:
    """Characters of each class."""
    return np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=_CONTINUED + 1)[:_CONTINUED]


def common_counts(text: bytes) -> tuple[int, np.ndarray]:
    """The language with the most common words in the text, and how often each occurs; last, all other words."""
    words = text.translate(_WORDS).split()
    counts = Counter(words)
    found = [[counts[w] for w in common] for common in _COMMON]
    language = max(range(len(found)), key=lambda k: sum(found[k]))
    return language, np.array([*found[language], len(words) - sum(found[language])])


def is_known(common: np.ndarray, rules: Rules) -> bool:
    """Whether enough of a text's words are common ones to tell its language."""
    return 100 * common[:-1].sum() >= max(1, rules.min_common_percent * common.sum())


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) between two histograms; 1 if either is empty."""
    if not counts.sum() or not reference.sum():
        return 1.0
    p, q = counts / counts.sum(), reference / reference.sum()
    m = (p + q) / 2
    both = [float((x[x > 0] * np.log2(x[x > 0] / m[x > 0])).sum()) for x in (p, q)]
    return math.sqrt(max(0.0, sum(both) / 2))


def sampling_noise(n: int, reference: np.ndarray) -> float:
    """The distance from ``reference`` to expect of ``n`` words drawn from it at random."""
    return math.sqrt(max(0, np.count_nonzero(reference) - 1) / (8 * math.log(2) * max(1, n)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that occur at least twice."""
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    if len(windows) >= len(words) - 2:
        return 0
    inside = end = 0
    for start, window in enumerate(zip(words, words[1:], words[2:], strict=False)):
        if windows[window] > 1:
            inside += start + 3 - max(start, end)
            end = start + 3
    return inside


def learn_references(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per language, the class and common-word counts of all texts in it that have enough words.

    Each task sums its own texts, so a few numbers per task reach the final sum.
    """
    schema = "language int, kind int, place int, n long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for part in slices(batches):
            for text in as_bytes(part.column(0)):
                language, words = common_counts(text or b"")
                if words.sum() >= rules.min_words and is_known(words, rules):
                    for kind, counts in enumerate((class_counts(text), words)):
                        sums[language, kind] = sums.get((language, kind), 0) + counts
        rows = [(*key, i, int(n)) for key, counts in sums.items() for i, n in enumerate(counts)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = (pa.int32(), pa.int32(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["language", "kind", "place", "n"]
        )

    learnt = [(np.zeros(len(CLASSES)), np.zeros(len(common) + 1)) for common in _COMMON]
    totals = docs.select(docs[text_col]).mapInArrow(run, schema).groupBy("language", "kind", "place").agg(F.sum("n"))
    for language, kind, place, n in totals.collect():  # a few dozen numbers for each language
        learnt[language][kind][place] = n
    return learnt


def _measure(references: list[tuple[np.ndarray, np.ndarray]], rules: Rules):
    def of_text(text: bytes | None) -> tuple:
        text = text or b""
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        classes, (language, common) = class_counts(text), common_counts(text)
        repeated = repeated_words(words)
        failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeat_percent * len(words)
        by_class, by_word = (distance(c, r) for c, r in zip((classes, common), references[language], strict=True))
        noise = sampling_noise(int(common.sum()), references[language][1])
        most = max(rules.max_word_distance, rules.max_word_noise * noise)
        known = is_known(common, rules)
        usual = known and by_class <= rules.max_class_distance and by_word <= most
        return (
            len(words),
            int(classes.sum() - classes[_SPACE]),
            int(classes[_SYMBOL]),
            len(lines) - len(set(lines)),
            repeated,
            failed,
            not failed and usual,
            LANGUAGES[language] if known else None,
            by_class,
            by_word,
        )

    return of_text


def judge_quality(docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, language, class_distance, word_distance``, one row per row of ``docs``. A null text has no
    words, so it fails. ``language`` is null for texts in no known language. Repeated rows and null ids stay; an empty table gives an empty result; other
    columns are ignored.
    """
    references = learn_references(docs, text_col, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    fields = StructType(
        [StructField(c, LongType()) for c in counts]
        + [StructField(c, BooleanType()) for c in ("base_failed", "kept")]
        + [StructField("language", StringType())]
        + [StructField(c, DoubleType()) for c in ("class_distance", "word_distance")]
    )
    return per_text(docs, [id_col], text_col, lambda: _measure(references, rules), fields, raw=True)


def keep_good(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    references = learn_references(docs, text_col, rules)

    def judge():
        of_text = _measure(references, rules)
        return lambda text: of_text(text)[6]

    return rows_where(docs, text_col, judge, raw=True)
