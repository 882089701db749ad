"""Toxicity of texts by multiple-instance learning: labels for documents, scores for sentences.

A sentence's score is logistic in the words it holds. A document is toxic if any of its sentences is,
so its score is the noisy-or of theirs. Training maximises the likelihood of the document labels, and
so finds out which sentences, and which words, are to blame.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from ledgerline.llm.texts import per_text

#: Lower case; a line feed ends a sentence; all else that isn't part of a word is a space.
_SENTENCES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 10 if c in b".!?\n" else 32 for c in range(256)
)
#: Labelled documents that the model learns from at most, and in how many of them a word must occur.
SAMPLE, MIN_DOCUMENTS = 10_000, 8
#: Bytes of text that it learns from at most.
SAMPLE_BYTES = 64 << 20


@dataclass(frozen=True)
class Model:
    """The logit of a sentence: ``bias`` and the weight of each of its words."""

    bias: float
    weights: dict[bytes, float]


def sentences(text: bytes | None) -> list[bytes]:
    """Normalised sentences, which keep the length in bytes of the original ones."""
    return (text or b"").translate(_SENTENCES).split(b"\n")


def train(texts: list[bytes | None], toxic: list[int], steps: int = 300, rate: float = 0.1, sparse: float = 2e-4) -> Model:
    """Fit a model by proximal gradient steps with adaptive rates; ``sparse`` is the price of a weight's size."""
    seen = Counter(w for text in texts for w in set(b" ".join(sentences(text)).split()))
    words = sorted(w for w, n in seen.items() if n >= MIN_DOCUMENTS)
    place = {w: i for i, w in enumerate(words)}
    of_sentence: list[int] = []
    word: list[int] = []
    document: list[int] = []
    for d, text in enumerate(texts):
        for sentence in sentences(text):
            if known := {place[w] for w in sentence.split() if w in place}:
                of_sentence += [len(document)] * len(known)
                word += known
                document.append(d)
    labels, share = np.array(toxic, float), sum(toxic) / max(1, len(toxic))
    if not word or not 0 < share < 1:
        return Model(math.log(share / (1 - share)) if 0 < share < 1 else 30.0 if share else -30.0, {})
    s, w, d = np.array(of_sentence), np.array(word), np.array(document)
    theta = np.zeros(len(words) + 1)
    theta[-1] = math.log(share / (len(d) / len(texts)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logit = theta[-1] + np.bincount(s, theta[w], len(d))
        chance = 1 / (1 + np.exp(-logit))
        none = np.exp(-np.bincount(d, np.logaddexp(0, logit), len(texts)))  # chance that no sentence is toxic
        blame = np.where(labels == 1, -none / np.maximum(1 - none, 1e-9), 1.0)
        by_sentence = chance * blame[d] / len(texts)
        gradient = np.append(np.bincount(w, by_sentence[s], len(words)), by_sentence.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        theta -= scale * mean / (1 - 0.9**step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - scale[:-1] * sparse, 0)
    return Model(float(theta[-1]), {x: float(t) for x, t in zip(words, theta, strict=False) if t})


def score(text: bytes | None, model: Model) -> tuple[float, list[tuple[int, int, float]]]:
    """A document's score, and the sentences of at least 0.5 as start, end (in characters) and score."""
    none, offending, at, weight = 0.0, [], 0, model.weights.get
    for sentence in sentences(text):
        if words := sentence.split():
            logit = model.bias + sum(map(weight, set(words), repeat(0.0)))
            none += math.log1p(math.exp(logit)) if logit < 30 else logit
            if logit >= 0:
                start = len(text[:at].decode())
                offending.append((start, start + len(text[at : at + len(sentence)].decode()), 1 / (1 + math.exp(-logit))))
        at += len(sentence) + 1
    return 1 - math.exp(-none), offending


def learn(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
    sample_bytes: int = SAMPLE_BYTES,
) -> Model:
    """Learn from at most ``sample`` labelled documents, those whose ids have the smallest hashes.

    Once their texts add up to ``sample_bytes``, those that follow are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).alias("_label"))
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(sample)
    texts = docs.select(docs[id_col], docs[text_col].cast("binary").alias("_text"))
    sizes = texts.join(F.broadcast(known), id_col).select(id_col, "_label", F.octet_length("_text").alias("_size"))
    so_far = F.sum("_size").over(Window.orderBy(F.xxhash64(id_col), id_col))  # over the sample's sizes alone
    taken = sizes.withColumn("_upto", so_far).where(F.coalesce("_upto", F.lit(0)) <= sample_bytes)
    rows = texts.join(F.broadcast(taken.select(id_col, "_label").distinct()), id_col)
    rows = rows.select(id_col, "_text", "_label").toArrow().sort_by(id_col)  # bounded by both limits
    return train(rows.column("_text").to_pylist(), rows.column("_label").to_pylist())


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns ``id_col, score, predicted, offending``, one row per row of ``docs``; ``offending`` lists the
    sentences to blame, in characters of the text. A text without words, null or not, scores 0. Repeated
    rows and null ids stay; an empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def measure():
        known = Model(*shared.value)

        def of_text(text: bytes | None) -> tuple:
            chance, offending = score(text, known)
            return chance, int(chance >= 0.5), [{"start": a, "end": b, "score": p} for a, b, p in offending]

        return of_text

    span = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])
    fields = StructType(
        [StructField("score", DoubleType()), StructField("predicted", IntegerType()), StructField("offending", ArrayType(span))]
    )
    return per_text(docs, [id_col], text_col, measure, fields, raw=True)
