"""Toxicity by multiple-instance learning.

Only documents carry labels, but single sentences offend.  A document is a
bag of sentences: each sentence gets a logistic score from its words, and
noisy-or joins them, so a document is toxic as soon as one sentence is.  The
word weights are trained through the noisy-or from document labels alone and
then point out the offending sentences.  A sentence without a telling word
counts nothing, so a long text is not suspect for its length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

RESULT = "score double, offending array<struct<start:int,end:int,score:double>>"


#: Besides the word itself, its beginnings of these lengths tell of it: insults are inflected.
STEMS = range(3, 8)

#: Evidence (nats) of a document in which no sentence tells anything.
LEAK = 0.02

#: Words whose weight a task remembers before it starts anew.
REMEMBERED = 300_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of telling words and beginnings of words (``moro-``); all others count nothing."""

    weights: dict[str, float]
    bias: float


def traits(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(word[:n] + "-" for n in STEMS if n <= len(word))]


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence that holds more than its end marks."""
    spans, start = [], 0
    for mark in SENTENCE_END.finditer(text):
        if mark.start() > start:
            spans.append((start, mark.start()))
        start = mark.end()
    if start < len(text):
        spans.append((start, len(text)))
    return spans


def fit_toxicity(
    sample: DataFrame, min_documents: int = 3, lift: float = 3.0, rounds: int = 150, rate: float = 0.5,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Train on a bounded sample (text bytes, label) of labelled documents.

    Candidates are the traits found in at least ``min_documents`` toxic
    documents and ``lift`` times as often there as in clean ones.  Their
    weights, zero or more, minimise the log loss of the noisy-or over each
    document's sentences, averaged so that both classes weigh the same.  A
    shrinkage step drives traits without evidence to exactly zero, which keeps
    long clean documents clean.  Without any toxic document the model scores
    everything near zero.
    """
    rows = sample.toArrow()
    labels = np.array(rows["label"].to_pylist(), float)
    texts = [bytes(t).decode("utf-8", "replace").lower() for t in rows["text"].to_pylist()]
    if not labels.any():
        return ToxicityModel({}, -12.0)
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else clean).update({t for w in set(WORD.findall(text)) for t in traits(w)})
    odds = lift * labels.sum() / max((1 - labels).sum(), 1)
    telling = sorted(t for t, n in toxic.items() if n >= min_documents and n >= odds * clean[t])
    vocabulary = {t: i for i, t in enumerate(telling)}
    known: dict[str, list[int]] = {}
    trait, sentence, document = [], [], []
    for d, text in enumerate(texts):
        for a, b in sentences(text):
            found = set()
            for w in WORD.findall(text, a, b):
                if w not in known:
                    known[w] = [vocabulary[t] for t in traits(w) if t in vocabulary]
                found.update(known[w])
            if found:
                trait += found
                sentence += [len(document)] * len(found)
                document.append(d)
    trait, sentence, document = (np.array(x, np.int64) for x in (trait, sentence, document))
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / max((1 - labels).sum(), 1))
    weights, bias = np.zeros(len(vocabulary)), -3.0
    seen, seen_bias = np.full(len(vocabulary), 1e-8), 1e-8
    for _ in range(rounds):
        z = np.bincount(sentence, weights[trait], len(document)) + bias
        evidence = LEAK + np.bincount(document, np.logaddexp(0, z), len(texts))
        pull = np.where(labels == 1, -1 / np.expm1(np.minimum(evidence, 500)), 1.0) * share
        slope = pull[document] / (1 + np.exp(-z))
        step = np.bincount(trait, slope[sentence], len(vocabulary))
        seen += step**2
        seen_bias += slope.sum() ** 2
        pace = rate / np.sqrt(seen)
        weights = np.maximum(weights - pace * (step + penalty), 0)
        bias -= rate * slope.sum() / np.sqrt(seen_bias)
    return ToxicityModel({t: float(weights[i]) for t, i in vocabulary.items() if weights[i] > 0}, float(bias))


class _WordWeights(dict):
    """The weight of every word met so far."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        told = self[word] = sum(self.weights.get(t, 0.0) for t in traits(word))
        return told


def toxicity(text: Column, model: ToxicityModel, offending: float = 0.5) -> Column:
    """Struct of the document's score and its offending sentences.

    ``score`` is the noisy-or of all sentences, 0 for an empty or NULL text.
    ``offending`` lists start, end (characters) and score of the sentences
    scored at least ``offending``.
    """
    bias = model.bias

    def judge(text: str, weights: _WordWeights) -> dict:
        evidence, found = LEAK if text else 0.0, []
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals grow when lowered; keep positions true
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for a, b in sentences(lower):
            told = sum(map(weights.__getitem__, WORD.findall(lower, a, b)))
            if told:
                z = bias + told
                evidence += float(np.logaddexp(0, z))
                p = 1 / (1 + np.exp(-z))
                if p >= offending:
                    found.append({"start": a, "end": b, "score": float(p)})
        return {"score": float(-np.expm1(-evidence)), "offending": found}

    kind = pa.struct([
        ("score", pa.float64()),
        ("offending", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
    ])

    @F.arrow_udf(RESULT)
    def apply(texts: pa.Array) -> pa.Array:
        weights = _WordWeights(model.weights)
        return pa.array([judge(t.as_py() or "", weights) for t in texts], kind)

    return apply(text)
