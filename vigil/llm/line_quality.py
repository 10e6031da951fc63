"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own traits and those of its neighbours speak
for one or the other, and transition weights make neighbouring lines agree.
Forward-backward gives each line's probability of being good; their mean,
weighted by line length, is the document's quality.

Only documents carry labels, so in training each line takes its document's
label and each document counts the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import flat, slices, text_bytes

KINDS = 8

#: Bytes of text worked on at once.
BLOCK = 1 << 20


def _kinds() -> np.ndarray:
    """Kind of every byte: other, capital, small letter, digit, space, stop, symbol, mark."""
    kind = np.zeros(256, np.int64)
    for number, members in enumerate(
        (range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), b" \t\n\v\f\r", b".,;:'\"()-", b"#*$%&|<>", b"!?"), 1
    ):
        kind[list(members)] = number
    return kind


KIND = _kinds()


@dataclass(frozen=True)
class LineModel:
    """``weights`` of a line's traits for being good; ``stay`` for two good and two bad neighbours.
    ``learned`` is false if the sample lacked good or bad documents, so that nothing can be told apart."""

    weights: np.ndarray
    stay: np.ndarray
    learned: bool = True


def lines_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every line; an empty text has one empty line."""
    data, offsets = flat(texts)
    breaks = np.flatnonzero(data == 10)
    document = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, "right") - 1])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, document))
    start, document = start[order], document[order]
    last = np.append(document[1:] != document[:-1], True)
    return start, np.where(last, offsets[document + 1], np.append(start[1:], 0) - 1), document


def _kind_counts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many bytes of each kind every line has, counted block by block."""
    counts = np.zeros((len(start), KINDS))
    for a in range(0, len(data), BLOCK):
        b = min(a + BLOCK, len(data))
        first, last = np.searchsorted(end, a, "right"), np.searchsorted(start, b)
        sizes = (np.minimum(end[first:last], b) - np.maximum(start[first:last], a)).clip(0)
        # What lies between lines are their breaks.
        kinds = KIND[data[a:b][data[a:b] != 10]]
        line = np.repeat(np.arange(last - first), sizes)
        counts[first:last] += np.bincount(line * KINDS + kinds, minlength=(last - first) * KINDS).reshape(-1, KINDS)
    return counts


def traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traits of every line and its neighbours, with each line's document and length."""
    start, end, document = lines_of(texts)
    data, _ = flat(texts)
    size = end - start
    shares = np.sqrt(_kind_counts(data, start, end) / np.maximum(size, 1)[:, None])
    raw, words, distinct = data.tobytes(), np.zeros(len(start)), np.zeros(len(start))
    for i, (a, b) in enumerate(zip(start.tolist(), end.tolist())):
        found = raw[a:b].split()
        words[i], distinct[i] = len(found), len(set(found))
    own = np.column_stack([
        shares, np.log1p(size) / 8, np.minimum(size / np.maximum(words, 1), 40) / 10,
        np.where(words >= 8, distinct / np.maximum(words, 1), 0.9),
    ])
    edge = document[1:] != document[:-1]
    before = np.vstack([np.zeros_like(own[:1]), np.where(edge[:, None], 0, own[:-1])])
    after = np.vstack([np.where(edge[:, None], 0, own[1:]), np.zeros_like(own[:1])])
    return np.column_stack([np.ones(len(own)), own, before, after]), document, size


def _chains(document: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the first line of every document, of every second line, and so on."""
    first = np.flatnonzero(np.append(True, document[1:] != document[:-1]))
    count = np.diff(np.append(first, len(document)))
    order = np.argsort(-count, kind="stable")
    first, count = first[order], -count[order]
    return [first[: np.searchsorted(count, -t, "left")] + t for t in range(-int(count[0]) if len(count) else 0)]


def _messages(push: np.ndarray, stay: np.ndarray, chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of good against bad, for lines pushed by ``push``."""
    ahead, back = push.copy(), np.zeros_like(push)

    def across(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + stay[0], 0) - np.logaddexp(odds, stay[1])

    for rows in chains[1:]:
        ahead[rows] += across(ahead[rows - 1])
    for rows in chains[:0:-1]:
        back[rows - 1] = across(push[rows] + back[rows])
    return ahead, back


def _good(push: np.ndarray, stay: np.ndarray, chains: list[np.ndarray]) -> np.ndarray:
    ahead, back = _messages(push, stay, chains)
    return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500)))


def fit_lines(
    sample: DataFrame, good_share: float = 0.85, rounds: int = 300, rate: float = 0.2, penalty: float = 3e-5
) -> LineModel:
    """Train on a bounded sample (text bytes, label) by gradient steps on the
    likelihood of the label sequences.  ``good_share`` is the weight of the good
    documents together, whatever their number in the sample.  With one class alone, or no row, the
    model gives every line even odds."""
    rows = sample.toArrow().combine_chunks()
    labels = np.array(rows["label"].to_pylist(), float)
    texts = pa.array(rows["text"].to_pylist(), pa.binary())
    if not 0 < labels.sum() < len(labels):
        return LineModel(np.zeros(1 + 3 * (KINDS + 3)), np.zeros(2), False)
    x, document, _ = traits(texts)
    chains, truth = _chains(document), labels[document]
    share = np.where(labels == 1, good_share / labels.sum(), (1 - good_share) / (1 - labels).sum())[document]
    share /= np.bincount(document, minlength=len(labels))[document]
    inner = np.flatnonzero(document[1:] == document[:-1])
    values = np.zeros(x.shape[1] + 2)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, stay = values[:-2], values[-2:]
        push = x @ weights
        ahead, back = _messages(push, stay, chains)
        good = 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500)))
        right = push[inner + 1] + back[inner + 1]
        pairs = np.stack([ahead[inner] + right + stay[0], np.zeros(len(inner)) + stay[1], ahead[inner], right])
        pairs = np.exp(pairs - pairs.max(0))
        pairs /= pairs.sum(0)
        both = truth[inner]
        slope = np.concatenate([
            x.T @ ((good - truth) * share),
            [((pairs[0] - both) * share[inner]).sum(), ((pairs[1] - (1 - both)) * share[inner]).sum()],
        ]) + penalty * values
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values = values - rate * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return LineModel(values[:-2], values[-2:])


def quality(text: Column, model: LineModel) -> Column:
    """Struct (score, lines): the document's quality, 0 to 1, and each line's
    probability of being good.  An empty or NULL text is one empty line."""

    kind = pa.struct([("score", pa.float64()), ("lines", pa.list_(pa.float32()))])

    def judge(texts: pa.Array) -> pa.Array:
        x, document, size = traits(texts)
        good = _good(x @ model.weights, model.stay, _chains(document))
        weight = size + 1.0
        score = np.bincount(document, good * weight, len(texts)) / np.bincount(document, weight, len(texts))
        ends = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=len(texts)))])
        lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(good.astype(np.float32)))
        return pa.StructArray.from_arrays([pa.array(score), lines], fields=list(kind))

    @F.arrow_udf("score double, lines array<float>")
    def apply(texts: pa.Array) -> pa.Array:
        parts = [judge(part) for part in slices(texts, BLOCK)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return apply(text_bytes(text))
