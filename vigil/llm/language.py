"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes.  A context
predicts the bytes seen after it and keeps an escape probability for all
others, which passes them on to the next shorter context.  A text's language
is the one whose frozen tree needs the fewest bits to code it.

Because the statistics are frozen, the cost of every byte after every context
is worked out once, escapes and exclusions included.  Scoring a byte is then
two table look-ups, done for whole batches of texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.rows import before, flat, sum_by_text, text_bytes

ORDER = 3

#: The language of a text without a letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 stands for the start of a text and for bytes never learned
    context: np.ndarray  # last three symbols -> row of ``cost``
    cost: np.ndarray  # row * symbols + next symbol -> nats, one column a language


def language_sample(
    documents: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id",
    per_language: int = 400, max_languages: int = 200,
) -> DataFrame:
    """About ``per_language`` documents of each of the ``max_languages`` commonest
    languages (language, text bytes), picked by a hash of their key."""
    known = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(language).count().orderBy(F.desc("count"), language).limit(max_languages).collect()
    share = F.lit(0.0)
    for name, n in counts:
        share = F.when(F.col(language) == name, F.lit(per_language / n)).otherwise(share)
    picked = F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)
    return known.where(picked).select(F.col(language).alias("language"), text_bytes(text).alias("text"))


def _symbols(used: np.ndarray) -> np.ndarray:
    """Symbol of every byte: letters without case, one symbol for all digits."""
    base = np.arange(256)
    base[65:91] += 32
    base[48:58] = 48
    present = np.unique(base[np.flatnonzero(used)])
    symbol = np.zeros(256, np.int64)
    for i, b in enumerate(present, 1):
        symbol[base == b] = i
    return symbol


def fit_languages(sample: DataFrame) -> LanguageModel:
    """Build the context trees from a bounded sample (language, text bytes)."""
    rows = sample.toArrow()
    names = rows["language"].to_pylist()
    texts = [bytes(t) for t in rows["text"].to_pylist()]
    languages = sorted(set(names))
    used = np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256) > 0
    symbol = _symbols(used)
    size = int(symbol.max()) + 1
    grams = []
    for language in languages:
        own = [t for t, n in zip(texts, names) if n == language and t]
        codes = symbol[np.frombuffer(b"".join(own), np.uint8)]
        starts = np.cumsum([0, *map(len, own)])[:-1]
        b1, b2, b3 = before(codes, starts, ORDER) if len(codes) else [codes] * 3
        grams.append(np.unique(((b3 * size + b2) * size + b1) * size + codes, return_counts=True))
    seen = np.unique(np.concatenate([g // size for g, _ in grams])) if languages else np.zeros(0, np.int64)
    # Rows of the cost table: first every two-symbol context, then the three-symbol contexts that were seen.
    context = np.arange(size**3) % size**2
    context[seen] = size**2 + np.arange(len(seen))
    cost = np.zeros(((size**2 + len(seen)) * size, len(languages)), np.float32)
    for column, (gram, count) in enumerate(grams):
        above = np.full((1, size), 1 / size)
        for order in range(ORDER + 1):
            number = size**order if order < ORDER else len(seen)
            place = gram // size % size**order if order < ORDER else np.searchsorted(seen, gram // size)
            table = np.bincount(place * size + gram % size, count, number * size).reshape(number, size)
            parent = above[seen % size**2] if order == ORDER else np.tile(above, (size if order else 1, 1))
            above = _with_escape(table, parent)
            if order >= ORDER - 1:
                first = 0 if order < ORDER else size**2
                cost[first * size : (first + number) * size, column] = -np.log(above).ravel()
    return LanguageModel(languages, symbol, context.astype(np.int32), cost)


def _with_escape(counts: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Next-symbol probabilities of contexts: a seen symbol has n / (total + kinds),
    the rest shares the escape kinds / (total + kinds) as the shorter context deals
    it, symbols already seen excluded."""
    total = counts.sum(1, keepdims=True)
    kinds = (counts > 0).sum(1, keepdims=True)
    unseen = np.where(counts > 0, 0, parent)
    left = unseen.sum(1, keepdims=True)
    escape = np.where(left > 0, kinds / np.maximum(total + kinds, 1), 0)
    p = np.where(counts > 0, counts / np.maximum(total, 1) * (1 - escape), escape * unseen / np.maximum(left, 1e-300))
    return np.maximum(np.where(total > 0, p, parent), 1e-12)


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Nats that each language's tree needs for each text: (texts, languages)."""
    size = int(model.symbol.max()) + 1

    def cost(codes: np.ndarray, back: list[np.ndarray]) -> np.ndarray:
        row = model.context[(back[2] * size + back[1]) * size + back[0]]
        return model.cost[row.astype(np.int64) * size + codes]

    return sum_by_text(*flat(texts), model.symbol, ORDER, len(model.languages), cost)


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct (language, score): the language that codes the text in the
    fewest bits and its share of the probability of all languages.  Texts that are
    NULL or without a letter are ``und`` with score 0, as is every text when
    nothing was learned."""

    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("language string, score double")
    def apply(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([{"language": UNDETERMINED, "score": 0.0}] * len(texts), kind)
        bits = code_lengths(texts, model)
        best = bits.argmin(1)
        share = 1 / np.exp(np.maximum(bits.min(1, keepdims=True) - bits, -700)).sum(1)
        out = []
        for i, t in enumerate(texts):
            if any(map(str.isalpha, t.as_py().decode("utf-8", "replace"))):
                out.append({"language": model.languages[best[i]], "score": float(share[i])})
            else:
                out.append({"language": UNDETERMINED, "score": 0.0})
        return pa.array(out, kind)

    return apply(text_bytes(text))
