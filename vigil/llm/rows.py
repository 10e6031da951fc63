"""What the text operators share: texts as bytes, label folds, bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything between two of these is a word.
SPACES = b" \t\n\v\f\r"


def text_bytes(text: str | Column) -> Column:
    """A text column as UTF-8 bytes; NULL becomes empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds`` (NULL keys: fold 0)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A binary array without nulls as one byte buffer and its n + 1 offsets, without a copy."""
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(texts: pa.Array, size: int) -> list[pa.Array]:
    """Cut a binary array into runs of rows holding about ``size`` bytes each
    (a longer text stands alone), to bound what one step keeps in memory."""
    if not len(texts):
        return []
    ends = flat(texts)[1][1:]
    block = (ends - 1).clip(0) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]


def before(symbols: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """The symbols 1, 2, ... ``order`` places back; 0 beyond the start of a text."""
    back, last = [], symbols
    for _ in range(order):
        last = np.concatenate((np.zeros(1, last.dtype), last[:-1]))
        last[starts] = 0
        back.append(last)
    return back


def sum_by_text(
    data: np.ndarray, offsets: np.ndarray, symbol: np.ndarray, order: int, width: int,
    cost: Callable[[np.ndarray, list[np.ndarray]], np.ndarray], block: int = 1 << 20,
) -> np.ndarray:
    """Sum of ``cost(symbols, symbols before)``, ``width`` columns, over each text's
    bytes.  The buffer is worked through in blocks, so a text may have any length."""
    total = np.zeros((len(offsets) - 1, width))
    filled = np.flatnonzero(np.diff(offsets))
    starts = offsets[:-1][filled]
    for a in range(0, len(data), block):
        b, back = min(a + block, len(data)), min(a, order)
        codes = symbol[data[a - back : b]]
        lo, hi = np.searchsorted(starts, [a - back, b])
        contexts = [c[back:] for c in before(codes, starts[lo:hi] - (a - back), order)]
        first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
        cuts = np.maximum(starts[first:last] - a, 0)
        total[filled[first:last]] += np.add.reduceat(cost(codes[back:], contexts), cuts, axis=0, dtype=np.float64)
    return total


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, folds: int, held_out: int,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Training rows (text bytes, label) for a two-class model.

    At most ``per_class`` labelled rows of each class are taken, in the order
    of a hash of their key, never from the held-out fold.  The chosen keys are
    few by construction, so they are broadcast and the texts do not move.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull() & (fold(key, folds) != held_out))
    chosen = None
    for value in (0, 1):
        rows = (
            known.where(F.col(label) == value)
            .select(F.col(key).alias("__key"), F.lit(value).alias("label"))
            .orderBy(F.xxhash64("__key"), "__key").limit(per_class)
        )
        chosen = rows if chosen is None else chosen.unionByName(rows)
    texts = documents.select(F.col(key).alias("__key"), text_bytes(text).alias("text"))
    return texts.join(F.broadcast(chosen), "__key").select("text", "label")
