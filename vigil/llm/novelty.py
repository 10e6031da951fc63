"""Secrets in text: known shapes, and strings that compression cannot explain.

Passwords, keys and tokens are random, so they cost almost their full length
when compressed, while names and words of the code around them are cheap.
Every string near a word such as ``password`` or ``token`` is a candidate.  Its
novelty is the number of bytes that it adds to the compressed surroundings, per
character, with a dictionary of the identifiers that are common near
candidates in the whole corpus.  Candidates that stay long are reported.

Assignments to a telling name, access key ids and long hexadecimal numbers are
always reported, whatever their novelty.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import stored

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
LEAST_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Strings long and mixed enough to be a secret, and words that make their surroundings sensitive.
STRING = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?=[0-9+/_.=-]*[A-Za-z])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{15,}[A-Za-z0-9+/_=-]")
SENSITIVE = re.compile(
    r"passw|passphrase|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|authorization|bearer|signature",
    re.IGNORECASE | re.ASCII,
)
#: Characters before a string in which a sensitive word counts, and surroundings on either side to compress it with.
REACH = 64
AROUND = 200

#: Commonest identifiers that make up the dictionary.
IDENTIFIERS = 4096
LEVEL = 6

#: Bytes a character from which a candidate is reported.
NOVEL = 0.7

FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string()), ("near", pa.string())]))


def candidates(text: str) -> list[dict]:
    """All spans of the known shapes, and other strings in sensitive surroundings as ``novel``,
    with their text and what stands around them."""
    spans = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = [s[1:3] for s in spans]
    for m in STRING.finditer(text):
        a, b = m.span()
        if SENSITIVE.search(text, max(a - REACH, 0), a) and not any(s < b and a < e for s, e in known):
            spans.append(("novel", a, b, m[0]))
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [
        {"kind": k, "start": a, "end": b, "text": own, "near": (text[max(a - AROUND, 0) : a] + text[b : b + AROUND]).replace(own, "")}
        for k, a, b, own in spans
    ]


@lru_cache(maxsize=1)
def _compressor(identifiers: str) -> zstandard.ZstdCompressor:
    """A compressor that knows these identifiers."""
    if len(identifiers) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known)


def novelty(text: str, near: str, identifiers: str) -> float:
    """Compressed bytes that a text adds to its surroundings, per character."""
    size = lambda t: len(_compressor(identifiers).compress(t.encode("utf-8", "replace")))
    return (size(f"{near} {text}") - size(near)) / len(text)


def find_secrets(documents: DataFrame, novel: float = NOVEL, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, secrets): an array of (kind, start, end, novelty) for every document, by start.

    Places count characters, the end is exclusive.  Kinds are ``assign``, ``access``
    and ``hex`` for the known shapes and ``novel`` for other strings of at least
    ``novel`` bytes a character.  A NULL or empty text has none; repeated rows are
    searched one by one; other columns are ignored.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,text:string,near:string>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([candidates(t.as_py() or "") for t in texts], FOUND)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,novelty:double>>")
    def judge(found: pa.Array) -> pa.Array:
        told = []
        for spans in found.to_pylist():
            told.append([])
            for s in spans:
                own = novelty(s["text"], s["near"], identifiers)
                if s["kind"] != "novel" or own >= novel:
                    told[-1].append({"kind": s["kind"], "start": s["start"], "end": s["end"], "novelty": own})
        return pa.array(told, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())])))

    found = stored(documents.select(F.col(key), search(F.col(text)).alias("found")))
    names = (
        found.select(F.explode("found.near").alias("near"))
        .select(F.explode(F.regexp_extract_all("near", F.lit("[A-Za-z]{4,24}"), F.lit(0))).alias("name"))
        .groupBy("name").count().orderBy(F.desc("count"), "name").limit(IDENTIFIERS).collect()
    )
    # Zstandard reaches the end of a dictionary most cheaply, so the commonest come last.
    identifiers = " ".join(r["name"] for r in reversed(names))
    return found.select(key, judge("found").alias("secrets"))
