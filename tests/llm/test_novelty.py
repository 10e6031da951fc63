"""Secret scans.  Every credential below is made up for the tests."""

import re

from vigil.llm.novelty import find_secrets

SCHEMA = "doc_id bigint, text string, secrets string"
KEY = "AKIA" + "Q7RT2LMX9PZ4WK81"
HEX = "3f9a" * 10
RANDOM = "hV7kQz2Lr9TxW4bN8cYd"
CODE = "def request_token_header_2(config):\n    return config.request_token_header_1\n"
TEXTS = [
    None, "", " \n", "é" * 30 + f" password = '{RANDOM}'", f"Token: {HEX} and {KEY}.", "secret=short token==abcdefg",
    "secret:token:abcdefgh12 API_KEY : \"abcdefgh", "paſſword=abcdefghij", f"x{KEY}{KEY} AKIA123", "f" * 31 + " " + "0" * 32,
    f"Authorization: Bearer {RANDOM}\n{CODE}", CODE * 3, f"The river {RANDOM} is long.", "token " + "word " * 50_000 + HEX,
]
SHAPES = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def test_known_shapes_and_novel_strings(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * 2, SCHEMA).repartition(3)
    rows = find_secrets(documents).collect()
    assert len(rows) == 2 * len(TEXTS)
    novel = set()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        want = sorted(
            (m.start(), order, kind, m.end())
            for order, (kind, (shape, holds)) in enumerate(SHAPES.items()) for m in re.finditer(shape, text) if holds(m)
        )
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "novel"] == [(a, kind, b) for a, _, kind, b in want]
        novel.update((row.doc_id, text[s.start : s.end]) for s in row.secrets if s.kind == "novel")
    assert novel == {(10, RANDOM)}


def test_nothing(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
