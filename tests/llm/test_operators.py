"""The corpus operators against plain Python, on small rows made up for the tests."""

import gc
import os
import random
import re
from collections import Counter, defaultdict
from math import log, log10

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vigil.llm import fingerprints, language, leakage, line_quality, pieces, repeats, suffix_tree, target_ratio, toxicity, wrapper

SCHEMA = "doc_id bigint, text string, score double, source string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "so", "ti", "vu", "é")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, a near copy, a shared passage, NULLs, empty and odd texts, an equal row twice."""
    long, passage = prose(400, 1), prose(30, 2)
    rows = [
        (1, long), (2, long), (3, long.replace(" ", "\n", 3) + " end"), (4, f"{prose(25, 3)} {passage}"), (5, f"{passage} {prose(25, 4)}"),
        (6, None), (7, ""), (8, " \t\n"), (9, "one"), (10, "Ünï \u00a0 ▁ 漢字 😀 \x00 x"), (11, f"{passage} {passage}"),
        (12, "same row again"), (12, "same row again"), (None, prose(40, 5)), (13, "!!! ### $$$"), (14, prose(5000, 6)),
    ]
    return spark.createDataFrame([(k, t, 0.5, None) for k, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeats(documents, nothing):
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    first = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 19):
            first.setdefault(tuple(w[i : i + 20]), (r.doc_id or -1, i))
    want = []
    for r in rows:
        w, gone = words(r.text), set()
        for i in range(len(w) - 19):
            if first[tuple(w[i : i + 20])] < (r.doc_id or -1, i):
                gone.update(range(i, i + 20))
        want.append((r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeats.without_repeats(documents).select("doc_id", "repeats.*").collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert repeats.without_repeats(nothing).count() == 0


def test_near_duplicates(documents, nothing):
    def fingerprint(text):
        w = words(small(text))
        hashes = [xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if w else 0

    rows = [(r.doc_id, fingerprint(r.text)) for r in documents.collect()]
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if (a[1] ^ b[1]).bit_count() <= 2:
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((k, f, least[g]) for (k, f), g in zip(rows, group))
    got = fingerprints.near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component) for r in got) == want
    assert fingerprints.near_duplicates(nothing).count() == 0


def test_leaks(spark, documents, nothing):
    items = [(1, prose(30, 2).upper().replace("É", "é")), (2, "ONE"), (3, None), (4, "?!"), (None, prose(12, 3)), (5, prose(12, 9))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(t))
    want = Counter()
    for r in documents.collect():
        w, hit, named = cut(r.text), set(), set()
        for item, text in items:
            x = cut(text)
            size = min(len(x), 10)
            for a in range(len(x) - size + 1 if x else 0):
                for i in range(len(w) - size + 1):
                    if w[i : i + size] == x[a : a + size]:
                        hit.update(range(i, i + size))
                        named.update([] if item is None else [str(item)])
        want[r.doc_id, len(w), len(hit), tuple(sorted(named))] += 1
    for block in (1 << 20, 100):
        got = leakage.leaks(documents, benchmark, block_bytes=block).select("doc_id", "leaks.*").collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert leakage.leaks(documents, benchmark.limit(0)).where("leaks.n_hit > 0").isEmpty()
    assert leakage.leaks(nothing, benchmark).count() == 0


def test_pieces(documents):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = documents.select("text", pieces.encode(F.col("text"), model).alias("ids")).withColumn("back", pieces.decode(F.col("ids"), model))
    for r in rows.collect():
        assert r.ids == library.encode(r.text or "", add_eos=True) and r.back == library.decode(r.ids)
    own, chance = pieces.PieceEncoder(model), random.Random(7)
    texts = ["".join(chance.choices("aaabcdeth  ing\n.▁éñ😀漢0<>\u0300", k=chance.randint(0, 40))) for _ in range(3000)]
    for a in range(0, 3000, 500):
        assert own.encode(texts[a : a + 500]) == library.encode(texts[a : a + 500], add_eos=True)


def test_encoding_is_not_held_up_by_garbage_collection():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file, pieces._encoder(file.read()) as own:
        assert not gc.isenabled() and own.encode(["a b"]) == own.library.encode(["a b"], add_eos=True)
    assert gc.isenabled()


@pytest.mark.parametrize("code", [pieces.encode, pieces.round_trip])
def test_ids_of_a_large_batch_leave_in_blocks(code, monkeypatch):
    import sentencepiece

    monkeypatch.setattr(pieces.F, "arrow_udf", lambda kind: lambda function: function)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["many words " * 30_000, None, "a b", ""] * 8
    parts = list(code(iter([pa.array(texts), pa.array([], pa.string())]), model))
    sizes = list(map(len, parts))
    assert sum(sizes) == len(texts) and max(sizes) <= 16
    ids = [r["ids"] if isinstance(r, dict) else r for part in parts for r in part.to_pylist()]
    assert ids == sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts], add_eos=True)


def test_quality_rules(documents, nothing):
    weights = target_ratio.ratio_weights(documents, documents.where("doc_id = 14"))
    for r in target_ratio.quality_rules(documents, weights).collect():
        w, covered = words(r.text), set()
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        for i in range(len(w) - 7):
            if seen[tuple(w[i : i + 8])] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.base_failed and r.kept)
    assert target_ratio.quality_rules(nothing, weights).count() == 0


def test_suffix_tree(documents, nothing):
    counts = Counter()
    rows = documents.collect()
    for r in rows:
        counts.update([*words(small(r.text)), "\n"])
    total = sum(counts.values())
    got = suffix_tree.score_texts(documents, documents, common_words=5).collect()
    want = Counter()
    for r in rows:
        w = [*words(small(r.text)), "\n"]
        want[r.doc_id, len(w), round(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.n_known == r.n_tokens and r.train_tokens == total and r.score < 0 for r in got)
    untrained = suffix_tree.score_texts(documents, nothing)
    assert untrained.where("n_known > 0 or score >= 0").isEmpty() and untrained.count() == len(rows)


def plain_tree(lines):
    """log10 probability of a line by a suffix tree in plain Python, all contexts counted at once."""
    after = defaultdict(Counter)
    for line in lines:
        for i, b in enumerate(line):
            for k in range(7):
                after[(bytes(6) + line)[i + 6 - k : i + 6]][b] += 1

    def p(context, b):
        if not context:
            return (after[b""][b] + 1) / (after[b""].total() + 256)
        n, above = after.get(context, Counter()), p(context[1:], b)
        return (n[b] + 8 * above) / (n.total() + 8) if n.total() >= 5 else above

    kept = set()
    for context, n in list(after.items()):
        if len(context) > 3 and n.total() >= 5 and sum(m * log(m / n.total() / p(context[1:], b)) for b, m in n.items()) >= 20:
            kept |= {context[k:] for k in range(len(context) - 3)}

    def score(line):
        told = 0
        for i, b in enumerate(line):
            before = (bytes(6) + line)[i : i + 6]
            told += log10(p(next((before[k:] for k in range(3) if before[k:] in kept), before[3:]), b))
        return told

    return score


@pytest.mark.parametrize("most_grams", [0, 50, 1 << 20])
def test_tree_scores(documents, most_grams):
    def line(r):
        return suffix_tree.read((r.text or "").encode())[1].replace(b"\n", b"\0")

    rows = documents.collect()
    score = plain_tree([line(r) for r in rows if r.doc_id != 5 and r.doc_id])
    want = sorted((r.doc_id or 0, score(line(r))) for r in rows)
    got = suffix_tree.score_texts(documents, F.col("doc_id") != 5, most_grams=most_grams).collect()
    assert [x for r in sorted((r.doc_id or 0, r.score) for r in got) for x in r] == pytest.approx([x for r in want for x in r], rel=1e-5)


def test_counts_travel_packed(documents):
    lines = [suffix_tree.read((r.text or "").encode())[1].replace(b"\n", b"\0") for r in documents.collect()]
    want = Counter((bytes(4) + line)[i : i + 5] for line in lines for i in range(len(line)))
    texts = documents.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.lit(True).alias("learned"), F.lit(False).alias("scored"))
    rows = suffix_tree.corpus_counts(texts.coalesce(1)).where("word IS NULL").collect()
    got = Counter()
    for r in rows:
        code, n, uses = suffix_tree._unpacked(bytes(r.grams))
        assert not uses.any() and len({c >> 8 & 0xFFFFFF for c in code.tolist()}) < 10
        got.update({(c & (1 << 40) - 1).to_bytes(5, "big"): m for c, m in zip(code.tolist(), n.tolist())})
    assert got == want and len(rows) < len(want)


def test_rare_contexts_count_in_a_larger_corpus(spark):
    filler, phrase = prose(12_000, 7), "qzxjv wkpyq fghd"
    texts = spark.range(160).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 12, phrase).otherwise(filler).alias("text"))
    told = suffix_tree.score_texts(texts.where("doc_id = 0"), texts).first().score
    assert told > -0.5 * len(phrase)


def test_language(spark, documents, nothing):
    texts = [("xx", "the ring of the thing is thin"), ("yy", "der ungeheure zug ist schön")]
    known = spark.createDataFrame([(i, *texts[i % 2]) for i in range(20)] + [(99, None, "nobody knows")], "doc_id bigint, lang string, text string")
    model = language.fit_languages(language.language_sample(known))
    odd = [("the thing", "xx"), ("schöner zug", "yy"), (None, "und"), ("", "und"), ("12 ?!", "und")]
    rows = spark.createDataFrame(odd, "text string, want string").select("want", language.identify(F.col("text"), model).alias("got"))
    assert all(r.want == r.got.language and 0 <= r.got.score <= 1 for r in rows.collect())
    blank = language.fit_languages(language.language_sample(nothing.withColumn("lang", F.col("source"))))
    assert documents.where(language.identify(F.col("text"), blank)["language"] != "und").isEmpty()


def sample(spark, rows):
    return spark.createDataFrame([(bytearray(t.encode()), y) for t, y in rows], "text binary, label int")


def test_toxicity_finds_the_sentence(spark, documents):
    # The insult is an invented word.
    rows = [(f"{prose(30, i)}. You zorgling{'s' * (i % 2)}. {prose(9, i)}" if i % 3 == 0 else prose(40, i), int(i % 3 == 0)) for i in range(90)]
    model = toxicity.fit_toxicity(sample(spark, rows))
    text = f"{prose(50, 200)}. What a zorglingen! {prose(50, 201)}"
    got = spark.createDataFrame([(text,)], "text string").select(toxicity.toxicity(F.col("text"), model).alias("r")).first().r
    assert got.score > 0.7 and ["zorglingen" in text[s.start : s.end] for s in got.offending] == [True]
    assert documents.where(toxicity.toxicity(F.col("text"), model)["score"] >= 0.7).isEmpty()
    assert toxicity.fit_toxicity(sample(spark, [("a", 0)])).weights == {}


def test_line_quality(spark, documents):
    rows = [(prose(40, i) + ".\n" + prose(30, -i), 1) if i % 2 else ("### " * 30 + "\n" + "AA!! " * 20, 0) for i in range(1, 60)]
    model = line_quality.fit_lines(sample(spark, rows))
    text = prose(60, 300) + "\n" + "### " * 40 + "\n" + prose(60, 301)
    mixed = spark.createDataFrame([(text,), (None,), ("\n\n",)], "text string").select(line_quality.quality(F.col("text"), model).alias("r"))
    assert [len(r.r.lines) for r in mixed.collect()] == [3, 1, 3]
    scores = {r.doc_id: r.s for r in documents.select("doc_id", line_quality.quality(F.col("text"), model)["score"].alias("s")).collect()}
    assert scores[1] > 0.7 and scores[14] > 0.7 and all(0 <= s <= 1 for s in scores.values())


def test_main_text(spark):
    page = "<html><head><title>t</title></head><body><nav><a>home</a></nav><div class='box'>Our shop &amp; more</div><article><h1>Title {0}</h1><p>First&nbsp;{0}<br>line<p>Second <b>{0}</b></article><div id=comments><p>nice {0}</div><script>x='</p>'</script><footer>f{0}"
    rows = [(i, "http://a.test/x", page.format(i)) for i in range(8)] + [(90, "http://b.test", "<p>alone &lt;"), (91, None, None), (92, "x", "")]
    got = {r.page_id: r.main_text for r in wrapper.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [got[i] for i in range(8)] == [f"Title {i}\n\nFirst {i} line\n\nSecond {i}" for i in range(8)]
    assert (got[90], got[91], got[92]) == ("alone <", "", "")


def test_templates_are_counted_over_all_pages(spark):
    # Made-up pages: a notice on 4 of 5 pages, and a paragraph that a third of a host's pages share.
    rows = [
        (100 * h + i, f"http://h{h}.test/{i}", f"<div><p>{'Our notice' if i % 5 else 'None today'}</p><p>{'Shared' if i % 3 == 0 else f'Own {i}'}</p><p>Text {i}</p></div>")
        for h in range(25) for i in range(30)
    ]
    for r in wrapper.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect():
        i = r.page_id % 100
        want = [*([] if i % 5 else ["None today"]), "Shared" if i % 3 == 0 else f"Own {i}", f"Text {i}"]
        assert r.main_text.split("\n\n") == want


def test_alignment_needs_no_names(spark):
    # Made-up pages: menu and footer in bare elements, an extra box on every third page, and a heading whose id sounds like clutter.
    page = (
        "<div><div>Home</div><div>Shop</div></div>{2}<div><h2 id='search'>Part {0}</h2><section id='reply-to-critics'><p>Text {0}</p></section>"
        "<p><math>x{0}</math></p></div><div><p>All rights reserved</p></div>"
    )
    rows = [(i, "http://a.test", page.format(i, 0, f"<ul><li>Box {i}</li></ul>" if i % 3 == 0 else "")) for i in range(12)]
    rows += [(50, "http://b.test", "<div>" * 3000 + "deep <p>text" + "</div>" * 3000), (51, "http://b.test", "<div class='related-work'><header>H</header>kept</div>"),
             (52, "http://b.test", "<div id=main><header><h1>Title</h1></header><p>T</div><div class='site-header'>gone</div>")]
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.main_text for r in wrapper.main_text(frame).collect()}
    for i in range(12):
        assert got[i].split("\n\n") == [*([f"Box {i}"] if i % 3 == 0 else []), f"Part {i}", f"Text {i}", f"x{i}"]
    assert (got[50], got[51], got[52]) == ("deep\n\ntext", "kept", "Title\n\nT")
    assert wrapper.main_text(frame.limit(0)).count() == 0


def test_tree_matching_finds_the_most_pairs():
    def most(a, b):
        """All ways to pair the two forests' elements in order."""
        if not a or not b:
            return 0
        pair = 1 + most(a[0][1], b[0][1]) if a[0][0] == b[0][0] else 0
        return max(most(a[1:], b), most(a, b[1:]), pair + most(a[1:], b[1:]))

    pick = random.Random(5)

    def tree(depth):
        return [pick.choice("ab"), [tree(depth - 1) for _ in range(pick.randrange(4))] if depth else []]

    for _ in range(60):
        a, b = (wrapper.shape(["page", [tree(2), tree(2)]]) for _ in "ab")
        assert wrapper.Matcher().match(a, b)[0] == most((a,), (b,))


def test_every_trusted_document_counts(spark):
    texts = spark.range(10_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id")).alias("text"))
    assert target_ratio.ratio_weights(texts, texts) == [0.0] * target_ratio.BUCKETS
