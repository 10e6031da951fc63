"""Contact clusters and fuzzy duplicates against brute-force Python."""

import itertools
from collections import defaultdict

import pytest

from tests.test_similarity import lcs
from vigil.plans import matching
from vigil.sources.tables import TableFolder


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = defaultdict(list)
    for node, contact in edges:
        find(node)
        by_contact[contact].append(node)
    for nodes in by_contact.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}


@pytest.mark.parametrize("where", ["sf", "odd"])
def test_contact_clusters_match_union_find(spark, request, where):
    folder = request.getfixturevalue(where)
    rows = TableFolder(spark, folder)("crm_customer").select("c_customer_sk", "c_email_address", "phone").collect()
    edges = set()
    for sk, mail, phone in rows:
        if mail is not None:
            m = mail.strip(" ").lower()
            if m and m != "noreply@example.com":
                edges.add((sk, "e:" + m))
        if phone is not None:
            d = "".join(ch for ch in phone if ch.isdigit() and ch.isascii())
            if len(d) >= 9:
                edges.add((sk, "p:" + d))
    want = _components(edges)
    got = {r[0]: (r[1], r[2]) for r in matching.duplicate_contact_clusters_job(spark, folder).collect()}
    assert got == want


def _score(a, b):
    if not a and not b:
        return 100
    return round(200 * lcs(a, b) / (len(a) + len(b)))


def test_fuzzy_duplicates_match_all_pairs(spark, sf):
    newest = matching.cm.newest_versions(TableFolder(spark, sf)("crm_customer")).collect()
    blocks = defaultdict(list)
    for r in newest:
        key = tuple(r[c] for c in matching.BIRTH_BLOCK)
        if None in key or r["c_first_name"] is None or r["c_last_name"] is None:
            continue
        blocks[key].append((r["c_customer_sk"], r["c_first_name"].strip(" ").lower(), r["c_last_name"].strip(" ").lower()))
    want = set()
    for people in blocks.values():
        for (ka, fa, la), (kb, fb, lb) in itertools.combinations(sorted(people), 2):
            f, last = _score(fa, fb), _score(la, lb)
            if f >= 90 and last >= 90:
                want.add((ka, kb, f, last))
    got = {tuple(r) for r in matching.fuzzy_duplicate_customers_job(spark, sf).collect()}
    assert got == want and want


def _brute_pairs(people, threshold=90):
    want = set()
    blocks = defaultdict(list)
    for k, blk, f, last in people:
        blocks[blk].append((k, f.strip(" ").lower(), last.strip(" ").lower()))
    for rows in blocks.values():
        for (ka, fa, la), (kb, fb, lb) in itertools.combinations(sorted(rows), 2):
            f, last = _score(fa, fb), _score(la, lb)
            if f >= threshold and last >= threshold:
                want.add((ka, kb, f, last))
    return want


def test_fuzzy_duplicates_hot_block(spark):
    import random

    from vigil.operators.entity import fuzzy_duplicates

    # Made-up people: one block holds most rows and one first name most of
    # those, with last names one or two edits apart, repeats, empty names
    # and padded whitespace.
    rng = random.Random(7)
    bases = ["jonathan", "johnson", "smithers", "anderssen", "o'connell", "müller", "x"]

    def near(word):
        w = list(word)
        for _ in range(rng.choice([0, 0, 1, 2])):
            op, pos = rng.choice("ids"), rng.randrange(len(w) + 1)
            if op == "i":
                w.insert(pos, rng.choice("aeiou"))
            elif w and pos < len(w):
                if op == "d":
                    del w[pos]
                else:
                    w[pos] = rng.choice("aeiou")
        return "".join(w)

    people = []
    for k in range(400):
        blk = 1 if k % 5 else rng.choice([2, 3])
        first = "christopher" if rng.random() < 0.7 else near(rng.choice(bases))
        last = near(rng.choice(bases))
        if k % 37 == 0:
            first, last = "", ""
        if k % 41 == 0:
            first = "  " + first.upper() + " "
        people.append((k, blk, first, last))
    df = spark.createDataFrame(people, "k long, blk int, fn string, ln string")
    want = _brute_pairs(people)
    assert len(want) > 100
    for hot_pairs, small_block in ((10_000, 0), (0, 0), (10**9, 0), (10_000, 60), (10_000, 1_000)):
        got = [tuple(r) for r in fuzzy_duplicates(df, "k", ["blk"], "fn", "ln", 90, hot_pairs, small_block).collect()]
        assert set(got) == want and len(got) == len(want), (hot_pairs, small_block)


def test_components_of_long_chain_and_hot_contact(spark):
    from vigil.operators.entity import connected_components

    # Made-up graph: a chain of 400 nodes linked through shared contacts
    # (far longer than plain propagation would finish quickly), a contact
    # shared by 300 other nodes, and isolated nodes.
    edges = [(i, f"c{i}") for i in range(400)] + [(i, f"c{i + 1}") for i in range(399)]
    edges += [(1000 + i, "hot") for i in range(300)] + [(2000 + i, f"solo{i}") for i in range(20)]
    df = spark.createDataFrame(edges, "node long, contact string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    want = {n: 0 for n in range(400)} | {1000 + i: 1000 for i in range(300)} | {2000 + i: 2000 + i for i in range(20)}
    assert got == want


def test_records_that_stand_alone_are_not_aggregated(spark):
    from vigil.operators.entity import merge_groups

    people = spark.createDataFrame([(1, "Ann", 5), (2, " ", 6)], "k long, name string, v int")
    none = spark.range(1).selectExpr("id node", "id label").where("false")
    merged, keys = merge_groups(people, none, "k", "v")
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, merged.collect())) == [(1, 1, "Ann", 5), (2, 1, None, 6)]
    assert sorted(map(tuple, keys.collect())) == [(1, 1), (2, 2)]
