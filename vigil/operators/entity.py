"""Entity resolution on customers: contact clusters and fuzzy duplicates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.similarity import similarity_score
from vigil.operators.sizing import broadcast_within
from vigil.session import stored

PLACEHOLDER_EMAILS = ["noreply@example.com"]


def contact_keys(df: DataFrame, key: str, email: str, phone: str, min_phone_digits: int = 9) -> DataFrame:
    """Distinct (key, contact) pairs: normalised e-mail and phone of every row.

    E-mails are trimmed and lower-cased, empty ones and shared placeholders
    dropped; phones keep their digits and need ``min_phone_digits`` of them.
    """
    mail = F.lower(F.trim(F.col(email)))
    digits = F.regexp_replace(F.col(phone), r"[^0-9]", "")
    keys = F.array(
        F.when((mail != "") & ~mail.isin(PLACEHOLDER_EMAILS), F.concat(F.lit("e:"), mail)),
        F.when(F.length(digits) >= min_phone_digits, F.concat(F.lit("p:"), digits)),
    )
    return (
        df.select(F.col(key).alias("node"), F.explode(keys).alias("contact"))
        .where(F.col("contact").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite node-contact graph by min-label propagation.

    Each round, every contact takes the smallest label of its nodes and every
    node the smallest label of its contacts; both steps are aggregates with
    map-side combining, so a contact shared by a huge number of nodes costs
    one partial minimum per task.  Then every node also takes its label's
    own label (pointer jumping), which shortens long chains far faster than
    propagation alone.  Labels only decrease and stay inside the component,
    so the rounds end, with every node labelled by the smallest node of its
    component, when no label changes.  Each round's labels are checkpointed
    in the cluster's checkpoint folder to keep the lineage short.  So are the
    labels per contact and the proposals: a join of stored rows can be split
    at run time where one contact or label has very many of them.
    Returns (node, label).
    """
    edges = stored(edges)
    labels = edges.groupBy("node").agg(F.min("node").alias("label")).checkpoint()
    while True:
        per_contact = edges.join(labels, "node").groupBy("contact").agg(F.min("label").alias("clabel")).checkpoint()
        proposed = edges.join(per_contact, "contact").groupBy("node").agg(F.min("clabel").alias("new"))
        step = labels.join(proposed, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("new", "label")).alias("new")
        ).checkpoint()
        hop = step.select(F.col("node").alias("via"), F.col("new").alias("via_label"))
        updated = (
            step.join(hop, step["new"] == hop["via"], "left")
            .select("node", "label", F.least("new", F.coalesce("via_label", "new")).alias("new"))
            .checkpoint()
        )
        changed = updated.where(F.col("new") < F.col("label")).count()
        labels = updated.select("node", F.col("new").alias("label"))
        if changed == 0:
            return labels


def contact_clusters(df: DataFrame, key: str, email: str, phone: str) -> DataFrame:
    """Keys sharing an e-mail or phone, transitively: (key, cluster_id, cluster_size)
    for clusters of two or more keys; cluster_id is the smallest key."""
    labels = connected_components(contact_keys(df, key, email, phone))
    # Stored, so that the join can split a very large cluster.
    sizes = stored(labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")))
    return (
        labels.join(sizes, "label")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("node").alias(key), F.col("label").alias("cluster_id"), "cluster_size")
    )


# --------------------------------------------------------- fuzzy duplicates
#
# Names pass at score >= ``threshold`` (rounded half to even), i.e. when
# 400 * LCS >= (2 * threshold - 1) * (la + lb).  Then la and lb are within a
# fixed ratio, and the indel distance la + lb - 2 * LCS is at most tau(la)
# (below).  Splitting the name a into tau(la) + 1 segments, at least one
# segment survives intact in b, shifted by at most tau(la) positions
# (pigeonhole).  So every qualifying pair shares a join key (block, la,
# segment number, segment text): candidates come from an equi-join, not
# from all pairs of a block, and the exact score decides.
#
# A name has a dozen such keys or more, so they are made only in blocks of
# many names.  In other blocks each name meets all others, a bounded number.


def _partner_lengths(la: int, threshold: int) -> range:
    """Lengths lb for which some LCS lets (la, lb) reach the threshold."""
    num, den = 2 * threshold - 1, 400 - (2 * threshold - 1)
    lo = math.ceil(num * la / den) if la else 0
    hi = math.floor(den * la / num) if la else 0
    return range(lo, hi + 1)


def max_indel(la: int, threshold: int) -> int:
    """Largest indel distance of a passing pair with one side of length ``la``."""
    best = 0
    for lb in _partner_lengths(la, threshold):
        total = la + lb
        lcs = math.ceil((2 * threshold - 1) * total / 400)
        if lcs <= min(la, lb):
            best = max(best, total - 2 * lcs)
    return best


def _table(values: list[int]) -> Column:
    """A per-length table as an array literal; entry n is at index n + 1."""
    return F.array(*[F.lit(v) for v in values])


def _segments(df: DataFrame, name: str, length: str, tau: Column, out: tuple[str, str, str]) -> DataFrame:
    """``df`` with one row per segment of ``name``: (length, segment number, text).

    A name of length n is cut into tau(n) + 1 near-equal segments.  Plain
    ``explode`` over a ``sequence`` and arithmetic keep this in generated code.
    """
    n = F.col(length)
    t = F.element_at(tau, n + 1)
    i = F.col("__i")
    start = F.floor(i * n / (t + 1)).cast("int")
    end = F.floor((i + 1) * n / (t + 1)).cast("int")
    return df.withColumn("__i", F.explode(F.sequence(F.lit(0), t))).select(
        *df.columns, n.alias(out[0]), i.alias(out[1]), F.substring(F.col(name), start + 1, end - start).alias(out[2])
    )


def _probes(
    df: DataFrame, name: str, length: str, tau: Column, lo: Column, hi: Column, out: tuple[str, str, str]
) -> DataFrame:
    """``df`` with one row per substring of ``name`` that a segment of a
    partner could equal: every feasible partner length, every segment of
    that length's cut, every shift within the partner's bound."""
    lb = F.col(length)
    la = F.col("__la")
    t = F.element_at(tau, la + 1)
    i, d = F.col("__i"), F.col("__d")
    start = F.floor(i * la / (t + 1)).cast("int")
    seg_len = (F.floor((i + 1) * la / (t + 1)) - F.floor(i * la / (t + 1))).cast("int")
    shifted = (
        df.withColumn("__la", F.explode(F.sequence(F.element_at(lo, lb + 1), F.element_at(hi, lb + 1))))
        .withColumn("__i", F.explode(F.sequence(F.lit(0), t)))
        .withColumn("__d", F.explode(F.sequence(-t, t)))
        .where((start + d >= 0) & (start + d + seg_len <= lb))
    )
    return shifted.select(
        *df.columns, la.alias(out[0]), i.alias(out[1]), F.substring(F.col(name), start + d + 1, seg_len).alias(out[2])
    )


#: A (block, first-name key) group whose index rows times probe rows exceed
#: this is hot: its pairs must also share a last-name key.
HOT_GROUP_PAIRS = 10_000

#: Blocks of up to this many distinct names compare them all.
SMALL_BLOCK_NAMES = 1_000


def _may_pass(a: str, b: str, threshold: int) -> Column:
    """False where lengths or the edit distance, which is at most the indel distance, rule out the threshold."""
    x, y, need = F.col(a), F.col(b), 2 * threshold - 1
    total = F.length(x) + F.length(y)
    return (400 * F.least(F.length(x), F.length(y)) >= need * total) & (200 * F.levenshtein(x, y) <= (200 - need) * total)


def _all_pairs(names: DataFrame, block: list[str], threshold: int) -> DataFrame:
    """Pairs a < b of a block's names that may pass."""
    sides = [names.select(*block, F.col("t").alias(x), F.col("fn").alias(f"fn_{x}"), F.col("ln").alias(f"ln_{x}")) for x in "ab"]
    near = _may_pass("fn_a", "fn_b", threshold) & _may_pass("ln_a", "ln_b", threshold)
    return sides[0].join(sides[1], block).where(near & (F.col("a") < F.col("b"))).select(*block, "a", "b")


def _segment_pairs(names: DataFrame, block: list[str], threshold: int, hot_pairs: int) -> DataFrame:
    """Pairs a < b of a block's names that share a first-name key, in hot groups a last-name key too."""
    max_len = names.agg(F.greatest(F.max("flen"), F.max("llen"))).first()[0] or 0
    # Per-length bounds for every name length present, as array literals.
    lengths = range(max_len + 1)
    tau = _table([max_indel(n, threshold) for n in lengths])
    lo = _table([min(_partner_lengths(n, threshold), default=n) for n in lengths])
    hi = _table([min(max(_partner_lengths(n, threshold), default=n), max_len) for n in lengths])

    fkey = [*block, "la", "i", "seg"]
    index = _segments(names.select(*block, F.col("t").alias("x"), "fn", "flen", "ln", "llen"), "fn", "flen", tau,
                      ("la", "i", "seg")).drop("fn", "flen")
    probe = _probes(names.select(*block, F.col("t").alias("y"), "fn", "flen", "ln", "llen"), "fn", "flen", tau, lo, hi,
                    ("la", "i", "seg")).drop("fn", "flen")
    n_index = index.groupBy(*fkey).agg(F.count(F.lit(1)).alias("n_i"))
    n_probe = probe.groupBy(*fkey).agg(F.count(F.lit(1)).alias("n_p"))
    hot = (
        n_index.join(n_probe, fkey)
        .where(F.col("n_i") * F.col("n_p") > hot_pairs)
        .select(*fkey, F.lit(True).alias("hot"))
    )
    index = index.join(hot, fkey, "left")
    probe = probe.join(hot, fkey, "left")
    cold = (
        index.where(F.col("hot").isNull()).select(*fkey, "x")
        .join(probe.where(F.col("hot").isNull()).select(*fkey, "y"), fkey)
        .select(*block, "x", "y")
    )
    lkey = ["la_l", "i_l", "seg_l"]
    hot_x = _segments(index.where(F.col("hot")).select(*fkey, "x", "ln", "llen"), "ln", "llen", tau, tuple(lkey))
    hot_y = _probes(probe.where(F.col("hot")).select(*fkey, "y", "ln", "llen"), "ln", "llen", tau, lo, hi, tuple(lkey))
    warm = hot_x.join(hot_y, [*fkey, *lkey]).select(*block, "x", "y")
    return (
        cold.unionByName(warm)
        .where(F.col("x") != F.col("y"))
        .select(*block, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _similar_names(
    people: DataFrame, key: str, block: list[str], first: str, last: str, threshold: int, hot_pairs: int, small_block: int
) -> tuple[DataFrame, DataFrame]:
    """Normalised people (k, block, fn, ln), and pairs of distinct names a < b of a block that pass."""
    rows = people.where(F.col(first).isNotNull() & F.col(last).isNotNull())
    for b in block:
        rows = rows.where(F.col(b).isNotNull())
    norm = stored(rows.select(
        F.col(key).alias("k"), *[F.col(b) for b in block],
        F.lower(F.trim(F.col(first))).alias("fn"), F.lower(F.trim(F.col(last))).alias("ln"),
    ))
    names = stored(norm.select(*block, "fn", "ln").distinct().select(
        *block, F.struct("fn", "ln").alias("t"), "fn", "ln",
        F.length("fn").alias("flen"), F.length("ln").alias("llen"),
    ))
    large = stored(names.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > small_block).select(*block))
    if large.isEmpty():
        cand = _all_pairs(names, block, threshold)
    else:
        large = broadcast_within(large)
        cand = _all_pairs(names.join(large, block, "left_anti"), block, threshold).unionByName(
            _segment_pairs(names.join(large, block, "left_semi"), block, threshold, hot_pairs)
        )
    # Stored, so that the costly score runs on candidates only and not within their join.
    cand = stored(cand)
    scored = cand.select(
        *block, "a", "b",
        similarity_score(F.col("a.fn"), F.col("b.fn"), empty_pair=100).alias("first_score"),
        similarity_score(F.col("a.ln"), F.col("b.ln"), empty_pair=100).alias("last_score"),
    ).where((F.col("first_score") >= threshold) & (F.col("last_score") >= threshold))
    return norm, scored


def fuzzy_duplicates(
    people: DataFrame, key: str, block: list[str], first: str, last: str, threshold: int = 90,
    hot_pairs: int = HOT_GROUP_PAIRS, small_block: int = SMALL_BLOCK_NAMES,
) -> DataFrame:
    """Pairs of keys a < b in the same block whose first and last names both
    score at least ``threshold`` (trimmed, lower-cased; two empty names score
    100).  Returns sk_a, sk_b, first_score, last_score.

    Rows with identical normalised names in a block pair up by an equi-join
    (every such pair qualifies with 100 and 100).  Distinct names are paired
    from distinct (block, first, last) tuples.  A block of up to ``small_block``
    of them compares all.  In a larger one, every qualifying pair shares a
    first-name key (a segment of one first name found in the other).  A key
    group whose pair count stays within ``hot_pairs`` pairs its members
    directly.  In a hot group (a common first name in a large block) the
    members must also share a last-name key, the same segment test on the
    last names, so a common first name never pairs with every last name.
    All paths are exact; the scores decide.
    """
    norm, scored = _similar_names(people, key, block, first, last, threshold, hot_pairs, small_block)
    side_a = norm.select(*block, F.struct("fn", "ln").alias("a"), F.col("k").alias("k_a"))
    side_b = norm.select(*block, F.struct("fn", "ln").alias("b"), F.col("k").alias("k_b"))
    across = scored.join(side_a, [*block, "a"]).join(side_b, [*block, "b"]).select(
        F.least("k_a", "k_b").alias("sk_a"), F.greatest("k_a", "k_b").alias("sk_b"), "first_score", "last_score"
    )
    same = (
        norm.select(*block, "fn", "ln", F.col("k").alias("k_a"))
        .join(norm.select(*block, "fn", "ln", F.col("k").alias("k_b")), [*block, "fn", "ln"])
        .where(F.col("k_a") < F.col("k_b"))
        .select(F.col("k_a").alias("sk_a"), F.col("k_b").alias("sk_b"),
                F.lit(100).alias("first_score"), F.lit(100).alias("last_score"))
    )
    return across.unionByName(same)


def duplicate_groups(
    people: DataFrame, key: str, block: list[str], first: str, last: str, threshold: int = 90,
    hot_pairs: int = HOT_GROUP_PAIRS, small_block: int = SMALL_BLOCK_NAMES,
) -> DataFrame:
    """Groups that the pairs of ``fuzzy_duplicates`` link, directly or through others.

    Returns (node, label): every key that has a partner, with the smallest key of its
    group.  People with the same names are linked through one of them, so the links
    grow with the people and not with the pairs.
    """
    norm, scored = _similar_names(people, key, block, first, last, threshold, hot_pairs, small_block)
    names = stored(norm.groupBy(*block, F.struct("fn", "ln").alias("name")).agg(F.min("k").alias("one"), F.count(F.lit(1)).alias("n")))
    same = (
        norm.select(*block, F.struct("fn", "ln").alias("name"), F.col("k").alias("node"))
        .join(names.where("n > 1"), [*block, "name"]).select("node", F.col("one").alias("contact"))
    )
    one = names.select(*block, "name", "one")
    across = (
        scored.select(*block, "a", "b")
        .join(one.withColumnsRenamed({"name": "a", "one": "one_a"}), [*block, "a"])
        .join(one.withColumnsRenamed({"name": "b", "one": "one_b"}), [*block, "b"])
        .select("one_a", "one_b")
    )
    links = across.select(F.col("one_a").alias("node"), F.col("one_a").alias("contact")).union(across.select("one_b", "one_a"))
    return connected_components(same.union(links).distinct())


def merge_groups(records: DataFrame, groups: DataFrame, key: str, version: str) -> tuple[DataFrame, DataFrame]:
    """One surviving record per group, and the map from every key to its survivor.

    ``groups`` holds (node, label); a record in no group stands alone.  Each column takes
    the value of the member with the greatest ``version`` among those that have one, ties
    to the smallest key; NULL, empty and blank text are no value.  The merged rows hold
    ``surviving_key``, ``n_members``, the columns and ``last_version``.  Groups are merged
    by partial aggregates, so a large one costs a row a task; records that stand alone
    are not aggregated.
    """
    value = {f.name: F.when(F.trim(f.name) != "", F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)
             for f in records.schema if f.name not in (key, version)}
    known = records.select(key, version, *[c.alias(name) for name, c in value.items()])
    order = F.struct(F.col(version), -F.col(key))
    together = known.join(groups, known[key] == groups["node"]).groupBy(F.col("label").alias("surviving_key")).agg(
        F.count(F.lit(1)).alias("n_members"), *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in value],
        F.max(version).alias("last_version"),
    )
    alone = known.join(groups, known[key] == groups["node"], "left_anti").select(
        F.col(key).alias("surviving_key"), F.lit(1).cast("bigint").alias("n_members"), *value, F.col(version).alias("last_version")
    )
    keys = records.select(key).join(groups, records[key] == groups["node"], "left").select(key, F.coalesce("label", key).alias("surviving_key"))
    return together.unionByName(alone), keys
