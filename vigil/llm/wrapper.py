"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  The host's commonest tree of elements
stands for it, and every page's tree is aligned with that one by simple tree
matching: the largest number of element pairs that keep both order and nesting.
Aligned elements are one slot, wherever they stand on a page.  A text that fills
the same slot on most of a host's pages belongs to the template; texts that vary
are the content.

Menus, adverts and the like whose text changes from page to page cannot be told
that way.  They are known by their element or by a class name that says so.

Texts are counted over all pages of a host.  Only outlines of the pages (elements
and hashes of texts) are gathered for it, and a large host is dealt to many tasks.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import stored

#: Fewest pages, and their share, on which a slot's text must agree to be template.
AGREEING, AGREEING_SHARE = 4, 0.7

#: A host's pages are dealt to tasks in parts of at most one in so many of all pages.
PARTS = 1_000

#: Elements nested deeper than this count as children of the one at this depth.
DEPTH = 100

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][\w:-]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page.
SILENT = set("script style head title template noscript svg canvas iframe object select textarea audio video".split())

#: Elements that hold others, and elements that hold one block of text.
HOLDERS = set("html body div section article main nav aside footer header form ul ol dl table tbody thead tfoot tr figure fieldset details dialog menu search".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
LEAVES = HEADINGS | set("p li dt dd td th blockquote pre address figcaption caption summary hr legend".split())

#: Elements that are not content, and words that say so in a class, id or role.
ASIDES = set("nav aside footer form menu dialog search".split())
MARKS = set(
    "nav navbar navigation menu sidebar aside footer header masthead banner ad ads advert adverts advertisement sponsor sponsored"
    " promo comment comments disqus reply replies notice notices cookie cookies consent alert popup modal newsletter subscribe"
    " signup login search breadcrumb breadcrumbs share social related recommended widget toolbar pagination complementary"
    " contentinfo".split()
)
#: Words that may stand beside them in one name, as in ``site-header``.
BESIDE = set("site page top bottom left right main global primary secondary box bar list links buttons area block wrapper container section form".split())
#: Names of elements that hold the article.
ARTICLE = set("article main content post entry story".split())


@dataclass
class Node:
    tag: str
    text: str = ""
    aside: bool = False
    inside: bool = False
    children: list[Node] = field(default_factory=list)


#: An element's tag and its children's shapes, each different one once.
Shape = tuple[str, tuple["Shape", ...]]


def _marked(name: str, inside: bool) -> bool:
    """Whether a whole name marks what is not content: ``cookie-notice``, but not ``related-work``."""
    words = [w for w in re.split(r"[-_\d]+", name) if w]
    marks = [w for w in words if w in MARKS and not (inside and w == "header")]
    return bool(marks) and all(w in MARKS or w in BESIDE for w in words)


def _open(tag: str, attributes: str, parent: Node) -> Node:
    """The element with what its tag and names tell.  Ids of sections and all names of
    headings are anchors for links, so they tell nothing."""
    node = Node(tag, aside=parent.aside, inside=parent.inside or tag in ("article", "main"))
    if tag in ASIDES or (tag == "header" and not parent.inside):
        node.aside = True
    elif tag not in HEADINGS and tag not in ("html", "body", "article", "main"):
        names = [
            name for m in NAMES.finditer(attributes) if m[1].lower() != "id" or tag != "section"
            for name in (m[2] or m[3] or m[4] or "").lower().split()
        ]
        node.inside = node.inside or not ARTICLE.isdisjoint(names)
        node.aside = node.aside or any(_marked(name, parent.inside) for name in names)
    return node


def parse(html: str) -> Node:
    """The page as a tree of holders with blocks of text as leaves.

    Inline elements melt into their block and white space is one space.
    Unclosed elements end with their holder or the page.
    """
    top = Node("page")
    stack, words, leaf, opened = [top], [], Node("text"), Counter()

    def close_block(following: Node) -> None:
        nonlocal leaf
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            stack[-1].children.append(Node(leaf.tag, text, leaf.aside or stack[-1].aside))
        leaf = following

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        if not found:
            words.append(html[at:])
            break
        words.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        closing, attributes = found[1] or found[4], found[3] or found[6] or ""
        if tag in SILENT and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if tag != "head" or end:
                at = end.end() if end else len(html)
            words.append(" ")
        elif tag in HOLDERS:
            close_block(Node("text"))
            if not closing:
                node = _open(tag, attributes, stack[-1])
                if len(stack) < DEPTH:
                    stack[-1].children.append(node)
                else:
                    node.children = stack[-1].children
                stack.append(node)
                opened[tag] += 1
            elif opened[tag]:
                while (last := stack.pop().tag) != tag:
                    opened[last] -= 1
                opened[tag] -= 1
        elif tag in LEAVES:
            close_block(Node("text") if closing else _open(tag, attributes, stack[-1]))
        elif tag == "br":
            words.append(" ")
    close_block(Node("text"))
    return top


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def blocks(node: Node) -> Iterator[str]:
    """Texts outside of marked elements, in page order."""
    if node.text and not node.aside:
        yield node.text
    for child in node.children:
        yield from blocks(child)


def outline(node: Node) -> list:
    """What alignment needs of a page: ``[tag, hash of text]`` or ``[tag, [children]]``,
    without marked and empty elements."""
    if node.text:
        return [node.tag, _hash(node.text)]
    return [node.tag, [o for c in node.children if not (c.text and c.aside) and (o := outline(c))[1] != []]]


def shape(lines: list) -> Shape:
    """The shape of an outline, or of a shape read back from JSON."""
    tag, held = lines
    return tag, tuple(dict.fromkeys(map(shape, held))) if isinstance(held, (list, tuple)) else ()


class Matcher:
    """Simple tree matching; remembers pairs of shapes, which pages of a host share."""

    def __init__(self) -> None:
        self.known: dict[tuple[Shape, Shape], tuple[int, dict[Shape, int]]] = {}

    def match(self, page: Shape, model: Shape) -> tuple[int, dict[Shape, int]]:
        """Most pairs of elements that can be matched below and with these two, and the
        place of the model's child for each matched child of the page."""
        if page[0] != model[0]:
            return 0, {}
        if (page, model) not in self.known:
            rows, columns = page[1], model[1]
            gain = [[self.match(a, b)[0] for b in columns] for a in rows]
            best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
            for i, row in enumerate(gain):
                for j, pairs in enumerate(row):
                    best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + pairs)
            chosen, i, j = {}, len(rows), len(columns)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    chosen[rows[i]] = j
            self.known[page, model] = 1 + best[-1][-1], chosen
        return self.known[page, model]

    def slots(self, lines: list, model: Shape | None, slot: str = "") -> Iterator[int]:
        """For each text of an outline a hash of its slot and text, in page order.

        Elements without a partner in the model have their path as slot."""
        tag, held = lines
        if not isinstance(held, list):
            yield _hash(f"{slot} {held}")
            return
        chosen = self.match(shape(lines), model)[1] if model else {}
        for child in held:
            place = chosen.get(shape(child))
            if place is None:
                yield from self.slots(child, None, f"{slot}>{child[0]}")
            else:
                yield from self.slots(child, model[1][place], f"{slot}.{place}")


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def _with_host(rows: DataFrame, told: Column, hosts: DataFrame, pages: int) -> DataFrame:
    """Each row of ``rows`` with its host's row of ``hosts``, if there is one.

    A host has one part for each thousandth of all ``pages`` that it holds, and
    ``told``, a hash, picks the part of a row.  So no task gets a whole large host,
    at most a thousand hosts have several parts, and those are broadcast.
    """
    parts = (1 + F.floor(F.col("__pages") * PARTS / max(pages, 1))).cast("int")
    several = F.broadcast(hosts.select("__host", parts.alias("__parts")).where("__parts > 1"))
    dealt = rows.join(several, "__host", "left").withColumn("__part", F.coalesce(F.pmod(told, "__parts").cast("int"), F.lit(0)))
    copies = hosts.withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, ["__host", "__part"], "left").drop("__part", "__parts", "__pages")


def main_text(
    pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text"
) -> DataFrame:
    """Every page with its main text as column ``into``: blocks joined by an empty line.

    A NULL or empty page has an empty text.  Pages without a host share one
    template.  A host with fewer than four different pages has no template text;
    its pages are read by their elements alone.  Pages of a host with equal content
    count as one page, so copies of an article are no template.
    """
    kind = pa.struct([("content", pa.int64()), ("outline", pa.string()), ("shape", pa.string())])

    @F.arrow_udf("content bigint, outline string, shape string")
    def read(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            tree = parse(t.as_py())
            lines = outline(tree)
            out.append({"content": _hash("\n".join(blocks(tree))), "outline": json.dumps(lines), "shape": json.dumps(shape(lines))})
        return pa.array(out, kind)

    @F.arrow_udf("array<bigint>")
    def align(outlines: pa.Array, models: pa.Array) -> pa.Array:
        matcher = Matcher()
        return pa.array(
            [sorted(set(matcher.slots(json.loads(o.as_py()), shape(json.loads(m.as_py()))))) for o, m in zip(outlines, models)],
            pa.list_(pa.int64()),
        )

    @F.arrow_udf("string")
    def extract(texts: pa.Array, models: pa.Array, templates: pa.Array) -> pa.Array:
        matcher, out = Matcher(), []
        for t, m, fixed in zip(texts, models, templates):
            tree = parse(t.as_py() or "")
            kept = blocks(tree)
            if fixed.as_py():
                template = set(fixed.as_py())
                slots = matcher.slots(outline(tree), shape(json.loads(m.as_py())))
                kept = (text for text, slot in zip(kept, slots) if slot not in template)
            out.append("\n\n".join(kept))
        return pa.array(out, pa.string())

    outlines = pages.where(F.col(html) != "").select(host_of(F.col(url)).alias("__host"), read(F.col(html)).alias("page"))
    different = stored(
        outlines.groupBy("__host", "page.content").agg(F.min(F.struct("page.outline", "page.shape")).alias("page"))
        .select("__host", "content", "page.*")
    )
    # The commonest shape stands for the host; of equally common ones the shortest.
    models = stored(
        different.groupBy("__host", "shape").agg(F.count(F.lit(1)).alias("n")).groupBy("__host").agg(
            F.sum("n").alias("__pages"), F.max_by("shape", F.struct("n", -F.length("shape"), "shape")).alias("__model")
        ).where(F.col("__pages") >= AGREEING)
    )
    aligned = _with_host(different, F.col("content"), models, different.count()).where(F.col("__model").isNotNull())
    counts = (
        aligned.select("__host", F.explode(align("outline", "__model")).alias("slot"))
        .groupBy("__host", "slot").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= AGREEING)
    )
    fixed = (
        counts.join(models.select("__host", "__pages"), "__host").where(F.col("n") >= AGREEING_SHARE * F.col("__pages"))
        .groupBy("__host").agg(F.collect_list("slot").alias("__template"))
    )
    # Parts are dealt by all pages here, copies included.
    sizes = pages.groupBy(host_of(F.col(url)).alias("__host")).agg(F.count(F.lit(1)).alias("__pages"))
    templates = stored(models.drop("__pages").join(fixed, "__host").join(sizes, "__host"))
    told = F.xxhash64(*[F.col(f"`{c}`") for c, t in pages.dtypes if "map<" not in t and t != "variant"])
    found = _with_host(pages.withColumn("__host", host_of(F.col(url))), told, templates, pages.count())
    text = extract(F.col(html), F.col("__model"), F.col("__template"))
    return found.withColumn(into, text).drop("__host", "__model", "__template")
