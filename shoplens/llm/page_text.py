"""Main text of web pages by wrapper induction over the pages of each host.

Pages of one host share a template.  Each page becomes a small tree of its
block elements, in which neighbours with the same tag are one node.  The trees
of a host are aligned by simple tree matching into one wrapper.  A block that
stays the same from page to page at its place in the wrapper is template, and
so is a place that holds little but links; everything else is content.

Elements that say what they are (``nav``, ``footer``, ``class="sidebar"``,
reader comments and the like) never reach the alignment.  ``article`` and
``main`` choose no text, as sites also use them for teasers and replies; they
only tell that a ``header`` in them belongs to a story.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.staging import if_small, stage

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)|<[!?/][^>]*+>",
    re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

#: Elements whose content is never text of the page, skipped up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "object", "select", "button", "math"}
#: Of these, the ones that end with their page's markup around them, so that a forgotten end tag hides nothing.
UNCLOSED = {"svg", "button", "select", "object", "math", "template", "noscript"}
#: Elements that hold anything but the article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Elements that end a block of text.
BLOCK = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "legend", "li", "main", "ol", "p",
         "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | ASIDE
#: An open element of the second set ends where one of the first starts.
ENDS = {**dict.fromkeys(BLOCK - {"td", "th", "tr", "html", "body", "head"}, {"p"}), "li": {"li", "p"}, "dt": {"dt", "dd", "p"},
        "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "body": {"head"}}
#: Elements that an implied end does not reach beyond.
SCOPE = {"table", "ul", "ol", "dl", "blockquote", "article", "section", "div", "main", "td", "th", "body"}
#: Elements that can hold anything, so that neighbours need not be alike.
SECTIONS = {"div", "section", "article", "table", "center", "fieldset"}
#: Words in class, id or role that name something else than the article.
LABELLED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widgets?|footer|"
    r"masthead|site-header|page-header|comments?|disqus|respond|replies|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"newsletter|subscribe|subscription|shar(?:e|ing)|social|related|recommend\w*|pagination|pager|login|signup|search|toolbar|"
    r"contentinfo|complementary)(?=$|[\s_-]|\d)", re.I)

#: Names that tell what an element has, lacks or is about (``has-sidebar``, ``ad-free``, ``tag-social``), not what it is.
DESCRIBING = re.compile(r"(?:has|no|non|not|with|without|is|tag|category|cat|topic|show|hide|hidden)[_-].*|.*[_-](?:free|less|enabled|disabled|open|closed)", re.I)

#: A block is template where this share of the pages with its place has it, and a place where links make up so much of it.
SAME_SHARE, LINK_SHARE = 0.9, 0.6
#: Either must be seen on so many pages, or on all pages of a host that has fewer, but at least two.
LEAST_PAGES = 5
#: Where less than this share of a host's text changes, its pages are copies and sameness says nothing.
CHANGING = 0.25

#: Elements nested deeper than this count as part of the one around them.
DEEPEST = 60

OUTLINE = ("host string, tree string, page long, blocks array<string>, slots array<int>, hashes array<long>, "
           "firsts array<int>, chars array<int>, links array<int>")
OUTLINE_TYPE = pa.struct([
    ("host", pa.string()), ("tree", pa.string()), ("page", pa.int64()), ("blocks", pa.list_(pa.string())),
    ("slots", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int32())), ("chars", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))])


class Node:
    """A block element, or with an empty tag a text slot: its children and what it stands for."""

    __slots__ = ("tag", "children", "marks")

    def __init__(self, tag: str, children: list[Node] | None = None, marks: list[int] | None = None):
        self.tag, self.children, self.marks = tag, children or [], marks or []


def matching(a: Node, b: Node) -> int:
    """Simple tree matching: most nodes that two trees share with parents and order kept."""
    if a.tag != b.tag:
        return 0
    return 1 + _align(a.children, b.children)[0]


def _align(left: list[Node], right: list[Node]) -> tuple[int, list[tuple[int, int]]]:
    """Best order-keeping pairs of children and the number of nodes that they match."""
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    score = [[matching(x, y) for y in right] for x in left]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score[i][j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge(into: Node, other: Node) -> None:
    """Align ``other`` with ``into``: matched nodes collect its marks, the rest is put in between."""
    into.marks.extend(other.marks)
    _, pairs = _align(into.children, other.children)
    children, i, j = [], 0, 0
    for a, b in [*pairs, (len(into.children), len(other.children))]:
        children += into.children[i:a] + other.children[j:b]
        if a < len(into.children):
            merge(into.children[a], other.children[b])
            children.append(into.children[a])
        i, j = a + 1, b + 1
    into.children = children


def _collapse(node: Node) -> None:
    """Make neighbours with the same tag one node, but keep sections that hold more than text apart."""
    kept: list[Node] = []
    for child in node.children:
        _collapse(child)
        if kept and kept[-1].tag == child.tag and not (
                child.tag in SECTIONS and any(c.tag for c in kept[-1].children + child.children)):
            merge(kept[-1], child)
        else:
            kept.append(child)
    node.children = kept


def parse(html: str, by_name: bool = True) -> tuple[Node, list[tuple[str, int]]]:
    """Tree of a page's blocks, and the text and linked characters of each block.

    What is labelled as something else than the article is left out, by its
    tag or (``by_name``) by its class, id or role.  Where names leave nothing
    but links they name the page's frame, and the page is read without them.
    """
    root = Node("")
    path, dropped = [root], 0  # dropped: depth from which all is left out
    blocks, parts = [], []
    in_link, linked, main_depth, at = False, 0, 0, 0
    named = False  # whether a name dropped anything

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not dropped:
            path[-1].children.append(Node("", marks=[len(blocks)]))
            blocks.append((text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal dropped, main_depth
        end_block()
        del path[depth:]
        dropped = 0 if dropped >= depth + 1 else dropped
        main_depth = 0 if main_depth >= depth + 1 else main_depth

    def text(piece: str) -> None:
        nonlocal linked
        if piece and not dropped:
            parts.append(unescape(piece) if "&" in piece else piece)
            linked += len(parts[-1]) if in_link else 0

    size = html.rfind(">") + 1  # no tag ends after this
    rest = re.split(r"<[a-zA-Z/!?]", html[size:], maxsplit=1)[0]
    while at < size:
        found = TOKEN.search(html, at)
        text(html[at:found.start() if found else size])
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in RAW:
            if not found["close"] and not found["attrs"].endswith("/>"):
                end = re.compile(f"<(/?){tag}\\b[^>]*>" if tag in ("button", "select") else f"<(/){tag}\\b[^>]*>", re.I).search(html, at)
                if end and end[1]:
                    at = end.end()
                elif tag not in UNCLOSED:
                    at = size
        elif tag == "a":
            in_link = not found["close"]
        elif tag == "br":
            text(" ")
        elif tag in BLOCK:
            if found["close"]:
                depth = next((k for k in range(len(path) - 1, 0, -1) if path[k].tag == tag), 0)
                leave(depth) if depth else end_block()
                continue
            depth = len(path)
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag in ENDS.get(tag, ()):
                    depth = k
                elif path[k].tag in SCOPE:
                    break
            leave(depth)
            if tag == "hr":
                continue
            node = Node(tag)
            if len(path) < DEEPEST:
                path[-1].children.append(node)
            else:
                node.children = path[-1].children
            path.append(node)
            if tag in ("article", "main") and not main_depth and not dropped:
                main_depth = len(path)
            names = " ".join("".join(m[1:]) for m in ATTRIBUTE.findall(found["attrs"])) if "=" in found["attrs"] else ""
            aside = tag in ASIDE and not (tag == "header" and main_depth)
            if not dropped and (aside or by_name and names and _labelled(tag, names)):
                named = named or not aside
                dropped = len(path)
    text(rest)
    leave(1)
    if named and all(len(t) <= links for t, links in blocks):
        return parse(html, by_name=False)
    return root, blocks


def _labelled(tag: str, names: str) -> bool:
    """Tell whether class, id or role name something else than the article.

    An ``article`` also carries its topics (``tag-social``), so there a name must start with the word.
    """
    if tag in ("html", "body", "main"):
        return False
    own = [name for name in names.split() if not DESCRIBING.fullmatch(name)]
    return any(map(LABELLED.match if tag == "article" else LABELLED.search, own))


def _prune(node: Node) -> bool:
    """Leave out elements without text; tell whether anything is left."""
    node.children = [c for c in node.children if _prune(c)]
    return bool(node.marks or node.children)


def outline(url: str | None, html: str | None) -> dict:
    """Host, collapsed tree, hash of all text, and blocks of a page with their slots and figures.

    ``firsts`` is 1 where a block stands in its slot for the first time, else 0.
    """
    root, blocks = parse(html or "")
    _prune(root)
    _collapse(root)
    slots: list[Node] = []

    def describe(node: Node) -> list:
        if node.marks:
            slots.append(node)
        return [node.tag, *map(describe, node.children)]

    tree = describe(root)
    place = sorted((mark, k) for k, node in enumerate(slots) for mark in node.marks)
    texts = [blocks[m][0] for m, _ in place]
    seen: set[tuple[int, str]] = set()
    firsts = [int((k, t) not in seen and not seen.add((k, t))) for (_, k), t in zip(place, texts)]
    try:
        host = urlsplit(url or "").netloc.lower()
    except ValueError:
        host = ""
    return {"host": host, "tree": json.dumps(tree, separators=(",", ":")), "page": _hash("\n".join(texts)),
            "blocks": texts, "slots": [k for _, k in place], "hashes": [_hash(t) for t in texts], "firsts": firsts,
            "chars": [len(t) for t in texts], "links": [blocks[m][1] for m, _ in place]}


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _wrapper_places(trees: Iterator[str]) -> Iterator[tuple[str, list[int]]]:
    """Fold a host's trees into one wrapper; yield each tree with its slots' places in the wrapper."""
    wrapper, n_places = Node(""), 0

    def build(tree: list, slots: list[Node]) -> Node:
        node = Node(tree[0], [build(child, slots) for child in tree[1:]])
        if not node.tag and not node.children:
            slots.append(node)
            node.marks = [-len(slots)]  # not placed yet
        return node

    for tree in trees:
        slots: list[Node] = []
        merge(wrapper, build(json.loads(tree), slots))
        places = [0] * len(slots)
        todo = [wrapper]
        while todo:
            node = todo.pop()
            todo += node.children
            new = [m for m in node.marks if m < 0]
            if new:
                place = next((m for m in node.marks if m >= 0), None)
                if place is None:
                    place, n_places = n_places, n_places + 1
                for m in new:
                    places[-m - 1] = place
                node.marks = [place]
        yield tree, places


def _align_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("host", pa.string()), ("tree", pa.string()), ("places", pa.list_(pa.int32()))])
    rows = (row for batch in batches for row in batch.to_pylist())
    for host, found in groupby(rows, key=lambda r: r["host"]):
        held = []
        for tree, places in _wrapper_places(r["tree"] for r in found):
            held.append({"host": host, "tree": tree, "places": places})
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text), one row per input row.

    Blocks are joined in page order by one line end; white space in a block
    is one space.  Null and empty pages, and pages without an article, give an
    empty text.  Pages without a host in their url are aligned together.
    """
    @F.arrow_udf(OUTLINE)
    def outlined(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for urls, htmls in batches:
            yield pa.array([outline(u.as_py(), h.as_py()) for u, h in zip(urls, htmls)], OUTLINE_TYPE)

    outlines = stage(pages.select("page_id", "url", outlined("url", "html").alias("o"))
                     .select("page_id", "url", "o.*"), "outlines")
    trees = outlines.groupBy("host", "tree").agg(F.count("*").alias("n"))
    places = stage(trees.repartition("host").sortWithinPartitions("host", F.desc("n"), "tree").select("host", "tree")
                   .mapInArrow(_align_hosts, "host string, tree string, places array<int>"), "places")

    layouts = places.join(trees, ["host", "tree"])
    hosts = layouts.groupBy("host").agg(F.sum("n").alias("host_pages"))
    seen = (layouts.select("host", "n", F.explode("places").alias("place")).groupBy("host", "place").agg(F.sum("n").alias("pages"))
            .join(hosts, "host").withColumn("enough", F.col("pages") >= F.greatest(F.lit(2), F.least(F.lit(LEAST_PAGES), "host_pages"))))
    blocks = (outlines.select("host", "tree", "page", F.arrays_zip("slots", "hashes", "firsts", "chars", "links").alias("b"))
              .join(places, ["host", "tree"]).select("host", "page", "places", F.explode("b").alias("b"))
              .groupBy("host", F.get("places", F.col("b.slots")).alias("place"), F.col("b.hashes").alias("hash")).agg(
                  F.sum("b.firsts").alias("n"), (F.min("page") < F.max("page")).alias("differing"),
                  F.sum("b.chars").alias("chars"), F.sum("b.links").alias("links")))
    same = (F.col("differing") & (F.col("n") >= SAME_SHARE * F.col("pages"))
            & (F.col("n") >= F.least(F.lit(LEAST_PAGES), "host_pages")))
    template = (blocks.join(if_small(seen), ["host", "place"]).groupBy("host", "place").agg(
        F.collect_set(F.when(same, F.col("hash"))).alias("same"), F.sum(F.when(same, F.col("chars")).otherwise(0)).alias("same_chars"),
        F.sum("chars").alias("chars"), (F.first("enough") & (F.sum("links") >= LINK_SHARE * F.sum("chars"))).alias("linked"))
        .groupBy("host").agg(
            F.collect_list(F.when(F.col("linked") | (F.size("same") > 0), F.struct("place", "linked", "same"))).alias("template"),
            (F.sum("same_chars") <= (1 - CHANGING) * F.sum("chars")).alias("varied")))

    def rule(place: Column) -> Column:
        here = F.filter("template", lambda t: t["place"] == place)
        return F.struct(F.exists(here, lambda t: t["linked"]).alias("linked"),
                        F.when(F.col("varied"), F.flatten(F.transform(here, lambda t: t["same"]))).alias("same"))

    rules = stage(places.join(template, "host", "left").select("host", "tree", F.transform("places", rule).alias("rules")), "rules")

    def is_content(block: Column) -> Column:
        found = F.get("rules", block["slots"])
        return ~found["linked"] & ~F.coalesce(F.array_contains(found["same"], block["hashes"]), F.lit(False))

    kept = F.filter(F.arrays_zip("blocks", "slots", "hashes"), is_content)
    return outlines.join(if_small(rules), ["host", "tree"]).select(
        "page_id", "url", F.array_join(F.transform(kept, lambda b: b["blocks"]), "\n").alias("text"))
