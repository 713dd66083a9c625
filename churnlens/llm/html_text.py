"""Main text of web pages by a tree-structured graphical model over the DOM.

Every element is a variable, content or not. What can be seen of it (tag, class words, text
length, share of link text) gives its own evidence; how often a child of a kind is content
when its parent is or is not gives the potentials between neighbours. On a tree, one pass of
messages from the leaves up and one back down (sum-product) yield each element's exact
probability of being content. All parameters are counted from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from churnlens.llm.frames import table
from churnlens.llm.labelled_pages import LABELLED_PAGES

_OTHER = r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
#: A tag, whose last group is empty if it never ends; nothing is tried twice, so broken tags take linear time.
_TOKEN = re.compile(_OTHER + r"((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(>?)", re.S)
#: The same where quotes count for nothing.
_PLAIN_TOKEN = re.compile(_OTHER + r"([^>]*+)(>?)", re.S)
_CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_LABEL = re.compile(r"\bdata-main\b(='no')?")
_WORD = re.compile(r"[a-z]+")
#: Elements without content of their own, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
#: Elements that stay inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: An opening tag of the key closes an open element of the values first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                           "ol p pre section table ul".split())


#: Class, id and role words of what surrounds an article; they share their evidence, in singular or plural.
SURROUNDINGS = frozenset("ad advert advertisement aside author banner breadcrumb comment cookie footer form header login "
                         "menu modal nav navigation newsletter notice pagination popup promo related share sidebar social "
                         "sponsor sponsored subscribe toolbar widget".split())


@dataclass
class Node:
    tag: str
    attributes: str
    parent: int
    text: int = 0
    linked: int = 0
    #: Share of link text in quarters; -1 if it is that of the parent, which has given this evidence already.
    links: int = -1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """The elements of a page in document order, and its text runs with their elements (None: a block border).

    From the first tag with a quote that never closes, tags end at the next ``>``; one without it is text.
    """
    nodes, runs, here, at = [Node("#page", "", -1)], [], 0, 0
    token = _TOKEN
    while True:
        tag = token.search(page, at)
        if tag and tag[2] and not tag[4]:
            token = _PLAIN_TOKEN
            tag = token.search(page, tag.start())
            tag = tag if tag[4] else None
        text = page[at:tag.start() if tag else len(page)]
        if text:
            runs.append((here, text))
        if tag is None:
            return nodes, runs
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            runs.append((here, None))
        if tag[1]:
            up = here
            while up > 0 and nodes[up].tag != name:
                up = nodes[up].parent
            here = nodes[up].parent if up > 0 else here
            continue
        if name in ENDS_PARAGRAPH:
            up = here
            while up > 0 and (nodes[up].tag in INLINE or nodes[up].tag == "p"):
                here = nodes[up].parent if nodes[up].tag == "p" else here
                up = nodes[up].parent
        elif name in CLOSES:
            while here > 0 and (nodes[here].tag in CLOSES[name] or nodes[here].tag in INLINE):
                here = nodes[here].parent
        if name in VOID:
            continue
        nodes.append(Node(name, tag[3], here))
        nodes[here].children.append(len(nodes) - 1)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif not tag[3].rstrip().endswith("/"):
            here = len(nodes) - 1


def measure(nodes: list[Node], runs: list[tuple[int, str | None]]) -> None:
    """Sum the text and link text below each element, and class their shares."""
    for at, text in runs:
        if text:
            nodes[at].text += len(text.strip())
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        if node.tag == "a":
            node.linked = node.text
        if node.parent >= 0:
            nodes[node.parent].text += node.text
            nodes[node.parent].linked += node.linked
    shares = [min(3, 4 * node.linked // (node.text + 1)) for node in nodes]
    for node, share in zip(nodes, shares, strict=True):
        node.links = share if node.parent < 0 or share != shares[node.parent] else -1


def kind(node: Node) -> str:
    return node.tag if node.tag in RAW or node.tag in ENDS_PARAGRAPH or node.tag in ("body", "html", "head", "li") else \
        "inline" if node.tag in INLINE else "other"


def evidence(node: Node) -> list[str]:
    """What the model sees of an element. List items and parts of lines come in numbers and are as their parent is."""
    if node.parent < 0:
        return ["tag page"]
    seen = [] if kind(node) in ("li", "inline") else [f"tag {kind(node)}", f"text {min(4, int(math.log10(node.text + 1) * 1.5))}"]
    seen += [f"links {node.links}"] if node.links >= 0 else []
    for value in _CLASS.findall(node.attributes):
        words = {word if word in SURROUNDINGS else word.removesuffix("s") for word in _WORD.findall("".join(value).lower())}
        seen += [f"name {word}" for word in words - SURROUNDINGS]
        seen += ["name of surroundings"] if words & SURROUNDINGS else []
    return seen


class PageModel:
    """Own evidence and parent-child potentials, as smoothed log counts of labelled elements."""

    def __init__(self, pages: tuple[str, ...], smoothing: float = 0.1):
        self.counts: dict[str, list[float]] = defaultdict(lambda: [smoothing, smoothing])
        self.links: dict[str, Counter] = defaultdict(Counter)
        self.totals = [0.0, 0.0]
        self.smoothing = smoothing
        for page in pages:
            nodes, runs = parse(page)
            measure(nodes, runs)
            labels: list[int] = []
            for node in nodes:
                label = _LABEL.search(node.attributes)
                labels.append(int(not label[1]) if label else labels[node.parent] if node.parent >= 0 else 0)
            for i, node in enumerate(nodes):
                self.totals[labels[i]] += 1
                for seen in evidence(node):
                    self.counts[seen][labels[i]] += 1
                if node.parent >= 0:
                    self.links[kind(node)][labels[node.parent], labels[i]] += 1
                    self.links[""][labels[node.parent], labels[i]] += 1
        self.counts, self.links = dict(self.counts), dict(self.links)

    def own(self, node: Node) -> float:
        """Log odds of content from the element's own features; unseen names say nothing."""
        total = 0.0
        for seen in evidence(node):
            if seen in self.counts:
                no, yes = self.counts[seen]
                total += math.log(yes / (self.totals[1] + 1)) - math.log(no / (self.totals[0] + 1))
        return total

    @lru_cache(maxsize=256)
    def between(self, child: str) -> tuple[tuple[float, float], tuple[float, float]]:
        """Potential of (parent label, child label) for a kind of child: its share of labels given the parent's."""
        own, every = self.links.get(child, Counter()), self.links[""]
        rows = []
        for parent in (0, 1):
            prior = [(every[parent, c] + self.smoothing) / (every[parent, 0] + every[parent, 1] + 2 * self.smoothing) for c in (0, 1)]
            n = own[parent, 0] + own[parent, 1]
            rows.append(tuple((own[parent, c] + prior[c]) / (n + 1) for c in (0, 1)))
        return rows[0], rows[1]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each element's probability of being content, by messages up and down the tree."""
        belief = []
        for node in nodes:
            odds = math.exp(max(-30.0, min(30.0, self.own(node))))
            belief.append([1 / (1 + odds), odds / (1 + odds)])
        up = [(1.0, 1.0)] * len(nodes)
        links = [self.between(kind(node)) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            (a, b), (c, d) = links[i]
            no, yes = belief[i]
            message = (a * no + b * yes, c * no + d * yes)
            total = message[0] + message[1]
            up[i] = (message[0] / total, message[1] / total)
            parent = belief[nodes[i].parent]
            parent[0] *= up[i][0]
            parent[1] *= up[i][1]
            scale = parent[0] + parent[1]
            parent[0] /= scale
            parent[1] /= scale
        for i in range(1, len(nodes)):
            (a, b), (c, d) = links[i]
            no, yes = belief[nodes[i].parent]
            no, yes = no / max(up[i][0], 1e-300), yes / max(up[i][1], 1e-300)
            own = belief[i]
            own[0] *= a * no + c * yes
            own[1] *= b * no + d * yes
            scale = own[0] + own[1]
            own[0] /= scale
            own[1] /= scale
        return [b[1] for b in belief]

    def extract(self, page: str | None) -> str:
        """The page's main text: blocks in page order, white space collapsed, joined by one space."""
        nodes, runs = parse(page or "")
        measure(nodes, runs)
        content = self.marginals(nodes)
        pieces = []
        for at, text in runs:
            if text is None:
                pieces.append(" ")
            elif content[at] >= 0.5 and nodes[at].tag not in RAW:
                pieces.append(text)
        return " ".join(html.unescape("".join(pieces)).split())


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model of the labelled pages in this package; each Python worker fits it once, in milliseconds."""
    return PageModel(LABELLED_PAGES)


def extract_texts(pages: pa.Array) -> pa.Array:
    model = default_model()
    return pa.array([model.extract(page.as_py()) for page in pages], pa.string())


def with_main_text(pages: DataFrame, page: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page, replacing a column of that name. Null and empty pages, and pages without content, give an empty text."""
    return pages.withColumn(output, F.arrow_udf(extract_texts, T.StringType())(pages[page]))


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = with_main_text(table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.char_length("text").cast("long"))
