"""Main text of web pages by minimum cut.

A page is read as blocks of text. What speaks for content or boilerplate in a
block itself (its containers' names, its length, its share of linked text)
becomes the capacity of an edge to one of two terminals. Blocks that follow
each other are joined by an edge, stronger the closer they stand in the DOM,
and so are neighbours within one container. The minimum cut, found by maximum
flow, labels all blocks at the least total cost: short paragraphs stay with
their article, and long notices with the boxes they stand in.

A name speaks for what its container holds, not for the page: those of html,
body and boxes around all of a page's prose don't count, an article within a
box is judged as an article, and long unlinked text outweighs the name of a
box around it.

A null or empty page has an empty text. Pages are independent of each other,
so repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page's prose. Text up to their end tag belongs to them.
_UNSEEN = frozenset("script style title noscript template textarea select button svg iframe object canvas".split())
#: Of these, the ones that hold all that follows when their end tag is missing; the others hold nothing then.
_RAW = frozenset("script style title noscript textarea iframe".split())
#: Comments, tags and declarations. Where a quote is never closed, quotes in tags are read as other characters.
_TOKEN, _TOKEN_UNQUOTED = (
    re.compile(
        rf"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{attributes})>|<[!?/][^>]*+>""",
        re.IGNORECASE | re.DOTALL,
    )
    for attributes in (r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+""", "[^>]*+")
)
_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^<>]*+>", re.IGNORECASE) for tag in _UNSEEN}
_BEGINS = re.compile("<[a-z!?/]", re.IGNORECASE)
#: Decimal character references far beyond the last character.
_HUGE = re.compile("&#[0-9]{4000,};?")
#: A slash that closes a start tag, rather than ending an unquoted value.
_SELF_CLOSED = re.compile(r"""(?:^|[\s"']|\s[^\s=]+)/$""")
_CONTAINERS = frozenset(
    "html body div section article main nav header footer aside ul ol dl table tbody thead tfoot tr form fieldset "
    "figure blockquote details dialog menu center".split()
)
_BREAKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre hr address caption figcaption summary legend".split())
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that tell a subject or the page's layout, not what the container is.
_LABEL = re.compile(r"(?:category|tag|has|no|with|without)[-_]", re.IGNORECASE)

#: Words in the names of containers that hold an article's text, and of those that don't.
CONTENT_NAMES = frozenset("article main content post entry story body text prose".split())
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer foot contentinfo aside sidebar complementary widget "
    "header masthead banner ad ads advert advertisement sponsor sponsored promo promotion notice cookie cookies "
    "consent gdpr alert popup modal dialog overlay newsletter subscribe subscription signup login search form "
    "comment comments commentlist disqus reply replies respond discussion share sharing social related recommended "
    "recommendations tags pagination pager copyright legal disclaimer toolbar hidden".split()
)
#: Costs of labelling against what a container's name says, and joining costs within and across containers.
NAMED_CONTENT, NAMED_BOILERPLATE, JOINED, APART = 4.0, 12.0, 1.5, 0.3
#: The same for text in unnamed containers of a boilerplate box, and for an article in such a box, which may be a teaser.
WITHIN_BOILERPLATE, BOXED_ARTICLE = 6.0, 1.0
#: Share of a page's unlinked text from which a container is a wrapper of the page.
PAGE_WIDE = 0.9


@dataclass
class Block:
    """A stretch of text between block borders."""

    container: int
    heading: bool
    named: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _words(tag: str, attributes: str) -> set[str]:
    """The words that a container is named with."""
    words = {tag}
    for name, value in _ATTRIBUTE.findall(attributes or ""):
        name = name.lower()
        if name == "style":
            hidden = "display:none" in value.replace(" ", "").lower()
        else:
            hidden = name == "hidden" or (name == "aria-hidden" and "true" in value)
            for label in value.strip("\"'").split():
                if not _LABEL.match(label):
                    found = _NAME.findall(label)
                    # An article or main is what its tag says; only a name that begins otherwise can tell more.
                    words.update(w.lower() for w in (found[:1] if tag in ("article", "main") else found))
        if hidden:
            words.add("hidden")
    return words


def _verdict(tag: str, words: set[str], outer: float) -> int:
    """Whether a container's own names speak for content (1), boilerplate (-1) or neither (0)."""
    if tag in ("html", "body"):
        return 0
    if words & BOILERPLATE_NAMES - ({"header"} if outer > 0 and tag == "header" else set()):
        return -1
    return 1 if words & CONTENT_NAMES else 0


def _named(tag: str, verdict: int, outer: float) -> float:
    """Evidence for content (positive) or boilerplate of a container inside another."""
    if verdict < 0:
        return -NAMED_BOILERPLATE
    if outer < 0:
        return {"main": NAMED_CONTENT, "article": BOXED_ARTICLE}.get(tag, -WITHIN_BOILERPLATE)
    return outer or NAMED_CONTENT * verdict


def _name_blocks(blocks: list[Block], containers: list[tuple[int, str, set[str]]]) -> None:
    """Set what the names of all containers around a block say; ``containers`` holds (outer, tag, words)."""
    prose = [0] * len(containers)
    for block in blocks:
        prose[block.container] += max(0, len(block.text) - block.linked)
    verdicts, named, content = [0], [0.0], [0] * len(containers)
    for k, (outer, tag, words) in enumerate(containers[1:], 1):
        verdicts.append(_verdict(tag, words, named[outer]))
        named.append(_named(tag, verdicts[k], named[outer]))
        content[k] = int(verdicts[k] > 0 and named[outer] >= 0)
    for k in range(len(containers) - 1, 0, -1):
        prose[containers[k][0]] += prose[k]
        content[containers[k][0]] += content[k]
    for k, (outer, tag, words) in enumerate(containers[1:], 1):
        verdict = _verdict(tag, words, named[outer])
        if verdict < 0 and prose[k] >= PAGE_WIDE * prose[0] and content[k] == content[0]:
            verdict = 0
        named[k] = _named(tag, verdict, named[outer])
    for block in blocks:
        block.named = named[block.container]


def _next_token(html: str, at: int, pattern: re.Pattern) -> tuple[re.Match | None, re.Pattern]:
    """(the next comment, tag or declaration, the pattern to go on with), in time that is linear over the page."""
    while (at := html.find("<", at)) >= 0:
        if token := pattern.match(html, at):
            return token, pattern
        if not _BEGINS.match(html, at):
            at += 1
        elif pattern is _TOKEN:
            # Quotes hide every later end, so none of the later tags can rely on them either.
            pattern = _TOKEN_UNQUOTED
        else:
            # No tag ends from here on; only a comment may still begin.
            at = html.find("<!--", at)
            return (pattern.match(html, at) if at >= 0 else None), pattern
    return None, pattern


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page that hold text, in page order."""
    blocks: list[Block] = []
    stack = [("", 0)]
    containers: list[tuple[int, str, set[str]]] = [(0, "", set())]
    linking, at = 0, 0
    block = Block(0, False)

    def close() -> None:
        if block.parts and block.text:
            blocks.append(block)

    def add(text: str) -> None:
        if "&" in text:
            text = unescape(_HUGE.sub("\ufffd", text))
        block.parts.append(text)
        if linking:
            block.linked += len(text)

    endless: set[str] = set()
    standing: Counter[str] = Counter()
    pattern = _TOKEN
    while True:
        token, pattern = _next_token(html, at, pattern)
        if token is None:
            break
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _UNSEEN:
            if not token["end"] and tag not in endless and not _SELF_CLOSED.search(token["attributes"]):
                if end := _ENDS[tag].search(html, at):
                    at = end.end()
                elif tag in _RAW:
                    at = len(html)
                else:
                    endless.add(tag)
        elif tag == "option":
            # Its end tag may be left out, so it holds the text up to the next tag.
            if not token["end"]:
                following = html.find("<", at)
                at = following if following >= 0 else len(html)
        elif tag == "a":
            linking = 0 if token["end"] else 1
        elif tag == "br":
            block.parts.append(" ")
        elif tag in _BREAKS:
            close()
            if tag in _CONTAINERS:
                if not token["end"]:
                    containers.append((stack[-1][1], tag, _words(tag, token["attributes"])))
                    stack.append((tag, len(containers) - 1))
                    standing[tag] += 1
                elif standing[tag]:
                    closed = ""
                    while closed != tag:
                        closed = stack.pop()[0]
                        standing[closed] -= 1
            block = Block(stack[-1][1], not token["end"] and tag[0] == "h" and tag[1:].isdigit())
    if at < len(html):
        add(html[at:])
    close()
    _name_blocks(blocks, containers)
    return blocks


def block_evidence(block: Block) -> float:
    """Cost of calling the block boilerplate, less the cost of calling it content."""
    size = len(block.text)
    linked = min(1.0, block.linked / size)
    if block.named < 0:
        return block.named + max(0.0, (size - 60) / 160) - 5.0 * linked
    return block.named + min(2.0, (size - 60) / 80) + (0.5 if block.heading else 0.0) - 5.0 * linked


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source's side of the minimum cut.

    Positive evidence is the capacity of an edge from the source, negative that
    of one to the sink; ``edges`` join two nodes both ways.
    """
    size = len(evidence)
    source, sink = size, size + 1
    near: list[list[int]] = [[] for _ in range(size + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(a: int, b: int, there: float, back: float) -> None:
        near[a].append(len(to))
        near[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for node, weight in enumerate(evidence):
        if weight > 0:
            join(source, node, weight, 0.0)
        elif weight < 0:
            join(node, sink, -weight, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        # Distances from the source; one search serves all shortest paths to the sink.
        distance = [-1] * (size + 2)
        distance[source] = 0
        reached = [source]
        for node in reached:
            if distance[sink] >= 0:
                break
            for edge in near[node]:
                if room[edge] > 1e-9 and distance[to[edge]] < 0:
                    distance[to[edge]] = distance[node] + 1
                    reached.append(to[edge])
        if distance[sink] < 0:
            return [distance[node] >= 0 for node in range(size)]
        tried = [0] * (size + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(k for k, edge in enumerate(path) if room[edge] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            while tried[node] < len(near[node]):
                edge = near[node][tried[node]]
                if room[edge] > 1e-9 and distance[to[edge]] == distance[node] + 1:
                    path.append(edge)
                    node = to[edge]
                    break
                tried[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def main_text(html: str | None) -> str:
    """The blocks that the minimum cut labels as content, one on each line."""
    blocks = page_blocks(html or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        before = last.get(block.container)
        if k and before != k - 1:
            edges.append((k - 1, k, APART))
        if before is not None:
            edges.append((before, k, JOINED))
        last[block.container] = k
    evidence = [block_evidence(block) for block in blocks]
    if all(e > 0 for e in evidence):
        return "\n".join(block.text for block in blocks)
    return "\n".join(b.text for b, content in zip(blocks, minimum_cut(evidence, edges)) if content)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with column ``text``, the main text of ``html_column``, in its place."""
    extract = F.arrow_udf(lambda pages: pa.array([main_text(page.as_py()) for page in pages], pa.string()), "string")
    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_column, "text")]
    return pages.select(*others, extract(F.col(html_column)).alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet")
    return extract_main_text(pages.select("page_id", "url", "html")).withColumn("n_chars", F.char_length("text").cast("long"))
