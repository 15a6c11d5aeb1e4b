"""Main text of web pages, by a vote among the pages of a host.

Pages of one host share a template, so the element that holds the article has the same path of
tags and classes on most of them.  Each page names the container that holds its whole article;
Spark counts the votes per host; every page is then extracted from the winning path, or from a
wider one if running text of its own lies outside.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches, unused
from surgewatch.session import materialize

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
    r"""|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is code, data or controls, never text of the page.
UNSEEN = frozenset("script style noscript template svg math iframe object canvas head title "
                   "textarea select option button datalist audio video".split())
#: Of these, the ones whose content runs on to the end of the page where the end tag is missing.
RAW = frozenset("script style textarea title".split())
#: Of these, the ones that never hold one another: if one begins, the last one was never closed.
CONTROLS = frozenset("select option button datalist".split())
#: Table parts that end where the next one begins, up to the table around them.
IMPLIED_ENDS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"),
                "tbody": ("tbody", "tr", "td", "th")}
#: Elements that hold menus, forms and other parts around an article.
AROUND = frozenset("nav aside footer form dialog menu".split())
#: Words in class, id or role that mark menus, adverts, notices and comments.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead cookie cookies "
    "consent notice notices alert popup modal overlay newsletter subscribe subscription signup "
    "paywall share sharing social comment comments reply replies respond discussion disqus "
    "related recommended widget toolbar pagination pager search login complementary "
    "contentinfo".split())
#: Of these, the ones that mark threads and notices, which may be longer than the article.
LONG_WORDS = frozenset("comment comments reply replies respond disqus cookie cookies consent "
                       "footer".split())
#: Of these, the ones that are headings of articles too, and then the id of the part they begin.
TOPIC_WORDS = frozenset(
    "advertisement advertising alert consent cookie cookies discussion login menu navigation notice "
    "notices promotion related search sharing social sponsor subscription".split())
#: Words that turn a class into a statement on the layout: a has-sidebar isn't a sidebar.
LAYOUT_WORDS = frozenset("has with without no hide show enabled disabled".split())
#: Words that make a header that of the site, not of an article.
SITE_WORDS = frozenset("site global top page".split())
CONTAINERS = frozenset("html body main article section div header td th table tbody tr ul ol dl "
                       "figure details center".split()) | AROUND
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that begin a block of text of their own.
BLOCKS = CONTAINERS | HEADINGS | frozenset("p li dt dd pre blockquote address figcaption caption "
                                           "summary hr legend fieldset".split())
#: How sure it is that an element is a surrounding.  TOPIC is one if it is all links, LIKELY unless it
#: holds most of the text, PLAIN unless an article has no text besides, SURE unless the page has none,
#: FIXED always.  Whatever holds the article itself is none.
TOPIC, LIKELY, PLAIN, SURE, FIXED = range(1, 6)


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int
    heading: int  # 1 to 6, or 0 for other text

    @property
    def running(self) -> int:
        """Characters of running text; a block that is mostly links has none."""
        return max(len(self.text) - 2 * self.linked, 0)


@dataclass
class _Container:
    tag: str
    name: str
    around: int
    parents: list[int]
    running: int = 0
    doubtful: int = 0  # running text that isn't in a sure surrounding


def _labels(attributes: str) -> list[tuple[str, list[str]]]:
    """(attribute, words) of each class, id and role."""
    return [(m[1].lower(), [w for w in re.split(
                r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower()) if w])
            for m in _LABEL.finditer(attributes) for label in (m[2] or m[3] or m[4] or "").split()]


def _around(tag: str, labels: list[tuple[str, list[str]]], in_article: bool) -> int:
    """How sure it is that an element is a surrounding, 0 if nothing says so."""
    if tag in ("html", "body", "main", "article"):
        return 0
    if tag in ("nav", "footer", "menu") or tag == "header" and not in_article:
        return FIXED
    sure = PLAIN if tag == "form" else SURE if tag in AROUND else 0
    plain = all(AROUND_WORDS.issuperset(words) for _, words in labels)
    for attribute, words in labels:
        marks = AROUND_WORDS.intersection(words)
        if "header" in words and not in_article and not SITE_WORDS.isdisjoint(words):
            sure = max(sure, LIKELY)
        if marks and LAYOUT_WORDS.isdisjoint(words):
            topic = in_article and attribute == "id" and marks <= TOPIC_WORDS
            sure = max(sure, TOPIC if topic else SURE if not marks.isdisjoint(LONG_WORDS)
                       else PLAIN if plain else LIKELY)
    return sure


def _hidden(tree: list[_Container], found: list[tuple[int, Block]]) -> set[int]:
    """Containers that are surroundings, never one around the article or most of the page."""
    total = doubtful = other = article = 0
    for at, block in found:
        total += block.running
        inside = [*tree[at].parents, at] if at >= 0 else []
        sure = max((tree[i].around for i in inside), default=0)
        for i in inside:
            tree[i].running += block.running
            tree[i].doubtful += block.running if sure < SURE else 0
        doubtful += block.running if sure < SURE else 0
        if sure < LIKELY and not block.heading:
            other += block.running
            article += block.running if any(tree[i].tag in ("article", "main") for i in inside) else 0
    held = set()
    for tag in ("article", "main"):
        of_tag = [(all(tree[j].around < SURE for j in c.parents), c.running, -i)
                  for i, c in enumerate(tree) if c.tag == tag and c.running]
        if of_tag:
            held.update(tree[-max(of_tag)[2]].parents)
    hidden = set()
    for i, c in enumerate(tree):
        kept = (i in held or c.around == TOPIC and c.running > 0
                or c.around in (LIKELY, PLAIN) and 2 * c.doubtful > doubtful
                and not (c.around == PLAIN and article)
                or c.around == SURE and 2 * c.running > total and not other)
        if c.around and not kept:
            hidden.add(i)
    return hidden


def _after_unseen(page: str, tag: str, at: int, endless: set[str]) -> int:
    """Where the page goes on after an element whose content isn't text of the page.

    ``endless`` collects the tags without a further end tag, so that it is looked for once.
    """
    end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
    if end and tag in CONTROLS and re.compile(rf"<{tag}[\s>]", re.I).search(page, at, end.start()):
        end = None
    elif not end:
        endless.add(tag)
    if end:
        return end.end()
    if tag in RAW:
        return len(page)
    following = page.find("<", at)
    return at if tag == "head" else following if following >= 0 else len(page)


def blocks(page: str) -> list[Block]:
    """Every visible block in order, with its path of containers and the characters inside links.

    A path names tags with their classes, without digits, so that it is the same on all pages of
    a template.  Menus, forms, adverts, notices and comments are left out.
    """
    tree: list[_Container] = []
    found: list[tuple[int, Block]] = []
    parts: list[str] = []
    path: list[int] = []
    link = linked = 0
    heading = 0
    at = 0
    endless: set[str] = set()

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append((path[-1] if path else -1, Block(
                tuple(tree[i].name for i in path), text, min(linked, len(text)), heading)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = html.unescape(raw)
        parts.append(text)
        linked += len(text) if link else 0

    while at < len(page):
        m = _TOKEN.search(page, at)
        if not m:
            add(page[at:])
            break
        if m.start() > at:
            add(page[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        closing = bool(m[1] or m[4])
        if tag in UNSEEN and not closing:
            if tag in RAW or not (m[3] or m[6] or "").endswith("/"):
                at = _after_unseen(page, tag, at, endless)
        elif tag == "a":
            link = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            link = 0
            heading = int(tag[1]) if tag in HEADINGS and not closing else 0
            if tag not in CONTAINERS:
                continue
            if closing:
                depth = next((i for i in range(len(path) - 1, -1, -1) if tree[path[i]].tag == tag), None)
                if depth is not None:
                    del path[depth:]
            elif not (m[3] or m[6] or "").endswith("/"):
                labels = _labels(m[3] or m[6] or "")
                name = ".".join([tag, *(w for _, words in labels for w in words)])
                while path and tree[path[-1]].tag in IMPLIED_ENDS.get(tag, ()):
                    path.pop()
                in_article = any(tree[i].tag in ("article", "main") for i in path)
                tree.append(_Container(tag, name, _around(tag, labels, in_article), path.copy()))
                path.append(len(tree) - 1)
    close()
    hidden = _hidden(tree, found)
    return [b for i, b in found if i < 0 or i not in hidden and hidden.isdisjoint(tree[i].parents)]


def _common(paths: list[tuple[str, ...]]) -> tuple[str, ...]:
    first, last = min(paths, default=()), max(paths, default=())
    same = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    return first[:same]


def best_container(found: list[Block]) -> str | None:
    """The innermost container that holds the whole article, as a path.

    That is the one around all ``article`` or ``main`` elements, if most of the running text is
    there, or else around all text.  What lies outside a container further in must be links.
    """
    telling = [b for b in found if b.running or b.heading]
    if not telling:
        return ">".join(_common([b.path for b in found])) or None
    roots = {b.path[:i + 1] for b in telling if b.running for i in range(len(b.path))
             if b.path[i].split(".")[0] in ("article", "main")
             and not any(n.split(".")[0] in ("article", "main") for n in b.path[:i])}
    if roots:
        root = _common(sorted(roots))
        inside = [b for b in telling if b.path[:len(root)] == root]
        if not any(b.heading for b in inside):
            inside += [b for b in telling if b.heading == 1]
        if 2 * sum(b.running for b in inside) > sum(b.running for b in telling):
            telling = inside
    return ">".join(_common([b.path for b in telling])) or None


def main_text(page: str, voted: str | None) -> str:
    """Blocks under the voted path, joined by empty lines.

    A page without that path, or with running text of its article outside, is taken from its own
    best container or from the one around both.
    """
    found = blocks(page)
    path = tuple((best_container(found) or "").split(">"))
    shared = tuple((voted or "").split(">"))
    if any(b.path[:len(shared)] == shared for b in found):
        path = _common([path, shared])
    return "\n\n".join(b.text for b in found if path in ((), ("",)) or b.path[:len(path)] == path)


def host(url: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/]*//([^/?#]*)", 1))


def extract(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page.

    A null or empty page gives an empty text.  Pages without a URL vote together.  Equal votes go
    to the path that sorts first.  A column of ``pages`` named ``out`` is replaced.
    """
    short_batches(pages.sparkSession)

    @F.arrow_udf("string")
    def candidates(texts: pa.Array) -> pa.Array:
        return pa.array([best_container(blocks(t or "")) for t in texts.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def texts_of(texts: pa.Array, voted: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), voted.to_pylist())
        return pa.array([main_text(t or "", v) for t, v in pairs], pa.string())

    votes = (pages.select(host(url).alias("voting_host"), candidates(page).alias("path"))
             .where("path IS NOT NULL").groupBy("voting_host", "path").count())
    winners = materialize(votes.groupBy("voting_host").agg(
        F.min(F.struct(-F.col("count"), F.col("path"))).getField("path").alias("voted_path")),
        "host-paths")
    kept = [c for c in pages.columns if c != out]
    site, path = unused(pages, "voting_host"), unused(pages, "voted_path")
    winners = winners.withColumnsRenamed({"voting_host": site, "voted_path": path})
    return (pages.withColumn(site, host(url)).join(winners, site, "left")
            .select(*kept, texts_of(page, path).alias(out)))
