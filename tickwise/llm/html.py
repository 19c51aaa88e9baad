"""Main text of web pages, by the template that pages of one host share.

A page is read as blocks of text, each in nested containers. Blocks and
containers that recur on most pages of a host make up its template. A container
in which every block recurs word for word is left out, wherever it stands; a
heading that recurs above text of its own stays. What lies between are slots: the
innermost template container around a block. Slots for articles give the main
text. Names of containers are only a hint: inside an article they count only where
the template has the container too, and a wrapper named for a sidebar or menu
beside the article does not rule out the article in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.storage import saved

#: What recurs on more than half of a host's different pages, and on so many, is part of its template.
RECURS = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<skipped>noscript|template|select|button|svg|iframe|object)\b[^>]*>.*?</(?P=skipped)\s*>"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that hold other blocks and can be part of a template.
_CONTAINERS = frozenset("body div section article main nav header footer aside form ul ol dl table td figure "
                        "dialog details fieldset center".split())
#: Elements that do not interrupt a line of text.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: Elements that never hold the article, and those whose names never rule them out.
_NEVER = frozenset("nav footer aside form dialog menu".split())
_ALWAYS = frozenset("body main article".split())
#: Words in class, id and role of what is mostly not the article.
_ASIDE = frozenset("nav footer aside form dialog menu navbar navigation sidebar breadcrumb breadcrumbs pagination "
                   "pager toolbar ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies "
                   "consent notice notices popup modal newsletter subscribe signup login search share social related "
                   "comment comments reply replies respond disqus widget copyright complementary "
                   "contentinfo".split())
#: The same, but only outside an article, whose own header holds its title.
_OUTER = frozenset(["header", "masthead", "topbar"])
_ARTICLE = frozenset(["article", "main"])
#: Words that can name a wrapper after what stands beside the article in it.
_LAYOUT = _OUTER | frozenset("nav navbar navigation menu sidebar toolbar banner search".split())


class Container(NamedTuple):
    """A container of a page; ``parent`` is its place in the page's list."""

    parent: int
    key: int  # the same for containers of equal names in equal containers
    kind: int  # 0: left out, 1: may be main text, 2: in an article whose wrapper is left out, 3: in an article
    by_element: bool = False  # left out by its element, not by a name
    doubtful: bool = False  # in an article, with a name of what is not
    layout: bool = False  # left out by names that an article inside overrides


class Block(NamedTuple):
    """A text without line breaks in between."""

    container: int
    text: str
    linked: int  # characters in links


def _hash(parent: int, text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8,
                                  salt=parent.to_bytes(8, "little", signed=True)).digest(), "little", signed=True)


def _inner(containers: list[Container], at: int, element: str, attributes: str) -> Container:
    """The container that an element opens inside that at ``at``."""
    outer = containers[at]
    found = " ".join(filter(None, (x for names in _NAMES.findall(attributes) for x in names))).lower()
    words = re.findall(r"[a-z]+", found)
    key = _hash(outer.key, " ".join([element, *words]))
    if outer.by_element or element in _NEVER:
        return Container(at, key, 0, by_element=True)
    names = {element} if element in _ALWAYS else {element, *words}
    aside = bool(_ASIDE & names)
    layout = (_ASIDE | _OUTER) & names <= _LAYOUT
    if outer.kind >= 2:
        return Container(at, key, outer.kind, doubtful=aside)
    if not outer.kind:
        return Container(at, key, 2 if outer.layout and element in _ARTICLE else 0, layout=outer.layout and layout)
    out = aside or _OUTER & names
    return Container(at, key, 0 if out else 3 if _ARTICLE & names else 1, layout=bool(out) and layout)


def blocks(html: str) -> tuple[list[Container], list[Block]]:
    """Containers of a page, outer ones first, and its texts in order."""
    containers, out = [Container(0, 0, 1)], []
    stack, inside, links, at, gap = [], 0, 0, 0, True

    def add(text: str) -> None:
        if gap:
            out.append((inside, [], []))
        text = unescape(text)
        out[-1][1].append(text)
        out[-1][2].append(len(text) * links)

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
            gap = False
        at = token.end()
        close, name = token["close"], (token["name"] or "").lower()
        if name in _INLINE:
            if name == "a":
                links = 0 if close else 1
            continue
        if name or token["raw"] or token["skipped"]:
            gap = True
        if name in _CONTAINERS:
            if not close:
                stack.append((name, inside))
                containers.append(_inner(containers, inside, name, token["rest"]))
                inside = len(containers) - 1
            elif any(name == open_name for open_name, _ in stack):
                while (last := stack.pop())[0] != name:
                    pass
                inside = last[1]
            links = 0
    if at < len(html):
        add(html[at:])
    return containers, [Block(i, "".join(texts), sum(linked)) for i, texts, linked in out]


def _block_key(container: Container, text: str) -> int:
    return _hash(container.key, "\n" + " ".join(text.split()))


def main_text(html: str, template: dict[int, tuple[bool, bool]]) -> str:
    """Text of the main slots, blocks joined by one space.

    ``template`` tells for the host's containers and blocks whether they mostly
    hold links, and whether they recur on most pages. In a page with an article
    only the article counts. If a name rules out all around the article, it
    counts if it is longer than what else is there. A page in which nothing is
    left keeps what no name rules out, or else what no element does.
    """
    containers, texts = blocks(html)
    linked, dropped = [], []
    for i, c in enumerate(containers):
        links, recurs = template.get(c.key, (linked[c.parent] if i else False, False))
        linked.append(links)
        dropped.append(bool(i) and dropped[c.parent] or c.doubtful and recurs)
    found = [(containers[b.container], b) for b in texts if b.text.strip()]
    fresh = {b.container for c, b in found if _block_key(c, b.text) not in template}
    own = [(c, b) for c, b in found if b.container in fresh and not dropped[b.container]]
    slots = {kind: [b.text for c, b in own if c.kind == kind and (kind > 1 or not linked[b.container])] for kind in (3, 2, 1)}
    chosen = (slots[3] or max(slots[2], slots[1], key=lambda found: sum(map(len, found)))
              or [b.text for c, b in own if c.kind] or [b.text for c, b in own if not c.by_element]
              or [b.text for c, b in found if c.kind])
    return " ".join(" ".join(chosen).split())


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The containers and blocks of each page, once each; blocks have no ``chars``."""
    schema = pa.schema([("host", pa.string()), *((c, pa.int64()) for c in ("token", "page", "chars", "linked"))])
    for batch in batches:
        columns = [[], [], [], [], []]
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            containers, texts = blocks(html or "")
            seen: dict[int, list[int | None]] = {0: [0, 0]}
            for i, text, linked in texts:
                entry = seen.setdefault(containers[i].key, [0, 0])
                entry[0] += len(text)
                entry[1] += linked
                if containers[i].kind and text.strip():
                    seen[_block_key(containers[i], text)] = [None, None]
            for c in containers:
                if c.doubtful:
                    seen.setdefault(c.key, [0, 0])
            page = _hash(0, html or "")
            for token, (chars, linked) in seen.items():
                for column, value in zip(columns, (host, token, page, chars, linked)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: its tokens, whether they mostly hold links, and whether they recur on most pages.

    ``pages`` has ``host`` and ``html``. Equal pages count once, so a copied
    article is not taken for a part of the template.
    """
    seen = pages.select("host", "html").mapInArrow(_tokens, "host string, token long, page long, chars long, linked long")
    by_token = (seen.groupBy("host", "token", "page").agg(F.max("chars").alias("chars"), F.max("linked").alias("linked"))
                .groupBy("host", "token").agg(
                    F.count("*").alias("support"), F.sum("chars").isNull().alias("block"),
                    F.coalesce(F.sum("linked") * 2 > F.sum("chars"), F.lit(False)).alias("links")))
    # Every page has the outermost container.
    host = by_token.where("token = 0").select("host", F.col("support").alias("most"))
    recurs = F.expr(f"support * 2 > most and support >= {RECURS}")
    # A container is known if it is on a tenth of the host's pages; that also bounds a template's size.
    return (by_token.where(f"not block or support >= {RECURS}").join(host, "host")
            .withColumn("recurs", recurs).where("recurs or not block and support * 10 >= most")
            .groupBy("host").agg(F.collect_list(F.struct("token", "links", "recurs")).alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns ``page_id``,
    ``url`` and ``text`` for each row: the article without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles, markup and
    comments. Character references are decoded; white space becomes one space.

    Null and empty pages, and pages without text, give an empty text. Pages
    without a host in their url share one template. Rows that repeat give equal
    texts. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), "html")
    # Written first, so that Spark can split a large host's pages over several tasks.
    joined = rows.join(saved(templates(rows), "page_templates"), "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", {x["token"]: (x["links"], x["recurs"]) for x in template or []})
                     for html, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return joined.select("page_id", "url", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string")
