"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a regular expression without alternatives over the tags of a page:
tags in order, optional parts, repeated parts, and slots for text. It starts as
the first page of a host. Every further page is aligned with it; where the two
differ, the part that only one of them has becomes optional, and a part that
follows its like becomes repeated. Partial wrappers of tasks are merged by the
same alignment.

The finished wrapper knows of every text slot how much text it holds, how much
of it is linked, and whether it reads the same on all pages. That tells the
slots of the article from those of menus, adverts and other surroundings.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlab.session import materialize

_TOKENS = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<more>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[!?][^>]*>""", re.S | re.I | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

#: Tags inside a line of text: they neither end a block nor take part in the alignment.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Tags that stand alone.
EMPTY = set("area base col embed hr input link meta param source track".split())
#: Tags that a tag of the same set ends, if it is open.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: Tags whose text is never part of an article.
ASIDE_TAGS = set("nav footer aside form button select menu dialog noscript template svg canvas audio video object head".split())
#: Words in a class, id or role that say the same.
ASIDE_WORDS = set("ad ads advert advertisement advertising sponsored promo banner menu nav navbar navigation breadcrumb "
                  "breadcrumbs sidebar footer header cookie cookies consent notice alert popup modal comment comments replies "
                  "respond disqus share sharing social related recommended newsletter subscribe login search pagination "
                  "contentinfo complementary".split())
ARTICLE_WORDS = {"article", "articlebody", "main"}
#: Nesting that is followed; deeper tags count as siblings.
DEEPEST = 60
#: Wrappers that are sent to every task may have so many characters in all.
SENT = 32 << 20

TEXT, GROUP = "#", "("


@dataclass(slots=True)
class Part:
    """A tag with its contents, a text slot, or a repeated group of several parts."""

    tag: str
    kids: list[Part] = field(default_factory=list)
    many: bool = False
    maybe: bool = False
    same: int | None = None  # checksum of a slot's text if all pages agree
    chars: int = 0
    linked: int = 0
    pages: int = 1
    text: str = ""  # only while a page is read
    use: int = 0  # 1: in the article, 2: main text of pages without one


def _named(name: str, more: str) -> str:
    """A tag's name with those words of its class, id and role that tell its purpose."""
    if "=" not in more:
        return name
    words = {w for found in _NAMED.findall(more) for w in _WORDS.findall("".join(found).lower())}
    return ".".join([name, *sorted(words & (ASIDE_WORDS | ARTICLE_WORDS))])


def parsed(html: str | None) -> list[Part]:
    """The blocks of a page as a tree; lines of text are slots. Tags left open end with what holds them."""
    html = html or ""
    top = Part("")
    stack, block, links, linked = [top], [], 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(block)).split())
        if text:
            stack[-1].kids.append(Part(TEXT, same=crc32(text.encode("utf-8", "replace")), chars=len(text), linked=min(linked, len(text)), text=text))
        block.clear()
        linked = 0

    at = 0
    for token in _TOKENS.finditer(html):
        if token.start() > at:
            block.append(html[at : token.start()])
            linked += len(block[-1]) if links else 0
        at = token.end()
        if not (name := (token["name"] or "").lower()):
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token["end"] else 1
            elif name in ("br", "img"):
                block.append(" ")
            continue
        flush()
        links = 0
        names = [p.tag.partition(".")[0] for p in stack]
        if token["end"]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if names[-1] == "p":
            stack.pop()
        elif other := next((s for s in SIBLINGS if name in s and names[-1] in s), None):
            stack.pop()
        part = Part(_named(name, token["more"]))
        stack[-1].kids.append(part)
        if name not in EMPTY and not token["more"].endswith("/") and len(stack) < DEEPEST:
            stack.append(part)
    block.append(html[at:])
    flush()
    return top.kids


def _joined(a: Part, b: Part, again: bool = False) -> Part:
    """One part for two alike; with ``again`` the second follows the first on the same page."""
    return Part(
        a.tag, merged(a.kids, b.kids) if a.kids or b.kids else [], a.many or b.many, a.maybe or b.maybe,
        a.same if a.same == b.same else None, a.chars + b.chars, a.linked + b.linked, max(a.pages, b.pages) if again else a.pages + b.pages)


def folded(parts: list[Part]) -> list[Part]:
    """The parts with every run of like parts, or of like groups of parts, as one repeated part."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        while _fold_end(out):
            pass
    return out


def expression(parts: list[Part]) -> list[Part]:
    """The wrapper of one page: its parts, folded from the inside out."""
    for part in parts:
        part.kids = expression(part.kids)
    return folded(parts)


def _fold_end(out: list[Part]) -> bool:
    last = len(out) - 1
    for width in range(1, last + 1):
        before = out[last - width]
        if before.tag[0] == GROUP and [k.tag for k in before.kids] == [p.tag for p in out[last - width + 1:]]:
            before.kids = [_joined(a, b, again=True) for a, b in zip(before.kids, out[last - width + 1:])]
            del out[last - width + 1:]
            return True
        if before.tag == out[last].tag:  # the nearest part alike: the end may repeat the parts up to it
            start = last + 1 - 2 * width
            if start < 0 or [p.tag for p in out[start : start + width]] != [p.tag for p in out[start + width:]]:
                return False
            kids = [_joined(a, b, again=True) for a, b in zip(out[start : start + width], out[start + width:])]
            kids[0].many |= width == 1
            out[start:] = kids if width == 1 else [Part(GROUP + " ".join(k.tag for k in kids) + ")", kids, many=True)]
            return True
    return False


def _places(parts: list[Part]) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for i, part in enumerate(parts):
        found.setdefault(part.tag, []).append(i)
    return found


def _next(places: dict[str, list[int]], tag: str, at: int) -> int | None:
    found = places.get(tag, [])
    i = bisect_left(found, at)
    return found[i] if i < len(found) else None


def merged(a: list[Part], b: list[Part]) -> list[Part]:
    """The expression that covers both expressions; what only one of them has becomes optional."""
    in_a, in_b, out, i, j = _places(a), _places(b), [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].tag == b[j].tag:
            out.append(_joined(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        if once := _as_group(a[i], b[j:]) or _as_group(b[j], a[i:]):
            out.append(_joined(once, a[i] if a[i].tag == once.tag else b[j]))
            i, j = (i + 1, j + len(once.kids)) if a[i].tag == once.tag else (i + len(once.kids), j + 1)
            continue
        skip_a, skip_b = _next(in_a, b[j].tag, i), _next(in_b, a[i].tag, j)
        if skip_a is None and skip_b is None:
            skip_a, skip_b = i + 1, j + 1
        elif skip_b is None or (skip_a is not None and skip_a - i <= skip_b - j):
            skip_b = j
        else:
            skip_a = i
        out += _optional(a[i:skip_a] + b[j:skip_b])
        i, j = skip_a, skip_b
    return folded(out + _optional(a[i:] + b[j:]))


def _as_group(group: Part, parts: list[Part]) -> Part | None:
    """The first parts as one turn of a repeated group, if they are one."""
    turn = parts[: len(group.kids)]
    return Part(group.tag, turn) if group.tag[0] == GROUP and [p.tag for p in turn] == [k.tag for k in group.kids] else None


def _optional(parts: list[Part]) -> list[Part]:
    for part in parts:
        part.maybe = True
    return parts


def _aside(tag: str, in_article: bool) -> bool:
    name, *words = tag.split(".")
    return name in ASIDE_TAGS or (name == "header" and not in_article) or bool(ASIDE_WORDS.intersection(words))


def _article(tag: str) -> bool:
    name, *words = tag.split(".")
    return name == "article" or bool({"article", "articlebody"}.intersection(words))


def choose(wrapper: list[Part], pages: int) -> None:
    """Marks the slots of the article, and those that hold the main text of pages without one.

    An article is what the tags call so. Without, it is the block whose own lines and
    paragraphs hold the most text that is neither linked nor the same on all pages.
    """
    best: tuple[int, Part | None] = (0, None)

    def template(slot: Part) -> bool:
        return slot.same is not None and pages > 2 and slot.pages > 2

    def walk(part: Part, in_article: bool) -> None:
        nonlocal best
        for kid in part.kids:
            if kid.tag == TEXT:
                kid.use = int(in_article)
            elif not _aside(kid.tag, in_article):
                walk(kid, in_article or _article(kid.tag))
        if not in_article:
            slots = [s for k in part.kids if k.tag == TEXT or not _aside(k.tag, False) for s in [k, *k.kids] if s.tag == TEXT]
            score = sum(s.chars - 2 * s.linked for s in slots if not template(s))
            if score > best[0]:
                best = (score, part)

    def fill(part: Part) -> None:
        for kid in part.kids:
            if kid.tag == TEXT:
                kid.use = kid.use or (2 if not template(kid) and 2 * kid.linked < kid.chars else 0)
            elif not _aside(kid.tag, False):
                fill(kid)

    top = Part("", wrapper)
    walk(top, False)
    if best[1]:
        fill(best[1])


def _dumped(parts: list[Part], full: bool = True) -> list:
    """A wrapper as lists; without ``full`` only what reading a page needs."""
    return [[p.tag, _dumped(p.kids, full), *([p.many, p.maybe, p.same, p.chars, p.linked, p.pages] if full else [p.use])] for p in parts]


def _loaded(parts: list) -> list[Part]:
    return [Part(tag, _loaded(kids), *rest) for tag, kids, *rest in parts]


Steps = dict[str, list[tuple[int, int, "Steps"]]]


@lru_cache(maxsize=1000)
def _steps(wrapper: str) -> Steps:
    """For each tag the places where the wrapper takes it: position, use, and the steps inside."""

    def of(parts: list) -> Steps:
        steps: Steps = {}
        flat = [p for tag, kids, use in parts for p in (kids if tag[0] == GROUP else [(tag, kids, use)])]
        while any(p[0][0] == GROUP for p in flat):
            flat = [p for tag, kids, use in flat for p in (kids if tag[0] == GROUP else [(tag, kids, use)])]
        for i, (tag, kids, use) in enumerate(flat):
            steps.setdefault(tag, []).append((i, use, of(kids)))
        return steps

    return of(json.loads(wrapper))


def read_by(wrapper: str, html: str | None) -> str:
    """The text of a page's article: its blocks in order, two line breaks between them."""
    found: dict[int, list[str]] = {0: [], 1: [], 2: []}

    def walk(parts: list[Part], steps: Steps) -> None:
        at = 0
        for part in parts:
            places = steps.get(part.tag)
            if not places:
                continue
            # The next place from here on; a repeated group starts over.
            at, use, inside = next((p for p in places if p[0] >= at), places[0])
            if part.tag == TEXT:
                found[use].append(part.text)
            else:
                walk(part.kids, inside)

    walk(parsed(html), _steps(wrapper))
    return "\n\n".join(found[1] or found[2])


def host_of(url: Column) -> Column:
    """The host of an address, in lower case; empty for null and for anything else."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[^:/?#]+://([^/?#]*)", 1), F.lit(""))


WRAPPERS = "host string, wrapper string, pages long"


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html", held: int = 2000) -> DataFrame:
    """``host, wrapper, pages`` for every host, inferred from all its pages.

    Each task folds its pages into one partial wrapper per host and keeps at most
    ``held`` of them at a time; the partial wrappers of a host are then merged one
    by one, so no task holds the pages of a host.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[list[Part], int]] = {}
        for b in batches:
            for host, page in zip(b["host"], b["html"]):
                if len(known) >= held and host not in known:
                    yield _rows(known)
                    known = {}
                wrapper, n = known.get(host, (None, 0))
                parts = expression(parsed(page))
                known[host] = (parts if wrapper is None else merged(wrapper, parts), n + 1)
        yield _rows(known)

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, wrapper, pages_seen = None, [], 0
        for b in batches:
            for host, text, n in zip(b["host"], b["wrapper"], b["pages"]):
                if host != at and at is not None:
                    yield _chosen(at, wrapper, pages_seen)
                more = _loaded(json.loads(text))
                wrapper, pages_seen = (merged(wrapper, more), pages_seen + n) if host == at else (more, n)
                at = host
        if at is not None:
            yield _chosen(at, wrapper, pages_seen)

    rows = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    return rows.mapInPandas(partial, WRAPPERS).repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(whole, WRAPPERS)


def _rows(known: dict[str, tuple[list[Part], int]]) -> pd.DataFrame:
    return pd.DataFrame([(h, json.dumps(_dumped(w)), n) for h, (w, n) in known.items()], columns=["host", "wrapper", "pages"])


def _chosen(host: str, wrapper: list[Part], pages: int) -> pd.DataFrame:
    choose(wrapper, pages)
    return pd.DataFrame([(host, json.dumps(_dumped(wrapper, full=False)), pages)], columns=["host", "wrapper", "pages"])


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", into: str = "main_text") -> DataFrame:
    """Adds the main text of every page as column ``into``, which replaces a column of that name.

    A null or empty page has the empty text. Pages without a valid address share one wrapper.
    """
    wrappers = materialize(infer_wrappers(pages, url, html), "page-wrappers").select(
        F.col("host").alias("_host"), F.col("wrapper").alias("_wrapper"))
    size = wrappers.agg(F.sum(F.length("_wrapper"))).first()[0] or 0

    @F.pandas_udf("string")
    def main_text(wrapper: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series([read_by(w, p) for w, p in zip(wrapper, page)], dtype=object)

    joined = pages.join(F.broadcast(wrappers) if size <= SENT else wrappers, host_of(F.col(url)) == F.col("_host"))
    return joined.withColumn(into, main_text("_wrapper", F.col(html))).drop("_host", "_wrapper")
