"""Extract the main text of web pages by deducing the template of their host.

Pages of a host come from one template: its elements occur equally often on
every page, while the elements and texts that fill it vary.  Elements with the
same occurrence vector over the host's pages form an equivalence class; classes
that cover enough pages, taken together and nested by their paths, are the
template.  What remains are its slots.  A slot whose text never changes belongs
to the template as well; the main text is in the others.

Where pages mark their article, the mark says where to look and the template
what to leave out: elements that repeat the same words in different stories,
such as a call to subscribe.  Copies of one story share all their words, so
they lose none.
"""

from __future__ import annotations

import re
from collections import Counter
from heapq import nlargest
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import map_rows
from tidemark.llm.url_filter import url_parts
from tidemark.sources.storage import stored

#: A class is valid if it covers this share of a host's pages, and at least so many of them.
MIN_SHARE = 0.5
MIN_PAGES = 4
#: Inside a marked article an element repeats if it stands in different stories on this share of its pages.
STORY_SHARE = 0.5
#: Leading characters that tell the longest block of one story from that of another.
STORY_CHARS = 40
#: Templates up to this size in total are broadcast; beyond it pages are joined to theirs by host.
BROADCAST_BYTES = 64 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without content that end a line; an image does not.
BREAKS = frozenset(("br", "hr"))
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without main text, whatever they hold.
SKIPPED = frozenset("nav footer aside form script style noscript template iframe svg canvas select button head dialog "
                    "menu object textarea title".split())
#: Whole names in class, id or role that mark the same, without hyphens and underscores.
SKIPPED_NAMES = frozenset(
    "nav navbar navigation menu footer sidebar aside complementary banner masthead contentinfo ad ads advert adverts "
    "advertisement sponsor sponsored promo cookie cookies consent notice notices alert popup modal newsletter subscribe "
    "share sharing social breadcrumb breadcrumbs comment comments disqus related search login "
    "mainnav sitenav topnav navmenu mainmenu mainnavigation sitenavigation navigationmenu sitefooter pagefooter "
    "adsbygoogle adbanner adslot adunit cookienotice cookiebanner cookiebar cookieconsent newslettersignup sharebuttons sharelinks "
    "socialshare sociallinks socialicons commentlist commentsarea commentform relatedposts relatedarticles searchform "
    "loginform".split())
#: Elements that hold a page or its article: their names describe the page, so they are never skipped for them.
HOLDERS = frozenset("html body main article".split())
#: Elements that name what follows; they may be the same in every story and still belong to it.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption figcaption".split())
#: Roles that mark the main text as <article> and <main> do.
MAIN_ROLES = frozenset(("article", "main"))
#: Words in class, id or role that hint at the main text, but also name small parts of it such as its title.
HINT_WORDS = re.compile(r"(?i)(?:^|[\s_-])(article|articlebody|main|content|post|entry|story)(?=$|[\s_-]|body)")
#: Elements that an opening tag closes if they are still open, innermost first.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                           "ol p pre section table ul".split())


class Open(NamedTuple):
    """An open element: its tag, the hash of its path, and whether it lies in skipped, main or hinted content."""

    tag: str
    path: int
    skipped: bool
    main: bool
    hinted: bool


class Slot(NamedTuple):
    """A text block: the path of its element, whether it lies in main or hinted content, and its words."""

    path: int
    main: bool
    hinted: bool
    text: str


def _marks(attrs: list[tuple[str, str | None]]) -> str:
    """The names that an element bears."""
    return " ".join(value or "" for name, value in attrs if name in ("class", "id", "role", "itemprop"))


def _names_skipped(marks: str) -> bool:
    """Whether one of the names in ``marks`` is that of an element without main text."""
    return bool(marks) and not SKIPPED_NAMES.isdisjoint(marks.lower().replace("-", "").replace("_", "").split())


class Page(HTMLParser):
    """Reads a page, however broken, into element counts and text blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack = [Open("", 0, False, False, False)]
        self.elements: Counter = Counter()
        self.headings: set[int] = set()
        self.slots: list[Slot] = []
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            at = self.stack[-1]
            self.slots.append(Slot(at.path, at.main, at.hinted, text))

    def handle_starttag(self, tag, attrs):
        above = self.stack[-1]
        if tag in INLINE:
            # An advert may stand in the middle of a line; elements inside it are kept open to find where it ends.
            if tag not in VOID and (above.tag in INLINE or _names_skipped(_marks(attrs))):
                self.stack.append(above._replace(tag=tag, skipped=True))
            return
        if tag in VOID:
            if tag in BREAKS:
                self._end_block()
            return
        self._end_block()
        closes = CLOSED_BY.get(tag, ())
        if tag in ENDS_PARAGRAPH and self.stack[-1].tag == "p":
            self.stack.pop()
        while self.stack[-1].tag in closes:
            self.stack.pop()
        above = self.stack[-1]
        marks = _marks(attrs)
        roles = " ".join(value or "" for name, value in attrs if name == "role").lower().split()
        page_header = tag == "header" and not (above.main or above.hinted)
        path = above.path if tag == "p" and not marks else xxhash.xxh64_intdigest(f"{above.path}/{tag} {marks}") >> 1
        skipped = above.skipped or tag in SKIPPED or page_header or tag not in HOLDERS and _names_skipped(marks)
        main = above.main or tag in ("article", "main") or not MAIN_ROLES.isdisjoint(roles)
        hinted = above.hinted or tag not in ("html", "body") and bool(marks and HINT_WORDS.search(marks))
        self.stack.append(Open(tag, path, skipped, main, hinted))
        self.elements[path] += 1
        if tag in HEADINGS:
            self.headings.add(path)

    def handle_endtag(self, tag):
        if tag in INLINE:
            if self.stack[-1].tag == tag:
                self.stack.pop()
            return
        self._end_block()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                break

    def handle_data(self, data):
        if not self.stack[-1].skipped:
            self.parts.append(data)


def page_elements(html: str | None):
    """(path, times, hash of its text, hash of the story around it) for every element path of a page.

    The story is the start of the longest text block in another element, None for headings and where there is none.
    """
    page = Page(html or "")
    texts: dict[int, list[str]] = {}
    for slot in page.slots:
        texts.setdefault(slot.path, []).append(slot.text)
    longest = nlargest(2, ((len(max(blocks, key=len)), path) for path, blocks in texts.items()))
    stories = [(path, xxhash.xxh64_intdigest(max(texts[path], key=len)[:STORY_CHARS]) >> 1) for _, path in longest]
    for path, times in page.elements.items():
        story = None if path in page.headings else next((story for other, story in stories if other != path), None)
        yield path, times, xxhash.xxh64_intdigest("\n".join(texts.get(path, ()))) >> 1, story


def main_text(html: str | None, fixed: set[int], repeated: set[int]) -> str:
    """Text of a page's slots in page order, without those in ``fixed``.

    Where a page marks its article by element or role, only that counts, without
    the slots in ``repeated`` unless it has no others.  Hints in class names
    decide only if nothing else is left, as on hosts whose pages are all copies.
    """
    slots = Page(html or "").slots
    marked = [slot for slot in slots if slot.main]
    if marked:
        return " ".join(slot.text for slot in [slot for slot in marked if slot.path not in repeated] or marked)
    varying = [slot.text for slot in slots if slot.path not in fixed]
    return " ".join(varying or [slot.text for slot in slots if slot.hinted])


def host_templates(pages: DataFrame, min_share: float = MIN_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, fixed, repeated): the template's elements whose text is the same on all pages that have them.

    ``repeated`` are those of them that stand in different stories.

    An occurrence vector is held as the XOR of one hash per page and count, so
    classes come from partial aggregates and a host with a third of all pages
    costs each task no more than any other.
    """
    seen = map_rows(pages, {"host": "host", "page": "page"}, [F.col("html")],
                    {"path": "long", "times": "long", "body": "long", "story": "long"}, page_elements)
    vectors = (seen.groupBy("host", "path")
               .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
                    (F.min("body") == F.max("body")).alias("same"), F.approx_count_distinct("story").alias("stories"))
               .where(F.col("pages") >= min_pages))
    sizes = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    repeats = F.col("same") & (F.col("stories") > 1) & (F.col("stories") >= STORY_SHARE * F.col("pages"))
    classes = (vectors.groupBy("host", "pages", "vector")
               .agg(F.collect_list(F.when(F.col("same"), F.col("path"))).alias("fixed"),
                    F.collect_list(F.when(repeats, F.col("path"))).alias("repeated"))
               .join(sizes, "host").where(F.col("pages") >= min_share * F.col("all_pages")))
    return (classes.groupBy("host").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("fixed", "repeated")])
            .where(F.size("fixed") > 0))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, the blocks of the main text joined by one space.

    NULL and empty pages give an empty text, repeated rows one each.  Pages without a host, and hosts
    with few pages, have no template to compare with; their text is everything
    outside menus, headers, footers and the like.
    """
    host, _ = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    templates = stored(host_templates(rows.where("host <> ''")), "templates")
    size = templates.agg(F.sum((F.size("fixed") + F.size("repeated")) * 8 + F.octet_length("host") + 64)).first()[0] or 0
    joined = rows.join(F.broadcast(templates) if size <= BROADCAST_BYTES else templates, "host", "left")
    return map_rows(joined, {id_col: "page", url_col: "url"}, [F.col("html"), F.col("fixed"), F.col("repeated")], {"text": "string"},
                    lambda html, fixed, repeated: [(main_text(html, set(fixed or ()), set(repeated or ())),)])
