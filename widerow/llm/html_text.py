"""Main text of web pages by wrappers inferred per host.

A page is read as a stream of text blocks, each with the tags it stands in. The streams of a host's pages are aligned one after
another into a wrapper, a union-free regular expression of blocks. Where streams disagree, the wrapper is widened:
a block that some pages lack becomes optional, blocks that come again or in another order become one repeated
group, and a text that differs becomes a text slot.

The wrapper then tells which blocks hold the article. If a page has an ``article`` or ``main`` element, those are blocks in it;
else they are all blocks but link lists. Blocks whose text the host repeats on its pages are left out in both cases, but for headings and code in
articles. Menus, footers and the like, known by their tags, never count. Forms, headers, sidebars, adverts, notices and comments, known by tags or class
names, count only if they hold most of the page's text, as a form or a layout class around a whole page does.

Copies of a page would make its own text look like a template, so pages of a host that share all text which may be
main text are aligned once. Every task aligns its own pages, and the resulting wrappers are aligned in two rounds, so a host may
have any number of pages. Only blocks that stand on half of a host's pages can be repeated ones, so the others stay out of the wrapper, and
its size does not grow with the number of pages.

Defined results: null or empty HTML gives an empty text. Pages without an address, or with an odd one, share one wrapper. Unclosed and
misplaced tags are tolerated, and nesting may have any depth. Repeated rows give repeated results, an empty table gives an
empty one, and extra columns are ignored.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.rows import spare_name
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

#: Page contents that a task remembers, to pass on each only once.
TASK_CONTENTS = 1_000_000
#: Tasks' wrappers of one host are first aligned in so many parts.
PARTS = 64
#: A text that at least so many different pages of a host share, and at least half of them, belongs to its template.
TEMPLATE_PAGES = 3

BREAKING = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end when another of their kind, or for ``p`` any breaking element, begins.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
MAIN = frozenset(["article", "main"])
ASIDE = frozenset("aside dialog footer head menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 pre".split())
#: First or last words of class names, ids and roles of page parts around an article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice popup promo promotion related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Parts with these words may be longer than the article and still lie around it.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
HEADER_NAMES = frozenset("header masthead page-header site-header top-header".split())
#: Elements without text of the page.
SKIPPED = frozenset("script style template noscript iframe svg select button textarea".split())
#: A tag ends before the next one begins, so that a stray "<" does not send the search to the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']++|"[^"]*"|'[^']*')*+|[^<>]*)>"""
    r"|<[!?/][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

OUTSIDE, PLAIN, ARTICLE = 0, 1, 2


@dataclass
class Part:
    """A part of a page whose tag or names tell that it lies around the article. ``size`` counts text without links, ``main`` such text in articles."""

    parent: int
    comments: bool
    size: int = 0
    main: int = 0


@dataclass
class Element:
    """An open element: the innermost ``part`` that it is in, or -1, and whether it is in an article or in an element that never counts."""

    tag: str
    path: int
    part: int = -1
    article: bool = False
    outside: bool = False


def _opened(tag: str, attributes: str, parent: Element, parts: list[Part]) -> Element:
    """The element that a start tag opens inside of ``parent``."""
    names = [n.lower() for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()] if attributes else []
    article = parent.article or tag in MAIN or "main" in names
    part = parent.part
    if tag not in MAIN and tag not in ("html", "body"):
        words = [re.split(r"[-_]+", n) for n in names]
        telling = {w for first, *_, last in (w * 2 for w in words) for w in (first, last if first not in ("has", "no", "with") else "")} & ASIDE_WORDS
        header = not article and (tag == "header" or not HEADER_NAMES.isdisjoint(names))
        if telling or header or tag == "form":
            parts.append(Part(part, not COMMENT_WORDS.isdisjoint(telling)))
            part = len(parts) - 1
    key = " ".join([tag, *sorted(n for n in names if n.isalpha())])
    path = xxhash.xxh64_intdigest(key.encode("utf-8", "surrogatepass"), parent.path) >> 3
    return Element(tag, path, part, article, parent.outside or tag in ASIDE)


@dataclass
class Block:
    """A text block. The path also tells the kind; ``fixed`` blocks are headings and code, which articles may share."""

    path: int
    kind: int
    text: str
    linked: int
    fixed: bool = False


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order. With an article on the page, all blocks around it are outside."""
    html = html or ""
    found: list[tuple[Element, str, int]] = []
    parts: list[Part] = []
    stack = [Element("", 0)]
    depth: dict[str, int] = {}
    pieces: list[str] = []
    link: int | None = None
    linked = 0
    never_closed: set[str] = set()

    def finish() -> None:
        nonlocal pieces, link, linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                linked += sum(map(len, pieces[link:])) if link is not None else 0
                found.append((stack[-1], text, linked))
        pieces, link, linked = [], None, 0

    def leave() -> None:
        depth[stack.pop().tag] -= 1

    at = 0
    while token := TOKEN.search(html, at):
        pieces.append(html[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in SKIPPED:
            if not token[1] and not token[3].endswith("/") and tag not in never_closed:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else at
                never_closed |= {tag} if end is None else set()
        elif tag == "br":
            pieces.append(" ")
        elif tag == "a":
            linked += sum(map(len, pieces[link:])) if link is not None else 0
            link = None if token[1] else len(pieces)
        elif tag in BREAKING:
            finish()
            if token[1]:
                while depth.get(tag):
                    last = stack[-1].tag
                    leave()
                    if last == tag:
                        break
                continue
            if stack[-1].tag == "p" or tag in ENDED_BY_NEXT.get(stack[-1].tag, ()):
                leave()
            if tag != "hr":
                stack.append(_opened(tag, token[3], stack[-1], parts))
                depth[tag] = depth.get(tag, 0) + 1
    pieces.append(html[at:])
    finish()
    return _judged(found, parts)


def _judged(found: list[tuple[Element, str, int]], parts: list[Part]) -> list[Block]:
    """The blocks with their kinds, once it is known which parts of the page hold most of its text."""
    counted = [(e, max(0, len(text) - linked)) for e, text, linked in found if not e.outside]
    size, main = sum(n for _, n in counted), sum(n for e, n in counted if e.article)
    for element, n in counted:
        if element.part >= 0:
            parts[element.part].size += n
            parts[element.part].main += n * element.article
    for part in reversed(parts):
        if part.parent >= 0:
            parts[part.parent].size += part.size
            parts[part.parent].main += part.main
    around: list[bool] = []
    for part in parts:
        holds_page = part.main * 2 > main if main else part.size * 2 > size and not part.comments
        around.append((part.parent >= 0 and around[part.parent]) or not holds_page)

    def kind(element: Element) -> int:
        if element.outside or (element.part >= 0 and around[element.part]):
            return OUTSIDE
        return ARTICLE if element.article else PLAIN

    kinds = [kind(element) for element, *_ in found]
    if ARTICLE in kinds:
        kinds = [k if k == ARTICLE else OUTSIDE for k in kinds]
    return [Block(e.path << 2 | k, k, text, linked, k == ARTICLE and e.tag in HEADINGS) for k, (e, text, linked) in zip(kinds, found)]


@dataclass
class Slot:
    """One place of a wrapper. ``text`` is the digest of its constant text, or none for a text slot and for text that articles may share."""

    kind: int
    pages: int
    text: int | None
    size: int
    linked: int


@dataclass
class Wrapper:
    """Slots by path in their order; ``repeats`` are the first and last places of repeated groups. Slots on fewer pages are optional."""

    pages: int = 0
    slots: dict[int, Slot] = field(default_factory=dict)
    repeats: list[tuple[int, int]] = field(default_factory=list)

    def written(self) -> str:
        return json.dumps([self.pages, [[p, s.kind, s.pages, s.text, s.size, s.linked] for p, s in self.slots.items()], self.repeats])

    @staticmethod
    def read(text: str) -> Wrapper:
        pages, slots, repeats = json.loads(text)
        return Wrapper(pages, {p: Slot(*rest) for p, *rest in slots}, [tuple(r) for r in repeats])

    def only(self, paths: Iterable[int]) -> Wrapper:
        """The wrapper with no other slots than those of ``paths``."""
        wanted = set(paths)
        kept = [k for k, path in enumerate(self.slots) if path in wanted]
        repeats = ((bisect_left(kept, start), bisect_right(kept, end) - 1) for start, end in self.repeats)
        return Wrapper(self.pages, {p: s for p, s in self.slots.items() if p in wanted}, [(a, b) for a, b in repeats if a <= b])


def joined_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def page_wrapper(page: list[Block]) -> Wrapper:
    """A single page as a wrapper: whatever lies between two blocks of the same path is one repeated group."""
    wrapper = Wrapper(pages=1)
    place: dict[int, int] = {}
    repeats = []
    for block in page:
        text = None if block.fixed else xxhash.xxh64_intdigest(block.text.encode("utf-8", "surrogatepass"))
        slot = wrapper.slots.get(block.path)
        if slot is None:
            place[block.path] = len(place)
            wrapper.slots[block.path] = Slot(block.kind, 1, text, len(block.text), block.linked)
        else:
            repeats.append((place[block.path], len(place) - 1))
            slot.text = text if slot.text == text else None
            slot.size += len(block.text)
            slot.linked += block.linked
    wrapper.repeats = joined_ranges(repeats)
    return wrapper


def content_digest(page: list[Block]) -> int:
    """A number for the texts of a page that may be main text, and where they stand."""
    digest = xxhash.xxh64()
    for block in page:
        if block.kind:
            digest.update(f"{block.path} {len(block.text)} {block.text}".encode("utf-8", "surrogatepass"))
    return digest.intdigest() >> 1


def align(left: Wrapper, right: Wrapper) -> Wrapper:
    """The wrapper that matches whatever either one does."""
    places = {path: k for k, path in enumerate(left.slots)}
    added: dict[int, list[int]] = {}
    crossed: list[tuple[int, int]] = []
    last = -1
    for path in right.slots:
        place = places.get(path)
        if place is None:
            added.setdefault(last, []).append(path)
            continue
        if place < last:
            crossed.append((place, last))
        last = max(last, place)
    order = list(added.get(-1, ()))
    for place, path in enumerate(left.slots):
        order += [path, *added.get(place, ())]
    at = {path: k for k, path in enumerate(order)}

    def moved(paths: list[int], ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        for start, end in ranges:
            now = [at[path] for path in paths[start : end + 1]]
            yield min(now), max(now)

    ours, theirs = list(left.slots), list(right.slots)
    repeats = [*moved(ours, left.repeats), *moved(theirs, right.repeats), *moved(ours, joined_ranges(crossed))]
    slots = {path: _either(left.slots.get(path), right.slots.get(path)) for path in order}
    return Wrapper(left.pages + right.pages, slots, joined_ranges(repeats))


def _either(a: Slot | None, b: Slot | None) -> Slot:
    if a is None or b is None:
        return a or b
    return Slot(a.kind, a.pages + b.pages, a.text if a.text == b.text else None, a.size + b.size, a.linked + b.linked)


def template_paths(wrapper: Wrapper) -> list[int]:
    """The paths of the slots that never hold a page's main text: those with a constant text, and lists of links."""

    def is_template(slot: Slot) -> bool:
        constant = slot.text is not None and slot.pages >= max(TEMPLATE_PAGES, wrapper.pages / 2)
        return constant or (slot.kind == PLAIN and slot.linked * 2 > slot.size)

    return [path for path, slot in wrapper.slots.items() if is_template(slot)]


def main_text(html: str | None, common: Iterable[int], template: Iterable[int]) -> str:
    """The main text of a page, given the paths that its host's wrapper knows and those of them that are template."""
    common, template = set(common), set(template)

    def is_content(block: Block) -> bool:
        if block.path in common:
            return block.path not in template
        return block.kind == ARTICLE or (block.kind == PLAIN and block.linked * 2 <= len(block.text))

    return "\n".join(block.text for block in blocks(html) if is_content(block))


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _rows(held: dict[str, Wrapper]) -> pd.DataFrame:
    return pd.DataFrame({"host": list(held), "wrapper": [w.written() for w in held.values()]}, dtype=object)


def wrappers(pages: DataFrame) -> DataFrame:
    """``host, common, wrapper`` for the hosts of ``pages`` (``url, html``) with repeated blocks: the paths on half of its pages, and the wrapper as JSON."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[tuple[str, int]] = set()
        for batch in batches:
            rows = []
            for name, html in zip(batch["host"], batch["html"]):
                page = blocks(html)
                content = content_digest(page)
                if (name, content) not in seen:
                    seen.add((name, content))
                    wrapper = page_wrapper([block for block in page if block.kind])
                    rows.append((name, content, list(wrapper.slots), wrapper.written()))
            if len(seen) >= TASK_CONTENTS:
                seen.clear()
            yield pd.DataFrame(rows, columns=["host", "content", "paths", "wrapper"])

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, wrapper = None, Wrapper()
        for batch in batches:
            for name, text in zip(batch["host"], batch["wrapper"]):
                if name != current and current is not None:
                    yield _rows({current: wrapper})
                    wrapper = Wrapper()
                current, wrapper = name, align(wrapper, Wrapper.read(text))
        if current is not None:
            yield _rows({current: wrapper})

    @F.pandas_udf("string")
    def restricted(found: pd.Series, common: pd.Series) -> pd.Series:
        return pd.Series([Wrapper.read(text).only(paths).written() for text, paths in zip(found, common)], dtype=object)

    schema = "host string, wrapper string"
    found = pages.select(host(F.col("url")).alias("host"), "html").mapInPandas(infer, "host string, content long, paths array<long>, wrapper string")
    different = stored(found.dropDuplicates(["host", "content"]), "page-wrappers")
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = different.select("host", F.explode("paths").alias("path")).groupBy("host", "path").agg(F.count(F.lit(1)).alias("on"))
    often = F.col("on") >= F.greatest(F.lit(TEMPLATE_PAGES), F.col("pages") / 2)
    common = stored(counts.join(sizes, "host").where(often).groupBy("host").agg(F.collect_list("path").alias("common")), "common-paths")

    parts = different.join(common, "host").select("host", restricted("wrapper", "common").alias("wrapper")).sortWithinPartitions("host")
    parts = parts.mapInPandas(combine, schema).withColumn("part", F.spark_partition_id() % PARTS)
    parts = parts.repartition("host", "part").sortWithinPartitions("host").select("host", "wrapper").mapInPandas(combine, schema)
    whole = parts.repartition("host").sortWithinPartitions("host").mapInPandas(combine, schema)
    return whole.join(common, "host").select("host", "common", "wrapper")


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html`` and others) with their main text as the last column, ``text``."""

    @F.pandas_udf("array<long>")
    def chosen(found: pd.Series) -> pd.Series:
        return found.map(lambda text: template_paths(Wrapper.read(text)))

    @F.pandas_udf("string")
    def read(pages_html: pd.Series, common: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series(list(map(main_text, pages_html, common, template)), dtype=object)

    hosts = stored(wrappers(pages).select("host", "common", chosen("wrapper").alias("template")), "host-templates")
    matched = pages.alias("p").join(hosts.alias("h"), host(F.col("p.url")) == F.col("h.host"), "left")
    none = F.array().cast("array<long>")
    text = read("p.html", F.coalesce("h.common", none), F.coalesce("h.template", none))
    return matched.select("p.*", text.alias(spare_name(pages, "text")))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_texts(landing(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
