"""The main text of web pages, found by what a host's pages have in common.

The pages of a host come from few templates.  Their token streams are aligned one
after another with an expression for all pages so far, which has no unions
(``<h1>#</h1>(<p>#</p>)+``): a token that some pages lack becomes optional, tokens
that come again or in another order become a repeated group, and text that
differs becomes a slot (#).  What such a wrapper learns about a slot over all
pages (whether its text ever changes, how much of it is links, in what elements it
stands) decides whether it is main text.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestat.llm.batches import append_columns, small_batches, texts
from lodestat.session import work_dir
from lodestat.sources.tables import read_table, write_and_reload

# Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element on the left ends where one of those on the right begins.
ENDED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr tbody tfoot", "td": "td th tr", "th": "td th tr", "option": "option optgroup"}

# Elements, and words of classes, ids and roles, that never hold main text.
SIDE_ELEMENTS = frozenset("aside button canvas dialog fieldset footer form head iframe input label menu nav noscript object "
                          "select svg template textarea".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertisements adverts advertising alert breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices notification pager "
    "pagination popup promo promotion promotions recommendations recommended related replies reply respond share sharing "
    "sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split())
HEADER_WORDS = frozenset("banner header masthead topbar".split())    # outside of the main text
# "with-sidebar" says something about an element's surroundings.
ABOUT_OTHERS = frozenset("has have no not with without".split())
MAIN_ELEMENTS = ("article", "main")
ASIDE, NO_TEXT = -1, 9

MAX_DEPTH = 60             # deeper elements count as part of the one around them
MAX_KEYS = 64              # differently named elements of one parent; further ones go by their tag alone
HELD_WRAPPERS = 500        # in a task's memory; more are handed on early
TEMPLATE_PAGES = 3         # differently titled pages that must agree on a text before it is the template's
BROADCAST_BYTES = 64 << 20

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)\b[^>]*>(?P<inside>.*?)(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | <[/!?][^>]*>""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=\s|/|$)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def element_key(tag: str, attributes: str) -> str:
    """How an element is told from others: its tag, class, id and role, without
    digits.  The name of an element out of sight is "!"."""
    names = []
    for name, value in NAMES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return f"{tag}.!"
        if name in ("class", "id", "role"):
            names += re.sub(r"[\d/]+", "", value).split()
    return ".".join([tag, *sorted(set(names))])


def blocks(page: str) -> Iterator[tuple[list[str], str | None, int]]:
    """(path, text, characters in links) of a page's blocks of text in order, and
    (path, None, 0) where an element begins.  The path names the elements around,
    and is only valid until the next step."""
    path: list[str] = []
    tags: list[str] = []
    held: list[tuple[str, bool]] = []
    link_depth = beyond = position = 0

    def block() -> Iterator[tuple[list[str], str | None, int]]:
        if held:
            text = " ".join(html.unescape("".join(t for t, _ in held)).split())
            if text:
                yield path, text, len("".join(t for t, linked in held if linked).strip())
            held.clear()

    for token in TOKEN.finditer(page):
        if token.start() > position:
            held.append((page[position:token.start()], link_depth > 0))
        position = token.end()
        if token["raw"]:
            if token["raw"].lower() == "title" and "body" not in tags:
                yield from block()
                yield ["title"], " ".join(html.unescape(token["inside"]).split()), 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                held.append((" ", False))
            elif tag == "a":
                link_depth = 0 if token["end"] else len(path) + 1
            continue
        yield from block()
        if token["end"]:
            if beyond:
                beyond -= 1
            elif tag in tags:
                at = len(tags) - 1 - tags[::-1].index(tag)
                del path[at:], tags[at:]
                link_depth = link_depth if link_depth <= len(path) + 1 else 0
            continue
        if tag in EMPTY:
            continue
        while tags and (tags[-1] == "p" or tag in ENDED_BY.get(tags[-1], "").split()):
            path.pop(), tags.pop()
        if len(path) >= MAX_DEPTH:
            beyond += 1
            continue
        path.append(element_key(tag, token["attributes"]))
        tags.append(tag)
        yield path, None, 0
    held.append((page[position:], link_depth > 0))
    yield from block()


class Wrapper:
    """An expression for pages aligned so far, as a tree of named elements.

    ``steps`` holds which element was met behind which: elements that can follow
    each other in both directions, or themselves, are one repeated group.
    """

    def __init__(self, known: dict | None = None):
        known = known or {}
        self.met: int = known.get("met", 0)              # times the element was met
        self.within: int = known.get("within", 0)        # times its parent held it
        self.chars: int = known.get("chars", 0)
        self.linked: int = known.get("linked", 0)
        self.text: str | None = known.get("text")        # digest of the only text met, "" if there are more
        self.titles: set[str] = set(known.get("titles", ()))   # of pages with the text; TEMPLATE_PAGES at most
        self.steps: set[tuple[str, str]] = {tuple(s) for s in known.get("steps", ())}
        self.inside: dict[str, Wrapper] = {k: Wrapper(v) for k, v in known.get("inside", {}).items()}

    def to_dict(self) -> dict:
        return {"met": self.met, "within": self.within, "chars": self.chars, "linked": self.linked, "text": self.text,
                "titles": sorted(self.titles), "steps": sorted(self.steps), "inside": {k: w.to_dict() for k, w in self.inside.items()}}

    def child(self, key: str) -> tuple[str, Wrapper]:
        if key not in self.inside and len(self.inside) >= MAX_KEYS:
            key = key.partition(".")[0]
        return key, self.inside.setdefault(key, Wrapper())

    def see(self, text: str, titles: set[str]) -> None:
        if self.text is None or self.text == text:
            self.text = text
            self.titles = set(sorted(self.titles | titles)[:TEMPLATE_PAGES])
        else:
            self.text, self.titles = "", set()

    def align(self, page: str) -> None:
        """Take in one more page."""
        self.met += 1
        title = ""
        around: list[tuple[Wrapper, dict]] = [(self, {"last": "", "met": set()})]
        for path, text, linked in blocks(page):
            if path == ["title"]:
                title = xxhash.xxh64_hexdigest(text)
                continue
            if text is None:
                del around[len(path):]
                parent, state = around[-1]
                key, element = parent.child(path[-1])
                parent.steps.add((state["last"], key))
                state["last"] = key
                element.met += 1
                if key not in state["met"]:
                    element.within += 1
                    state["met"].add(key)
                around.append((element, {"last": "", "met": set()}))
                continue
            del around[len(path) + 1:]
            element = around[-1][0]
            element.chars += len(text)
            element.linked += min(linked, len(text))
            element.see(xxhash.xxh64_hexdigest(text), {title})

    def merge(self, other: Wrapper) -> None:
        """Take in the pages of another wrapper."""
        for name in ("met", "within", "chars", "linked"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        if other.text is not None:
            self.see(other.text, other.titles)
        renamed = {"": ""}
        for key, element in other.inside.items():
            renamed[key], own = self.child(key)
            own.merge(element)
        self.steps |= {(renamed[a], renamed[b]) for a, b in other.steps}

    def groups(self) -> list[list[str]]:
        """The elements in order; those of a repeated group together."""
        after: dict[str, set[str]] = {k: {b for a, b in self.steps if a == k} for k in self.inside}
        for k in after:
            for held in after.values():
                if k in held:
                    held |= after[k]
        left, out = sorted(self.inside), []
        while left:
            first = next(k for k in left if all(k in after[o] and o in after[k] or k not in after[o] for o in left if o != k))
            group = [k for k in left if k == first or k in after[first] and first in after[k]]
            out.append(group)
            left = [k for k in left if k not in group]
        return out

    def expression(self) -> str:
        """The wrapper as text: # is a slot, ? follows what may be missing and +
        what may come again."""
        text = "" if self.text is None else "#"
        for group in self.groups():
            again = len(group) > 1 or (group[0], group[0]) in self.steps
            inner = ""
            for key in group:
                element = self.inside[key]
                one = f"<{key}>{element.expression()}</{key.partition('.')[0]}>"
                inner += one if element.within == self.met else f"({one})?"
            text += f"({inner})+" if again else inner
        return text

    def places(self, path: str = "", rank: int = len(MAIN_ELEMENTS)) -> Iterator[tuple[str, int]]:
        """(path, rank) of every element; the best rank of a page is its main
        text.  Ranks go by what stands around a slot: an article, the page's main
        part, or neither, where text of links and of the template does not count.
        ASIDE is for an element with all that is in it."""
        main = rank < len(MAIN_ELEMENTS) or 2 * self.linked < self.chars and len(self.titles) < TEMPLATE_PAGES
        yield path, rank if main else NO_TEXT
        for key, element in self.inside.items():
            if is_aside(key, rank < len(MAIN_ELEMENTS)):
                yield f"{path}/{key}", ASIDE
            else:
                tag, *names = key.split(".")
                yield from element.places(f"{path}/{key}", min([rank, *(i for i, m in enumerate(MAIN_ELEMENTS) if m == tag or m in names)]))


def is_aside(key: str, within_main: bool) -> bool:
    """Whether an element of that name stands beside the main text."""
    tag, *names = key.split(".")
    if tag in SIDE_ELEMENTS or "!" in names or tag == "header" and not within_main:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name in names:
        words = [w.lower() for w in WORD.findall(name)]
        # "comments-open" says nothing against an article, "comment" does.
        if words and words[0] not in ABOUT_OTHERS and (tag != "article" or len(words) == 1):
            if not SIDE_WORDS.isdisjoint(words) or not within_main and not HEADER_WORDS.isdisjoint(words):
                return True
    return False


def main_text(page: str, places: dict[str, int]) -> str:
    """The blocks of best rank, two line ends between them."""
    ranks: dict[tuple[str, ...], int] = {}

    def rank(path: tuple[str, ...]) -> int:
        at = ""
        for key in path:
            at = f"{at}/{key}" if f"{at}/{key}" in places else f"{at}/{key.partition('.')[0]}"
            if places.get(at, ASIDE) == ASIDE:
                return NO_TEXT
        return places[at]

    found = []
    for path, text, _ in blocks(page):
        if text and path != ["title"]:
            if (key := tuple(path)) not in ranks:
                ranks[key] = rank(key)
            found.append((ranks[key], text))
    best = min((r for r, _ in found), default=NO_TEXT)
    return "\n\n".join(t for r, t in found if r == best < NO_TEXT)


def host_of(url: str) -> Column:
    """The host of a URL, "" where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, n_pages, wrapper, places) for every host of ``pages`` (host, html):
    the expression of its pages, and the rank of each element as JSON.

    Tasks align their own pages, then the few wrappers that they made of a host
    are merged, so a host with very many pages is no single task's work.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), texts(batch, "html")):
                held.setdefault(host, Wrapper()).align(page)
            if len(held) > HELD_WRAPPERS:
                yield packed(held)
                held = {}
        yield packed(held)

    def packed(held: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array([json.dumps(w.to_dict()) for w in held.values()], pa.string())],
                                          names=["host", "wrapper"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, merged = None, Wrapper()
        for batch in batches:
            for host, part in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
                if host != last and last is not None:
                    yield finished(last, merged)
                    merged = Wrapper()
                last = host
                merged.merge(Wrapper(json.loads(part)))
        if last is not None:
            yield finished(last, merged)

    def finished(host: str, merged: Wrapper) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"host": host, "n_pages": merged.met, "wrapper": merged.expression(),
                                            "places": json.dumps(dict(merged.places()))}])

    aligned = small_batches(pages).select("host", "html").mapInArrow(align, "host string, wrapper string")
    return aligned.repartition("host").sortWithinPartitions("host").mapInArrow(
        merge, "host string, n_pages long, wrapper string, places string")


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of their HTML.

    Blocks stand in page order, two line ends between them; white space within a
    block is one space, and character references are decoded.  A page without main
    text, an empty or a null one has an empty text.  Pages without a host in their
    URL count as one host's.  Repeated rows return as often as they occur; other
    columns pass through, except ``text``, which is replaced.
    """
    spark = pages.sparkSession
    named = pages.withColumn("_host", host_of(url_column))
    wrappers = write_and_reload(infer_wrappers(named.select(F.col("_host").alias("host"), F.col(html_column).alias("html"))),
                                work_dir(spark, "page_text")).select(F.col("host").alias("_host"), F.col("places").alias("_places"))
    size = wrappers.agg(F.sum(F.octet_length("_places") + F.octet_length("_host"))).first()[0] or 0
    joined = named.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "_host").drop("_host")
    joined = joined.withColumn("text", F.col(html_column)).drop(*({html_column} - {"text"}))
    known: dict[str, dict[str, int]] = {}

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for page, places in zip(texts(batch, "text"), batch.column("_places").to_pylist()):
            if places not in known:
                if len(known) >= HELD_WRAPPERS:
                    known.clear()
                known[places] = json.loads(places)
            found.append(main_text(page, known[places]))
        return [pa.array(found, pa.string()), pa.nulls(len(found), pa.string())]

    kept = [c for c in pages.columns if c not in (html_column, "text")]
    return append_columns(joined, "text string, _places string", compute).select(*[f"`{c}`" for c in kept], "text")


def run_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
