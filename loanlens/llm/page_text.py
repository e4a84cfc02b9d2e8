"""The main text of web pages, found through the template that pages of a host share.

The pages of one host come from one template. Its tokens are container elements, told apart by
the elements around them, and the texts in them. A token's occurrence vector says how often each
page has it, and tokens with equal vectors form an equivalence class. A text belongs to the
template if others share its vector and its class nests in the class of its element: it is there
on nearly all pages that have the element. All other text fills the slots that the template
leaves open, and each page's main text is what stands in them, without menus, notices, adverts
and comments. Template text that is a heading, or stands among text that changes, is part of
what it introduces and stays.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage

# Comments, elements whose content is no text, tags (also one that the page's end cuts off).
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|\Z)", re.S | re.I)
CONTAINERS = {"main", "article", "section", "div", "nav", "aside", "header", "footer", "form", "table", "dialog", "menu", "figure"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OTHER_TAGS = {"nav", "aside", "footer", "dialog", "menu"}
# Words that say what an element holds instead of main text, and words that add nothing to them.
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertisements advertising banner banners sponsor sponsored promo promos promotion cookie cookies consent gdpr notice "
    "notices popup modal nav navbar navigation menu menus breadcrumb breadcrumbs sidebar footer masthead comment comments reply replies disqus share sharing "
    "social related recommended newsletter subscribe subscription signup login search pagination pager".split())
PLAIN_WORDS = set(
    "0 a b bar block bottom box btn buttons container content form global group header inner item items left link links list main more outer panel part post posts "
    "primary right secondary section site the thread top widget wrap wrapper".split())
NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead"
    r"|comments?|replies|disqus|share|social|related|recommended|newsletter|subscribe|signup|login|search|pagination)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
SPACE = re.compile(r"[ \t\n\r\f\v]+")

LEAST_PAGES = 3  # pages that a text must be on to count as part of the template
ELEMENT_SHARE = 0.1  # of a host's pages, for an element of the template
TEXT_SHARE = 0.9  # of the pages with its element, for a text of the template: some pages are damaged
MAIN_SHARE = 0.1  # of a page's text, for text to be the main text although other elements hold more

MOST_DOUBTS = 8  # elements around a text whose names say that it is no main text, before they are believed

TOKENS = "host string, place long, named boolean, doubts array<long>, text long, vector decimal(38,0), pages long, characters long"


class Place(NamedTuple):
    """Where an element stands. ``key`` is a digest of the elements around it and itself,
    ``named`` whether it is in an article or main element and in no element inside that one
    whose name says otherwise, and ``doubts`` has the keys of all elements with such names."""

    key: int = 0
    named: bool = False
    doubts: tuple[int, ...] = ()
    other: bool = False  # in an element that never holds main text


class Block(NamedTuple):
    text: str
    element: int  # its number on the page
    heading: bool


def host_of(url: Column) -> Column:
    """The host in lower case, without a port; empty for a null or relative address."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def says_other(names: str) -> bool:
    """Whether a class, id or role is made up of words for something else than main text, as in
    "comment-list". A name with other words in it, as "social-history", says nothing."""
    words = (set(re.split(r"[-_]+|(?<=[a-z])(?=[A-Z])|(?<=[a-zA-Z])(?=[0-9])", re.sub("[0-9]+", "0", name))) - {""} for name in names.split())
    return any(lower & OTHER_WORDS and lower <= OTHER_WORDS | PLAIN_WORDS for lower in ({x.lower() for x in w} for w in words))


def inside(around: Place, name: str, attributes: str) -> Place:
    """The place of an element in ``around``."""
    if around.other:
        return around
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)) if attributes else ""
    doubtful = name == "form" or says_other(names)
    label = f"{name}?{re.sub('[0-9]+', '0', names)}" if doubtful else name
    key = xxhash.xxh3_64_intdigest(f"{around.key} {label}") // 2
    if name in OTHER_TAGS or (name == "header" and not around.named) or len(around.doubts) == MOST_DOUBTS:
        return Place(key, other=True)
    return Place(key, name in ("article", "main") or (around.named and not doubtful), (*around.doubts, key) if doubtful else around.doubts)


def parse(page: str) -> tuple[list[Block], list[Place], list[int]]:
    """The page's blocks of text in order, the places of its container elements and the element
    around each of them. Element 0 is the page itself."""
    found, places, around = [], [Place()], [0]
    stack: list[tuple[str, int]] = [("", 0)]
    opened: dict[str, int] = defaultdict(int)
    at, parts, heading = 0, [], False

    def end_block() -> None:
        if parts and not places[stack[-1][1]].other and not (text := "".join(parts)).isspace():
            found.append(Block(text, stack[-1][1], heading))
        parts.clear()

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE:
            continue
        end_block()
        heading = name in HEADINGS and not tag[2]
        if name not in CONTAINERS:
            continue
        if not tag[2]:
            places.append(inside(places[stack[-1][1]], name, tag[4]))
            around.append(stack[-1][1])
            stack.append((name, len(places) - 1))
            opened[name] += 1
        elif opened[name]:
            closed = ""
            while closed != name:
                closed = stack.pop()[0]
                opened[closed] -= 1
    parts.append(page[at:])
    end_block()
    return found, places, around


def text_token(place: Place, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{place.key} {text.strip()}") // 2 or 1


def count_tokens(pages: DataFrame) -> DataFrame:
    """``host, place, named, doubts, text, vector, pages, characters`` for every place of a host
    (``text`` is 0) and every text in it. Place 0 is on all of a host's pages. A token's
    occurrence vector is told by the sum of a random number for each page, times how often the
    page has it: only equal vectors have equal sums."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                found, places, _ = parse(page or "")
                number = xxhash.xxh3_64_intdigest(page or "") >> 24
                own: dict[tuple[Place, int], list[int]] = defaultdict(lambda: [0, 0])
                for place in places:
                    own[place, 0][0] += not place.other
                for text, element, _ in found:
                    place, length = places[element], len(text.strip())
                    own[place, 0][1] += length
                    token = own[place, text_token(place, text)]
                    token[0] += 1
                    token[1] += length
                for (place, token), (times, characters) in own.items():
                    if times:
                        total = sums[host, place.key, place.named, place.doubts, token]
                        total[0] += times * number
                        total[1] += 1
                        total[2] += characters
            rows = [(*key, *value) for key, value in sums.items()]
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.list_(pa.int64()), pa.int64(), pa.decimal128(38), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)],
                ["host", "place", "named", "doubts", "text", "vector", "pages", "characters"])

    sums = [F.sum(c).alias(c) for c in ("vector", "pages", "characters")]
    return pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        count, TOKENS).groupBy("host", "place", "text").agg(
        F.first("named").alias("named"), F.first("doubts").alias("doubts"), *sums)


def templates(tokens: DataFrame) -> DataFrame:
    """``host, template``: the elements and texts of each host's template. As each is on a
    fixed share of the pages, a template is no larger than a few pages, whatever the host has."""
    tokens = cut_lineage(tokens.where((F.col("text") == 0) | (F.col("pages") >= LEAST_PAGES)))
    elements = tokens.where("text = 0")
    every = elements.where("place = 0").select("host", F.col("pages").alias("every"))
    elements = elements.join(every, "host").where(F.col("pages") >= ELEMENT_SHARE * F.col("every")).drop("every")
    # A class of one token may as well be a text that many pages happen to have.
    classes = tokens.groupBy("host", "vector").agg(F.count("*").alias("tokens")).where("tokens > 1").drop("tokens")
    having = elements.select("host", "place", F.col("pages").alias("having"))
    texts = tokens.where("text != 0").join(classes, ["host", "vector"]).join(having, ["host", "place"]).where(
        F.col("pages") >= TEXT_SHARE * F.col("having"))
    columns = ["place", "named", "doubts", "text", "characters"]
    return elements.select("host", *columns).union(texts.select("host", *columns)).groupBy("host").agg(
        F.collect_list(F.struct(*columns)).alias("template"))


def main_slots(lengths: dict[Place, int], trusted: frozenset[int] = frozenset(), any_element: bool = False) -> tuple[frozenset[int], bool]:
    """Which elements hold main text although their names say otherwise, and whether only
    article and main elements count. ``lengths`` has the characters in each place.

    Names are believed as long as they leave some main text. If not, the element with the
    fewest such names around it holds the main text: an article or main element, or any
    other with ``any_element``."""
    named = {place: n for place, n in lengths.items() if n and place.named}
    for group in (named, lengths):
        plain = sum(n for place, n in group.items() if trusted.issuperset(place.doubts))
        if plain and plain >= MAIN_SHARE * sum(group.values()):
            return trusted, group is named
    rest = named or (lengths if any_element else {})
    if not any(rest.values()):
        return trusted, False
    best = min((place for place in rest if rest[place]), key=lambda place: (len(trusted.symmetric_difference(place.doubts) - trusted), -rest[place], place.key))
    return trusted.union(best.doubts), bool(named)


def in_slots(place: Place, trusted: frozenset[int], named: bool) -> bool:
    return trusted.issuperset(place.doubts) and (place.named or not named)


def opened(template: list[dict]) -> tuple[frozenset[int], frozenset[int]]:
    """The elements that hold a host's main text although their names say otherwise, and the
    texts that its template repeats. If those are all the main text there is, as on a host
    with copies of one page, they are no template."""
    place = lambda x: Place(x["place"], x["named"], tuple(x["doubts"]))
    lengths = {place(x): x["characters"] for x in template if not x["text"]}
    trusted, named = main_slots(lengths, any_element=True)
    left = sum((-1 if x["text"] else 1) * x["characters"] for x in template if in_slots(place(x), trusted, named))
    return trusted, frozenset(x["text"] for x in template if x["text"]) if left > 0 else frozenset()


def open_blocks(page: str, repeated: frozenset[int]) -> list[tuple[str, Place]]:
    """The page's blocks of text without those of the template. Headings stay, and so does
    template text in an element with text that changes, or with such text before and after it."""
    found, places, around = parse(page)
    fixed = [not heading and text_token(places[element], text) in repeated for text, element, heading in found] if repeated else []
    if not any(fixed):
        return [(text, places[element]) for text, element, _ in found]
    # Of each element: whether text directly in it changes, and where such text begins and ends in all of it.
    direct, first, last = set(), [len(found)] * len(places), [-1] * len(places)
    for i, (_, element, heading) in enumerate(found):
        if not fixed[i] and not heading:
            direct.add(element)
            first[element], last[element] = min(first[element], i), i
    for element in range(len(places) - 1, 0, -1):
        outer = around[element]
        first[outer], last[outer] = min(first[outer], first[element]), max(last[outer], last[element])

    def stays(i: int, element: int) -> bool:
        scope = element if last[element] >= 0 else around[element]
        return not fixed[i] or element in direct or first[scope] < i < last[scope]

    return [(text, places[element]) for i, (text, element, _) in enumerate(found) if stays(i, element)]


def text_of(page: str, trusted: frozenset[int], repeated: frozenset[int]) -> str:
    """The text in all open slots, in page order."""
    found = open_blocks(page, repeated)
    lengths: dict[Place, int] = defaultdict(int)
    for text, place in found:
        lengths[place] += len(text.strip())
    slots = main_slots(lengths, trusted)
    kept = {place for place in lengths if in_slots(place, *slots)}
    return SPACE.sub(" ", " ".join(html.unescape(text) if "&" in text else text for text, place in found if place in kept)).strip(" ")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by one space. A null or empty page, or one without main
    text, has an empty text. Text that a host repeats in the same place of nearly all pages is
    left out. Pages whose address is null or has no host share one template. Other columns are
    ignored."""
    found = cut_lineage(templates(count_tokens(pages)))
    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(found, "host", "left")

    @F.arrow_udf("string")
    def extract(html_column: pa.Array, host_column: pa.Array, template_column: pa.Array) -> pa.Array:
        hosts, texts = {}, []
        for page, host, template in zip(html_column, host_column.to_pylist(), template_column):
            if host not in hosts:
                hosts[host] = opened(template.as_py() or [])
            texts.append(text_of(page.as_py() or "", *hosts[host]))
        return pa.array(texts, pa.string())

    return joined.select("page_id", "url", extract("html", "host", "template").alias("text"))
