"""Main text of web pages, found through the template that pages of a host share.

Each place in a page's markup, the chain of its containers, has an occurrence
vector: how often it occurs in each page of the host. Places with equal vectors
form an equivalence class. The classes found in at least half of a host's pages
nest into its template. The innermost place that occurs once a page and holds
most of the running text lies in the article, which reaches up to the enclosing
main or article element, or as far as text that differs between pages stands
beside it. The vectors are compared by a sum of hashes, so a host's pages are
never gathered. Text that never changes belongs to the template, also within the
article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cairn.llm.url_filter import host
from cairn.session import materialize
from cairn.sources.tables import load

#: The search for the article starts at the innermost place with this share of a host's running text, in percent.
MAIN_PERCENT = 80
#: From so many pages of a host on, text that is the same on all of them belongs to the template.
LEAST_PAGES = 4
#: Templates are broadcast up to this many hosts, a few MB; beyond, pages and templates are joined by a shuffle.
BROADCAST_HOSTS = 20_000

#: The rest of a tag up to its end; a quoted value may hold any character.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|textarea|iframe|svg|math|title|select)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?=[\s/>]){_ATTRIBUTES})>",
    re.S | re.I,
)
#: Elements that make up a place in the template.
_CONTAINERS = frozenset(
    "html head body main article section div header footer nav aside form ul ol dl table tbody thead tr td th "
    "figure details dialog menu fieldset blockquote button".split()
)
#: Further elements that begin and end a block of text.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption caption summary legend option".split())
_ASIDE = frozenset("head nav aside footer header form dialog menu button fieldset".split())
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|header|masthead|footer|cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup|login|search"
    r"|comments?|discussions?|replies|disqus|respond|share|sharing|social|related|recommended)(?:$|[\s_-])"
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGITS = re.compile(r"\d+")


def blocks(html: str) -> tuple[list[tuple[str, str]], dict[str, int]]:
    """Blocks of text in page order, each with its place, and how often each place occurs.

    The place of text under elements for menus, headers, footers, sidebars and
    forms is ``-``. A container that is only named like surroundings has ``~`` before
    its part of the place. Unclosed elements end with the one around them.
    """
    stack: list[tuple[str, str, bool]] = []
    found: list[tuple[str, str]] = []
    places = {"": 1}
    pending: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(pending)).split())
        pending.clear()
        if text:
            _, place, aside = stack[-1] if stack else ("", "", False)
            found.append(("-" if aside else place, text))

    at = 0
    for tag in _TAG.finditer(html):
        pending.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in _BLOCKS:
            flush()
        elif name == "br":
            pending.append(" ")
        elif name in _CONTAINERS:
            flush()
            if tag[2]:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
                if depth is not None:
                    del stack[depth:]
            elif not tag[4].endswith("/"):
                names = " ".join("".join(m) for m in _NAMES.findall(tag[4])).lower()
                _, place, aside = stack[-1] if stack else ("", "", False)
                inside = any(n in ("article", "main") for n, _, _ in stack)
                titled = inside and name == "header"
                aside = aside or (name in _ASIDE and not titled)
                named = name not in ("html", "body", "main", "article") and _ASIDE_NAME.search(names)
                place = f"{place}/{'~' if named else ''}{name}" + (f".{_DIGITS.sub('', names).replace(' ', '.').replace('/', '')}" if names else "")
                stack.append((name, place, aside))
                places[place] = places.get(place, 0) + 1
    pending.append(html[at:])
    flush()
    return found, places


def _around(place: str) -> Iterator[str]:
    """The place and all that enclose it, innermost first."""
    while place:
        yield place
        place = place.rpartition("/")[0]
    yield ""


def _is_named(place: str) -> bool:
    """Whether the innermost container is named like surroundings."""
    return place.rpartition("/")[2].startswith("~")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of each page. Text counts up to the first container named like surroundings, for that one too.

    ``beside`` stands for the text that the enclosing place has outside of this one.
    """
    for batch in batches:
        rows = []
        for page, site, html in zip(*(c.to_pylist() for c in batch.columns)):
            found, places = blocks(html or "")
            chars, prints = dict.fromkeys(places, 0), dict.fromkeys(places, 0)
            for place, text in found:
                if place != "-":
                    mark = xxh3_64_intdigest(text) >> 24
                    for p in _around(place):
                        chars[p] += len(text)
                        prints[p] += mark
                        if _is_named(p):
                            break
            for p, n in places.items():
                beside = prints[p.rpartition("/")[0]] - (0 if _is_named(p) or not p else prints[p])
                rows.append((site, p, n, chars[p], xxh3_64_intdigest(f"{page}:{n}") >> 24, beside, prints[p]))
        columns = zip(*rows) if rows else [[]] * 7
        kinds = [pa.string(), pa.string(), *[pa.int64()] * 5]
        names = ["host", "place", "n", "chars", "name", "beside", "own"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _hidden(place: str, opened: str) -> bool:
    """Whether a container named like surroundings is around ``place`` that is not also around ``opened``."""
    return "/~" in place and any(_is_named(p) and not f"{opened}/".startswith(f"{p}/") for p in _around(place))


def article_place(places: list[dict]) -> tuple[str, str]:
    """The place that holds the whole article, from a host's common places, and the innermost misleading name around text of it.

    Each has ``place``, ``chars``, ``once`` if it never occurs twice in a page, and
    ``fixed`` if the text beside it is the same on all pages. A name does not make
    surroundings of a container with most of the text, unless an article or main
    element apart from it holds text of its own.
    """
    chars = {p["place"]: p["chars"] for p in places}
    named = [p for p in chars if _is_named(p)]
    whole = chars.get("", 0) + sum(chars[p] for p in named)
    bodies = [p for p in chars if re.match("main|article", p.rpartition("/")[2]) and chars[p] * 100 >= whole * (100 - MAIN_PERCENT)]

    def holds_article(place: str) -> bool:
        held = sum(chars[p] for p in named if f"{p}/".startswith(f"{place}/"))
        apart = (b for b in bodies if not f"{b}/".startswith(f"{place}/") and not place.startswith(f"{b}/"))
        return 2 * held > whole and not any(apart)

    opened = max(filter(holds_article, named), key=len, default="")
    for place in filter(_is_named, _around(opened)):
        for p in _around(place.rpartition("/")[0]):
            chars[p] = chars.get(p, 0) + chars[place]
            if _is_named(p):
                break

    once = {p["place"] for p in places if p["once"] and not _hidden(p["place"], opened)}
    large = [p for p in once if chars[p] * 100 >= chars[""] * MAIN_PERCENT]
    slot = max(large, key=lambda p: (p.count("/"), chars[p], p), default="")
    around = list(_around(slot))
    elements = [p for p in around if p in once and re.match("main|article", p.rpartition("/")[2])]
    if elements:
        return elements[-1], opened
    fixed = {p["place"] for p in places if p["fixed"]}
    least = max((i + 1 for i, p in enumerate(around[:-1]) if p not in fixed), default=0)
    return next((p for p in around[least:] if p in once), ""), opened


def constant_places(places: list[dict], slot: str) -> list[str]:
    """Places within the article whose text is the same on all pages, so that it belongs to the template.

    There are none if all of the article is the same everywhere, as on copies of one page.
    """
    if any(p["same"] for p in places if p["place"] == slot):
        return []
    return [p["place"] for p in places if p["same"] and p["place"].startswith(f"{slot}/")]


def article_text(html: str | None, slot: str | None, opened: str | None, constant: list[str] | None = None) -> str:
    """The blocks of a page under ``slot``, or of the whole page if it has none there, without surroundings and ``constant`` places."""
    found, places = blocks(html or "")
    template = set(constant or ())
    found = [(place, text) for place, text in found if place != "-" and not (template and template.intersection(_around(place)))]
    shown = [(place, text) for place, text in found if not _hidden(place, opened or "")]
    inside = [text for place, text in shown if f"{place}/".startswith(f"{slot or ''}/")]
    rest = shown if shown or slot in places else found
    return "\n".join(inside or [text for _, text in rest])


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host: its equivalence classes, ``main``, the place of the article, and ``opened``.

    Containers around ``opened`` are part of the article whatever their names.

    ``pages`` has page_id, host and html. A place belongs to the template if it
    occurs in half of the host's pages, so the classes of a host have at most
    twice as many places as its average page.
    """
    rows = pages.select("page_id", "host", "html").mapInArrow(
        _occurrences, "host string, place string, n long, chars long, name long, beside long, own long"
    )
    vectors = rows.groupBy("host", "place").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("name").alias("vector"),
        (F.min("beside") == F.max("beside")).alias("fixed"), (F.min("own") == F.max("own")).alias("same"),
    )
    sizes = vectors.filter("place = ''").select("host", F.col("pages").alias("all_pages"))
    common = vectors.join(sizes, "host").filter("2 * pages >= all_pages")
    once, fixed = (F.col("n") == F.col("pages")).alias("once"), (F.col("fixed") & (F.col("all_pages") > 1)).alias("fixed")
    every = F.expr(f"same and chars > 0 and n = all_pages and pages = all_pages and all_pages >= {LEAST_PAGES}").alias("same")
    classes = common.groupBy("host", "vector").agg(F.collect_list(F.struct("place", "chars", once, fixed, every)).alias("places"))
    found = classes.groupBy("host").agg(F.collect_list("places").alias("classes"))

    def articles(places: pa.Array) -> pa.Array:
        found = []
        for host in places.to_pylist():
            main, opened = article_place(host)
            found.append({"main": main, "opened": opened, "constant": constant_places(host, main)})
        return pa.array(found, pa.struct([("main", pa.string()), ("opened", pa.string()), ("constant", pa.list_(pa.string()))]))

    article = F.arrow_udf(articles, "main string, opened string, constant array<string>")(F.flatten("classes"))
    return found.withColumn("article", article).select("host", "classes", "article.*")


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each page's article.

    ``pages`` has page_id, url and html. Blocks are joined by line breaks. A page
    without its host's article slot gives all its text outside of menus and the
    like; a null or empty page gives an empty text.
    """
    hosted = pages.select("page_id", "url", host(F.col("url")).alias("host"), "html")
    templates = materialize(host_templates(hosted).select("host", "main", "opened", "constant"))
    few = templates.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    joined = hosted.join(F.broadcast(templates) if few else templates, "host", "left")

    def extract(*columns: pa.Array) -> pa.Array:
        return pa.array(map(article_text, *(c.to_pylist() for c in columns)), pa.string())

    text = F.arrow_udf(extract, "string").asNondeterministic()("html", "main", "opened", "constant")
    found = joined.select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(load(spark, sf_dir, "pages"))
