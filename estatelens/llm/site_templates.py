"""Extract the main text of web pages, without what a site repeats on its pages.

Each element outside the prose of an article is hashed with all it contains.  Spark
counts with how many different page texts of the same host a hash occurs; elements that
recur with several are the site's template and are deleted, whatever their names, unless they
hold most of a page's text: many addresses can serve one article.  Elements that say
what they are (``nav``, ``form``, class ``cookie-notice``, ...) go as well, since
menus and adverts can differ from page to page.

Text is taken from the page's articles; a page without one gives the text of its
``main`` element, or of its whole body.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .bit_filter import BitFilter
from .scratch import Scratch

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
PROSE = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul"
                  .split())
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
FURNITURE_ELEMENTS = frozenset("aside button canvas dialog footer form head menu nav object select svg template".split())
# Names of a class, id or role that stand for something other than the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promotion "
    "recommended related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
# Words that such a name can hold besides.  With any other, as in share-price, it is about the text.
PLACE_NAMES = frozenset(
    "area article articles bar block body bottom box btn button buttons container entry form global header inner item "
    "items left link links list main media message page panel post posts primary right secondary section site slot "
    "text top unit widget wrap wrapper".split())
SHORT_NOTICE = 200  # characters that templates may take from a page even if they are most of its text


def _names_furniture(names: str) -> bool:
    """Whether one of an attribute's names stands for a menu, an advert and the like."""
    return any(not FURNITURE_NAMES.isdisjoint(words) and FURNITURE_NAMES | PLACE_NAMES >= words
               for words in (set(_WORD.findall(name)) for name in names.lower().split()))


class Page:
    """Elements and text of a page, in page order.

    ``elements`` holds lists of tag, attributes, parent, start and end in the source;
    ``chunks`` holds the element, the block number and the source text of each piece of text.
    """

    def __init__(self, source: str):
        self.source = source
        self.elements: list[list] = [["html", "", 0, 0, len(source)]]
        self.chunks: list[tuple[int, int, str]] = []
        self._read()

    def _read(self) -> None:
        source, elements, open_elements, block, at = self.source, self.elements, [0], 0, 0

        def close(depth: int, end: int) -> None:
            for number in open_elements[depth:]:
                elements[number][4] = end
            del open_elements[depth:]

        while found := _MARKUP.search(source, at):
            if found.start() > at:
                self.chunks.append((open_elements[-1], block, source[at:found.start()]))
            at, tag = found.end(), (found[2] or "").lower()
            if not tag:
                continue
            block += tag not in INLINE
            if found[1]:
                depth = len(open_elements) - 1
                while depth and elements[open_elements[depth]][0] != tag:
                    depth -= 1
                if depth:
                    close(depth, at)
                continue
            if tag == "br":
                self.chunks.append((open_elements[-1], block, " "))
            if tag in VOID:
                continue
            ended = ENDS.get(tag, {"p"} if tag not in INLINE else ())
            depth = len(open_elements) - 1
            while depth and elements[open_elements[depth]][0] in INLINE:
                depth -= 1
            if depth and elements[open_elements[depth]][0] in ended:
                close(depth, found.start())
            elements.append([tag, found[3], open_elements[-1], found.start(), len(source)])
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                elements[-1][4] = at
            else:
                open_elements.append(len(elements) - 1)
        if at < len(source):
            self.chunks.append((open_elements[-1], block, source[at:]))

    def roots(self) -> list[bool]:
        """For each element, whether it is or lies in the page's main part."""
        furniture = self.furniture()
        for tag in ("article", "main"):
            inside = []
            for number, (name, _, parent, _, _) in enumerate(self.elements):
                inside.append(not furniture[number] and (name == tag or number > 0 and inside[parent]))
            if any(inside):
                return inside
        return [not out for out in furniture]

    def holds_article(self) -> list[bool]:
        """For each element, whether an article or main element lies in it."""
        holds = [False] * len(self.elements)
        for name, _, parent, _, _ in self.elements:
            if name in ("article", "main"):
                while not holds[parent]:
                    holds[parent] = True
                    parent = self.elements[parent][2]
        return holds

    def furniture(self) -> list[bool]:
        """For each element, whether it is or lies in a menu, form, advert and the like."""
        holds_article, in_article, out = self.holds_article(), [False], [False]
        for number, (name, attributes, parent, _, _) in enumerate(self.elements[1:], 1):
            in_article.append(in_article[parent] or name == "article")
            named = name in FURNITURE_ELEMENTS or name in RAW or name == "header" and not in_article[parent]
            if not named and attributes and name != "body" and not holds_article[number]:
                named = any(_names_furniture("".join(values)) for values in _NAMES.findall(attributes))
            out.append(out[parent] or named)
        return out

    def hashes(self) -> dict[int, int]:
        """The hash of each element that could be part of a template."""
        found, in_article, holds_article = {}, [False], self.holds_article()
        for number, (name, _, parent, start, end) in enumerate(self.elements[1:], 1):
            in_article.append(in_article[parent] or name in ("article", "main"))
            if name not in INLINE and name not in ("head", "body", "article", "main") and name not in RAW \
                    and not holds_article[number] and not (in_article[parent] and name in PROSE):
                found[number] = xxhash.xxh3_64_intdigest(self.source[start:end].encode("utf-8", "replace")) - (1 << 63)
        return found

    def text(self, templates: Collection[int] = ()) -> str:
        """The blocks of the main part, one a line, without elements whose hash is in ``templates``.

        Templates stay where they are most of the text and longer than a short notice.
        """
        kept = self.roots()
        whole = self._lines(kept)
        if not templates:
            return whole
        gone, hashes = [False], self.hashes()
        for number, element in enumerate(self.elements[1:], 1):
            gone.append(gone[element[2]] or hashes.get(number) in templates)
        left = self._lines([keep and not out for keep, out in zip(kept, gone)])
        return whole if len(whole) - len(left) > max(len(left), SHORT_NOTICE) else left

    def _lines(self, kept: list[bool]) -> str:
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.chunks:
            if kept[element]:
                blocks.setdefault(block, []).append(html.unescape(text) if "&" in text else text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


def host(url: Column | str) -> Column:
    """The address's host in lower case, empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def templates_of_pages(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """Per ``source`` the hashes of elements of its main part that recur on the host; sources without any are left out.

    ``pages`` has the columns ``host``, ``source`` (a key of host and HTML) and ``html``.
    An element recurs if pages of ``min_pages`` different main texts have it, however many
    the host has.  Pages of one text count once, since all of their elements recur.
    """
    schema = "host long, source long, element long, main_text long, in_main boolean"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, elements, texts, in_main = [], [], [], []
            for row, html_source in enumerate(batch.column(2).to_pylist()):
                page = Page(html_source or "")
                main, found = page.roots(), {}
                for number, element in page.hashes().items():
                    found[element] = found.get(element, False) or main[number]
                rows += [row] * len(found)
                elements += found
                texts += [xxhash.xxh3_64_intdigest(page.text().encode("utf-8", "replace")) - (1 << 63)] * len(found)
                in_main += found.values()
            keys = [batch.column(column).take(pa.array(rows, pa.int64())) for column in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(elements, pa.int64()), pa.array(texts, pa.int64()), pa.array(in_main, pa.bool_())],
                ["host", "source", "element", "main_text", "in_main"])

    on_pages = Scratch(pages.sparkSession, "page-elements").keep(
        pages.select(F.xxhash64("host").alias("host"), "source", "html").mapInArrow(read, schema)).distinct()
    templates = (on_pages.groupBy("host", "element", "main_text").agg(F.max("in_main").alias("in_main"))
                 .groupBy("host", "element").agg(F.count("*").alias("texts"), F.max("in_main").alias("in_main"))
                 .where(F.col("in_main") & (F.col("texts") >= min_pages)).select("host", "element"))
    return (on_pages.where("in_main").join(templates, ["host", "element"])
            .groupBy("source").agg(F.collect_list("element").alias("templates")))


@F.arrow_udf(StringType())
def _main_text(sources: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([Page(source or "").text(frozenset(gone or ()))
                     for source, gone in zip(sources.to_pylist(), templates.to_pylist())], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """Every page's id, address, main text (empty if none) and its number of characters.

    A null source is empty.  Pages without an address count as one host.  Pages that
    repeat an id stay separate rows.
    """
    keyed = (pages.select("page_id", "url", "html", host("url").alias("host"))
             .withColumn("source", F.xxhash64("host", "html")))
    templates = Scratch(pages.sparkSession, "site-templates").keep(templates_of_pages(keyed))
    touched = BitFilter.of(templates.select("source")).column("source")
    # Only pages that may lose something are shuffled.
    joined = keyed.where(touched).join(templates, "source", "left").select("page_id", "url", "html", "templates")
    whole = keyed.where(~touched).select("page_id", "url", "html", F.lit(None).cast("array<long>").alias("templates"))
    return (joined.union(whole).select("page_id", "url", _main_text("html", "templates").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
