"""Main text of web pages by template deduction.

Pages of one host share a template.  A page is a sequence of tokens: tags with
their place in the tree, and pieces of text.  A token's occurrence vector says
how often it stands on each page of the host; tokens with equal vectors form
an equivalence class.  Classes that span the host's pages are its template;
classes on a part of them are the layouts nested in it.  The text between these
tokens fills the slots, and those that hold the article are the page's main text.

Vectors are never built: the exclusive or of the hashes of all (page, count) is
equal for equal vectors and merges by aggregation, so a host may hold any share of the pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_PAGES = 5        # pages that a class of a template or layout is on; fewer if they are all of the host
SPANNED = 0.9        # share of the host's pages that a template class is on
LAYOUT_PAGES = 0.4   # share of the host's pages from which on a single token makes a layout
LAYOUT_TOKENS = 3    # tokens that a class on fewer pages must have
COPIED = 0.75        # share of a page's text from which on it isn't layout but a story told again
WRAPPED = 0.9        # share of a page's possible text that an element must hold to count despite its name

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[/!?a-zA-Z][^>]*(?:>|$)"
    r"|[^<]+|<", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q"
             " s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open paragraph, and elements that only their like closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
ASIDE = set("nav header footer aside form button select dialog menu head".split())
# Words in class, id and role values of what often isn't the article.
ASIDE_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav"
                  " navbar navigation breadcrumb breadcrumbs sidebar footer header cookie cookies consent"
                  " notice notices alert newsletter subscribe signup share sharing social related recommended"
                  " comment comments reply replies disqus popup modal overlay widget toolbar pagination"
                  " contentinfo complementary search login".split())


def aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element seems to hold something other than the article.  In an
    article an id is an anchor of one of its parts and says nothing."""
    if name in ASIDE and not (in_article and name == "header"):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    words = {w for kind, *value in NAMES.findall(attributes) if not (in_article and kind.lower() == "id")
             for w in re.split(r"[^a-z]+", "".join(value).lower())}
    return bool(words & ASIDE_NAMES)


class Block(NamedTuple):
    """A block of text, or an opening tag (without text), and what is around it."""

    place: str
    text: str
    above: tuple[int, ...] | None   # marked elements around the article it is in; None outside articles
    marks: tuple[int, ...]          # all marked elements around it, from the outermost


def blocks(page: str) -> Iterator[Block]:
    """The blocks of text and the opening tags in page order.  Marked elements
    are those that seem to hold something other than the article, by number:
    below 0 if their tag says so, above 0 if only a name does or they are a
    form.  Unclosed and cut-off tags are let pass."""
    stack: list[tuple[str, Block]] = [("", Block("", "", None, ()))]
    text: list[str] = []
    number = 0

    def block() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield stack[-1][1]._replace(text=words)

    for token in TOKEN.finditer(page):
        closing, name, attributes = token[2], token[3], token[4]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        name = name.lower()
        in_article = stack[-1][1].above is not None
        if name in INLINE and not aside(name, attributes, in_article):
            text.append(" " if name == "br" else "")
            continue
        yield from block()
        if name == "body":   # also ends a head that was left open
            del stack[1:]
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
            continue
        if name in SELF_CLOSING and stack[-1][0] == name or stack[-1][0] == "p":
            stack.pop()
        place, _, above, marks = stack[-1][1]
        if above is None and name in ("article", "main"):
            above = marks
        if aside(name, attributes, above is not None):
            number += 1
            marks += (-number if name in ASIDE and name != "form" else number,)
        opened = Block(f"{place}/{name}", "", above, marks)
        yield opened
        if name not in VOID and not attributes.rstrip().endswith("/"):
            stack.append((name, opened))
    yield from block()


def wrappers(found: list[Block]) -> set[int]:
    """The marked elements that hold the article after all: those around most
    of the text in articles, if that is more than a teaser, and those marked by
    name that hold nearly all text that could be the article."""
    inside, under = Counter(), Counter()
    for _, text, above, marks in found:
        inside.update(dict.fromkeys(above or (), len(text)))
        if all(mark > 0 for mark in marks):
            under.update(dict.fromkeys(marks, len(text)))
    articles = sum(len(b.text) for b in found if b.above is not None)
    least = max(articles / 2, sum(len(b.text) for b in found) / 4)
    overruled = {mark for mark, size in inside.items() if size > least}
    for mark, size in under.most_common():   # the outermost of equal ones first
        free = sum(len(b.text) for b in found if overruled.issuperset(b.marks))
        if mark not in overruled:
            if size < WRAPPED * (size + free):
                break
            overruled.add(mark)
    return overruled


def token_hash(place: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{place}\0{text}".encode(), digest_size=8).digest(),
                          "little", signed=True)


def host_of(url: Column) -> Column:
    """The host in lower case; pages without one share a host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#:]*)", 1)),
                      F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """(_host, _template, _layouts): hashes of the tokens of each host's classes.

    A class on nearly all pages is template.  One on a part of the pages is of a
    layout if it has several tokens or is on many pages.  All tokens
    of a class are on the same pages, so a page has those of its own layout only.
    Of tags, only those that are equally often on each of their pages count: the
    others are part of what fills the slots.  Copies of a page count once."""
    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct({"_token": pa.int64(), "_tag": pa.bool_(), "_count": pa.int64()}))
        for batch in batches:
            found = []
            for content in batch["_html"]:
                counts = Counter((place, text) for place, text, *_ in blocks(content.as_py()))
                found.append([{"_token": token_hash(*t), "_tag": not t[1], "_count": n}
                              for t, n in counts.items()])
            yield pa.RecordBatch.from_arrays([batch["_host"], batch["_page"], pa.array(found, fields)],
                                             ["_host", "_page", "_tokens"])

    pages = pages.where("trim(_html) != ''")
    sizes = pages.select("_host", "_page").distinct().groupBy("_host").agg(F.count("*").alias("_pages"))
    tokens = (pages.select("_host", "_page", "_html").mapInArrow(
        occurrences, "_host string, _page long, _tokens array<struct<_token: long, _tag: boolean, _count: long>>")
        .dropDuplicates(["_host", "_page"]).select("_host", "_page", F.inline("_tokens"))
        .groupBy("_host", "_token", "_tag")
        .agg(F.count("*").alias("_on"), F.bit_xor(F.xxhash64("_page", "_count")).alias("_vector"),
             F.min("_count").alias("_least"), F.max("_count").alias("_most"))
        .where("_on > 1 and (not _tag or _least = _most)"))
    spans = F.col("_on") >= SPANNED * F.col("_pages")
    often = F.col("_on") >= MIN_PAGES
    classes = (tokens.groupBy("_host", "_on", "_vector").agg(F.collect_list("_token").alias("_class"))
               .join(sizes, "_host")
               .where(spans | often & ((F.size("_class") >= LAYOUT_TOKENS) | (F.col("_on") >= LAYOUT_PAGES * F.col("_pages")))))
    return classes.groupBy("_host").agg(
        F.flatten(F.collect_list(F.when(spans & often, F.col("_class")))).alias("_template"),
        F.flatten(F.collect_list(F.when(~(spans & often), F.col("_class")))).alias("_layouts"))


def main_text(page: str, template: set[int], layouts: set[int] = frozenset()) -> str:
    """The text of a page that is its own, a block a line.

    What the template holds goes, and what stands in menus, forms and the like;
    all other text stays, however short.  Outside articles, text of
    ``layouts`` is template, too, unless it is nearly all that the page says."""
    hashed = [(block, token_hash(block.place, block.text)) for block in blocks(page)]
    said = [(len(block.text), block.above is None and token in layouts) for block, token in hashed
            if token not in template and all(mark > 0 for mark in block.marks)]
    if sum(size for size, known in said if known) >= COPIED * sum(size for size, _ in said):
        layouts = frozenset()
    found = [(block, token in template or block.above is None and token in layouts) for block, token in hashed]
    overruled = wrappers([block for block, known in found if block.text and not known])
    return "\n".join(block.text for block, known in found
                     if block.text and not known and overruled.issuperset(block.marks))


def extract_text(df: DataFrame, url: str = "url", page: str = "html",
                 into: str = "text") -> DataFrame:
    """``df`` with the main text of each page added as ``into`` (replaced if it
    exists).

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by line breaks in page order.  Null and empty
    pages have an empty text; pages without a host are taken as one host."""
    columns = [c for c in df.columns if c != into]
    hosted = df.withColumns({"_host": host_of(F.col(url)), "_page": F.xxhash64(page)})
    learned = templates(hosted.select("_host", "_page", F.col(page).alias("_html")))

    @F.arrow_udf("string")
    def text_of(pages: pa.Array, *known: pa.Array) -> pa.Array:
        return pa.array([main_text(content.as_py() or "", *(set(tokens.as_py() or ()) for tokens in sets))
                         for content, *sets in zip(pages, *known)], pa.string())

    return (hosted.join(learned, "_host", "left")
            .select(*columns, text_of(page, "_template", "_layouts").alias(into)))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
