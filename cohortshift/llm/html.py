"""Main text of web pages, with a style tree of each site."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch, small_broadcast

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|textarea|iframe|svg|select|button|title|object|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<!\[CDATA\[.*?\]\]>"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
#: Elements that hold blocks, and so are nodes of the style tree.
_HOLDERS = set("html body main article section div nav header footer aside form ul ol dl table tbody thead tr td th "
               "blockquote figure details fieldset".split())
#: Elements that begin a new block of text without holding others.
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre hr figcaption caption summary address option legend".split())
_MAIN = {"article", "main"}
#: Elements whose names describe the page and not their place in it.
_PAGE = {"html", "body"}
#: Elements and names that sites give to what surrounds the text.
_ASIDE = set("nav footer aside form fieldset dialog menu".split())
_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist complementary "
    "consent contentinfo cookie cookies disqus footer header login masthead menu modal nav navbar navigation newsletter "
    "notice notification paywall popup promo promoted recommended related replies reply search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: Words that make a name say what a page has or lacks, as in has-header and no-sidebar.
_STATES = set("no not has with without".split())
#: Names of what holds a whole page.
_WRAPPERS = set("page site wrapper layout root app".split())
_NAME = re.compile(r"[a-z0-9]+")
_NUMBER = re.compile(r"[0-9]+")
_LAST_NUMBER = re.compile(r"[-_]?[0-9]+$")

#: Share of a node's importance that is left to its content for each block it has on a page.
_CONTENT_SHARE = 0.9

BLOCKS = "array<struct<node:bigint,role:int,hash:bigint,layout:bigint,text:string>>"


def _named(attributes: str | None) -> str:
    """Class, id and role of an element."""
    return " ".join((m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)) if attributes else ""


def _is_aside(named: str, whole: bool = False) -> bool:
    """Whether a name, or with ``whole`` a name without its number, says that this surrounds the text."""
    if whole:
        return not _NAMES.isdisjoint(_LAST_NUMBER.sub("", name) for name in named.split())
    return any(not _NAMES.isdisjoint(words) and _STATES.isdisjoint(words) for words in map(_NAME.findall, named.split()))


def blocks_of(html: str | None) -> Iterator[tuple[int, int, int, str, str]]:
    """Blocks of text in page order: style node, role, hash of the text, elements in it, text.

    The style node is the path of elements, with their classes, that hold the block.  Numbers in
    names are alike, and names of the page and its article are left out, as they often are the page's own.
    The role is -1 below an element that is named for what surrounds the text, 1 below
    the page's article, else 0.  Names of the whole page, and a form around it, say nothing.
    A main element is the page's text wherever it is, and an article is below a form or
    an element that is also named as the page's wrapper.  An article's names count only as a whole, as parts of them
    are often its categories.  Character references are decoded, and white space is one space.
    """
    if not html:
        return
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, True)]  # element, node, role, an article below is the page's
    leaf, parts, inner, at = "", [], [], 0

    def block() -> Iterator[tuple[int, int, int, str, str]]:
        text = " ".join(unescape("".join(parts)).split())
        layout = " ".join(inner)
        parts.clear()
        inner.clear()
        if text:
            _, node, role, _ = stack[-1]
            yield xxhash.xxh64_intdigest(leaf, node) >> 1, role, xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1, layout, text

    for token in _TOKEN.finditer(html):
        parts.append(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            yield from block()
            leaf = "" if token[2] else f"{name} {_NUMBER.sub('0', _named(token[4]))}"
        elif name in _HOLDERS:
            yield from block()
            leaf = ""
            if token[2]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
                continue
            named = _named(token[4])
            above, node, role, open_ = stack[-1]
            around = name in _PAGE or (name == "form" and above in {"", *_PAGE})
            if name == "main":
                role, open_ = 1, True
            elif not around and (name in _ASIDE or (name == "header" and role < 1) or _is_aside(named, name == "article")):
                # Inside an article, what is set apart stays apart.
                open_ = open_ and role < 1 and (name == "form" or (name in {"div", "section"} and not _WRAPPERS.isdisjoint(named.split())))
                role = -1
            elif name == "article" and open_:
                role = 1
            style = "" if name in _PAGE or name in _MAIN else _NUMBER.sub("0", named)
            stack.append((name, xxhash.xxh64_intdigest(f"{name} {style}", node), role, open_))
        elif name and not token[2]:
            inner.append(name)
    parts.append(html[at:])
    yield from block()


def _blocks(html: Column) -> Column:
    """The page's blocks; ``layout`` is a hash of what all blocks of a node look like on the page, with their number in its last 32 bits."""

    def rows(page: str | None) -> list[dict]:
        blocks = list(blocks_of(page))
        layouts: dict[int, list[str]] = {}
        for node, _, _, layout, _ in blocks:
            layouts.setdefault(node, []).append(layout)
        hashes = {node: xxhash.xxh32_intdigest("\n".join(x)) >> 1 << 32 | len(x) for node, x in layouts.items()}
        return [{"node": node, "role": role, "hash": hash_, "layout": hashes[node], "text": text} for node, role, hash_, _, text in blocks]

    @F.arrow_udf(BLOCKS)
    def parse(pages: pa.Array) -> pa.Array:
        type_ = pa.list_(pa.struct([("node", pa.int64()), ("role", pa.int32()), ("hash", pa.int64()), ("layout", pa.int64()), ("text", pa.string())]))
        return pa.array([rows(page.as_py()) for page in pages], type_)

    return parse(html)


def _dull_nodes(parsed: DataFrame, least_importance: float, least_pages: int) -> DataFrame:
    """The unimportant style nodes of each host, an array ``dull``."""
    # Copies of an article are one page, whatever surrounds it.
    article = F.filter("blocks", lambda b: b["role"] == 1)
    own = F.when(F.size(article) > 0, article).otherwise(F.filter("blocks", lambda b: b["role"] == 0))
    pages = (parsed.select("host", own.alias("own")).where(F.size("own") > 0)
             .select("host", F.xxhash64(F.col("own.hash")).alias("page"), F.array_distinct(F.concat(
                 F.transform("own", lambda b: F.struct(b["node"].alias("node"), F.lit(True).alias("is_text"), b["hash"].alias("value"))),
                 F.transform("own", lambda b: F.struct(b["node"].alias("node"), F.lit(False).alias("is_text"), b["layout"].alias("value")))
             )).alias("seen")).dropDuplicates(["host", "page"]))
    counts = pages.select("host", F.inline("seen")).groupBy("host", "node", "is_text", "value").agg(F.count("*").alias("n"))
    total = lambda what, x: F.sum(F.when(what, x).otherwise(0))
    text, same = F.col("is_text"), F.col("n") * F.log("n")
    nodes = counts.groupBy("host", "node").agg(
        total(~text, F.col("n")).alias("pages"), total(~text, same).alias("same_layout"),
        total(~text, F.col("n") * F.col("value").bitwiseAND(F.lit(2**32 - 1))).alias("blocks"),
        total(text, F.col("n")).alias("texts"), total(text, same).alias("same_text")).where(F.col("pages") >= max(least_pages, 2))
    layout = 1 - F.col("same_layout") / (F.col("pages") * F.log("pages"))
    content = 1 - F.col("same_text") / (F.col("texts") * F.log("pages"))
    share = F.pow(F.lit(_CONTENT_SHARE), F.col("blocks") / F.col("pages"))
    return (nodes.where((1 - share) * layout + share * content < least_importance)
            .groupBy("host").agg(F.collect_set("node").alias("dull")))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              least_importance: float = 0.2, least_pages: int = 5) -> DataFrame:
    """The article of each page: its blocks of text in page order, one a line.

    A site style tree merges the pages of a host: a node is a path of elements with their
    classes, and holds how often which content stands there in which layout.  A node's importance joins the
    entropies of both, 0 if all pages show the same and 1 if each shows its own; the more blocks a node has on
    a page, the more its layout counts.  Nodes of less than ``least_importance`` go, inside articles, too, if
    ``least_pages`` different pages of the host have them.  Names help where the tree can't tell, as adverts differ from
    page to page: menus, footers, adverts, forms and comments go, and in a page with an article or main element
    of which something is left, everything outside it goes.

    Returns id, url and text for each row; a null or empty page has an empty text.
    """
    scratch = Scratch(pages.sparkSession, "style-tree")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = scratch.save(pages.select(F.col(id_col).alias("__id"), F.col(url_col).alias("__url"), host.alias("host"),
                                       _blocks(F.col(html_col)).alias("blocks")))
    dull = scratch.save(_dull_nodes(parsed, least_importance, least_pages))
    dull = small_broadcast(dull, F.size("dull"))
    left = F.filter("blocks", lambda b: (b["role"] >= 0) & ~F.coalesce(F.array_contains("dull", b["node"]), F.lit(False)))
    best = F.array_max(F.transform("left", lambda b: b["role"]))
    return parsed.join(dull, "host", "left").withColumn("left", left).withColumn("best", best).select(
        F.col("__id").alias(id_col), F.col("__url").alias(url_col),
        F.array_join(F.transform(F.filter("left", lambda b: b["role"] == F.col("best")), lambda b: b["text"]), "\n").alias("text"))
