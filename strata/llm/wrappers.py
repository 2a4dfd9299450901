"""Extract the main text of web pages with wrappers inferred for each host.

Pages of one host share a template.  The element trees of all its pages are laid over
each other: elements with the same tags and names on the way down are one element of
the wrapper, which pages may lack or repeat.  Text that recurs there with different
articles is part of the template; what differs from page to page fills a slot.  The
smallest element that holds nearly all the text in slots is the article, and a page's
main text is what it has in the article's slots.
"""

from __future__ import annotations

import html
import json
import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize
from strata.llm.text import fresh_name

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                   r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)>|[^<]+|<", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NUMBER = re.compile(r"\d+")  # post-17 and post-18 are the same element of a template
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
CLOSED_BY_NEXT = {"p": frozenset("p h1 h2 h3 h4 h5 h6".split()), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]),
                  "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]),
                  "th": frozenset(["td", "th"]), "option": frozenset(["option"])}
CLOSED_BY_ANY = frozenset(["p"])  # a paragraph ends where any other block begins
# Elements, and words in a class, id or role, of what surrounds an article.
AROUND = frozenset("head title nav header footer aside form button select menu dialog".split())
AROUND_WORD = re.compile(r"^(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
                         r"disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|"
                         r"promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)$")

Path = tuple[str, ...]


def blocks(page: str | None) -> list[tuple[Path, str]]:
    """Text blocks in page order with the open block elements around each, outermost first."""
    out: list[tuple[Path, str]] = []
    path: list[str] = []
    text: list[str] = []

    def end() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((tuple(path), joined))
        text.clear()

    for token in TOKEN.finditer(page or ""):
        name = (token[3] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
        elif name in INLINE:
            if name == "br":
                text.append(" ")
        else:
            end()
            if token[2]:
                at = max((i for i, label in enumerate(path) if label.split(".")[0] == name), default=None)
                if at is not None:
                    del path[at:]
            elif name not in VOID:
                while path and path[-1].split(".")[0] in CLOSED_BY_NEXT.get(name, CLOSED_BY_ANY):
                    path.pop()
                words = sorted({NUMBER.sub("0", w.lower()) for m in NAMED.finditer(token[4]) for w in (m[1] or m[2] or m[3] or "").split()})
                path.append(".".join([name, *words]))
    end()
    return out


def around(path: Path, large: set[Path]) -> bool:
    """Whether a block stands in a menu, header, footer, notice, advert, form or comment.

    Names say nothing about an element that holds the page or, as those in ``large``, most of its text.
    """
    inside = False
    for depth, label in enumerate(path, 1):
        name, *words = label.split(".")
        holds_most = path[:depth] in large
        if name in AROUND and not (inside and name == "header") and not (holds_most and name == "form"):
            return True
        if name not in ("html", "body", "main", "article") and not holds_most and any(
                AROUND_WORD.match(part) and not (inside and part == "header")
                for word in words for part in re.split(r"[-_]+", word)):
            return True
        inside |= name in ("article", "main") or (holds_most and name not in ("html", "body"))
    return False


def body(page: str | None) -> list[tuple[Path, str]]:
    """Text blocks of a page that do not stand around its article."""
    found = blocks(page)
    size: dict[Path, int] = {}
    for path, text in found:
        for n in range(1, len(path) + 1):
            size[path[:n]] = size.get(path[:n], 0) + len(text)
    half = sum(len(text) for _, text in found) / 2
    large = {path for path, n in size.items() if n > half}
    return [(path, text) for path, text in found if not around(path, large)]


def mark(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def outline(page: str) -> dict:
    """Distinct blocks of a page by element and hash, and a hash of its longest ones, which copies of an article share."""
    found = {(" ".join(path), mark(text)): len(text) for path, text in body(page)}
    longest = sorted(((n, text) for (_, text), n in found.items()), reverse=True)[:3]
    return {"article": mark(str(longest)), "blocks": [{"path": p, "text": t, "size": n} for (p, t), n in found.items()]}


def inferred(pages: DataFrame, often: float = 0.1, least: int = 3) -> DataFrame:
    """``(host, wrapper)`` from all pages ``(host, html)``.

    A text is fixed if at least ``least`` different articles have it in the same element and
    it is in a share ``often`` of the host's articles; not so in a page's own article or main
    element, where a line that many articles share is still theirs.  An element of which all but one text
    in a hundred recur has no slot, however few pages have it.  Copies of an article count once.
    """
    @F.pandas_udf("article long, blocks array<struct<path: string, text: long, size: int>>")
    def outlined(htmls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([outline(h) for h in htmls], columns=["article", "blocks"])

    seen = materialize(pages.where("html is not null").select("host", outlined("html").alias("o")).select("host", "o.*"))
    articles = seen.select("host", "article").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    texts = materialize(seen.select("host", "article", F.explode("blocks").alias("b"))
                        .groupBy("host", "b.path", "b.text", "article").agg(F.max("b.size").alias("size"))
                        .groupBy("host", "path", "text").agg(F.count("*").alias("n"), F.max("size").alias("size")))
    own = F.col("path").rlike(r"(^| )(article|main)([. ]|$)")
    fixed = (texts.where((F.col("n") >= least) & ~own).join(articles, "host")
             .where(F.col("n") >= often * F.col("articles"))
             .select("host", "path", "text"))
    slots = texts.groupBy("host", "path").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") >= least, F.col("n")).otherwise(0)).alias("recurring"),
        F.sum(F.col("n") * F.col("size")).alias("size"))
    no_slot = F.col("recurring") >= 0.99 * F.col("n")
    known = (texts.join(fixed, ["host", "path", "text"], "left_semi").groupBy("host", "path")
             .agg(F.sum(F.col("n") * F.col("size")).alias("known")))
    labels = F.split("path", " ")
    above = (slots.where(~no_slot).join(known, ["host", "path"], "left")
             .select("host", (F.col("size") - F.coalesce("known", F.lit(0))).alias("size"),
                     F.explode(F.transform(F.sequence(F.lit(0), F.size(labels)), lambda n: F.struct(
                         n.alias("depth"), F.array_join(F.slice(labels, 1, n), " ").alias("path")))).alias("e"))
             .groupBy("host", "e.depth", "e.path").agg(F.sum("size").alias("size")))
    whole = above.where("depth = 0").select("host", F.col("size").alias("whole"))
    holder = F.regexp_extract("path", r"([^ .]*)[^ ]*$", 1).isin("", "body", "div", "section", "article", "main", "td", "form")
    article = (above.join(whole, "host").where((F.col("size") >= 0.9 * F.col("whole")) & holder)
               .groupBy("host").agg(F.max_by("path", "depth").alias("article")))
    return (articles.join(article, "host", "left")
            .join(fixed.groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("fixed")), "host", "left")
            .join(slots.where(no_slot).groupBy("host").agg(F.collect_list("path").alias("closed")), "host", "left")
            .select("host", F.to_json(F.struct(
                F.coalesce("article", F.lit("")).alias("article"), "fixed", "closed")).alias("wrapper")))


class Wrapper:
    """What the pages of a host have in common: where the article is, fixed texts and elements without a slot."""

    def __init__(self, article: str = "", fixed: list[dict] | None = None, closed: list[str] | None = None):
        self.article = tuple(article.split())
        self.fixed = {(f["path"], f["text"]) for f in fixed or ()}
        self.closed = frozenset(closed or ())

    def slot(self, path: Path, text: str) -> bool:
        element = " ".join(path)
        return element not in self.closed and (element, mark(text)) not in self.fixed


def main_text(page: str | None, wrapper: Wrapper) -> str:
    """What fills the article's slots, one block a line; all slots, or else all blocks, if the page has none there."""
    found = body(page)
    slots = [b for b in found if wrapper.slot(*b)]
    inside = [b for b in slots if b[0][:len(wrapper.article)] == wrapper.article]
    return "\n".join(text for _, text in inside or slots or found)


def extracted(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``(<id_col>, <url_col>, text, n_chars)`` for every page, read whole; null html gives empty text.

    Wrappers are learnt from all pages of each host.  Pages without a url share a wrapper.
    """
    host = fresh_name("_host", pages.columns)
    rows = (pages.select(id_col, url_col, html_col)
            .withColumn(host, F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://([^/?#]*)", 1)), F.lit(""))))
    wrappers = materialize(inferred(rows.select(F.col(host).alias("host"), F.col(html_col).alias("html"))))

    @F.pandas_udf("string")
    def text_of(htmls: pd.Series, found: pd.Series) -> pd.Series:
        read = {w: Wrapper(**json.loads(w)) for w in found.dropna().unique()}
        return pd.Series([main_text(h, read.get(w) or Wrapper()) for h, w in zip(htmls, found)], dtype=object)

    return (rows.join(wrappers.withColumnRenamed("host", host), host, "left")
            .withColumn("text", text_of(html_col, "wrapper"))
            .select(id_col, url_col, "text", F.length("text").cast("long").alias("n_chars")))
