"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. The lengths of the lines are summed over
a sliding window; the text starts where the sums surge and ends where they dive to nothing, and
everything between is kept, short paragraphs and links included. A title and byline right before the
surge belong to the text. Scripts, styles, forms, menus and other elements that can't be main text
leave gaps without text, except inside an article. Where a page marks its article, only text inside
it counts; elsewhere links have no weight.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import ship_package
from runnel.sources.tables import read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+)>|<[/!?][^>]*>|[^<]+|<""", re.S)
# Elements whose contents are text of their own kind, up to the end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
          "th", "thead", "tr", "ul"}
# Elements that are never main text; a header inside the article holds its title.
NEVER = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "svg", "canvas", "object", "menu",
         "dialog", "audio", "video", "datalist", "map"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Names of classes, ids and roles that mark boilerplate, as a whole: a part called "related-work" or "share-price" is text.
# Those of headers do so only outside an article.
MARKED = re.compile(
    r"(?:(?:site|page|global|top|main|left|right|user|reader|post|article|cookie|web|header|footer)[-_]?)?"
    r"(?:ads?|adverts?|advertisement|advertising|adsense|banner|sponsor(?:ed)?|promo(?:tion)?s?|sidebar|side-bar|widgets?|"
    r"menu|nav(?:bar|igation)?|breadcrumbs?|footer|masthead|comments?|replies|disqus|respond|cookies?|consent|gdpr|"
    r"notices?|alerts?|popup|modal|overlay|share|sharing|social|related|recommended|newsletter|subscribe|subscription|"
    r"signup|login|search|pagination|pager|toolbar|contentinfo|complementary|dialog|skip-link)"
    r"(?:[-_]*(?:areas?|articles?|bar|block|body|bottom|box|btn|buttons?|consent|container|content|form|icons?|inner|items?|left|"
    r"links?|list|main|media|menu|message|nav|notice|outer|overlay|panel|posts?|primary|right|secondary|section|slot|stories|text|"
    r"thread|top|unit|widget|wrap(?:per)?|\d+))*[-_]*", re.I)
HEADER = re.compile(r"(?:(?:site|page|global|top|main|left|right|user|reader|cookie|web)[-_]?)?header(?:[-_](?:\w|-)*)?", re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.I)
WINDOW = 3
LONG_LINE = 40  # characters; a menu entry has fewer


def page_lines(page: str) -> list[tuple[str, int, bool, bool]]:
    """The page's lines as (text, length outside links, inside an article, heading).

    An element that can't be main text leaves one line without text, unless it is inside an article.
    """
    tokens, n = list(TOKEN.finditer(page)), 0
    ends = _end_tags(tokens)
    lines: list[tuple[str, int, bool, bool]] = []
    parts: list[str] = []
    plain = links = articles = 0
    heading = False

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, min(plain, len(text)), articles > 0, heading))
        parts.clear()
        plain = 0

    while n < len(tokens):
        token = tokens[n]
        name = (token[2] or "").lower()
        if not name:
            if not token[0].startswith(("<!", "<?", "</")):
                parts.append(token[0])
                plain += 0 if links else len(token[0].strip())
            n += 1
            continue
        opens = not token[1]
        if name in BLOCKS:
            end_line()
        elif name in ("br", "img"):
            parts.append(" ")
        if name in HEADINGS:
            heading = opens
        if opens and name not in VOID:
            if name in RAW or _is_boilerplate(name, token[3], articles > 0):
                if name in BLOCKS and not articles:
                    lines.append(("", 0, False, False))
                n = ends.get(n, n) + 1
                continue
        if name in ARTICLE:
            articles = max(0, articles + (1 if opens else -1))
        elif name == "a":
            links = 1 if opens else 0
        n += 1
    end_line()
    return lines


def _end_tags(tokens: list[re.Match]) -> dict[int, int]:
    """For each start tag, the place of its end tag. Start tags without one are left out; a raw
    element without one runs to the end."""
    ends: dict[int, int] = {}
    open_tags: dict[str, list[int]] = {}
    raw, raw_at = "", 0
    for i, token in enumerate(tokens):
        name = (token[2] or "").lower()
        if not name or name in VOID:
            continue
        if raw:
            if token[1] and name == raw:
                ends[raw_at], raw = i, ""
        elif token[1]:
            if open_tags.get(name):
                ends[open_tags[name].pop()] = i
        elif name in RAW:
            raw, raw_at = name, i
        else:
            same = open_tags.setdefault(name, [])
            if name in ("p", "li") and same:  # a new paragraph ends an open one
                ends[same.pop()] = i - 1
            same.append(i)
    if raw:
        ends[raw_at] = len(tokens)
    return ends


def _is_boilerplate(name: str, attributes: str, in_article: bool) -> bool:
    if name in NEVER or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "h1"):
        return False
    if HIDDEN.search(attributes):
        return True
    words = [word for found in NAMES.findall(attributes) for word in "".join(found).split()]
    return any(MARKED.fullmatch(word) or not in_article and HEADER.fullmatch(word) for word in words)


def _with_title(lines: list[tuple[str, int, bool, bool]], weights: list[int], start: int, end: int) -> int:
    """Where the text that surges at ``start`` begins, not before ``end``.

    Lines with weight right before it belong to it, and so do headings less than a window away, links
    or not. A gap ends the search. Outside an article, short lines before the first heading are a menu.
    """
    surge = at = start
    while at > end and start - at < WINDOW and lines[at - 1][0]:
        at -= 1
        if weights[at] and at == start - 1 or lines[at][3]:
            start = at
    if not lines[surge][2]:
        for at in range(start, min(surge + WINDOW, len(lines))):
            if lines[at][3]:
                return at
            if weights[at] >= LONG_LINE:
                break
    return start


def main_text(page: str, surge: int = 60) -> str:
    """The main text: blocks joined by an empty line; empty if there is none.

    ``surge`` characters in a window begin the text. If no window has that many, any line with
    weight does.
    """
    lines = page_lines(page)
    if any(inside for _, _, inside, _ in lines):
        lines = [line if line[2] else ("", 0, False, False) for line in lines]
        weights = [len(text) for text, *_ in lines]
    else:
        # A copyright line belongs to the page. It leaves a gap as long as a window, so that the text dives there.
        gap = [("", 0, False, False)] * WINDOW
        lines = [part for line in lines for part in (gap if len(line[0]) < 2 * LONG_LINE and COPYRIGHT.match(line[0]) else [line])]
        weights = [plain for _, plain, *_ in lines]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    least = surge if max(sums, default=0) >= surge else 1
    kept, end = [], 0
    for i in range(len(lines)):
        if i >= end and weights[i] and sums[i] >= least:
            start, end = _with_title(lines, weights, i, end), i
            while end < len(lines) and sums[end]:
                end += 1
            kept += [text for text, *_ in lines[start:end] if text]
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to every row with ``html``.

    Null and empty pages, and pages without main text, have an empty text.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return (pages.select(*kept, extract(F.coalesce("html", F.lit(""))).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")
