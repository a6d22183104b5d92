"""Main text of web pages, by the distribution of text over the lines of a page.

Markup is stripped into lines, one for each block element, and every line gets a weight:
its characters outside links, or 0 where it belongs to a menu, an advert, a form or
another kind of boilerplate, or lies outside the page's marked article.  Weights are
summed over a sliding window of lines.  The text begins where the sums surge and ends
where they dive for the last time; lines between the two points are kept.

A class name or id made only of words for boilerplate and layout (``ad-box``, ``cookie-notice``) is
enough to tell boilerplate.  If it has other words too (``share-price``, ``related-work``), the element is
boilerplate only if most of its text is in links.

A form is no boilerplate if it holds an article or most of the page's text: some sites wrap whole pages in one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import ship_package
from tabulon.sources.tables import table_path

#: Lines summed together.
WINDOW = 3
#: On pages without a marked article, text begins and ends with runs of so many characters outside links a line.
DENSE = 15
#: Pages parsed before their results are handed on.
ROWS = 256

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br",
}
OUTSIDE = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: Words in class names and ids that mark boilerplate.
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner", "menu", "nav",
    "navbar", "navigation", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "gdpr", "notice",
    "popup", "modal", "newsletter", "subscribe", "signup", "login", "comment", "comments", "disqus", "reply", "replies", "related",
    "share", "sharing", "social", "widget", "toolbar", "pagination", "pager",
}
#: Words for layout, which say nothing about what an element holds.
LAYOUT = {
    "area", "articles", "bar", "block", "bottom", "box", "btn", "button", "buttons", "container", "content", "count", "float", "form",
    "global", "group", "header", "icon", "icons", "inner", "item", "items", "label", "left", "link", "links", "list", "main", "message",
    "module", "outer", "overlay", "page", "panel", "post", "posts", "right", "row", "section", "site", "slot", "sticky", "stories",
    "thread", "title", "top", "unit", "wrap", "wrapper",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words that make a class name speak about the page and not about the element.
ABOUT_PAGE = {"has", "with", "no", "without", "is"}


def _boilerplate(tag: str, attributes: str, in_article: bool) -> float:
    """1 for boilerplate, 0 for other elements, and 0.5 where the share of links must decide."""
    if tag in OUTSIDE or tag == "header" and not in_article:
        return 1
    if not attributes or tag in ("html", "body", "main"):
        return 0
    found = 0.0
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() == "id" and tag in HEADINGS:
            continue  # an anchor, named after the heading's text
        for value in "".join(values).split():
            words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()))
            if name.lower() == "role":
                found = max(found, value.lower() in ROLES)
            elif not ABOUT_PAGE & words and (NAMES & words or "header" in words and not in_article):
                found = max(found, 0.5 if words - NAMES - LAYOUT else 1)
    return found


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """(text, characters outside links, in an article) of each line that is no boilerplate.

    Boilerplate elements leave one empty line.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = at = links = article = depth = hidden = 0
    doubtful: list[list] = []  # open elements: name, how many of that name are open, first line
    spans: list[tuple[int, int]] = []  # lines of the doubtful elements that have ended
    forms: list[list[int]] = []  # first line, line after the last or -1, and whether an article begins inside
    skipped = ""  # the boilerplate element that is open, and how often elements of its name are nested in it

    def end_line() -> None:
        nonlocal plain
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            lines.append((text, plain, article > 0))
        parts.clear()
        plain = 0

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if skipped:
            hidden += len(text.strip())
        elif text:
            parts.append(text)
            plain += 0 if links else len(text.strip())
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if skipped:
            if skipped in ("p", "li") and (tag not in INLINE and not (closing and tag != skipped)):
                skipped = ""  # these end without a closing tag
            elif tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
                    continue
            if skipped:
                if tag in RAW and not closing:
                    at = _after_raw(html, at, tag)
                continue
        if tag in RAW and not closing:
            at = _after_raw(html, at, tag)
            continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if closing else 1
        for element in doubtful[:]:
            element[1] += (-1 if closing else 1) * (tag == element[0])
            if not element[1] or element[0] in ("p", "li") and tag not in INLINE:
                spans.append((element[2], len(lines)))
                doubtful.remove(element)
        if tag == "form" and closing and forms and forms[-1][1] < 0:
            forms[-1][1] = len(lines)
        if closing:
            article -= tag in ("article", "main") and article > 0
            continue
        named = 0 if tag in VOID else _boilerplate(tag, found[3], article > 0)
        if named == 0.5 and tag not in INLINE:
            doubtful.append([tag, 1, len(lines)])
        if named == 1:
            end_line()
            lines.append(("", 0, article > 0))
            skipped, depth = tag, 1
        elif tag == "form" and not (forms and forms[-1][1] < 0):
            forms.append([len(lines), -1, 0])
        elif tag in ("article", "main"):
            article += 1
            if forms and forms[-1][1] < 0:
                forms[-1][2] = 1
    end_line()
    half = (hidden + sum(len(text) for text, _, _ in lines)) / 2
    gone = [False] * len(lines)
    for begin, end, holds_article in forms:
        end = len(lines) if end < 0 else end
        if not holds_article and sum(len(text) for text, _, _ in lines[begin:end]) <= half:
            gone[begin:end] = [True] * (end - begin)
    for begin, end in [*spans, *((begin, len(lines)) for _, _, begin in doubtful)]:
        if sum(len(text) - 2 * outside for text, outside, _ in lines[begin:end]) > 0:
            gone[begin:end] = [True] * (end - begin)
    return [("", 0, False) if out else line for k, (line, out) in enumerate(zip(lines, gone)) if not (out and k and gone[k - 1])]


def _after_raw(html: str, at: int, tag: str) -> int:
    """Where the content of a script, style or the like ends; such content holds no tags."""
    end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
    return end.end() if end else len(html)


def main_text(html: str | None) -> str:
    """The lines between surge and dive, joined by line breaks; empty if a page has no text."""
    lines = page_lines(html or "")
    marked = any(text and inside for text, _, inside in lines)
    if marked:
        weights = [len(text) * inside for text, _, inside in lines]
    else:
        weights = [plain for _, plain, _ in lines]
        if not any(weights):
            weights = [len(text) for text, _, _ in lines]
    sums = [sum(weights[k : k + WINDOW]) for k in range(len(weights))]
    runs, begin = [], None  # lines from a surge to the next dive, without lines of no weight at either end
    for k, total in enumerate([*sums, 0]):
        if total and begin is None:
            begin = k
        elif not total and begin is not None:
            held = [i for i in range(begin, k) if weights[i]]
            runs.append((held[0], held[-1], sum(weights[begin:k])))
            begin = None
    if not runs:
        return ""
    if not marked:
        longest = max(run[2] for run in runs)
        runs = [run for run in runs if run[2] == longest or run[2] >= DENSE * sum(weights[i] > 0 for i in range(run[0], run[1] + 1))]
    kept = lines[runs[0][0] : runs[-1][1] + 1]
    return "\n".join(text for text, _, inside in kept if text and inside >= marked)


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``into``, in place of ``html``.

    Every row is kept; a null, empty or textless page gets an empty text.  A column that is
    already called ``into`` is replaced.
    """
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, into)]
    source = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html}`").cast("string").alias(into))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                piece = batch.slice(at, ROWS)
                texts = pa.array((main_text(x.as_py()) for x in piece.column(len(kept))), pa.string())
                yield pa.RecordBatch.from_arrays([*piece.columns[:-1], texts], piece.schema.names)

    return source.mapInArrow(extract, source.schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
