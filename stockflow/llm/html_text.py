"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes one line; boilerplate
elements leave empty lines. The lengths of a sliding window of lines are
summed: where the sum rises from nothing the text surges, where it falls back
to nothing it dives, and the lines between are kept. In a page that marks its
article, every such stretch of the article is text. Elsewhere a stretch without
running text is left out when it is short beside the longest one, as are lines
made of links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A comment's start, or a tag: closing slash, name, attributes (a quoted value may hold ">").
TAG = re.compile(r"""<(?:(!--)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>)""")
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "object", "math"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in an element's class, id or role that mark it as boilerplate.
MARKS = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)"""
    r"""(?:(?:site|page|main|top|left|right|side|bottom|global|user|reader|post|article|entry)[-_])?(?:ads?|adverts?|advertisements?|advertising|banner|"""
    r"""sponsored|promo|sidebar|side-bar|nav|navbar|navigation|menu|breadcrumbs?|footer|cookies?|consent|notice|"""
    r"""disclaimer|comments?|commentlist|respond|replies|disqus|related|recommended|share|sharing|social|newsletter|"""
    r"""subscribe|popup|modal|masthead|site-header|complementary|contentinfo)(?![a-z0-9])""", re.IGNORECASE)

#: The end of a sentence, with closing quotes and brackets.
SENTENCE_END = re.compile(r"""[.!?\u2026\u3002\uff01\uff1f\u061f\u0964]["'\u2019\u201c\u201d\u00bb\u300d)\]]*$""")


def is_running(text: str, plain: int, least: int = 60) -> bool:
    """Whether a line is running text: mostly outside links, and a sentence or at least ``least`` characters."""
    return plain * 2 >= len(text) > 0 and (plain >= least or SENTENCE_END.search(text) is not None)


def text_lines(page: str) -> tuple[list[tuple[str, int]], bool]:
    """Lines of a page as (text, length of the text outside links), and whether an article was marked.

    Lines outside a marked article are empty, like those of boilerplate elements.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = 0
    skipped: list[str] = []  # open elements of the name that began the skipping
    links = articles = 0
    marked = False

    def end_line() -> None:
        nonlocal plain
        text = " ".join(html.unescape("".join(parts)).split())
        if text or skipped:
            lines.append((text, plain if text else 0, articles > 0))
        parts.clear()
        plain = 0

    at = 0
    while tag := TAG.search(page, at):
        if not skipped and tag.start() > at:
            parts.append(page[at:tag.start()])
            plain += 0 if links else len(page[at:tag.start()].strip())
        at = tag.end()
        if tag[1]:
            close = page.find("-->", at)
            at = len(page) if close < 0 else close + 3
            continue
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing, attributes = bool(tag[2]), tag[4]
        if name in RAW and not closing:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = len(page) if close is None else close.end()
            continue
        if skipped:
            if name == skipped[0] and not attributes.endswith("/"):
                skipped.pop() if closing else skipped.append(name)
            if name not in INLINE:
                end_line()
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            parts.append(" ")
        if name == "a":
            links = 0 if closing else 1
        starts_text = name in ("article", "main")
        boilerplate = (name in BOILERPLATE or name == "header" and not articles
                       or "=" in attributes and name not in ("html", "body") and MARKS.search(attributes))
        if boilerplate and not closing and name not in VOID:
            if re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at):
                end_line()
                skipped.append(name)
        elif starts_text:
            articles = max(0, articles + (-1 if closing else 1))
            marked = True
    if not skipped:
        parts.append(page[at:])
        plain += len(page[at:].strip())
    end_line()
    if marked and any(inside and text for text, _, inside in lines):
        return [(text, len(text)) if inside else ("", 0) for text, _, inside in lines], True
    return [(text, length) for text, length, _ in lines], False


def main_text(page: str | None, window: int = 3, min_share: float = 0.1) -> str:
    """Text between surges and dives, one line per block; empty for a null page or one without text."""
    lines, marked = text_lines(page or "")
    lengths = [length for _, length in lines]
    stretches: list[tuple[int, int]] = []
    surge = None
    total = 0
    for i in range(len(lines) + window):
        # The window ends at line i.
        total += (lengths[i] if i < len(lines) else 0) - (lengths[i - window] if i >= window else 0)
        if total > 0 and surge is None:
            surge = i
        elif total == 0 and surge is not None:
            stretches.append((surge, i - window + 1))
            surge = None
    sums = [sum(lengths[a:b]) for a, b in stretches]
    least = 0 if marked else min_share * max(sums, default=0)
    kept = [text for (a, b), length in zip(stretches, sums, strict=True)
            if length >= least or any(is_running(*line) for line in lines[a:b])
            for text, _ in lines[a:b] if text]
    return "\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html", output: str = "main_text", window: int = 3,
                 min_share: float = 0.1) -> DataFrame:
    """Add ``output``, the main text of the whole ``page`` column; every row and other column stays.

    Null, empty and textless pages give an empty text.
    """
    @F.pandas_udf(StringType())
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: main_text(text, window, min_share), na_action=None)

    return pages.withColumn(output, extract(F.col(page)))
