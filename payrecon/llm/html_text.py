"""The main text of web pages by tag-path ratios.

Text blocks with the same path of tags from the root play the same part in a page. For each
path the text length and the punctuation per block are taken over the whole page, so that a
short paragraph counts like its long neighbours. Both are smoothed along the page, fused
into one ratio. Paths not far below the page's best are main text, and the path above those
that are so without smoothing leads to the content region. A page may mark articles: if the
best path lies in one, the region does not reach beyond it. Every block in the region is main
text, short items and cells too, except in parts that pages mark as something else
(navigation, footers, adverts, forms, comments, ...).
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_RATIO = 0.15

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_LANDMARKS = {"article", "main"}
# Elements, and words in class, id or role, that mark what is not the main text.
_OTHER_TAGS = set("nav footer aside form menu dialog button head".split())
_OTHER_WORDS = set(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav "
    "navbar navigation newsletter notice notices pager pagination popup promo promotion related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_COMMENTS = {"comment", "comments", "commentlist", "disqus", "replies", "reply"}
# "comments-open" describes an article, not its comments.
_ABOUT_COMMENTS = {"allow", "closed", "count", "disabled", "enabled", "has", "no", "off", "on", "open", "with", "without"}
# Words that say nothing about an element's part: "related-posts" marks other text, "related-work" doesn't.
_PLAIN_WORDS = set(
    "area articles bar block bottom box btn button buttons container content footer form group header icons inner items left links list main menu module "
    "outer panel post posts right section signup site slot stories top unit widget wrap wrapper".split()
)
_TITLED = set("h1 h2 h3 h4 h5 h6 section".split())
# An end tag may be left out: a block ends an open paragraph, an item or cell ends the one before.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "main", "body"}


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str, article: bool) -> tuple[str, bool]:
    """The element's part of a tag path, and whether it marks something other than main text.

    Ids of headings and sections are often made from their titles, so they mark nothing. In an
    article a whole name must speak of other text, elsewhere one word of it is enough. Comments
    are comments in every element, articles included.
    """
    found = [(kind.lower(), v.strip("\"'")) for kind, v in _NAMES.findall(attributes)]
    names = " ".join(v for _, v in found)
    titled = tag in _TITLED or any(kind == "class" and "section" in v.split() for kind, v in found)
    marks = [{w.lower() for w in _WORD.findall(name)} for kind, v in found if kind != "id" or not (titled or article and tag != "div") for name in v.split()]
    other = any(words & _OTHER_WORDS and (not article or words <= _OTHER_WORDS | _PLAIN_WORDS) for words in marks)
    for kind, v in found:
        for words in ({w.lower() for w in _WORD.findall(name)} for name in v.split()):
            whole = kind == "id" and tag in _TITLED  # "comments", but not "comments-on-the-law"
            if words & _COMMENTS and not words & _ABOUT_COMMENTS and (not whole or tag == "section" and words <= _COMMENTS | _PLAIN_WORDS):
                return f"{tag}.comments", tag not in ("body", "html")
    label = f"{tag}.{names}".replace("/", " ") if names else tag
    return label, tag in _OTHER_TAGS or (tag not in _LANDMARKS | {"body", "html"} and other)


def text_blocks(html: str) -> list[tuple[str, str, bool, int]]:
    """The text blocks of a page in order: (tag path, text, marked as other, how much of the path leads to an article, or 0)."""
    blocks, stack, pieces, at = [], [], [], 0  # stack: tag, label, other, article

    def close_block() -> None:
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            blocks.append(("/".join(s[1] for s in stack), text, any(s[2] for s in stack), next((k for k, s in enumerate(stack, 1) if s[3]), 0)))

    def leave(tags: set[str], within: set[str]) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in tags:
                del stack[k:]
                return
            if stack[k][0] in within:
                return

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            pieces.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        close_block()
        if tag in _VOID:
            continue
        if m[2]:
            leave({tag}, set())
            continue
        leave({"p"}, _SCOPES - {"div"})
        if tag in _ENDS:
            leave(_ENDS[tag], _SCOPES)
        label, other = _label(tag, m[4], any(s[3] for s in stack))
        landmark = tag in _LANDMARKS
        if tag == "header" and not any(s[3] for s in stack):
            other = True
        stack.append((tag, label, other, landmark))
    pieces.append(html[at:])
    close_block()
    return blocks


def main_text(html: str | None) -> str:
    """The blocks of main text, joined by one space; empty for null and for pages without any."""
    blocks = text_blocks(html or "")
    if all(other for _, _, other, _ in blocks):
        return ""
    sums: dict[str, np.ndarray] = {}
    for path, text, other, _ in blocks:
        if not other:
            sums.setdefault(path, np.zeros(3))
            sums[path] += (len(text), 1 + len(_PUNCTUATION.findall(text)), 1)
    ratio = np.array([sums[path][:2] / sums[path][2] if not other else (0, 0) for path, _, other, _ in blocks])
    padded = np.pad(ratio, ((1, 1), (0, 0)))
    smooth = padded[:-2] / 4 + padded[1:-1] / 2 + padded[2:] / 4
    fused = np.sqrt(smooth[:, 0] * smooth[:, 1])
    total: dict[str, float] = dict.fromkeys(sums, 0.0)
    for (path, _, other, _), value in zip(blocks, fused, strict=True):
        if not other:
            total[path] += value
    score = {path: value / sums[path][2] for path, value in total.items()}
    best = max(score, key=score.get)
    depth = next(depth for path, _, other, depth in blocks if path == best and not other)
    article = best.split("/")[:depth]
    inside = {path for path in score if path.split("/")[:depth] == article}
    least = LEAST_RATIO * score[best]
    own = {path: (length * marks) ** 0.5 / n for path, (length, marks, n) in sums.items() if path in inside}
    region = article or os.path.commonprefix([path.split("/")[:-1] for path, value in own.items() if value >= LEAST_RATIO * max(own.values())])
    return " ".join(text for path, text, other, _ in blocks if not other and path in inside and (score[path] >= least or path.split("/")[: len(region)] == region))


def extract(html: Column | str) -> Column:
    """A column with the main text of each page."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return texts(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url, ``text`` and ``n_chars`` of every page; repeated rows and null ids are kept."""
    return pages.select(id_col, url_col, extract(html_col).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
