"""The main text of web pages, from where text lies in the page.

A page becomes a list of lines, one per block of text, with a gap of empty lines wherever
markup that is not part of an article was removed: menus, sidebars, adverts, forms and the
like. Where a page has article elements, the fullest window of lines tells whether they hold
the text or only point to other pages. Elsewhere the length of the text outside links, summed
over a sliding window of lines, surges where the article begins and dives where it ends: menus
that no markup names lie before and after.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import common

WINDOW = 3
ARTICLE, MAIN = 1, 2
#: An element named like an aside still holds the article if all the text outside it is less than this share of the page's.
REST_SHARE = 0.1

_PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)|([^<]+|<)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_ASIDE = _RAW | {"head", "nav", "aside", "footer", "form", "noscript", "template", "button", "select", "menu", "dialog", "svg", "object", "canvas"}
#: Elements that browsers never show as text.
_UNSEEN = _RAW | {"head", "template"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
#: Words in a class, id or role that mark blocks around an article.
_AROUND = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe widget "
    "complementary contentinfo alert".split()
)


#: A class, id or role of what readers wrote, whatever elements it is made of.
_COMMENTS = re.compile(r"(?:.*[-_])?(?:comments?|disqus)(?:[-_](?:list|section|area|thread|wrapper|container|body|content|text|item|form|respond|block|box|\d+))*")
#: Names that only say what a wrapper has beside its text.
_HAS = re.compile(r"(?:has|with|no|without|hide|show)[-_]")
#: Names of headings and other tops of the article itself.
_OWN_TOP = re.compile(r"(?:article|blog|chapter|content|entry|post|section|story|title)[-_]+(?:header|banner)")


def _aside(tag: str, attributes: str, in_article: bool) -> str:
    """What an element is beside the article, with all in it: ``comments``, ``aside`` or nothing (empty)."""
    if tag in _ASIDE or (tag == "header" and not in_article):
        return "aside"
    if tag in ("html", "body", "main") or not attributes:
        return ""
    found = ""
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values).lower(), name.lower()
        if name in ("class", "id", "role"):
            names = [n for n in value.split() if not _HAS.match(n)]
            if any(map(_COMMENTS.fullmatch, names)):
                return "comments"
            if any(not _AROUND.isdisjoint(re.split(r"[^a-z]+", n)) for n in names if not _OWN_TOP.fullmatch(n)):
                found = "aside"
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            found = "aside"
    return "" if tag == "article" else found


@dataclass
class _Beside:
    """An element that looks as if it stood beside the article, and its blocks."""

    tag: str
    start: int
    end: int = 0
    depth: int = 1
    article: bool = False
    comments: bool = False


def lines(page: str) -> tuple[list[str], list[int], list[int]]:
    """The blocks of a page in order, with gaps of empty lines for what was removed.

    With them, whether each lies in an ``ARTICLE`` or ``MAIN`` element (else 0), and the length of
    its text outside links. A heading's text counts in full.

    An element that holds an article or main element is never removed, nor is one with nearly
    all of the page's text, unless its very tag says that it is no article. Readers' comments always go.
    """
    out: list[str] = []
    inside: list[int] = []
    unlinked: list[int] = []
    block: list[str] = []
    within: list[_Beside] = []
    beside: list[_Beside] = []
    article, main, at = 0, 0, 0
    heading, link, prose = False, False, 0

    def close() -> None:
        nonlocal link, prose
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            out.append(text)
            inside.append(MAIN if main else ARTICLE if article else 0)
            unlinked.append(prose)
        link, prose = False, 0

    def leave(k: int) -> None:
        close()
        for element in within[k:]:
            element.end = len(out)
        del within[k:]

    while at < len(page):
        piece = _PIECE.match(page, at)
        at = piece.end()
        closing, tag, attributes, text = piece.groups()
        if text is not None:
            block.append(text)
            prose += 0 if link else len(text.strip())
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "body" or (tag not in _INLINE and not closing):
            ended = next((k for k, e in enumerate(within) if e.tag == ("head" if tag == "body" else "p")), None)
            if ended is not None:  # a paragraph ends where the next block begins
                leave(ended)
        kind = "" if closing or tag in _EMPTY else _aside(tag, attributes, article > 0)
        if kind:
            close()
            element = _Beside(tag, len(out), len(out), comments=kind == "comments")
            beside.append(element)
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif not attributes.rstrip().endswith("/"):
                within.append(element)
            continue
        same = next((k for k in range(len(within) - 1, -1, -1) if within[k].tag == tag), None)
        if same is not None:
            within[same].depth += -1 if closing else 1
            if not within[same].depth:
                leave(same)
                continue
        if tag == "a":
            link = not closing and not heading and "href" in attributes.lower()
        elif tag in _HEADINGS:
            heading = not closing
        if tag == "br":
            block.append(" ")
        elif tag not in _INLINE:
            close()
            if tag in ("article", "main"):
                article = max(0, article + (-1 if closing else 1))
                if tag == "main":
                    main = max(0, main + (-1 if closing else 1))
                for element in within:
                    element.article = True
                    element.comments &= tag != "main"  # comments do not hold the main text
    leave(0)

    # What surely goes comes first, so that the rest is measured without it.
    size = np.array([len(text) for text in out], np.int64)
    change, gaps = np.zeros(len(out) + 1, np.int64), set()

    def remove(element: _Beside) -> None:
        change[element.start] += 1
        change[element.end] -= 1
        gaps.add(element.start)

    unsure = []
    for e in beside:
        by_tag = e.tag in _ASIDE - {"form"} or e.tag == "header"
        if e.comments or e.tag in _UNSEEN or (by_tag and not e.article):
            remove(e)
        elif not e.article:
            unsure.append(e)
    left = np.concatenate([[0], np.cumsum(np.where(np.cumsum(change)[:-1] > 0, 0, size))])
    for e in unsure:
        if left[-1] - (left[e.end] - left[e.start]) >= REST_SHARE * left[-1]:
            remove(e)
    removed = np.cumsum(change) > 0
    kept: list[str] = []
    own: list[int] = []
    text_outside_links: list[int] = []
    for k in range(len(out) + 1):
        if k in gaps:
            kept += [""] * WINDOW
            own += [0] * WINDOW
            text_outside_links += [0] * WINDOW
        if k < len(out) and not removed[k]:
            kept.append(out[k])
            own.append(inside[k])
            text_outside_links.append(unlinked[k])
    return kept, own, text_outside_links


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if there is none.

    The text of a main element is the article, and so is that of article elements, unless a
    single window outside them holds more than all of them together: then they are teasers,
    and the text outside is the article. Outside such elements the article reaches from the
    surge of the text outside links to its dive. Everything between that was not removed belongs to it.
    """
    found, inside, prose = lines(page)
    if any(inside):
        outside = _windows([0 if own else len(text) for text, own in zip(found, inside)]).max()
        if MAIN in inside or outside <= sum(len(text) for text, own in zip(found, inside) if own):
            return "\n".join(text for text, own in zip(found, inside) if text and own)
    blocks = [(text, length) for text, own, length in zip(found, inside, prose) if text and not own]
    start, end = _bounds([length for _, length in blocks])
    return "\n".join(text for text, _ in blocks[start:end])


def _bounds(prose: list[int]) -> tuple[int, int]:
    """Where the article begins and ends among blocks with these lengths of text outside links.

    Only a whole window of blocks that are nothing but links lies outside it, so a linked line
    next to the text stays. A page of links alone is kept whole.
    """
    full = np.flatnonzero(_windows(prose))
    if not len(full):
        return 0, len(prose)
    surge, dive = int(full[0]), int(full[-1])
    return surge + WINDOW - 1 if surge else 0, dive + 1 if dive + WINDOW < len(prose) else len(prose)


def _windows(lengths: list[int]) -> np.ndarray:
    """The sum of the ``WINDOW`` lengths that begin at each line."""
    total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return total[np.minimum(np.arange(len(lengths)) + WINDOW, len(lengths))] - total[:-1]


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    A null or empty page has an empty text. All other columns stay; where one is already
    named ``text`` or ``n_chars``, the new one gets a trailing underscore.
    """
    text, count = common.new_name(pages, "text"), common.new_name(pages, "n_chars")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        found = [main_text(p or "") for p in batch.column(batch.schema.get_field_index(html_column)).to_pylist()]
        yield dict(zip(batch.schema.names, batch.columns)) | {text: pa.array(found, pa.string())}

    return common.arrow_map(pages, run, f"{schema}, `{text}` string").withColumn(count, F.length(text).cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract(common.table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
