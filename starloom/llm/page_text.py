"""Main text of web pages by tag-path ratios.

A page's text falls into blocks, each with the path of tags that leads to it.
All blocks of one path share its ratios: characters and punctuation marks for
each block. Both are smoothed over neighbouring blocks and multiplied, and
paths above a threshold hold content. Every block of such a path is kept. So are
the short ones between them: all in the page's article and main elements that
hold content, or without these, all in the smallest container around the
content. Menus, adverts, forms, comments and the like are left out, unless such
an element turns out to be the wrapper of the page itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Raw text elements first: their content isn't markup. A tag whose quotes don't
#: close ends at the next ">". Nothing is matched twice, so broken pages take no longer.
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe|template)\b[^<>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*+>"
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]{0,5000}+"|'[^']{0,5000}+'|[^<>"'])*+|[^<>]*+)>""",
    re.DOTALL | re.IGNORECASE,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_BOILERPLATE = frozenset("nav header footer aside menu dialog button select head svg canvas object".split())
#: These and elements with a telling name may also wrap the whole page.
_WRAPPERS = frozenset(["form", "fieldset"])
_HINTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|sidebar|side|menu|"
    r"nav\w*|breadcrumbs?|comments?|replies|disqus|share|sharing|social|related|recommend\w*|newsletter|subscribe|footer|header|"
    r"login|search|hidden|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=$|[\s=])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_ROLES = frozenset(["navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form"])
_CONTAINERS = frozenset("html body main article section div td center".split())
_MARKS = re.compile(r"[.,;:!?…。，、！？؛،]")
_ENDS = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}


@dataclass
class _Element:
    """An element of a page; ``path`` numbers the tags that lead to it, without inline ones."""

    tag: str
    parent: int
    path: int
    is_boilerplate: bool = False
    may_wrap: bool = False
    size: int = 0
    has_heading: bool = False


def _telling_name(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    names = [a or b or c for a, b, c in _NAMES.findall(attributes)]
    return any(_HINTS.search(name) or name.lower() in _ROLES for name in names) or bool(_HIDDEN.search(attributes))


def read_blocks(html: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The page's elements, parents first, and its blocks: the element each lies in, and its text.

    An open paragraph or list item ends where the next one of its kind or a
    block begins, and an end tag closes all that was opened inside its element.
    """
    elements, blocks = [_Element("", 0, 0)], []
    paths: dict[tuple[int, str], int] = {}
    stack, parts, at = [0], [], 0
    still_open: Counter[str] = Counter()

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1], text))
        parts.clear()

    def close(depth: int) -> None:
        still_open.subtract(elements[i].tag for i in stack[depth:])
        del stack[depth:]

    for token in _TOKENS.finditer(html):
        parts.append(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        may_wrap = not token[2] and (tag in _WRAPPERS or (tag not in _BOILERPLATE and _telling_name(tag, token[4])))
        is_boilerplate = may_wrap or (not token[2] and tag in _BOILERPLATE)
        if tag not in _INLINE or is_boilerplate or (token[2] and elements[stack[-1]].is_boilerplate):
            close_block()
        if token[2]:
            if still_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag))
        elif tag not in _VOID:
            for i in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[i]].tag
                if open_tag in _CONTAINERS or open_tag in ("ul", "ol", "table"):
                    break
                if (tag not in _INLINE and open_tag == "p") or open_tag == _ENDS.get(tag):
                    close(i)
                    break
                if not still_open["p"] and not still_open[_ENDS.get(tag, "")]:
                    break
            if not token[4].endswith("/") or tag not in _INLINE:
                path = elements[stack[-1]].path
                if tag not in _INLINE:
                    path = paths.setdefault((path, tag), len(paths) + 1)
                elements.append(_Element(tag, stack[-1], path, is_boilerplate, may_wrap))
                stack.append(len(elements) - 1)
                still_open[tag] += 1
    parts.append(html[at:])
    close_block()
    return elements, blocks


def _outside_boilerplate(elements: list[_Element], blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Blocks that no menu, form, advert or the like holds.

    A form or an element with a telling name counts as the page's wrapper, not
    as boilerplate, if it holds the heading and more than half of all text, or
    if nothing would be left without such elements.
    """
    for place, text in blocks:
        elements[place].size += len(text)
    for element in reversed(elements[1:]):
        elements[element.parent].size += element.size
        elements[element.parent].has_heading |= element.has_heading or element.tag in ("h1", "main")
    for wraps_count in (True, False):
        left_out = [False]
        for element in elements[1:]:
            wraps = element.may_wrap and (not wraps_count or (element.has_heading and 2 * element.size > elements[0].size))
            left_out.append(left_out[element.parent] or (element.is_boilerplate and not wraps))
        if found := [block for block in blocks if not left_out[block[0]]]:
            return found
    return []


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty for a null page or one without text."""
    elements, blocks = read_blocks(html) if html else ([], [])
    blocks = _outside_boilerplate(elements, blocks)
    if not blocks:
        return ""
    by_path = defaultdict(list)
    for place, text in blocks:
        by_path[elements[place].path].append((len(text), len(_MARKS.findall(text))))
    ratios = {path: np.mean(own, axis=0) for path, own in by_path.items()}
    series = np.array([ratios[elements[place].path] for place, _ in blocks])
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    weight = np.convolve(np.ones(len(series)), kernel, "full")[2:-2]
    smooth = np.stack([np.convolve(column, kernel, "full")[2:-2] / weight for column in series.T], axis=1)
    fused = smooth[:, 0] * (1 + smooth[:, 1])
    content = fused >= min(fused.std(), fused.max())
    held = [0] * len(elements)
    for (place, text), is_content in zip(blocks, content):
        held[place] += len(text) * bool(is_content)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    chosen = {i for i, element in enumerate(elements) if held[i] and element.tag in ("article", "main")}
    if not chosen:
        chosen = {max((i for i, e in enumerate(elements) if held[i] == held[0] and e.tag in _CONTAINERS), default=0)}
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = i in chosen or inside[element.parent]
    return "\n".join(text for (place, text), is_content in zip(blocks, content) if is_content or inside[place])


def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; the text of a page without any is empty.

    Repeated rows come back repeated, other columns are not read, and an empty
    table gives an empty result.
    """
    return pages.select("page_id", "url", F.pandas_udf(_main_texts, "string")("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
