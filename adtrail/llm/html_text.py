"""Main text of web pages by tag-path ratios.

A page is a list of text blocks, each at the end of a path of tags. Text length and
punctuation are summed per path and divided by the path's blocks; the two
ratios are fused, smoothed with those of the surrounding element, and paths far
below the page's best one are left out, unless they are part of the same article. Elements that say what they are, such as
``nav`` or a class ``cookie-notice``, never take part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements whose content is no text of the page.
HIDDEN = "script style template noscript svg math iframe object canvas audio video select textarea title head"
# Elements that end a block of text.
BLOCKS = (
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)
EMPTY = "area base br col embed hr img input link meta param source track wbr"
BOILERPLATE_TAGS = "nav aside footer form dialog menu button header"
# Words in a class, id or role that name parts around the article.
BOILERPLATE_WORDS = (
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb"
    " breadcrumbs header masthead footer sidebar complementary related recommended share sharing social cookie cookies consent gdpr notice"
    " alert popup modal overlay subscribe subscription newsletter signup login search comment comments commenter disqus discussion discussions reply replies"
    " respond responses adsbygoogle copyright pagination"
)
# Parts of a name that say nothing of the content: ``comment-list`` means comments, but ``search-algorithms`` not a search.
GENERIC_WORDS = (
    "thread side container wrapper wrap area box bar list links link section widget widgets block blocks button buttons form inner outer top bottom left right"
    " primary secondary content body item items group panel posts articles stories slot unit row column col text icons main"
)
# With one of these a name tells how an element is laid out, such as ``has-sidebar``.
LAYOUT_WORDS = "has no with without"
# Tags that an opening tag closes, if they are open in the same container.
CLOSES = {"li": "li p", "dt": "dt dd p", "dd": "dt dd p", "tr": "tr td th p", "td": "td th p", "th": "td th p", "option": "option"}

_HIDDEN, _BLOCKS, _EMPTY = set(HIDDEN.split()), set(BLOCKS.split()), set(EMPTY.split())
_TAGS, _WORDS = set(BOILERPLATE_TAGS.split()), set(BOILERPLATE_WORDS.split())
_GENERIC, _LAYOUT = set(GENERIC_WORDS.split()), set(LAYOUT_WORDS.split())
# Words written as one, such as ``commentlist``.
_JOINED = re.compile("|".join(sorted(_WORDS | _GENERIC, key=len, reverse=True)))
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose short blocks belong to the text before or after them.
_LISTS = {"li", "dt", "dd", "td", "th", "pre", "caption", *_HEADINGS}
_CLOSES = {tag: set(names.split()) for tag, names in CLOSES.items()}
_CLOSABLE = set().union(*_CLOSES.values())
_CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "body"}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-zA-Z][^>]*(?:>|\Z)", re.S,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INVISIBLE = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟।]")


class Block(NamedTuple):
    path: int
    """Number of its path of tags; blocks with equal paths have the same."""
    element: int
    """Number of the path of the element around it."""
    tag: str
    text: str
    linked: int
    """Characters within links."""
    article: int
    """Number of the innermost ``article`` or ``main`` element around it, or 0."""


class Element(NamedTuple):
    """An open element, with what its text needs to know of all elements around it."""

    tag: str
    path: int
    part: int
    """Number of the innermost part of the page that is boilerplate or an article, or 0."""
    linked: bool
    closable: int
    """Place in the stack of the innermost element that another tag may close, back to the last container, or 0."""


class Part(NamedTuple):
    """An element that is an article (``article``, ``main``) or named as boilerplate."""

    around: int
    article: int
    hidden: bool
    apart: bool
    """By its tag never around a page's text."""


def _words_of(name: str) -> list[str]:
    """The words in a class, id or role. One that consists of listed words counts as these."""
    found = []
    for word in (w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)):
        known = [] if word in _WORDS or word in _GENERIC else _JOINED.findall(word)
        found += known if known and sum(map(len, known)) == len(word) else [word]
    return found


def _named_part(name: str) -> str:
    """The listed word that a class, id or role names its element by, or nothing."""
    parts = _words_of(name)
    telling = [w for w in parts if w not in _GENERIC]
    return telling[-1] if telling and telling[-1] in _WORDS and not _LAYOUT & set(parts) else ""


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    names = [n for kind, value in _NAMES.findall(attributes) if kind.lower() != "id" or tag not in _HEADINGS for n in value.strip("\"'").split()] if attributes else []
    found = {_named_part(n) for n in names} - {""} | ({tag} & _TAGS)
    return bool(found - {"header"} if in_article else found)


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order, without those in boilerplate elements. Unclosed and cut-off markup is accepted.

    An element around the article, or around most of the text of a page without one, is no boilerplate whatever its name.
    The time grows with the length of the page, however deep its elements are nested.
    """
    blocks: list[tuple[Block, int]] = []
    text_parts: list[str] = []
    linked = 0
    stack = [Element("", 0, 0, False, 0)]
    n_open: dict[str, int] = defaultdict(int)
    paths: dict[tuple[int, str], int] = {}
    above, last_tag = [0], [""]  # of each path: the one around it, and its tag
    parts = [Part(0, 0, False, False)]

    def flush():
        nonlocal linked
        if text_parts:
            text = " ".join(html.unescape("".join(text_parts)).split())
            path, part = stack[-1].path, stack[-1].part
            if text and not parts[part].hidden:
                blocks.append((Block(path, above[path], last_tag[path], text, linked, parts[part].article), part))
            text_parts.clear()
        linked = 0

    def close_from(depth: int):
        for element in stack[depth:]:
            n_open[element.tag] -= 1
        del stack[depth:]

    at, end_of_page = 0, len(page)
    while at < end_of_page:
        match = _MARKUP.search(page, at)
        text = page[at : match.start() if match else end_of_page]
        if text:
            text_parts.append(text)
            linked += len(text) if stack[-1].linked else 0
        if not match:
            break
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            text_parts.append(" ")
        if match["end"]:
            if n_open[tag]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == tag:
                        close_from(i)
                        break
                    if tag not in _BLOCKS and stack[i].tag in _BLOCKS:
                        break
        elif tag in _HIDDEN:
            if tag != "head":
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = close.end() if close else end_of_page
        elif tag not in _EMPTY and not match["rest"].endswith("/") or tag in _BLOCKS - _EMPTY:
            closing = _CLOSES.get(tag, {"p"} if tag in _BLOCKS else set())
            i = stack[-1].closable
            while i:
                if stack[i].tag in closing:
                    close_from(i)
                i = stack[i - 1].closable
            _, path, part, in_link, closable = stack[-1]
            is_article, is_hidden = tag in ("article", "main"), tag not in ("html", "body", "article", "main") and bool(_INVISIBLE.search(match["rest"]))
            if is_article or is_hidden or _is_boilerplate(tag, match["rest"], n_open["article"] + n_open["main"] > 0):
                number = len(parts)
                parts.append(Part(part, number if is_article else parts[part].article, is_hidden or parts[part].hidden, tag in _TAGS - {"form", "header"} and not is_hidden))
                part = number
            if tag in _BLOCKS:
                path = paths.setdefault((path, tag), len(above))
                if path == len(above):
                    above.append(stack[-1].path)
                    last_tag.append(tag)
            closable = len(stack) if tag in _CLOSABLE else 0 if tag in _CONTAINERS else closable
            stack.append(Element(tag, path, part, in_link or tag == "a", closable))
            n_open[tag] += 1
    flush()
    return _without_boilerplate(blocks, parts)


def _without_boilerplate(blocks: list[tuple[Block, int]], parts: list[Part]) -> list[Block]:
    sizes = [0] * len(parts)
    for block, part in blocks:
        sizes[part] += len(block.text)
    for number in range(len(parts) - 1, 0, -1):  # a part comes after the one around it
        sizes[parts[number].around] += sizes[number]
    is_article = [number > 0 and part.article == number for number, part in enumerate(parts)]
    longest = max((size for size, article in zip(sizes, is_article, strict=True) if article), default=0)
    if longest:
        kept = [False] * len(parts)  # parts around a long article
        for number in range(len(parts) - 1, 0, -1):
            if kept[number] or is_article[number] and 2 * sizes[number] > longest:
                kept[parts[number].around] = True
    else:
        kept = [2 * size > sizes[0] and not part.apart for size, part in zip(sizes, parts, strict=True)]
    clean = [True] * len(parts)
    for number in range(1, len(parts)):
        clean[number] = clean[parts[number].around] and (is_article[number] or kept[number])
    return [block for block, part in blocks if clean[part]]


def main_text(page: str | None, least_share: float = 0.1) -> str:
    """The blocks whose path scores at least ``least_share`` of the best path, joined by line breaks.

    With them stay all other blocks of their article. Without an ``article`` or ``main`` element those stay that are not mostly
    links and lie between two of them, and the headings, lists and tables directly before or after them: short lines belong to
    the text around them.
    """
    blocks = text_blocks(page) if page else []
    paths: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    elements: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        for total in (paths[block.path], elements[block.element]):  # the path itself, and all paths in its element
            total[0] += 1
            total[1] += max(0, len(block.text) - (0 if block.tag[:1] == "h" else 2 * block.linked))
            total[2] += len(_PUNCTUATION.findall(block.text))

    def ratio(total: list[int]) -> float:
        n, length, punctuation = total
        return (length / n) * (1 + punctuation / n)

    scores = [(ratio(paths[b.path]) + ratio(elements[b.element])) / 2 for b in blocks]
    enough = least_share * max(scores, default=0)
    good = [i for i, score in enumerate(scores) if score >= enough]
    articles = {blocks[i].article for i in good} - {0}
    first, last = (good[0], good[-1]) if good else (0, -1)

    def belongs(block: Block) -> bool:
        return not block.article and 2 * block.linked < len(block.text)

    while first > 0 and blocks[first - 1].tag in _LISTS and belongs(blocks[first - 1]):
        first -= 1
    while 0 <= last < len(blocks) - 1 and blocks[last + 1].tag in _LISTS and belongs(blocks[last + 1]):
        last += 1
    return "\n".join(b.text for i, b in enumerate(blocks) if scores[i] >= enough or b.article in articles or first <= i <= last and belongs(b))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", count_col: str = "n_chars") -> DataFrame:
    """All rows of ``pages`` with the page's main text and its length in characters instead of ``html_col``.

    A null or empty page, and one without any article text, has an empty text.
    Existing columns named as the new ones are replaced.
    """
    pages = pages.drop(text_col, count_col)

    def extract(batches):
        for batch in batches:
            texts = [main_text(page) for page in batch[html_col].to_pylist()]
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != html_col}
            yield pa.RecordBatch.from_pydict(columns | {text_col: pa.array(texts, pa.string()), count_col: pa.array(map(len, texts), pa.int64())})

    return pages.mapInArrow(extract, pages.drop(html_col).withColumns({text_col: F.lit(""), count_col: F.lit(0).cast("long")}).schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
