"""The main text of web pages, found where the pages of a host agree it is.

1. Each page scores its containers by the text in them that is neither links nor
   clutter, and names the best by its path of tags and classes, with numbers in
   classes left out.
2. Spark adds up the scores of each path over all pages of a host.
3. Each page is read again at its host's winning path; a page without it, or with
   only a small part of its text there, is read at its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import written

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
CONTAINER_TAGS = frozenset("article body div main section td".split())
CLUTTER_TAGS = frozenset("aside button dialog footer header menu nav select".split())
MAIN_TAGS = frozenset("article h1 main".split())
CLUTTER_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related reply replies respond
share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search""".split())
"""Words in classes, ids and roles that mark parts beside the main text."""
COMMENT_NAMES = frozenset("comment comments disqus reply replies respond".split())
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
"""Tags of single blocks of text: a name marks them only as a whole, so related does and related-work does not."""
STATE_NAMES = frozenset("has no with without".split())
"""Words that tell of a name, such as has-sidebar, that it describes what an element holds."""

NO_CLUTTER, FORM, NAMED, COMMENTS, CLUTTER = range(5)

LARGE_HOSTS = 1000
"""A host is large if it has more than this part of all pages: there are never more such hosts than this."""

PARAGRAPH = 200
"""A page's own best text of this length, or of what is usual on its host, is not given up for one less than half as long."""

# An open tag ends those of the first kind inside the nearest of the second kind.
_ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "option": ({"option"}, {"select"})}


def _element(tag: str, attributes: str) -> tuple[str, int, bool]:
    """An element's step in a path, what marks it as clutter, and whether it marks the main text."""
    clutter, main = CLUTTER if tag in CLUTTER_TAGS else FORM if tag == "form" else NO_CLUTTER, tag in MAIN_TAGS
    if not attributes:
        return tag, clutter, main
    classes = []
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        for name in value.split():
            words = [name] if tag in TEXT_TAGS else re.split(r"[^a-z]+", name)
            if tag not in ("html", "body") and STATE_NAMES.isdisjoint(words) and not CLUTTER_NAMES.isdisjoint(words):
                clutter = max(clutter, NAMED if COMMENT_NAMES.isdisjoint(words) else COMMENTS)
        if kind.lower() == "class":
            classes += re.sub(r"\d+", "", value).split()
        main = main or (kind.lower() == "role" and value == "main")
    if _HIDDEN.search(attributes):
        clutter = CLUTTER
    return ".".join([tag, *sorted(set(classes))]), clutter, main


@dataclass(slots=True)
class _Element:
    around: int  # number of the element around it
    path: tuple[str, ...]  # steps of the containers down to it
    container: int
    linked: bool
    clutter: int
    main: bool
    size: int = 0  # text in it outside of links and sure clutter


def _remove_clutter(elements: list[_Element], pieces: list[tuple[int, str]]) -> None:
    """Mark all that lies in clutter as such, and nothing else.

    A form is none if it holds most of the page's text. An element with a name of
    clutter is none if it does and also is, or holds, what marks the main text;
    an article that has such a name itself, such as a comment, marks nothing around it.
    Nor is it if it holds most of the text of the article or main part around it, unless it is named for comments."""
    sure = [False] * len(elements)
    for i, element in enumerate(elements):
        sure[i] = element.clutter == CLUTTER or (i > 0 and sure[element.around])
    for i, text in pieces:
        if text and not sure[i] and not elements[i].linked:
            elements[i].size += len(text.strip())
    for i in range(len(elements) - 1, 0, -1):
        element, around = elements[i], elements[elements[i].around]
        around.size += element.size
        if element.main and not (element.clutter in (NAMED, COMMENTS) and element.path[-1:] and element.path[-1].split(".")[0] == "article"):
            around.main = True
    article = [0] * len(elements)  # the nearest article or main part around each element
    for i, element in enumerate(elements[1:], 1):
        around = elements[element.around]
        own = len(around.path) > len(elements[around.around].path) and around.path[-1].split(".")[0] in ("article", "main")
        article[i] = element.around if own else article[element.around]
        most = element.size * 2 > elements[0].size
        most_of_article = article[i] > 0 and element.size * 2 > elements[article[i]].size
        kept = (element.clutter == NO_CLUTTER or (most and (element.clutter == FORM or (element.clutter in (NAMED, COMMENTS) and element.main)))
                or (most_of_article and element.clutter == NAMED))
        element.clutter = NO_CLUTTER if kept and elements[element.around].clutter == NO_CLUTTER else CLUTTER


def text_blocks(html: str) -> list[tuple[tuple[str, ...], int, bool, str]]:
    """(path of the container, its number on the page, whether in a link, text) for text outside
    clutter; an empty text ends a block."""
    elements = [_Element(0, (), 0, False, NO_CLUTTER, False)]
    pieces: list[tuple[int, str]] = []  # number of the element, text
    stack: list[tuple[str, int]] = []  # tag, number of the element
    at = 0
    for found in _MARKUP.finditer(html):
        current = stack[-1][1] if stack else 0
        if found.start() > at:
            pieces.append((current, html[at:found.start()]))
        at = found.end()
        closing, tag = found.group(2), (found.group(3) or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            pieces.append((current, ""))
        if tag in EMPTY_TAGS:
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if stack[i][0] in CONTAINER_TAGS and tag in INLINE_TAGS | {"p"}:
                    break
            continue
        if tag not in INLINE_TAGS:  # a paragraph ends, with what is open in it, where a block begins
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p":
                    del stack[i:]
                    break
                if stack[i][0] not in INLINE_TAGS:
                    break
        ended, within = _ENDED_BY.get(tag, ((), ()))
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in within or not ended:
                break
            if stack[i][0] in ended:
                del stack[i:]
        number, around = stack[-1][1] if stack else 0, elements[stack[-1][1] if stack else 0]
        step, clutter, main = _element(tag, found.group(4))
        holds = tag in CONTAINER_TAGS
        elements.append(_Element(number, (*around.path, step) if holds else around.path, len(elements) if holds else around.container,
                                 around.linked or tag == "a", clutter, main))
        stack.append((tag, len(elements) - 1))
    if at < len(html):
        pieces.append((stack[-1][1] if stack else 0, html[at:]))
    _remove_clutter(elements, pieces)
    # The end of a block counts in clutter as well: it parts the text before from that after.
    return [(e.path, e.container, e.linked, text) for e, text in ((elements[i], text) for i, text in pieces) if not text or e.clutter == NO_CLUTTER]


def _in_article(path: tuple[str, ...]) -> bool:
    return any(step.split(".")[0] == "article" for step in path)


def best_container(blocks: list[tuple]) -> tuple[str, float]:
    """The path of the main text, and how much text it has, less what links hold there.

    Text counts in full for its container and by half for the one around it. From the
    best of them the text grows to each container around it that adds to the article:
    one within an article, one with text of its own, such as a headline, or one that
    holds further large parts. The page itself must add mainly text of its own."""
    own: dict[tuple[str, ...], list[int]] = {}  # lengths outside and inside of links
    for path, _, linked, text in blocks:
        length = len(text.strip())
        if length:
            own.setdefault(path, [0, 0])[linked] += length
    scores: dict[tuple[str, ...], float] = {}
    whole: dict[tuple[str, ...], list[int]] = {}
    for path, (plain, links) in own.items():
        scores[path] = scores.get(path, 0) + plain - links
        scores[path[:-1]] = scores.get(path[:-1], 0) + (plain - links) * 0.5
        for depth in range(len(path) + 1):
            sums = whole.setdefault(path[:depth], [0, 0])
            sums[0] += plain
            sums[1] += links
    best = max(scores, key=lambda p: (scores[p], len(p), p), default=())
    if scores.get(best, 0) <= 0:
        return ">".join(best), 0.0
    for around in (best[:depth] for depth in range(len(best) - 1, -1, -1)):
        plain, links = whole[around][0] - whole[best][0], whole[around][1] - whole[best][1]
        if not plain:
            continue
        direct = own.get(around, (0, 0))[0]
        if _in_article(around):
            belongs = True
        elif not around or around[-1].split(".")[0] == "body":
            belongs = not _in_article(best) and direct * 2 >= plain
        else:
            belongs = direct > 0 or (not _in_article(best) and plain * 4 >= whole[best][0])
        if not belongs or links > max(plain, whole[best][0] / 5):
            break
        best = around
    return ">".join(best), float(max(whole[best][0] - whole[best][1], 0))


def text_at(blocks: list[tuple], path: str) -> str:
    """The text of all containers with a path, one line a block."""
    steps = tuple(path.split(">")) if path else ()
    lines, part = [], []
    for where, _, _, text in [*blocks, ((), 0, False, "")]:
        if not text:
            line = " ".join(unescape("".join(part)).split())
            if line:
                lines.append(line)
            part = []
        elif where[:len(steps)] == steps:
            part.append(text)
    return "\n".join(lines)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [best_container(text_blocks(html or "")) for html in batch.column("html").to_pylist()]
        yield pa.record_batch([batch.column("host"), pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                              ["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, path, usual in zip(*(batch.column(name).to_pylist() for name in ("html", "path", "usual"))):
            blocks = text_blocks(html or "")
            own, size = best_container(blocks)
            text = text_at(blocks, path) if path else ""
            if not text or (own != path and len(text) * 2 < size and size >= min(usual, PARAGRAPH)):
                text = text_at(blocks, own)
            texts.append(text)
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, empty if there is none.

    A block's white space becomes single spaces, and blocks are lines. Pages without
    a readable address form a host of their own; repeated rows each give a row.
    """
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url), F.lit("HOST"))), F.lit(""))
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))
    votes = named.select("host", "html").mapInArrow(_score, "host string, path string, score double")
    winners = written(votes.groupBy("host", "path").agg(F.sum("score").alias("score"), F.avg("score").alias("usual"), F.count("*").alias("pages"))
                      .groupBy("host").agg(F.max(F.when(F.col("score") > 0, F.struct("score", "path", "usual"))).alias("best"), F.sum("pages").alias("pages"))
                      .select("host", "best.path", "best.usual", "pages"), "host-paths")
    # Pages of a large host learn its path where they are; of the others no host fills a task.
    large = F.col("pages") > (winners.agg(F.sum("pages")).first()[0] or 0) / LARGE_HOSTS
    hot = F.broadcast(winners.where(large))  # fewer than LARGE_HOSTS rows
    others = named.join(hot.select("host"), "host", "left_anti").join(winners.where(~large), "host", "left")
    told = named.join(hot, "host").unionByName(others).select("page_id", "url", "html", "path", "usual")
    return told.mapInArrow(_extract, f"page_id {named.schema['page_id'].dataType.simpleString()}, url string, text string")
