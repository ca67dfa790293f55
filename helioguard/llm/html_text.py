"""Main text of web pages by two passes over their text blocks.

The first pass labels each block from its length, its share of stop words
and its share of link text; blocks inside page furniture (menus, adverts,
comment threads, forms) are dropped by their elements. The second pass gives
every short, undecided block the label of its nearest decided neighbour in
the same part of the page. Stop words only count against a block where the
page's language is one of those listed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from helioguard.llm.words import UNSPACED

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or
    she that the their there they this to was we were which will with you
    aber als am auch auf aus bei bin das dass dem den der des die ein eine einen einer er es für
    hat ich im ist mit nach nicht noch sich sie sind so um und uns von vor war wie wir wird zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les leur lui mais ne nous ou par pas
    plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella ellos esta este fue ha la las lo los más me mi muy no nos o para pero por
    se sin su sus también y ya yo
    """.split()
)

# Elements whose content is never page text.
_SILENT = "script|style|title|noscript|template|svg|iframe|object|select|button|textarea|canvas|audio|video"
# Elements that hold page furniture by their meaning.
_FURNITURE = frozenset(("nav", "header", "footer", "aside", "dialog", "menu"))
# Words in class, id or role that mark page furniture.
_FURNITURE_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related
    replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget
    """.split()
)
# Of these, the names of reader comments, each of which can be an article element.
_COMMENT_NAMES = frozenset(("comment", "comments", "disqus", "replies", "reply"))
# Words that say where or how furniture stands. A name with any other word,
# such as "notice-periods", is about something else.
_PLACING_NAMES = frozenset(
    """
    area articles bar block bottom box button buttons center column container desktop fixed form global
    group holder icons inner item items left link links list main mobile outer overlay page panel posts
    primary region right row secondary section site sticky stories text thread top unit wrap wrapper
    """.split()
)
# Further words in the names of reader comments.
_COMMENTED_NAMES = frozenset(("article", "post", "reader", "user"))
# A page's header, which inside an article is the headline's.
_HEADER_NAMES = frozenset(("header", "masthead"))
_BLOCKS = frozenset(
    """
    address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split()
)
_VOID = frozenset(("hr",))
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# An end tag is optional for these; a new one closes an open one.
_SELF_CLOSING = frozenset(("p", "li", "dt", "dd", "td", "th", "tr"))
# Elements whose text runs on through the inline elements in it.
_RUNNING = frozenset((*_HEADINGS, "p", "li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption", "summary"))

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_SILENT})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s>=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_HEADING_NEXT = re.compile(r"\s*<h[1-6]\b", re.I)
_CLOSED = re.compile(r"(?:--|</[a-z]+\s*)>\Z", re.I)
_EDGE = ".,;:!?\"'()[]«»¿¡|"

_UNSPACED = re.compile(f"[{UNSPACED}]")
_LATIN = re.compile(r"[A-Za-z\u00c0-\u024f]")
_LETTER = re.compile(r"[^\W\d_]")

SHORT_WORDS = 10
LINK_SHARE = 0.5
STOP_SHARE = 0.2
# Least share of stop words in all long blocks of a page in a listed language.
LISTED_SHARE = 0.1


def _is_furniture(tag: str, attributes: str) -> bool:
    """Whether the element is page furniture by its meaning, or hidden."""
    return tag in _FURNITURE or (len(attributes) >= 4 and _HIDDEN.search(attributes) is not None)


def _furniture_names(tag: str, attributes: str, in_article: bool, headed: bool) -> set[str]:
    """Words that mark the element as page furniture: its names consist of
    them and of placing words alone. ``headed`` tells that a heading comes
    first in it."""
    # A form can also be the frame of a whole page, so it counts as a name.
    found = {"form"} if tag == "form" else set()
    if len(attributes) < 4 or tag in ("html", "body"):
        return found
    for match in _NAMES.finditer(attributes):
        for name in (match[2] or match[3] or match[4] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            marks = words & _FURNITURE_NAMES
            if marks & _COMMENT_NAMES:
                words -= _COMMENTED_NAMES
            elif match[1].lower() == "id" and (tag in _RUNNING or (in_article and headed)):
                continue  # An anchor made from the words of the heading.
            if in_article:
                marks -= _HEADER_NAMES
            if marks and words <= _FURNITURE_NAMES | _PLACING_NAMES:
                found |= marks
    return found


def _tags(page: str) -> Iterator[re.Match[str]]:
    """The page's tags, comments and silent elements, without looking for a
    tag behind the last ``>``."""
    return _TOKEN.finditer(page, 0, page.rfind(">") + 1)


@dataclass(slots=True)
class _Open:
    """An open element: where it starts, whether its text is dropped, the
    article around it, the words that make it furniture by name, and the
    length of the page's running text before it."""

    tag: str
    start: int
    dropped: bool
    article: int
    names: set[str]
    before: int


def _blocks(page: str, holders: frozenset[int] | None = None) -> list[tuple[str, float, int]]:
    """Text, share of link text and article number (0: outside) of every
    block that is not inside page furniture.

    An element that is or holds an article is no furniture, whatever its name,
    nor is one with most of the running text of a page without articles. These
    are known at the end, by where they start, and the page is then read again
    with them as ``holders``.
    """
    blocks: list[tuple[str, float, int]] = []
    pieces: list[str] = []
    linked = running = 0
    in_link = False
    opened: list[_Open] = []
    n_open: Counter[str] = Counter()
    held: set[int] = set()
    # Elements that are furniture by name, with their running text.
    wrappers: list[tuple[int, int]] = []
    dropped, article, articles, seen = False, 0, 0, False

    def flush() -> None:
        nonlocal pieces, linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                blocks.append((text, linked / len(text), article))
            pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked, running
        if not in_link:
            running += len(text)
        if text and not dropped:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            if in_link:
                linked += len(text.strip())

    def close(depth: int) -> None:
        nonlocal dropped, article
        for element in opened[depth:]:
            n_open[element.tag] -= 1
            if element.names and not element.names & _COMMENT_NAMES:
                wrappers.append((element.start, running - element.before))
        del opened[depth:]
        dropped, article = (opened[-1].dropped, opened[-1].article) if opened else (False, 0)

    position = 0
    unclosed = False
    for match in _tags(page):
        add(page[position : match.start()])
        position = match.end()
        if match[3] is None:
            unclosed = (match[1] is not None or match[0].startswith("<!--")) and not _CLOSED.search(match[0][-40:])
            continue
        tag, attributes = match[3].lower(), match[4]
        block = tag in _BLOCKS
        if tag == "br":
            pieces.append(" ")
        elif tag == "a":
            in_link = not match[2]
        elif match[2]:
            if block:
                flush()
            if n_open[tag]:
                close(next(i for i in range(len(opened) - 1, -1, -1) if opened[i].tag == tag))
        else:
            headed = block and tag not in _RUNNING and _HEADING_NEXT.match(page, position) is not None
            names = _furniture_names(tag, attributes, article > 0, headed)
            hidden = _is_furniture(tag, attributes)
            if not block:
                # Within running text, only what is hidden goes.
                if not hidden and (not names or "".join(pieces[-3:]).strip() or (opened and opened[-1].tag in _RUNNING)):
                    continue
            else:
                flush()
            if tag in _VOID or attributes.endswith("/>"):
                continue
            if block and opened and opened[-1].tag in _SELF_CLOSING and (tag == opened[-1].tag or opened[-1].tag == "p"):
                close(len(opened) - 1)
            # An article's own header holds its headline beside dates and authors.
            headline = tag in _HEADINGS and article and opened and opened[-1].tag == "header"
            by_name = bool(names) and match.start() not in (holders or ())
            dropped = False if headline else dropped or by_name or hidden
            if tag in _ARTICLE:
                # Reader comments after an article can be articles too, and stay furniture.
                held.update(x.start for x in opened if x.names and not (seen and x.names <= _COMMENT_NAMES))
                held.update([match.start()] if names else [])
                seen = seen or tag == "article"
            if tag in _ARTICLE and not dropped and not article:
                articles += 1
                article = articles
            opened.append(_Open(tag, match.start(), dropped, article, names, running))
            n_open[tag] += 1
    if not unclosed:
        add(page[position:])
    flush()
    if holders is not None:
        return blocks
    close(0)
    if not seen:
        held.update(start for start, inside in wrappers if 2 * inside > running)
    return _blocks(page, frozenset(held)) if held else blocks


def _stop_words(words: list[str]) -> int:
    return sum(word.strip(_EDGE) in STOP_WORDS for word in words)


def _in_listed_language(blocks: list[tuple[str, float, int]]) -> bool:
    """Whether the page's long blocks have the stop words of a listed language."""
    texts = [text.lower().split() for text, link_share, _ in blocks if link_share <= LINK_SHARE]
    long = [words for words in texts if len(words) >= SHORT_WORDS]
    return sum(map(_stop_words, long)) >= LISTED_SHARE * sum(map(len, long))


def _first_pass(text: str, link_share: float, article: int, listed: bool) -> bool | None:
    """True for main text, False for the rest, None for undecided. ``listed``
    tells whether the page's language has stop words in the list."""
    if link_share > LINK_SHARE:
        return False
    words = text.lower().split()
    if len(words) < SHORT_WORDS and (text.isascii() or len(_UNSPACED.findall(text)) < 2 * SHORT_WORDS):
        return None
    if article:
        return True
    stops = _stop_words(words) / len(words)
    if stops >= STOP_SHARE:
        return True
    if stops:
        return None if listed else True
    # Without stop words to go by, a long text that is not made of links is main text.
    letters = len(_LETTER.findall(text))
    return letters > 0 and (not listed or 2 * len(_LATIN.findall(text)) < letters)


def main_text(page: str | None) -> str:
    """The main text of one page, one line per block; empty for none."""
    blocks = _blocks(page or "")
    listed = _in_listed_language(blocks)
    labels = [_first_pass(*block, listed) for block in blocks]
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for i, (_, _, article) in enumerate(blocks):
        if labels[i] is not None:
            last[article] = (i, labels[i])
        before.append(last.get(article))
    kept: list[str] = []
    last = {}
    for i in range(len(blocks) - 1, -1, -1):
        text, _, article = blocks[i]
        label = labels[i]
        if label is not None:
            last[article] = (i, label)
        else:
            near = [(abs(i - at), not good) for at, good in filter(None, (before[i], last.get(article)))]
            label = not min(near)[1] if near else True
        if label:
            kept.append(text)
    return "\n".join(reversed(kept))


@F.arrow_udf(StringType())
def _main_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in pages:
        yield pa.array((main_text(page) for page in batch.to_pylist()), pa.string())


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and the
    text's length ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments go; every other block of the page stays, in
    page order, one per line. A NULL, empty or text-free page gives an empty
    text; repeated pages are repeated in the result.
    """
    text = _main_text.asNondeterministic()(F.col(html_col))
    return pages.select(*keep, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
