"""Main text of web pages by two passes over their text blocks.

The first pass decides clear blocks by where they stand and by their length, link density and
stop-word density.  The second gives each block that stayed undecided, mostly short ones, the label
of its nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from civicflow.llm.common import ship_package

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
our she so that the their them there they this to was we were what when which who will with would you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur lui mais ne nous par pas plus pour que
qui sa se ses son sont sur un une vous
aber als am auch auf aus bei bin bis das dem den der die durch ein eine einem einen einer er es für hat ich ihr im
ist mit nach nicht noch nur oder sein sich sie sind so über um und vom von vor war wie wir zu zum zur
al como con del el ella entre era esta este ha hay las lo los más me mi muy no o para pero por si sin su sus también
todo y ya
""".split())
MIN_CHARS = 70  # shorter blocks are left to their neighbours
MAX_LINKS = 0.4  # share of a block's characters that stand in links
MIN_STOP_WORDS = 0.1  # share of a block's words
KNOWN_LANGUAGE = 0.2  # in texts of the languages above, some long block has a larger share

_HIDDEN = frozenset("head script style noscript template svg iframe button select textarea object canvas".split())
_AROUND = frozenset("nav footer aside menu dialog".split())
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark what isn't part of an article.
_MARKED = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo
related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that make a class name tell of a page's state, as in has-sidebar, no-cookies or comments-open.
_STATES = frozenset("closed disabled enabled has hidden hide is js no not off on open show with without".split())


def _is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's names say that it surrounds an article."""
    for name, value in attrs:
        for whole in (value or "").lower().split() if name in ("class", "id", "role") and tag not in ("html", "body") else ():
            words = {*re.split(r"[^a-z]+", whole)}
            if words & _MARKED and not words & _STATES:
                return True
    return False


@dataclass
class Block:
    inside: bool  # in an article or main element
    outside: bool  # in a menu, footer, advert or the like
    wrapped: int  # what it stands in may hold a whole page: 1 for a form, 2 for an element marked as surroundings
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class _Blocks(HTMLParser):
    """Splits a page into text blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int, bool, bool]] = [("", False, False, 0, False, False)]
        self.blocks: list[Block] = [Block(False, False, 0)]

    def _next(self) -> None:
        _, _, outside, wrapped, inside, _ = self.open[-1]
        self.blocks.append(Block(inside, outside, wrapped))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.blocks[-1].parts.append(" ")
        if tag in _BLOCKS:
            self._close("p", upto=_BLOCKS - {"p"})
            if tag == "li":
                self._close("li", upto={"ul", "ol", "menu"})
        if tag not in _VOID:
            _, hidden, outside, wrapped, inside, linked = self.open[-1]
            article = tag in ("article", "main")
            outside |= tag in _AROUND or tag == "header" and not inside
            if inside or article:
                outside |= tag == "form" or _is_marked(tag, attrs)
            else:
                header = any("header" in re.split(r"[^a-z]+", (value or "").lower()) for name, value in attrs if name in ("class", "id", "role"))
                wrapped = max(wrapped, 2 * (_is_marked(tag, attrs) or header and tag not in ("html", "body")), tag == "form")
            self.open.append((tag, hidden or tag in _HIDDEN, outside, wrapped, inside or article, linked or tag == "a"))
        if tag in _BLOCKS:
            self._next()

    def handle_endtag(self, tag: str) -> None:
        self._close(tag, upto=() if tag in _BLOCKS or tag in _HIDDEN else _BLOCKS)
        if tag in _BLOCKS:
            self._next()

    def _close(self, tag: str, upto) -> None:
        """End the innermost open ``tag`` and what is open in it, unless one of ``upto`` stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in upto:
                return

    def handle_data(self, data: str) -> None:
        _, hidden, _, _, _, linked = self.open[-1]
        if not hidden:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) if linked else 0


def _stop_words(block: Block) -> float:
    words = block.text.lower().split()
    return sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)


def _decide(block: Block, has_article: bool, least: float) -> bool | None:
    """Whether a block clearly belongs to the main text; None: its neighbours decide.

    ``least``: the share of stop words that a long block needs.
    """
    if block.outside or has_article and not block.inside:
        return False
    if block.linked > MAX_LINKS * len(block.text):
        return None if block.inside else False  # an article's list of sources goes with what it stands in
    if len(block.text) < MIN_CHARS:
        return None
    return True if _stop_words(block) >= least else None


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by one space (none: empty)."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = []
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
    # A form or a marked element may hold the whole page.  It counts as surroundings only if something is left without it.
    for wrapped in (0, 1, 2):
        left = [not block.outside and (block.wrapped < 2 and block.wrapped <= wrapped or wrapped == 2 and block.inside)
                for block in blocks]
        if any(_decide(block, False, 0.0) for block, own in zip(blocks, left, strict=True) if own):
            break
    for block, own in zip(blocks, left, strict=True):
        block.outside = not own
    has_article = any(block.inside and not block.outside for block in blocks)
    # In other languages the stop words tell nothing, so length and links alone decide.
    known = any(_decide(block, has_article, KNOWN_LANGUAGE) for block in blocks)
    labels = [_decide(block, has_article, MIN_STOP_WORDS if known else 0.0) for block in blocks]
    # An article's blocks look only at each other: what surrounds it says nothing about them.
    own = [at for at, block in enumerate(blocks) if not has_article or block.inside and not block.outside]
    decided = [(at, labels[at]) for at in own if labels[at] is not None]
    kept, later = [], 0
    for at in own:
        while later < len(decided) and decided[later][0] < at:
            later += 1
        label = labels[at]
        if label is None:
            near = [(abs(other - at), not good, good) for other, good in decided[max(0, later - 1): later + 1]]
            label = min(near)[2] if near else has_article
        if label:
            kept.append(blocks[at].text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page from its whole ``html`` (null: empty).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored and repeated rows kept.
    Returns ``page_id, url, text, n_chars``; a page without main text has an empty one.
    """
    ship_package(pages.sparkSession)

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(html) for html in frame["html"].array]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts,
                                "n_chars": [len(text) for text in texts]})

    return (pages.selectExpr("cast(page_id AS string) AS page_id", "url", "html")
            .mapInPandas(extract, "page_id string, url string, text string, n_chars long")
            .selectExpr("cast(page_id AS bigint) AS page_id", "url", "text", "n_chars"))
