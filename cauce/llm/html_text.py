"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides blocks by where
they stand, by their share of link text, and by their length and share of stop words. In a
page whose language has none of the stop words, long blocks count as article text. The
second pass lets each undecided block inherit the label of the nearest decided block of
its section (after Pomikálek, "Removing Boilerplate and Duplicate Content from Web
Corpora", 2011).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he her his in is it not of on or that the this to was were which with you
als auf aus bei das dem den der des die ein eine einer er es für ich im ist mit nicht sich sie sind und von war wird zu
au aux avec ce dans de des du elle en est et il je la le les leur ne nous ou par pas plus pour que qui sa se son sur un une
al como con del el ella en entre era es esta la las lo los más me mi muy no para pero por que se si sin su sus un una y
""".split())

#: Elements whose content is never text, elements that hold no article text, and the
#: inline elements, which do not end a block.
UNSEEN = frozenset("script style noscript template svg iframe object canvas head title".split())
BESIDE = frozenset("nav footer aside form button select textarea menu dialog".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr
math mfrac mi mn mo mover mroot mrow ms msqrt msub msubsup msup mtext munder munderover""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what is not article text.
BESIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments
consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination
popup promo promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar
widget""".split())
#: Elements that hold the article; sections within which labels are inherited.
ARTICLE = frozenset("article main".split())
#: Elements whose class, id and role tell nothing about their text.
WHOLE = ARTICLE | {"html", "body"}

MOST_LINKED = 0.5
LEAST_STOP_WORDS = 0.2
LEAST_WORDS = 10
#: Letters of a block that is long in any language, also in those without spaces.
LONG_LETTERS = 50

_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSHOWN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: float  # share of its characters that are link text
    section: int  # 0 outside of articles, else the article's number
    beside: bool  # in a menu, footer, advert or the like
    mark: int = -1  # number of the innermost element around it whose names mark it as such
    heading: bool = False


def _stands_beside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    return (name in BESIDE or name == "header" and not in_article or "hidden" in attributes
            or _UNSHOWN.search(attributes.get("style", "")) is not None)


def _is_marked(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in WHOLE:
        return False
    names = " ".join(attributes.get(a, "") for a in ("class", "id", "role"))
    words = re.split("[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())
    # An article's own header holds its title.
    return not BESIDE_WORDS.isdisjoint(words) or "header" in words and not in_article


def _attributes(written: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(written)}


def _end_of(html: str, name: str, at: int) -> int:
    """Where the element ``name`` that begins before ``at`` ends, or -1."""
    depth = 1
    for m in re.compile(f"<(/?){name}(?=[\\s/>])[^>]*>", re.IGNORECASE).finditer(html, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return -1


def _is_long(block: Block) -> bool:
    return block.linked <= MOST_LINKED and sum(map(len, _WORD.findall(block.text))) >= LONG_LETTERS


def _apply_marks(found: list[Block], outer: list[int], around: list[int]) -> None:
    """Set ``beside`` for blocks in marked elements, except those that hold the article: the
    article or main element with the most text or, in a page without one, all long blocks.
    ``outer`` has each marked element's next marked one outwards, ``around`` each article's."""
    held = [0] * len(outer)
    if around:
        sizes = [0] * len(around)
        for b in found:
            if b.section and not b.beside:
                sizes[b.section - 1] += len(b.text)
        all_, inner = 1, [around[sizes.index(max(sizes))]]
    else:
        inner = [b.mark for b in found if not b.beside and _is_long(b)]
        all_ = len(inner)
    for mark in inner:
        if mark >= 0:
            held[mark] += 1
    for mark in range(len(outer) - 1, -1, -1):
        if outer[mark] >= 0:
            held[outer[mark]] += held[mark]
    counts: list[bool] = []
    for mark, n in zip(outer, held):
        counts.append(n < max(all_, 1) or mark >= 0 and counts[mark])
    for b in found:
        b.beside = b.beside or b.mark >= 0 and counts[b.mark]


def blocks(html: str) -> list[Block]:
    """The page's blocks that hold text, in page order."""
    found: list[Block] = []
    open_: list[tuple[str, bool, int, int]] = []  # element, stands beside, section, mark
    outer: list[int] = []
    around: list[int] = []
    parts: list[str] = []
    unclosed: set[str] = set()  # inline elements without an end in the rest of the page
    linked = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, beside, section, mark = open_[-1] if open_ else ("", False, 0, -1)
            heading = any(name in HEADINGS for name, *_ in open_[-2:])
            found.append(Block(text, linked / len(text), section, beside, mark, heading))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        parts.append(text)
        if links:
            linked += len(" ".join(text.split()))

    while at < len(html):
        tag = html.find("<", at)
        if tag < 0:
            add(html[at:])
            break
        if tag > at:
            add(html[at:tag])
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = len(html) if end < 0 else end + 3
            continue
        if html.startswith(("<!", "<?"), tag):
            end = html.find(">", tag)
            at = len(html) if end < 0 else end + 1
            continue
        m = _TAG.match(html, tag)
        if not m:  # a lone "<" is text
            add("<")
            at = tag + 1
            continue
        at, closing, name, attributes = m.end(), m[1], m[2].lower(), m[3]
        if name in UNSEEN and not closing:
            if attributes.endswith("/"):
                continue
            end = re.compile(f"</{name}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html) if name in ("script", "style") else at
            continue
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            if attributes and not closing and name != "a" and name not in VOID and name not in unclosed:
                named = _attributes(attributes)
                if _stands_beside(name, named, True) or _is_marked(name, named, True):
                    end = _end_of(html, name, at)
                    if end < 0:
                        unclosed.add(name)
                    at = max(at, end)
            continue
        end_block()
        if name in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
                links = 0
            continue
        if name == "p" and open_ and open_[-1][0] == "p":
            open_.pop()
        _, beside, section, mark = open_[-1] if open_ else ("", False, 0, -1)
        if name in ARTICLE and not section:
            around.append(mark)
            section = len(around)
        named = _attributes(attributes)
        if _is_marked(name, named, section > 0):
            outer.append(mark)
            mark = len(outer) - 1
        open_.append((name, beside or _stands_beside(name, named, section > 0), section, mark))
    end_block()
    _apply_marks(found, outer, around)
    return found


def _first_pass(page: list[Block], i: int) -> bool | None:
    """True for article text, False for anything else, None where the rules cannot tell."""
    block = page[i]
    if block.beside:
        return False
    if block.linked > MOST_LINKED:
        # Within an article a single linked block belongs to the text; lists of links do not.
        near = [b for b in page[max(i - 1, 0):i] + page[i + 1:i + 2] if b.section == block.section and not b.beside]
        alone = block.section and near and all(b.linked <= MOST_LINKED for b in near)
        return None if alone else False
    words = _WORD.findall(block.text.lower())
    if len(words) >= LEAST_WORDS and sum(w in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    return None


def _within_articles(page: list[Block]) -> bool:
    """Whether the page's article elements hold its article: most of its long text. Others hold
    teasers, and stand among text that is the article."""
    inside, outside = (sum(len(b.text) for b in page if bool(b.section) == within and not b.beside and _is_long(b))
                       for within in (True, False))
    return any(b.section for b in page) and inside >= outside


def main_text(html: str | None) -> str:
    """The article's blocks, each with single spaces, joined by one space. A page without
    article text, a NULL page included, gives an empty text.

    Of the blocks that the first pass leaves undecided, long ones stay, and so do headings and
    other short ones of an article unless all around them is something else; elsewhere the
    nearest decided block tells."""
    page = blocks(html or "")
    decided = [_first_pass(page, i) for i in range(len(page))]
    if _within_articles(page):  # what stands outside is not article text, but for a title just before
        first = next(i for i, b in enumerate(page) if b.section)
        titled = any(b.heading and b.section for b in page)
        decided = [d if b.section else i == first - 1 and b.heading and not titled and d is not False
                   for i, (b, d) in enumerate(zip(page, decided))]
    if True not in decided:
        decided = [d is None and _is_long(b) or d for b, d in zip(page, decided)]
    decided = [True if d is None and _is_long(b) else d for b, d in zip(page, decided)]
    before, after = list(decided), list(decided)
    reach_before, reach_after = [0] * len(page), [0] * len(page)
    for order, label, reach, step in ((range(len(page)), before, reach_before, -1),
                                      (range(len(page) - 1, -1, -1), after, reach_after, 1)):
        for i in order:
            j = i + step
            if decided[i] is None and 0 <= j < len(page) and not page[j].beside \
                    and page[j].section == page[i].section:
                label[i], reach[i] = label[j], reach[j] + 1
    kept = []
    for i, block in enumerate(page):
        label = decided[i]
        around = {before[i], after[i]} - {None}
        if label is None and (block.section or block.heading):
            label = True in around or block.section > 0 and (block.heading or not around)
        elif label is None and around:  # the nearer one; the following one if both are as near
            near = [x for x in ((reach_after[i], after[i]), (reach_before[i], before[i])) if x[1] is not None]
            label = min(near, key=lambda x: x[0])[1]
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (its code points) of every row of ``pages``."""
    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": text,
                                "n_chars": [len(t) for t in text]})

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInPandas(extracted, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
