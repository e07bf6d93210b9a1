"""Main-text extraction from HTML pages by scoring the element tree.

Each paragraph passes points for its length and commas to the elements around it, fewer with each level.
An element's points are discounted by the share of its text that is links.  The <main> or <article> around the
best element holds the article.  On a page without these, all text belongs to it that is neither furniture nor
mostly links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import read_table

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|[^<]++|<",
    re.DOTALL)
_ATTRIBUTES = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

# Elements without content, elements whose content is no markup, and elements inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Formulas stand inside a line as well; their annotations repeat them in another notation.
FORMULA = frozenset("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
                    "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                    "munderover none semantics annotation annotation-xml".split())
INLINE |= FORMULA
# Elements that never hold article text.
LEFT_OUT = frozenset("head nav footer aside button select noscript template dialog menu svg object "
                     "audio video canvas annotation annotation-xml".split()) | RAW
LEFT_OUT_ROLES = frozenset("navigation banner complementary contentinfo dialog alert alertdialog search menu "
                           "menubar toolbar".split())
# Parts of class names and ids of page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                      "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
                      "newsletter notice notices pagination popup promo promoted recommended related replies respond "
                      "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing about content and may stand beside one of furniture, also without a break: commentlist.
LAYOUT = frozenset("area articles bar block body bottom box buttons col column container content entry form group icons inner "
                   "item items left links list main news outer page panel post posts primary reader right row secondary "
                   "section site slot stories text title top unit user wrap wrapper".split())
# Words of furniture that articles are about as well: related-work, social-security, notice-period.
ORDINARY = frozenset("ad ads banner header footer menu notice notices navigation promoted recommended related replies respond "
                     "share sharing social sponsor sponsored subscribe".split())
_SENTENCE = re.compile(r"(?:\S+ ){3}[^.!?]*[.!?]|[^\x00-\x7F]{12,}[。！？]")
# A name with one of these tells how an element is laid out, not what it is: has-sidebar, comments-open.
STATES = frozenset("has with without no open closed enabled disabled".split())
HEADER = frozenset(("header",))
# With one of these a header is the article's own: entry-header.
ARTICLE_PARTS = frozenset("article content entry post story".split())
# An element whose parts include one of these is the frame of the page, and a header in it the site's.
FRAME_PARTS = frozenset("footer menu nav navbar navigation sidebar".split())
ARTICLE = frozenset(("article", "main"))
# Opening one of these ends an open element of the same group.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article main section div body html".split())
SIBLING_SHARE = 0.2
ARTICLE_SHARE = 0.25  # of the page's text, from which an <article> or <main> shows that what is around it is no furniture
WRAPPER_SHARE = 0.5  # of the page's text, over which a name such as content-sidebar-wrap or a form is no furniture
BODY_SHARE, BODY_CHARACTERS = 0.9, 500  # the same for names of furniture alone, such as sidebar


class Element:
    __slots__ = ("tag", "parent", "left_out", "in_article", "names", "frame", "around", "score", "characters",
                 "link_characters")

    def __init__(self, tag: str, parent: Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        found = {}
        if attributes.strip():
            found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTES.finditer(attributes)}
        self.left_out = (parent is not None and parent.left_out) or _is_left_out(tag, found)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)
        self.names = frozenset() if self.left_out else _furniture_names(tag, found, self.in_article)
        self.frame, self.around = False, frozenset()
        if parent is not None and (tag in FRAME_PARTS or any(n <= FRAME_PARTS for n in self.names)):
            parent.frame = True
        self.score, self.characters, self.link_characters = 0.0, 0, 0


def _is_left_out(tag: str, found: dict[str, str]) -> bool:
    return (tag in LEFT_OUT or "hidden" in found or found.get("aria-hidden") == "true"
            or found.get("role") in LEFT_OUT_ROLES
            or (tag not in ARTICLE and tag != "body" and tag != "html"
                and bool(re.search(r"display\s*:\s*none", found.get("style", "")))))


@lru_cache(maxsize=20_000)
def _name_words(name: str) -> frozenset[str]:
    """The words of a class name or id; one made of a furniture and a layout word counts as two."""
    words = []
    for word in re.findall("[a-z]+", name):
        parts = ((word[:cut], word[cut:]) for cut in range(2, len(word) - 2)) if word not in FURNITURE else ()
        words += next((p for p in parts if (p[0] in FURNITURE and p[1] in LAYOUT) or (p[0] in LAYOUT and p[1] in FURNITURE)), (word,))
    return frozenset(words)


def _in_doubt(name: frozenset[str]) -> bool:
    return name & FURNITURE <= ORDINARY and not name <= FURNITURE | LAYOUT


def _furniture_names(tag: str, found: dict[str, str], in_article: bool) -> frozenset[frozenset[str]]:
    """What may mark an element as furniture, each as a set of words: its class names, its id, its tag."""
    if tag in ARTICLE or tag == "body" or tag == "html":
        return frozenset()
    # A heading's id repeats its words.
    own_id = "" if re.fullmatch("h[1-6]", tag) else found.get("id", "")
    names = {_name_words(name) for name in (found.get("class", "") + " " + own_id).split()}
    own_header = in_article or any(HEADER < name and name & ARTICLE_PARTS for name in names)
    names = {n for n in names if n & FURNITURE and not n & STATES}
    if tag == "form" or found.get("role") == "form":
        names.add(frozenset(("form",)))
    if tag == "header":
        names.add(HEADER)
    return frozenset(n for n in names if n & FURNITURE != HEADER or not own_header)


Block = tuple[Element, list[tuple[Element, str, bool]]]


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements in order, and its blocks of text: the block element, and pieces (element, text, linked)."""
    elements = [Element("", None)]
    stack, blocks, pieces, links = elements[:], [], [], 0
    at = 0

    def end_block() -> None:
        nonlocal pieces
        if pieces:
            blocks.append((next(e for e in reversed(stack) if e.tag not in INLINE), pieces))
            pieces = []

    while match := _TOKENS.match(page, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            token = match[0]
            if (token[0] != "<" or token == "<") and not stack[-1].left_out:
                pieces.append((stack[-1], html.unescape(token), links > 0))
            continue
        tag = tag.lower()
        if tag == "br":
            pieces.append((stack[-1], " ", False))
            continue
        if tag not in INLINE and tag != "script" and tag != "style":
            end_block()
        if tag == "mtd" or tag == "mspace":
            pieces.append((stack[-1], " ", False))
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    links -= sum(e.tag == "a" for e in stack[depth:])
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = ENDS_OPEN.get(tag, ()) if tag not in INLINE else ()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in ended or (stack[depth].tag == "p" and tag not in INLINE):
                links -= sum(e.tag == "a" for e in stack[depth:])
                del stack[depth:]
                break
            if stack[depth].tag in SCOPES:
                break
        stack.append(Element(tag, stack[-1], match[3]))
        elements.append(stack[-1])
        links += tag == "a"
    end_block()
    return elements, blocks


def leave_out_furniture(elements: list[Element], blocks: list[Block]) -> None:
    """Mark the elements that their names show to be furniture, unless they hold the article."""
    pieces = [(element, len(text.strip())) for _, block in blocks for element, text, linked in block if not linked]
    held = dict.fromkeys(elements, 0)
    for element, size in pieces:
        held[element] += size
    for element in reversed(elements[1:]):
        held[element.parent] += held[element]
    named = {}  # how many elements with such names are around each element
    for element in elements:
        named[element] = named.get(element.parent, 0) + bool(element.names)
    for tag in ARTICLE:
        # Comments and teasers can be <article> too; the article itself has the fewest names around it.
        found = [e for e in elements if e.tag == tag and held[e] and held[e] >= ARTICLE_SHARE * held[elements[0]]]
        holder = min(found, key=lambda e: (named[e], -held[e]), default=None)
        while holder is not None:
            holder.names = frozenset()
            holder = holder.parent
    for element in elements[1:]:
        parent = element.parent
        if element.names and not (element.frame or parent.frame or parent.tag in ("", "html", "body")):
            element.names = frozenset(n for n in element.names if n & FURNITURE != HEADER)
        element.around = parent.around | element.names if element.names else parent.around

    # Names are judged by all the text they cover, since some site builders name every paragraph a widget.
    texts: dict[frozenset, int] = {}
    for element, size in pieces:
        texts[element.around] = texts.get(element.around, 0) + size
    covered = {name: sum(size for around, size in texts.items() if name in around)
               for name in {n for e in elements for n in e.names}}
    prose = set()  # names in doubt with a sentence under them
    for block, block_pieces in blocks:
        if doubtful := {name for name in block.around if _in_doubt(name)}:
            if _SENTENCE.search(" ".join("".join(text for _, text, linked in block_pieces if not linked).split())):
                prose |= doubtful
    furniture = set()
    for name in sorted(covered.keys() - prose, key=lambda n: (not n <= FURNITURE, covered[n], sorted(n))):
        total, own = sum(texts.values()), sum(size for around, size in texts.items() if name in around)
        if name <= FURNITURE:
            holds_article = own > BODY_SHARE * total and own >= BODY_CHARACTERS
        else:
            holds_article = own > WRAPPER_SHARE * total
        if not holds_article:
            furniture.add(name)
            texts = {around: size for around, size in texts.items() if name not in around}
    for element in elements:
        element.left_out = element.left_out or not furniture.isdisjoint(element.around)


def text_runs(page: str) -> list[tuple[Element, str, bool]]:
    """The page's blocks of text outside page furniture: the block element, the text, whether it is mostly links."""
    elements, blocks = parse_page(page)
    leave_out_furniture(elements, blocks)
    runs = []
    for around, pieces in blocks:
        pieces = [(text, linked) for element, text, linked in pieces if not element.left_out]
        text = " ".join("".join(text for text, _ in pieces).split())
        if text:
            linked = min(sum(len(text) for text, linked in pieces if linked), len(text))
            runs.append((around, text, 2 * linked > len(text)))
            element = around
            while element is not None:
                element.characters += len(text)
                element.link_characters += linked
                element = element.parent
    return runs


def main_text(page: str) -> str:
    """The article of a page: its blocks in page order, one per line; empty if there is none."""
    runs = text_runs(page)
    if not runs:
        return ""
    scored = {}
    for element, text, _ in runs:
        points = 1 + text.count(",") + text.count("，") + min(len(text) / 100, 3)
        # A paragraph's points go to what holds it; text straight inside a container counts for that.
        holder, level = (element.parent if element.tag not in SCOPES and element.parent else element), 1
        while holder is not None:
            holder.score += points / level
            scored[id(holder)] = holder
            holder, level = holder.parent, level * 2 if level == 1 else level + 2
    value = lambda e: e.score * (1 - e.link_characters / max(e.characters, 1))
    best = max(scored.values(), key=value)  # the first met among equals
    marked = None
    holders = set()  # the best element and all around it
    element = best
    while element is not None:
        holders.add(element)
        marked = element if element.tag in ARTICLE else marked
        element = element.parent
    least = SIBLING_SHARE * value(marked) if marked else 0

    def kept_beside_marked(element: Element) -> bool:
        while element is not None:
            if element is marked:
                return True
            if element.parent is marked.parent:
                heading = re.fullmatch("h[1-6]", element.tag) is not None
                return heading or value(element) >= least > 0 or (
                    element.tag == "p" and element.characters > 80 and element.link_characters * 4 < element.characters)
            element = element.parent
        return False

    def kept_on_page(element: Element, mostly_links: bool) -> bool:
        above = element
        while above not in holders:
            # A paragraph is judged by itself; other text, as a list's title, goes with what is around it.
            mostly_links |= element.tag != "p" and 2 * above.link_characters > above.characters
            above = above.parent
        heading = re.fullmatch("h[1-6]", element.tag) is not None and element.parent in holders
        return above is best or heading or not mostly_links

    return "\n".join(text for element, text, mostly_links in runs
                     if (kept_beside_marked(element) if marked else kept_on_page(element, mostly_links)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text to each row of ``pages`` (``page_id``, ``url``, ``html``; others are left out).

    Returns ``page_id``, ``url`` and ``text``.  Null and empty pages, and pages of furniture alone, give an
    empty text; repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [main_text(page or "") for page in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page of a corpus folder."""
    return (extract_main_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
