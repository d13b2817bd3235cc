"""Main text of web pages: the article, without the parts that every page of a site has."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.tables import map_batches
from carelens.sources.tables import read_table

#: Elements whose content is no markup, or never shown.
RAW = "script style title textarea noscript iframe template noembed noframes xmp svg".split()
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold text of their own, so that their points go to the element around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote dd dt td th figcaption caption summary address".split())
#: Elements that are never part of an article.
FURNITURE = frozenset("nav aside footer form button select menu dialog search fieldset".split())
#: The same, told by a word of the class, id or role.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices"
    " pager pagination popup promo promotion related replies search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar complementary contentinfo".split()
)
#: A class such as ``has-sidebar`` describes a page, not the element itself.
DESCRIBING_WORDS = frozenset("has with without no is show hide".split())
#: A start tag of one of these ends an open element of the same group, up to the given parents.
SIBLINGS = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset("ul ol menu dir".split()))),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset("tr table".split()))),
    **dict.fromkeys(["tr"], (frozenset(["tr"]), frozenset("table tbody thead tfoot".split()))),
    **dict.fromkeys(["option"], (frozenset(["option"]), frozenset(["select"]))),
}
#: Elements nested deeper than this count as siblings, so that broken pages take no longer than others.
DEEPEST = 128
COMMAS = ",،、，"
#: Siblings of the best container with this share of its points belong to the article as well.
SIBLING_SHARE = 0.2
#: A container with several links that make up this share of its text is a menu.
MENU_SHARE = 0.9

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
_SKIPPED = rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<({'|'.join(RAW)})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
_TAG = re.compile(rf"{_SKIPPED}|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(>?)", re.I | re.S)
# For the rest of a page after a quote that never ends.
_PLAIN_TAG = re.compile(rf"{_SKIPPED}|<(/?)([a-z][^\s/>]*+)([^>]*+)(>?)", re.I | re.S)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A block element with the figures that decide whether it belongs to the article."""

    __slots__ = ("tag", "parent", "dropped", "depth", "points", "chars", "linked", "links")

    def __init__(self, tag: str, parent: Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.depth = parent.depth + 1 if parent else 0
        self.points, self.chars, self.linked, self.links = 0.0, 0, 0, 0

    def around(self) -> Iterator[Element]:
        """This element and all that contain it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent


def _names_furniture(attributes: str) -> bool:
    for found in _NAMING.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            words = [w.lower() for w in _WORD.findall(name)]
            if words and words[0] not in DESCRIBING_WORDS and not FURNITURE_WORDS.isdisjoint(words):
                return True
    return False


def _is_furniture(tag: str, attributes: str, parent: Element) -> bool:
    if tag in FURNITURE:
        return True
    if tag in ("html", "body", "main"):
        return False
    if tag == "header" and all(e.tag not in ("article", "main") for e in parent.around()):
        return True
    return bool(attributes) and (_names_furniture(attributes) or _HIDDEN.search(attributes) is not None)


class PageReader:
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self, page: str):
        self.root = self.here = Element("html", None, False)
        self.blocks: list[tuple[Element, str]] = []
        self.pieces: list[str] = []
        self.linked = self.links = 0
        self.link: Element | None = None
        at, pattern = 0, _TAG
        while at is not None:
            at, pattern = self._read(page, at, pattern), _PLAIN_TAG
        self._end_block()

    def _read(self, page: str, at: int, pattern: re.Pattern) -> int | None:
        """Read on from ``at``; the result is where a tag with an endless quote begins, if any."""
        for token in pattern.finditer(page, at):
            self._text(page[at : token.start()])
            at = token.end()
            if token[3]:
                if not token[5]:  # the page ended inside the tag
                    return token.start() if pattern is _TAG else None
                self._tag(token[3].lower(), token[4], bool(token[2]))
        self._text(page[at:])
        return None

    def _text(self, text: str) -> None:
        if text and not self.here.dropped:
            text = html.unescape(text)
            self.pieces.append(text)
            if self.link is not None:
                self.linked += len(text.strip())

    def _tag(self, tag: str, attributes: str, closing: bool) -> None:
        if tag in BLOCKS:
            self._end_block()
            if closing:
                self._close({tag}, frozenset(["td", "th", "table"]) - {tag})
            else:
                self._open(tag, attributes)
        elif tag == "a":
            self.link = None if closing else self.here
            self.links += not closing
        elif tag in ("br", "wbr", "img", "input"):
            self.pieces.append("" if tag == "wbr" else " ")

    def _open(self, tag: str, attributes: str) -> None:
        self._close({"p"}, frozenset(["td", "th", "table", "button"]))
        if tag in SIBLINGS:
            self._close(*SIBLINGS[tag])
        if tag in ("hr", "html"):
            return
        parent = self.here if self.here.depth < DEEPEST else self.here.parent
        self.here = Element(tag, parent, parent.dropped or _is_furniture(tag, attributes, parent))

    def _close(self, tags: set[str] | frozenset[str], limits: frozenset[str]) -> None:
        """Leave the innermost open element of ``tags``, unless one of ``limits`` lies around the place first."""
        element = self.here
        while element.tag not in tags:
            if element.tag in limits or element.parent is None:
                return
            element = element.parent
        while element.parent is not None and self.here is not element.parent:
            if self.link is self.here:
                self.link = None
            self.here = self.here.parent

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split()) if self.pieces else ""
        if text:
            self.blocks.append((self.here, text))
            self._pass_points(text, min(self.linked, len(text)))
        self.pieces, self.linked, self.links = [], 0, 0

    def _pass_points(self, text: str, linked: int) -> None:
        """A block's points go in full to its container, by half to the next one, then by ever less."""
        size = len(text)
        points = (1 + sum(map(text.count, COMMAS)) + min(size / 100, 3)) * (1 - linked / size)
        level = 0 if self.here.tag in PARAGRAPHS else 1
        for element in self.here.around():
            element.chars += size
            element.linked += linked
            element.links += self.links
            element.points += points / (1 if level < 2 else 2 if level == 2 else 3 * (level - 1))
            level += 1


def main_text(page: str) -> str:
    """The article's blocks, joined by line ends; empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments
    go first, told by element names, classes, ids and roles.  What is left
    competes: every block of text gives points for its length and commas,
    less its share of links, to the elements around it.  The best one is
    kept, or the ``article`` or ``main`` element that contains it, together
    with siblings that do nearly as well.
    """
    reader = PageReader(page)
    containers = {id(e): e for holder, _ in reader.blocks for e in holder.around() if e.tag not in PARAGRAPHS}
    if not containers:
        return ""
    best = max(containers.values(), key=lambda e: e.points)
    for tag in ("article", "main"):
        if named := next((e for e in best.around() if e.tag == tag), None):
            best = named
            break

    def belongs(element: Element) -> bool:
        if element is best:
            return True
        if element.parent is not best.parent or best.parent is None:
            return False
        if best.tag in ("article", "main"):
            return element.tag == best.tag and element.points >= SIBLING_SHARE * best.points
        part_of_article = element.tag in PARAGRAPHS or element.parent.tag not in ("html", "body") or element.points >= SIBLING_SHARE * best.points
        return 2 * element.linked < element.chars and part_of_article

    def is_menu(element: Element) -> bool:
        return element is not best and element.tag not in PARAGRAPHS and element.links > 1 and element.linked >= MENU_SHARE * element.chars

    kept = []
    for holder, text in reader.blocks:
        inside = False
        for element in holder.around():
            if is_menu(element):
                break
            if belongs(element):
                inside = True
                break
        if inside:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` of every page with its main ``text`` and ``n_chars``, the text's length.

    Character references are decoded, white space inside a block becomes one
    space, and nothing of the article is dropped or cut, however long it is.
    Null, empty and broken pages are read like any other; a page without an
    article gets an empty text.  Repeated rows give repeated results.  Other
    columns are ignored, so they may have any name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(len(keep)).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).alias("_html" if html_col in keep else html_col))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.transform(map_batches, run, f"{kept}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
