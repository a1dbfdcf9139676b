"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is penalized by its link density. The highest-scoring
container is selected in full, along with any siblings that appear to continue the article.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.words import map_slices

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph-level and grouping elements. Neither kind is treated as an article container.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article center div form main section td".split())
# Boilerplate elements around an article, and elements whose content is not prose.
BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer header menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
TABLE_HEADER_TAGS = frozenset(("th", "thead", "tr"))
LINE_BREAK_TAGS = frozenset(("br", "hr"))
# Tags that create no element: void tags and those implicit in every page.
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate article content or boilerplate.
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
ARTICLE_HEADER_KEYWORDS = frozenset("article entry post story".split())
ADVERT_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = ADVERT_KEYWORDS | frozenset(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright dialog discussion disqus foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup related replies reply respond search share sharing side sidebar signup
    social subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" describe related content, not the element's own role.
MODIFIER = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
TAG_START = re.compile(r"<[A-Za-z/!?]")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

COMMAS = ",，、،"
CHARS_PER_POINT = 100
FULL_PARAGRAPH_CHARS = 25
# Fraction of a paragraph's score added to each ancestor container, nearest first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_TAG_WEIGHT = 3
TITLED_WEIGHT = 1.9
ARTICLE_NAME_WEIGHT = 1.5
MIN_SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.5


@dataclass(eq=False)
class Element:
    """A DOM element whose text is ``page.blocks[first:end]``.

    ``frame`` is the nearest enclosing element marked as boilerplate, which may be this element itself.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    weight: float = 1
    frame: Element | None = None
    unreadable: bool = False
    in_link: bool = False
    in_paragraph: bool = False
    in_article: bool = False
    is_own_header: bool = False
    has_title: bool = False
    first: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    children: list[Element] = field(default_factory=list)

    @property
    def link_density(self) -> float:
        return min(self.link_chars / max(self.chars, 1), 1)

    @property
    def score(self) -> float:
        return self.points * self.weight * (1 - self.link_density)


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(tag, parent, attributes.get("class") or "", frame=parent.frame)
    labels = f"{element.classes} {attributes.get('id') or ''} {attributes.get('role') or ''}".split()
    keywords = {
        word.lower()
        for label in labels
        if not MODIFIER.search(label)
        for word in NAME_WORD.findall(label)
    }
    hidden = "hidden" in attributes or HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    element.unreadable = parent.unreadable or tag in NON_TEXT_TAGS or bool(hidden)
    element.in_link = "href" in attributes if tag == "a" else parent.in_link
    element.in_paragraph = tag == "p" or parent.in_paragraph
    # On headings, table headers and inline elements, keywords describe styling rather than the element's role.
    is_heading = tag in HEADING_TAGS or (tag in TABLE_HEADER_TAGS and parent.in_article)
    boilerplate_hint = (
        keywords & (ADVERT_KEYWORDS if parent.in_paragraph else BOILERPLATE_KEYWORDS)
        and not is_heading
    )
    if tag in BOILERPLATE_TAGS or tag == "form" or boilerplate_hint:
        element.frame = element
    elif tag in ("article", "main"):
        element.weight = ARTICLE_TAG_WEIGHT
    elif keywords & ARTICLE_KEYWORDS:
        element.weight = ARTICLE_NAME_WEIGHT

    # An article's own header is also boilerplate, but its headings are article content.
    element.in_article = parent.in_article or tag in ("article", "main")
    element.is_own_header = "header" in {tag, *keywords} and bool(
        parent.in_article or keywords & ARTICLE_HEADER_KEYWORDS
    )
    if tag in HEADING_TAGS and element.frame and element.frame.is_own_header:
        element.frame = element.frame.parent.frame
    return element


def _repair_html(html: str) -> str:
    """Apply browser-style fixes for input that breaks the parser: truncation, marked sections, overlong references."""
    if truncated_tag := TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    # Close any unterminated comment; otherwise this is a no-op.
    html += "<!-- -->"
    return (
        OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
        .removeprefix("\ufeff")
        .replace("<![", "<!-[")
    )


class Page(HTMLParser):
    """A parsed page: block-level ``elements`` in document order, and text ``blocks``, each with its own leaf node.

    As in a browser, unmatched end tags are ignored and missing ones are inferred.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        root = Element("body")
        self.elements = [root]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [root]
        self._open_tags = Counter()
        self._block = root
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(_repair_html(html))
        self.close()
        self._end_block()
        while self._open:
            self._pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            index, block = len(self.blocks), self._block
            leaf = Element(
                "p",
                block,
                frame=block.frame,
                first=index,
                end=index + 1,
                link_chars=self._link_chars,
            )
            block.children.append(leaf)
            self.elements.append(leaf)
            self.blocks.append((leaf, text))
        self._pieces, self._link_chars = [], 0

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            self._end_block()
            element.end, self._block = len(self.blocks), element.parent
        return element

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_BREAK_TAGS and not self._open[-1].unreadable:
            self._end_block()
        if tag in LINE_BREAK_TAGS or tag in IGNORED_TAGS:
            return
        while tag in BLOCK_TAGS and (
            self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            if self._open[-1].tag in NON_TEXT_TAGS:
                break
            self._pop()
        element = _create_element(tag, dict(attrs), self._open[-1])
        if self._open_tags["pre"] or self._open_tags["code"]:
            element.frame = self._open[-1].frame
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._end_block()
            element.parent, element.first = self._block, len(self.blocks)
            self._block.children.append(element)
            self.elements.append(element)
            self._block = element

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unreadable and current.frame is self._block.frame:
            self._pieces.append(data)
            if current.in_link:
                self._link_chars += len(data.strip())


def _score_text(text: str) -> float:
    return (
        min(len(text) / FULL_PARAGRAPH_CHARS, 1)
        + sum(map(text.count, COMMAS))
        + len(text) / CHARS_PER_POINT
    )


def _find_article_wrapper(page: Page) -> Element | None:
    """Return the form or misleadingly named element that wraps the page content, or None (the usual case)."""
    prose_chars = Counter()
    for leaf, text in page.blocks:
        prose_chars[leaf.frame] += max(len(text) - 2 * leaf.link_chars, 0)
    eligible = [
        element
        for element in page.elements
        if element.frame is None or element.frame.tag not in BOILERPLATE_TAGS
    ]
    main_wrappers, title_wrappers, article_wrappers = (
        [e.frame for e in eligible if e.tag == tag] for tag in ("main", "h1", "article")
    )
    candidates = main_wrappers
    # Comments and notices also contain headings and article elements, so these require stronger evidence.
    if None not in title_wrappers:
        lacks_content = prose_chars[None] < CHARS_PER_POINT
        if lacks_content or None not in main_wrappers:
            candidates += title_wrappers
        if lacks_content and None not in article_wrappers:
            candidates += article_wrappers or [
                e.frame
                for e in eligible
                if e.weight > 1 and e.frame and e.frame.tag == "form"
            ]
    return max([None, *candidates], key=prose_chars.__getitem__)


def _propagate_scores(page: Page, wrapper: Element | None) -> None:
    """Score the text blocks whose ``frame`` is ``wrapper`` and propagate the scores to their ancestors."""
    nearest_container = {}
    for element in page.elements[1:]:
        parent = element.parent
        is_container = parent.parent is None or (
            parent.tag in CONTAINER_TAGS and not parent.is_own_header
        )
        nearest_container[element] = (
            parent if is_container else nearest_container[parent]
        )

    for leaf, text in page.blocks:
        if leaf.frame is not wrapper:
            leaf.link_chars = 0
            continue
        leaf.chars, ancestor, text_score = (
            len(text),
            nearest_container[leaf],
            _score_text(text),
        )
        if leaf.parent.tag == "h1":
            leaf.has_title, ancestor.weight = True, max(ancestor.weight, TITLED_WEIGHT)
        for weight in ANCESTOR_SCORE_WEIGHTS:
            ancestor.points += weight * text_score
            if (ancestor := nearest_container.get(ancestor)) is None:
                break
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Return whether a sibling of the highest-scoring container belongs to the same article.

    An article element or a container with a title is considered complete, except for siblings with the same
    tag and classes. Any other container also accepts standalone paragraphs and high-scoring containers.
    """
    if sibling.link_density > MAX_SIBLING_LINK_DENSITY:
        return False
    if sibling.has_title and not best.has_title:
        return sibling.tag == "h1" or best.tag not in ("article", "main")
    same_tag_and_classes = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    meets_score_threshold = sibling.score >= MIN_SIBLING_SCORE_RATIO * best.score
    if best.tag in ("article", "main"):
        return same_tag_and_classes and meets_score_threshold
    if same_tag_and_classes and (best.classes or best.tag == "section"):
        return True
    return not best.has_title and (
        sibling.tag not in CONTAINER_TAGS or meets_score_threshold
    )


def _select_article_elements(page: Page) -> list[Element]:
    """Return the highest-scoring container and the siblings that continue it.

    The container is first expanded to its enclosing article element, or to ancestors that add no text.
    """
    best = ancestor = max(page.elements, key=lambda element: element.score)
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    best = ancestor or best
    while (
        best.tag not in ("article", "main")
        and best.parent
        and best.parent.chars == best.chars
    ):
        best = best.parent
    siblings = best.parent.children if best.parent else [best]
    return [
        sibling
        for sibling in siblings
        if sibling is best or _is_article_continuation(sibling, best)
    ]


def _is_menu_entry(leaf: Element) -> bool:
    """Return whether a non-title block and its enclosing group both have high link density.

    The group is checked too because an article paragraph may consist entirely of a link.
    """
    group = leaf.parent.parent if leaf.parent.tag in PARAGRAPH_TAGS else leaf.parent
    return (
        not leaf.has_title
        and min(leaf.link_density, group.link_density) > MENU_LINK_DENSITY
    )


def article_text(html: str) -> str:
    """Extract the article's text blocks in document order, one per line.

    Character references are decoded, whitespace is collapsed, and a line break tag ends a block. Score
    ties go to the first container. Returns an empty string if the page has no article.
    """
    page = Page(html)
    wrapper = _find_article_wrapper(page)
    _propagate_scores(page, wrapper)
    blocks = (
        block
        for element in _select_article_elements(page)
        for block in page.blocks[element.first : element.end]
    )
    return "\n".join(
        text
        for leaf, text in blocks
        if leaf.frame is wrapper and not _is_menu_entry(leaf)
    )


def main_text(html: Column | str) -> Column:
    """Apply ``article_text`` to an HTML column. Null values become empty strings."""

    @F.arrow_udf("string")
    def extract_udf(pages: pa.Array) -> pa.Array:
        return map_slices(
            lambda chunk: pa.array(map(article_text, chunk.to_pylist()), pa.string()),
            pages,
        )

    return extract_udf(F.make_valid_utf8(html))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article ``text`` and its length ``n_chars`` from each page (``page_id``, ``url``, ``html``).

    Every row is parsed in full, including duplicates, and null or empty HTML produces an empty string.
    Other columns are ignored, and empty input returns no rows.
    """
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
