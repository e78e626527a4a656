"""Parse a web page into a flat list of visible text blocks with markup-derived features."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

BLOCKS_TYPE = """array<struct<
    text string, words int, link_density double, is_heading int, is_paragraph int,
    in_furniture int, in_article int, container_share double
>>"""

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th ul".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center details div fieldset hgroup html main section table td tr".split()
)
_BLOCK_LEVEL_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}
_ROOT_TAGS = {"html", "body"}
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li td th".split())

# Tokens in a class, id or role attribute that indicate an element's purpose.
_BOILERPLATE_NAMES = set("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion footer header login masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply responses search share sharing side sidebar
    signup social sponsor sponsored subscribe widget
    """.split())
_ARTICLE_NAMES = set("article content entry main post story".split())

_QUOTES = "'\""
_EMPTY_COMMENT = re.compile("<!---?>")
_COMMENT_END = re.compile(r"--(?:!|\s*)>")
# End tags that browsers accept but HTMLParser misses, which would leave it in script or style mode.
_PADDED_END_TAG = re.compile(r"</(script|style)[\s/][^<>]*>", re.IGNORECASE)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    # Article hint strength: 0 for none, 1 for an attribute token, 2 for `main`, 3 for `article`.
    claim: int = 0
    holds_title: bool = False
    all_words: int = 0
    own_words: float = 0

    def __post_init__(self):
        self.block = self if self.tag in _BLOCK_LEVEL_TAGS else self.parent.block
        self.container = self if self.tag in _CONTAINER_TAGS else self.parent.container

    def lineage(self) -> Iterator["_Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _Block(NamedTuple):
    element: _Element
    words: list[str]
    unlinked_words: int


def extract_text_blocks(html: str) -> list[dict]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    `in_furniture` flags boilerplate such as menus, ads and comments. `in_article` is the article hint strength
    inside the detected article, -1 outside it, and 0 if none is detected. `container_share` is the unlinked word
    count of the block's container relative to the page's largest container, or -1 if the markup gives no signal.
    """
    page = _PageParser(html)
    _resolve_element_roles(page.elements)
    _merge_title_container(page.blocks)
    for element in page.elements[1:]:
        element.claim = (
            0 if element.is_furniture else max(element.claim, element.parent.claim)
        )
        element.own_words = (
            0
            if element.is_furniture
            else max(element.own_words, element.parent.own_words)
        )
    article_hint = _strongest_article_hint(page.blocks)
    largest = max(page.elements, key=lambda element: element.own_words)
    is_flat = not article_hint and largest.tag in _ROOT_TAGS
    max_words = max(1, largest.own_words)
    return [
        {
            "text": " ".join(words),
            "words": len(words),
            "link_density": 1 - unlinked_words / len(words),
            "is_heading": int(element.tag in _HEADING_TAGS),
            "is_paragraph": int(element.tag in _PARAGRAPH_TAGS),
            "in_furniture": int(element.is_furniture),
            "in_article": article_hint if element.claim >= article_hint else -1,
            "container_share": (
                -1
                if is_flat and not element.is_furniture
                else element.own_words / max_words
            ),
        }
        for element, words, unlinked_words in page.blocks
    ]


def _resolve_element_roles(all_elements: list[_Element]) -> None:
    """Propagate boilerplate flags down. A title can override the flag, since a wrapper may be named after a child."""
    root, *elements = all_elements
    for element in reversed(elements):
        element.parent.all_words += element.all_words
        element.parent.holds_title |= element.holds_title
    for element in elements:
        is_wrapper = (
            element.tag in ("div", "form", "section")
            and 2 * element.all_words > root.all_words
        )
        is_article_part = element.tag == "article" or (
            element.is_header and element.claim > 0
        )
        is_overridden = element.holds_title and (is_wrapper or is_article_part)
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_overridden
        )


def _merge_title_container(blocks: list[_Block]) -> None:
    """Merge the largest container with the preceding title and their sections, unless a menu separates them."""
    content_indices = [
        index for index, block in enumerate(blocks) if not block.element.is_furniture
    ]
    if not content_indices:
        return
    start = max(
        content_indices, key=lambda index: blocks[index].element.container.own_words
    )
    largest = blocks[start].element.container
    for element, *_ in takewhile(
        lambda block: block.unlinked_words or block.element.tag == "h1",
        blocks[start::-1],
    ):
        if element.tag == "h1" and not element.is_furniture:
            ancestor = next(
                filter(set(element.lineage()).__contains__, largest.lineage())
            )
            if ancestor.tag not in _ROOT_TAGS:
                ancestor.own_words, ancestor.claim = largest.own_words, max(
                    ancestor.claim, min(largest.claim, 1)
                )
            return


def _strongest_article_hint(blocks: list[_Block]) -> int:
    """Return the strongest hint covering over a third of the unlinked text or, for tag hints, the title; else 0."""
    content = [
        (element, n_words) for element, _, n_words in blocks if not element.is_furniture
    ]
    for strength in (3, 2, 1):
        covered = [
            (element, n_words)
            for element, n_words in content
            if element.claim >= strength
        ]
        has_title = strength > 1 and any(element.tag == "h1" for element, _ in covered)
        if has_title or 3 * sum(n_words for _, n_words in covered) > sum(
            n_words for _, n_words in content
        ):
            return strength
    return 0


class _PageParser(HTMLParser):
    """Single-pass parser that collects elements and blocks, tolerating missing and unmatched end tags.

    An unterminated comment or start tag ends at the next `>`, and parsing resumes from there.
    """

    def __init__(self, html: str):
        super().__init__()
        self._current = _Element("html")
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked_words = 0
        self._comment_end_follows = True
        self._unfinished_tags = 0
        self.elements = [self._current]
        self.blocks: list[_Block] = []
        # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
        self.feed(_PADDED_END_TAG.sub(r"</\1>", html).replace("<![", "<!-["))
        # Flush the trailing text. `close` would also emit truncated markup at the end of the page as text.
        self.feed("<br>")
        self._end_block()

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Return the comment's end offset. A failed search is never repeated, which keeps parsing time linear."""
        end = _EMPTY_COMMENT.match(self.rawdata, start)
        if not end and self._comment_end_follows:
            end = _COMMENT_END.search(self.rawdata, start + len("<!--"))
            self._comment_end_follows = end is not None
        return (
            end.end() if end else self.rawdata.find(">", start) + 1 or len(self.rawdata)
        )

    def parse_starttag(self, start: int) -> int:
        """Parse a start tag and return its end offset. If it is unterminated, treat its last quote as closed."""
        # Each quote character can be unmatched once. Further unterminated tags overlap, so each would be
        # scanned to the end of the page; past that limit, every tag ends at the next `>`.
        if (
            self._unfinished_tags <= len(_QUOTES)
            and (end := super().parse_starttag(start)) >= 0
        ):
            return end
        self._unfinished_tags += 1
        page = self.rawdata
        end = self.rawdata.find(">", start)
        if end < 0:
            return len(page)
        for quote in ("", *_QUOTES):
            self.rawdata = f"{page[start:end]}{quote}>"
            if super().parse_starttag(0) >= 0:
                break
        self.rawdata = page
        return end + 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS and self._current.tag not in _INVISIBLE_TAGS:
            self._end_block()
            if self._current.block.tag == "p":
                self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._current.tag,
            self._current.block.tag,
        ):
            self.handle_endtag(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._current = _build_element(tag, dict(attrs), self._current)
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        still_open = max(0, self._open[tag] - 1)
        while self._open[tag] > still_open:
            if self._current.tag in _BLOCK_LEVEL_TAGS and not self._current.is_hidden:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._text.append(data)
            self._linked_words += len(data.split()) if self._current.is_link else 0

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            element = self._current.block
            unlinked_words = max(0, len(words) - self._linked_words)
            self.blocks.append(_Block(element, words, unlinked_words))
            element.all_words += unlinked_words
            element.container.own_words += unlinked_words
            # Text directly inside a container may be one of many paragraphs of the parent container.
            if (
                element is element.container
                and element.parent
                and not element.is_furniture
            ):
                element.parent.container.own_words += unlinked_words / 2
        self._text, self._linked_words = [], 0


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    tokens = set()
    is_hidden = parent.is_hidden or tag in _INVISIBLE_TAGS
    if attributes:
        style = (attributes.get("style") or "").lower().replace(" ", "")
        is_hidden = (
            is_hidden
            or "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
        if tag not in (*_ROOT_TAGS, "main"):
            # Skip a heading's id, which usually just repeats its text.
            hint_attrs = (
                ("class", "role", "itemprop")
                if tag in _HEADING_TAGS
                else ("class", "role", "itemprop", "id")
            )
            attr_text = " ".join(attributes.get(name) or "" for name in hint_attrs)
            tokens = set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)))
    return _Element(
        tag,
        parent,
        is_hidden,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_furniture=tag in _BOILERPLATE_TAGS or bool(tokens & _BOILERPLATE_NAMES),
        is_header=tag == "header" or "header" in tokens,
        claim=max(
            parent.claim,
            (
                3
                if tag == "article"
                else 2 if tag == "main" else int(bool(tokens & _ARTICLE_NAMES))
            ),
        ),
        holds_title=tag in ("h1", "main"),
    )
