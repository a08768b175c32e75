"""Parse a web page into a tree of containers, each with a normalised DOM path and a score."""

import re
from dataclasses import dataclass
from html import unescape

import xxhash

# Elements whose content is neither parsed as markup nor included in the page text.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe"
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<opaque>{RAW_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</(?P=opaque)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DIGIT_PATTERN = re.compile(r"\d")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article center div form main section table td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS) | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer"
    " header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the elements it implicitly closes when they are on top of the open stack.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo related replies reply share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)

# These containers propagate only a fraction of their text weight to their parent. Sections and
# tables are parts of an article, so they propagate all of it.
NESTING_DECAY_TAGS = CONTAINER_TAGS - {"section", "table"}
NESTING_DECAY = 0.5
ARTICLE_BOOST = 2.0
HEADLINE_BOOST = 2.5
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's ``_pieces[first:last]``, with subtree aggregates."""

    tag: str
    parent: "Element | None"
    first: int
    last: int = 0
    classes: tuple[str, ...] = ()
    path_key: int = 0
    marked: bool = False
    dropped: bool = False
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    mass: float = 0.0
    has_main: bool = False
    has_h1: bool = False
    has_headline: bool = False

    @property
    def score(self) -> float:
        """The content score: depth-weighted text length, boosted by a headline and semantic tag."""
        boost = ARTICLE_BOOST if self.tag in ("article", "main") else 1.0
        return self.mass * boost * (HEADLINE_BOOST if self.has_headline else 1.0)

    @property
    def step(self) -> str:
        """The path segment: the tag and its classes, except those with digits, which vary by page."""
        return ".".join(
            [
                self.tag,
                *(name for name in self.classes if not DIGIT_PATTERN.search(name)),
            ]
        )

    def continues(self, other: "Element") -> bool:
        """Return whether both belong to one text: same path, or siblings with the same classes."""
        is_matching_sibling = (
            self.parent is other.parent and self.classes == other.classes
        )
        return self.path_key == other.path_key or (
            is_matching_sibling and bool(self.classes)
        )

    @property
    def path(self) -> str:
        """The DOM path of tags and stable classes from the body, e.g. ``body>div.page>article``."""
        segments, element = [], self
        while element:
            segments.append(element.step)
            element = element.parent
        return ">".join(reversed(segments))


class Page:
    """A leniently parsed HTML page.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self._open = [Element("body", None, 0)]
        self._open_tags: dict[str, int] = {}
        self._elements = self._open[:]
        self._pieces: list[tuple[str, Element]] = []
        self._parse(html)
        self._sum_up()

    def containers(self) -> list[Element]:
        """Return the body and all non-boilerplate containers in document order."""
        body, *descendants = self._elements
        return [
            body,
            *(e for e in descendants if e.tag in CONTAINER_TAGS and not e.dropped),
        ]

    def text(self, container: Element) -> str:
        """Return a container's non-boilerplate text, with single spaces between words and blocks."""
        text_nodes = self._pieces[container.first : container.last]
        return " ".join(
            "".join(text for text, parent in text_nodes if not parent.dropped).split()
        )

    def _parse(self, html: str) -> None:
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if tag in BLOCK_TAGS:
                self._pieces.append((" ", self._open[0]))
            if tag in VOID_TAGS or tag in ("", "html", "head", "body"):
                continue
            if match["end"]:
                self._end(tag)
            elif tag in BLOCK_TAGS or tag == "a" or not match["rest"].endswith("/"):
                self._start(tag, match["rest"])
        self._add_text(html[position:])
        for element in self._open:
            element.last = len(self._pieces)

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text, parent = unescape(raw_text), self._open[-1]
            self._pieces.append((text, parent))
            parent.chars += len(text.strip())

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "a":
            self._end("a" if tag == "a" else "p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open[-1].tag)
        parent = self._open[-1]
        classes, is_boilerplate = (
            _parse_tag_attributes(raw_attributes) if raw_attributes else ((), False)
        )
        element = Element(tag, parent, len(self._pieces), classes=classes)
        element.path_key = (
            xxhash.xxh64_intdigest(element.step.encode(), parent.path_key) >> 1
        )
        is_article_header = tag == "header" and self._open_tags.get("article")
        element.marked = is_boilerplate or (
            tag in BOILERPLATE_TAGS and not is_article_header
        )
        # Within an article's header, only the headings count as content.
        element.marked |= (
            parent.tag == "header" and tag not in HEADING_TAGS and tag != "hgroup"
        )
        self._open.append(element)
        self._elements.append(element)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        target_open_count = self._open_tags.get(tag, 0) - 1
        while self._open_tags.get(tag, 0) > max(target_open_count, 0):
            element = self._open.pop()
            element.last = len(self._pieces)
            self._open_tags[element.tag] -= 1

    def _sum_up(self) -> None:
        page_chars = sum(element.chars for element in self._elements)
        for element in self._elements:
            element.all_chars = element.mass = element.chars
        for element in reversed(self._elements[1:]):
            _finalize_element(element, page_chars)
        for element in self._elements[1:]:
            element.dropped |= element.parent.dropped
        headline = next(
            (e for e in self._elements if e.tag == "h1" and not e.dropped), None
        )
        while headline:
            headline.has_headline, headline = True, headline.parent


def _parse_tag_attributes(raw_attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return a tag's sorted classes and whether its attributes mark it as boilerplate."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    classes = attributes.get("class", "").split()
    name_parts = NAME_PART_PATTERN.findall(
        " ".join([*classes, attributes.get("id", "")])
    )
    is_boilerplate = (
        not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, name_parts))
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
        or "hidden" in attributes
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return tuple(sorted(set(classes))), is_boilerplate


def _finalize_element(element: Element, page_chars: int) -> None:
    """Decide whether an element is boilerplate and propagate its aggregates to its parent.

    The element's children must already be finalised.
    """
    element.has_main |= element.tag == "main"
    element.has_h1 |= element.tag == "h1"
    if element.tag == "a":
        element.links, element.link_chars, element.mass = 1, element.chars, 0
    # Page-level wrappers can look like boilerplate, e.g. a "with-sidebar" class or one large form.
    is_page_wrapper = element.has_main or (
        element.has_h1 and 2 * element.all_chars > page_chars
    )
    is_menu = (
        element.links >= MENU_MIN_LINKS
        and element.link_chars > MENU_LINK_DENSITY * element.chars
        and not (element.tag == "p" or element.has_h1)
    )
    element.dropped = is_menu or (element.marked and not is_page_wrapper)
    parent = element.parent
    parent.all_chars += element.all_chars
    if not element.dropped:
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        parent.mass += element.mass * (
            NESTING_DECAY if element.tag in NESTING_DECAY_TAGS else 1
        )
        parent.has_main |= element.has_main
        parent.has_h1 |= element.has_h1
