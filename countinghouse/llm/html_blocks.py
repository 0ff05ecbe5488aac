"""Strip the markup from an HTML page, producing one line per text block."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hr li menu "
        "ol p pre summary table th tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button canvas datalist dialog footer label menu nav object search select svg "
    "template video".split()
)
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments commentlist complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond responses search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Classes such as "tag-social" or "has-sidebar" describe topic or layout, not the element's role.
DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-")
# Comment section headings in English, German, French and Spanish.
DISCUSSION_HEADING = re.compile(
    r"""(?: (?:\d+\s|readers?'?\s|user\s)?(?:comments|kommentare|commentaires|comentarios)
          | \d+\s(?:comment|responses?|reply|replies)
          | (?:leave|add|post)\sa\s(?:comment|reply)
        )(?:\s?\(\d+\))?:?""",
    re.IGNORECASE | re.VERBOSE,
)
# An article with less text than this, excluding nested articles and boilerplate, is a wrapper.
OWN_TEXT_CHARS = 300

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>/])
          (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element whose subtree spans the preorder indices [`number`, `end`).

    `is_furniture` and `seems_furniture` flag definite and likely boilerplate, respectively.
    """

    tag: str
    parent: "Element | None"
    number: int
    end: float = float("inf")
    classes: str = ""
    is_furniture: bool = False
    seems_furniture: bool = False
    is_article: bool = False
    is_main: bool = False
    # Final once the element is closed.
    chars: int = 0
    own_chars: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_main: bool = False
    # Inherited from the parent after parsing. `section` is the enclosing article or container.
    hidden: bool = False
    in_link: bool = False
    heading: "Element | None" = None
    in_byline: bool = False
    in_main: bool = False
    section: "Element | None" = None

    def covers(self, other: "Element") -> bool:
        return self.number <= other.number < self.end


class Line(NamedTuple):
    """A text block whose `weight` is its number of non-link characters."""

    text: str
    weight: int
    section: Element
    is_headline: bool


def strip_markup(page: str) -> list[Line]:
    """Return a page's visible text blocks in document order, excluding boilerplate."""
    tree = _ElementTree()
    position = 0
    for match in _MARKUP.finditer(page):
        tree.add_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            tree.end_tag(tag.lower())
        elif tag:
            tree.start_tag(tag.lower(), attributes)
    tree.add_text(page[position:])
    return list(tree.lines())


class _ElementTree:
    """An element tree builder that tolerates malformed HTML, as browsers do."""

    def __init__(self):
        self.root = Element("", None, 0)
        self.root.section = self.root
        self.elements = []
        self.current = self.root
        self.open_tags = Counter()
        self.line_number = 0
        self.runs: list[tuple[int, Element, str]] = []

    def add_text(self, text: str) -> None:
        if text:
            self.runs.append((self.line_number, self.current, text))
            char_count = len(text.strip())
            self.current.chars += char_count
            self.current.own_chars += char_count

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.line_number += 1
            if tag != "br":
                self._close("p")
                self.current.has_blocks = True
        while self.current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self.current.tag)
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        self.current = Element(tag, self.current, len(self.elements) + 1)
        _apply_attributes(self.current, attributes)
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        self.line_number += tag in BLOCK_TAGS
        self._close(tag)

    def lines(self) -> Iterator[Line]:
        while self.current is not self.root:
            self._close(self.current.tag)
        for element in self.elements:
            _inherit_from_parent(element, self.root.chars)
        discussion_heading = None
        for _, runs in groupby(self.runs, key=lambda run: run[0]):
            visible = [
                (elem, html.unescape(text))
                for _, elem, text in runs
                if _shows_text(elem)
            ]
            line = " ".join("".join(text for _, text in visible).split())
            if not line:
                continue
            first = next(elem for elem, text in visible if text.strip())
            is_headline = bool(first.heading) and first.heading.tag == "h1"
            if discussion_heading and _is_under_heading(first, discussion_heading):
                continue
            is_discussion = (
                first.heading and not is_headline and DISCUSSION_HEADING.fullmatch(line)
            )
            discussion_heading = first.heading if is_discussion else None
            if not discussion_heading:
                yield Line(
                    line,
                    _compute_line_weight(line, visible),
                    first.section,
                    is_headline,
                )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self.open_tags.get(tag):
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            closed.end = len(self.elements) + 1
            self.current.chars += closed.chars
            if not (closed.is_article or closed.is_furniture or closed.seems_furniture):
                self.current.own_chars += closed.own_chars
            self.current.has_blocks |= closed.has_blocks
            self.current.has_headline |= closed.has_headline
            self.current.has_main |= closed.has_main or (
                closed.is_article and closed.has_headline
            )
            if closed.tag == tag:
                return


def _apply_attributes(element: Element, attributes: str) -> None:
    tag = element.tag
    element.is_furniture, element.seems_furniture = (
        tag in BOILERPLATE_TAGS,
        tag == "form",
    )
    element.is_article, element.has_headline = tag == "article", tag == "h1"
    element.is_main = element.has_main = tag == "main"
    if not attributes or tag in ("html", "body"):
        return
    parsed = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    element.classes = parsed.get("class", "")
    labels = (
        f"{element.classes} {parsed.get('id', '')} {parsed.get('role', '')}".split()
    )
    labels = [label for label in labels if not label.startswith(DESCRIPTIVE_PREFIXES)]
    keywords = {word.lower() for label in labels for word in _NAME_WORD.findall(label)}
    is_hidden = "hidden" in parsed or bool(_INVISIBLE.search(parsed.get("style", "")))
    element.is_furniture |= is_hidden or parsed.get("aria-hidden") == "true"
    element.seems_furniture |= not keywords.isdisjoint(BOILERPLATE_NAMES)
    element.is_article |= (
        parsed.get("role") == "article" or parsed.get("itemprop") == "articleBody"
    )
    element.is_main = element.has_main = element.is_main or parsed.get("role") == "main"
    element.in_byline = "header" in keywords


def _inherit_from_parent(element: Element, page_chars: int) -> None:
    parent = element.parent
    element.in_main = parent.in_main or element.is_main or element.is_article
    element.in_link = parent.in_link or element.tag == "a"
    element.heading = parent.heading or (
        element if element.tag in HEADING_TAGS else None
    )
    # Some pages wrap all content in a form, or name the article's wrapper after its sidebar.
    wraps_article = element.has_main or (
        element.has_headline and 2 * element.chars > page_chars
    )
    is_header = element.tag == "header" or (element.in_byline and not wraps_article)
    belongs_to_article = element.in_main or re.search(
        "article|entry|post|story", element.classes
    )
    element.in_byline = parent.in_byline or is_header
    element.hidden = (
        parent.hidden
        or element.is_furniture
        or (element.seems_furniture and not wraps_article)
        or (is_header and not belongs_to_article)
        or _is_comment_article(element)
    )
    starts_section = element.is_article or (
        element.tag in CONTAINER_TAGS and element.has_blocks
    )
    inherits_section = (
        parent.section.is_article or element.in_byline or not starts_section
    )
    element.section = parent.section if inherits_section else element


def _shows_text(element: Element) -> bool:
    """Return whether to keep the element's text. In an article header, only headings are kept."""
    return not element.hidden and (bool(element.heading) or not element.in_byline)


def _is_comment_article(element: Element) -> bool:
    """Return whether the element is a reader comment marked up as a nested article.

    This follows the HTML spec, but applies only if the outer article has enough text of its own.
    """
    outer = element.parent.section
    is_nested = element.tag == outer.tag == "article" and not element.has_headline
    return is_nested and outer.own_chars >= OWN_TEXT_CHARS


def _is_under_heading(element: Element, heading: Element) -> bool:
    """Return whether the element is within the scope of `heading`.

    The scope ends with the heading's container, or at the next heading of equal or higher rank.
    """
    ends_scope = element.heading and element.heading.tag <= heading.tag
    return heading.parent.covers(element) and not ends_scope


def _compute_line_weight(line: str, runs: list[tuple[Element, str]]) -> int:
    """Count a line's non-link characters. Link-heavy lines get 0 unless they form a sentence."""
    non_link_text = "".join(
        text for elem, text in runs if elem.heading or not elem.in_link
    ).strip()
    non_link_chars = len(" ".join(non_link_text.split()))
    is_sentence = non_link_text.endswith((".", "!", "?")) and any(
        map(str.isalpha, non_link_text)
    )
    return non_link_chars if is_sentence or 5 * non_link_chars > 2 * len(line) else 0
