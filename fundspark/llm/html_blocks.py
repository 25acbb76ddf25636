"""Parse HTML, even if malformed, into blocks of visible text with their tag paths."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from string import digits

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea)(?=[\s/>]) .*? (?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<closes>/?) (?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

_ROOT_TAGS = {"html", "body"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion
    disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    paywall popup promo recommended related replies reply respond responses share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending""".split()
)
# Modifier classes such as `has-sidebar` or `tag-cookies` don't identify an element's role.
_MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the blocks from `start` to `end` (exclusive).

    `path` is the id of its root-to-leaf path of block tags and their signatures. An inline element
    uses the path of its `holder`, the enclosing block element. `is_furniture` flags boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    holder: "Element | None" = None
    path: int = 0
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False


@dataclass(frozen=True)
class Block:
    """The text between two block boundaries. `prose` is its number of non-link characters."""

    text: str
    prose: int
    element: Element


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    has_hidden_style = "style" in attributes and _HIDDEN_STYLE.search(
        attributes["style"]
    )
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        tag in _INVISIBLE_TAGS
        or tag not in _ROOT_TAGS
        and bool(has_hidden_attr or has_hidden_style)
    )


def _get_element_signature(tag: str, attributes: dict[str, str]) -> str:
    """Return the first class, or else the id without trailing digits, to distinguish elements."""
    # Ignore section ids: they are only link anchors and vary between sections of the same text.
    base_id = "" if tag == "section" else attributes.get("id", "").rstrip(digits)
    return next(iter(attributes.get("class", "").split()), base_id)


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    parts = _NAME_PART.findall(
        " ".join(
            name for name in names if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        )
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, parts))


class Page:
    """A parsed page, with `blocks` and block `elements` in document order, root element first."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body")]
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._paths: dict[tuple[int, str, str], int] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._after_line_break = False

        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closes"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[position:])
        self._end_block()
        for element in [
            self.elements[0],
            *(el for stack in self._open.values() for el in stack),
        ]:
            element.end = len(self.blocks)

    @property
    def _holder(self) -> Element:
        return self._current.holder or self._current

    def _add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            self._pieces.append(text := _decode_entities(text))
            self._after_line_break &= text.isspace()
            if self._current.is_link:
                self._linked += len(" ".join(text.split())) + 1

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, max(len(text) - self._linked, 0), self._holder)
            )
        self._pieces, self._linked = [], 0

    def _line_break(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a block boundary."""
        if self._after_line_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_line_break = True

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._holder.tag == "p" or self._holder.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close(self._holder)
        elif tag == "br":
            self._line_break()
        if tag in _VOID_TAGS or tag in _INVISIBLE_TAGS and raw_attrs.endswith("/"):
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        parent = self._current
        element = Element(tag, parent, start=len(self.blocks), is_link=parent.is_link)
        element.is_hidden = parent.is_hidden or _is_hidden(tag, attributes)
        has_boilerplate_name = (
            bool(attributes)
            and tag not in _ROOT_TAGS
            and _has_boilerplate_name(attributes)
        )
        if tag in _BLOCK_TAGS:
            is_page_header = tag == "header" and not (
                self._open["article"] or self._open["main"]
            )
            element.is_furniture = (
                has_boilerplate_name or is_page_header or tag in _BOILERPLATE_TAGS
            )
            path_key = (self._holder.path, tag, _get_element_signature(tag, attributes))
            element.path = self._paths.setdefault(path_key, len(self._paths) + 1)
            self.elements.append(element)
        else:
            element.holder = self._holder
            is_navigation_link = "href" in attributes and not (
                attributes["href"].startswith("#")
                and element.holder.tag in _HEADING_TAGS
            )
            element.is_link |= has_boilerplate_name or is_navigation_link
            if not (element.is_link or element.is_hidden):
                return
        self._open[tag].append(element)
        self._current = element

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open[tag]:
            self._close(self._open[tag][-1])

    def _close(self, element: Element) -> None:
        """Close an element and all of its open descendants."""
        while self._current is not element.parent:
            if self._current.holder is None:
                self._end_block()
            self._open[self._current.tag].pop().end = len(self.blocks)
            self._current = self._current.parent
