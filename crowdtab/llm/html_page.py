"""Parse an HTML page into text blocks and their containers, tolerating malformed markup as a browser would."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</(?P=opaque)\s*>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML element categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = set("html head body".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article main section div td center form".split())
_BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select label svg canvas object audio video".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | set(
        "p br hr ul ol li dl dt dd table caption tr th blockquote pre figure figcaption address details summary fieldset "
        "hgroup nav header footer aside menu dialog".split()
    )
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search "
    "header masthead footer contentinfo copyright sidebar side aside complementary widget related recommended "
    "notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login "
    "share sharing social comment comments commentlist reply replies respond discussion".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story text body".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_PATH_DEPTH = 8
_PARENT_WEIGHT_FACTOR = 0.7
_ARTICLE_BONUS, _CONTENT_BONUS = 4.0, 1.5
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


class _Element:
    """A DOM element. ``weight`` scores it as the main container by text length, discounting deeper nested text."""

    def __init__(
        self,
        tag: str,
        parent: _Element | None,
        label: str = "",
        is_boilerplate: bool = False,
        bonus: float = 1,
    ):
        self.tag = tag
        self.parent = parent
        self.label = label
        self.furniture = is_boilerplate
        self.bonus = bonus
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = tag == "article" or (parent is not None and parent.in_article)
        self.holds_title = tag in ("h1", "main")
        self.chars = self.link_chars = self.links = self.weight = self.start = (
            self.stop
        ) = 0

    @property
    def score(self) -> float:
        return self.weight * self.bonus

    @property
    def path(self) -> str:
        """The trailing tag-and-class path, with no positions and with digits masked, e.g. ``div.post-#>article``."""
        segments, element = [], self
        while element.parent is not None and len(segments) < _MAX_PATH_DEPTH:
            segments.append(element.tag + element.label)
            element = element.parent.block
        return ">".join(reversed(segments)) or "body"


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, float]:
    """Return an element's normalized class label, boilerplate flag and container score multiplier."""
    label, keywords, is_hidden = "", set(), False
    if attributes:
        attrs = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        is_hidden = "hidden" in attrs or bool(
            "style" in attrs and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        if not attrs.keys().isdisjoint(("class", "id", "role")):
            classes = _MODIFIER_CLASS_PATTERN.sub("", attrs.get("class", ""))
            element_id = attrs.get("id", "")
            label = "".join(
                f".{token}"
                for token in sorted(
                    set(re.sub(r"\d+", "#", classes or element_id).lower().split())
                )
            )
            tokens = re.findall(
                r"[A-Z]?[a-z]+|[A-Z]+",
                f"{classes} {element_id} {attrs.get('role', '')}",
            )
            keywords = {token.lower() for token in tokens}
    is_content = tag == "main" or not keywords.isdisjoint(_CONTENT_KEYWORDS)
    bonus = (
        _ARTICLE_BONUS if tag == "article" else _CONTENT_BONUS if is_content else 1.0
    )
    return (
        label,
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        bonus,
    )


class Page:
    """A parsed HTML page with its candidate main-content containers and their text."""

    def __init__(self, html: str):
        self._current = _Element("body", None)
        self._elements = [self._current]
        self._open_tags: Counter[str] = Counter()
        # Text runs and their elements, in document order. None marks a block boundary.
        self._runs: list[tuple[str, _Element] | None] = []
        self._read(html)
        self._weigh()
        self._containers = [
            e
            for e in self._elements
            if e.weight and (e.tag in _CONTAINER_TAGS or e.parent is None)
        ]

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, or None if the page contains only boilerplate."""
        return (
            max(self._containers, key=lambda element: element.score).path
            if self._containers
            else None
        )

    def extract(self, preferred_paths: Iterable[str]) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first preferred path that has text, falling back to the best path."""
        by_path: dict[str, list[_Element]] = {}
        for element in self._containers:
            by_path.setdefault(element.path, []).append(element)
        path = (
            next((path for path in preferred_paths if path in by_path), None)
            or self.best_path()
        )
        if path is None:
            return "", None
        selected = by_path[path]
        if not selected[0].label and selected[0].tag not in ("article", "section"):
            selected = [max(selected, key=lambda element: element.score)]
        return self._text_of(selected), path

    def _text_of(self, containers: list[_Element]) -> str:
        blocks, fragments, offset = [], [], 0
        for container in containers:
            for run in (
                *self._runs[max(offset, container.start) : container.stop],
                None,
            ):
                if run is None:
                    blocks.append(" ".join("".join(fragments).split()))
                    fragments = []
                elif not run[1].furniture:
                    fragments.append(_decoded(run[0]))
            offset = max(offset, container.stop)
        return "\n".join(filter(None, blocks))

    def _read(self, html: str) -> None:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if not tag or tag in _DOCUMENT_TAGS:
                continue
            if match["closing"]:
                self._end(tag)
            else:
                self._start(tag, match["attributes"])
        self._add_text(html[position:])
        while self._current.parent is not None:
            self._close()
        self._current.stop = len(self._runs)

    def _add_text(self, text: str) -> None:
        if text:
            self._runs.append((text, self._current))
            n_chars = len(text.strip())
            self._current.chars += n_chars
            self._current.link_chars += n_chars * self._current.in_link
            self._current.weight += n_chars * (0.05 if self._current.in_link else 1)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                open_block := self._current.block.tag
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(open_block)
            self._runs.append(None)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._current = _Element(
                tag, self._current, *_classify_element(tag, attributes)
            )
            self._current.start = len(self._runs)
            self._elements.append(self._current)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        if tag in _BLOCK_TAGS:
            self._runs.append(None)

    def _close(self) -> str:
        element = self._current
        parent = self._current.parent
        element.stop = len(self._runs)
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links + (element.tag == "a")
        parent.holds_title |= element.holds_title
        self._open_tags[element.tag] -= 1
        self._current = parent
        return element.tag

    def _weigh(self) -> None:
        root, *elements = self._elements
        for element in elements:
            # An element containing the title is not boilerplate if it is inside the article or wraps most of the page.
            wraps_page = 2 * element.chars > root.chars and element.tag != "header"
            if element.holds_title and (element.in_article or wraps_page):
                element.furniture = False
            is_menu = (
                element.links >= _MENU_LINKS
                and element.link_chars >= _MENU_LINK_SHARE * element.chars
            )
            is_menu &= not (element.in_article or element.holds_title)
            element.furniture |= element.parent.furniture or is_menu
        for element in reversed(elements):
            element.weight *= not element.furniture
            element.parent.weight += element.weight * (
                _PARENT_WEIGHT_FACTOR if element.tag in _CONTAINER_TAGS else 1
            )


def _decoded(text: str) -> str:
    """Decode HTML character references. Decimal references with 100 or more digits are treated as out of range."""
    return unescape(re.sub(r"&#\d{100,};?", "�", text) if "&#" in text else text)
