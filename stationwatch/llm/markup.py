"""Parse a possibly malformed HTML page into scored containers and extract their text."""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import xxhash

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_LINK_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disclaimer discussion foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_STATE_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+|\d{3,}")

# Fraction of a container's score propagated to its parent, and the multiplier for article-like containers.
_DECAY, _BONUS = 0.7, 1.5
_MENU_LINK_DENSITY = 0.7


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and its text statistics. `path` hashes the tags and classes from the root to it."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    path: int = 0
    furniture: bool = False
    suspect: bool = False
    in_link: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    weight: float = 0.0
    titled: bool = False
    holds_title: bool = False
    holds_paragraph: bool = False
    holds_main: bool = False

    @property
    def score(self) -> float:
        """Content score based on text length, with text in nested containers down-weighted."""
        if self.tag == "article":
            return _BONUS * (self.chars - self.link_chars / 2)
        return self.weight * (_BONUS if self.titled else 1.0)


class Page:
    """A parsed page: elements in document order, and text runs as (element, block index, text)."""

    def __init__(self, source: str):
        self._elements = [Element("body")]
        self._runs: list[tuple[Element, int, str]] = []
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._read(source)
        for element in reversed(self._elements[1:]):
            _propagate_to_parent(element)
        for element in self._elements[1:]:
            element.furniture |= element.parent.furniture
        candidates = (
            element for element in self._elements if element.tag in _CONTAINER_TAGS
        )
        self._containers = [
            *(element for element in candidates if not element.furniture),
            self._elements[0],
        ]

    def best_container(self) -> Element:
        """Return the highest-scoring container on this page, taking the first in a tie."""
        return max(self._containers, key=lambda container: container.score)

    def container_at(self, paths: Sequence[int]) -> Element | None:
        """Return the highest-scoring container at the first matching path, or None if no path matches."""
        for path in paths:
            if matches := [
                container for container in self._containers if container.path == path
            ]:
                return max(matches, key=lambda container: container.score)
        return None

    def text(self, container: Element) -> str:
        """Extract the non-boilerplate text of a container and its siblings with matching tag, class and id."""
        included = {container}
        merge_siblings = bool(container.names) or container.tag == "section"
        sibling_key = (container.parent, container.tag, container.names)
        for element in self._elements:
            is_matching_sibling = (
                merge_siblings
                and (element.parent, element.tag, element.names) == sibling_key
            )
            if not element.furniture and (
                is_matching_sibling or element.parent in included
            ):
                included.add(element)
        parts, last_block = [], 0
        for element, block, text in self._runs:
            if element in included:
                parts += (" " if block != last_block else "", html.unescape(text))
                last_block = block
        return b" ".join("".join(parts).encode().split()).decode()

    def _read(self, source: str) -> None:
        block = 0
        for text, is_end_tag, tag, attributes in _tokenise(source):
            if text:
                self._add_text(text, block)
            if not tag:
                continue
            block += tag not in _INLINE_TAGS
            if is_end_tag:
                if self._open_tags[tag]:
                    while self._close().tag != tag:
                        pass
            elif not (
                tag in _VOID_TAGS
                or tag in _DOCUMENT_TAGS
                or tag in _RAW_TEXT_TAGS
                or _is_self_closing(attributes)
            ):
                self._start(tag, attributes)

    def _add_text(self, text: str, block: int) -> None:
        element = self._open[-1]
        length = len(text.strip())
        self._runs.append((element, block, text))
        element.chars += length
        element.link_chars += length * element.in_link
        element.weight += length / 2 if element.in_link else length

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            while self._open_tags["p"]:
                self._close()
            tags_to_close = _IMPLIED_END_TAGS.get(tag)
            while tags_to_close and (
                self._open[-1].tag in tags_to_close
                or self._open[-1].tag in _INLINE_TAGS
            ):
                self._close()
        element = _build_element(tag, attributes, self._open[-1])
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        return element


def _tokenise(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is_end_tag, tag, attributes) per markup token. Comments have an empty tag."""
    position = 0
    while match := _MARKUP.search(source, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield source[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not _is_self_closing(attributes):
            position = _RAW_TEXT_END[tag].search(source, position).start()
    yield source[position:], False, "", ""


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, parent, furniture=tag in _BOILERPLATE_TAGS, suspect=tag == "form"
    )
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
    element.in_article = parent.in_article or tag == "article"
    if attributes:
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        names = f"{attr_values.get('class', '')} {attr_values.get('id', '')}".split()
        element.names = " ".join(
            sorted(name for name in names if not name.startswith(_STATE_PREFIXES))
        )
        element.suspect |= any(
            word.lower() in _BOILERPLATE_WORDS
            for word in _NAME_WORD.findall(element.names)
        )
        element.furniture |= (
            attr_values.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attr_values
            or attr_values.get("aria-hidden") == "true"
            or bool(_INVISIBLE.search(attr_values.get("style", "")))
        )
    # Within an article's header, only the headings count as content.
    if tag == "header":
        element.furniture, element.suspect = (
            element.furniture or not element.in_article,
            False,
        )
    elif parent.tag == "header":
        element.furniture |= tag not in _HEADING_TAGS
    path_segment = (
        f"{tag} {_SERIAL_NUMBER.sub('', element.names)}" if element.names else tag
    )
    element.path = xxhash.xxh3_64_intdigest(path_segment.encode(), parent.path) >> 1
    return element


def _propagate_to_parent(element: Element) -> None:
    """Flag an element as boilerplate or add its statistics to its parent's. Process descendants first."""
    parent = element.parent
    element.holds_main |= element.tag == "main"
    # Some sites wrap the whole page in a form, or in a layout class whose name mentions the sidebar.
    wraps_article = element.holds_main or (
        element.holds_title and element.holds_paragraph
    )
    has_high_link_density = (
        element.links > 1 and element.link_chars > _MENU_LINK_DENSITY * element.chars
    )
    if not wraps_article:
        element.furniture |= element.suspect or (
            has_high_link_density and element.tag in _LINK_CONTAINER_TAGS
        )
    if element.furniture:
        return
    parent.chars += element.chars
    parent.link_chars += element.link_chars
    parent.links += element.links + (element.tag == "a")
    parent.weight += element.weight * (
        _DECAY if element.tag in _CONTAINER_TAGS else 1.0
    )
    parent.titled |= element.tag == "h1" and parent.parent is not None
    parent.holds_title |= element.holds_title or element.tag == "h1"
    parent.holds_paragraph |= element.holds_paragraph or element.tag == "p"
    parent.holds_main |= element.holds_main
