"""Split an HTML page into a flat list of text blocks with shallow text features (Kohlschütter et al., 2010).

The page is parsed in a single linear-time pass. Unclosed, unmatched and truncated tags are tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np

FEATURES = (
    "in_furniture",
    "in_header",
    "in_article",
    "outside_article",
    "is_headline",
    "is_prose",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

# HTML tags grouped by whether they contain prose, delimit blocks, have no visible text, or need no end tag.
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes iframe".split()
)
_HIDDEN_TAGS = frozenset("template svg select button object audio video canvas".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a p li dd dt td th tr".split())

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination sidebar side aside widget related complementary footer foot contentinfo copyright cookie "
    "cookies consent notice alert modal popup newsletter subscribe signup share social comment comments reply replies "
    "discussion masthead topbar toolbar menubar topnav crumbs pager rail teaser teasers recommended search login "
    "legal disclaimer gdpr".split()
)
_HEADER_KEYWORDS = frozenset("header head byline meta".split())
_ARTICLE_KEYWORDS = frozenset("article main content post entry story".split())

_MARKUP_REGEX = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_REGEX = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_REGEX = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class _Furniture:
    """An element marked up as boilerplate. It does not count as boilerplate if it wraps the page's main content."""

    outer: "_Furniture | None"
    words: int = 0
    holds_headline: bool = False
    counts: bool = True


class _ElementContext(NamedTuple):
    """The state that text inherits from its enclosing element."""

    name: str = ""
    block_tag: str = ""
    linked: bool = False
    unshown: bool = False
    in_header: bool = False
    in_article: bool = False
    furniture: _Furniture | None = None


class _TextBlock(NamedTuple):
    text: str
    words: int
    link_density: float
    context: _ElementContext


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return the page's blocks in order (entities decoded, whitespace collapsed) and one row of `FEATURES` per block."""
    blocks = _BlockParser().scan(html)
    contexts = [block.context for block in blocks]
    in_boilerplate = np.array(
        [bool(context.furniture and context.furniture.counts) for context in contexts],
        bool,
    )
    in_article = (
        np.array([context.in_article for context in contexts], bool) & ~in_boilerplate
    )
    stats = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)],
        float,
    )
    columns = [
        in_boilerplate,
        [context.in_header for context in contexts],
        in_article,
        in_article.any() & ~in_article,
        [context.block_tag == "h1" for context in contexts],
        [context.block_tag in _PROSE_TAGS for context in contexts],
    ]
    return [block.text for block in blocks], np.column_stack(
        [*columns, stats[1:-1], stats[:-2], stats[2:]]
    )


class _BlockParser:
    def __init__(self) -> None:
        self._open = [_ElementContext()]
        self._open_names: Counter[str] = Counter()
        self._furniture: list[_Furniture] = []
        self._parts: list[tuple[str, _ElementContext]] = []
        self._blocks: list[_TextBlock] = []

    def scan(self, html: str) -> list[_TextBlock]:
        position = 0
        while tag := _MARKUP_REGEX.search(html, position):
            self._add_text(html[position : tag.start()])
            position = tag.end()
            name = (tag["name"] or "").lower()
            if name in _BLOCK_TAGS:
                self._end_block()
            if tag["closing"]:
                self._close(name)
            elif name in _RAW_TEXT_TAGS and not tag["rest"].endswith("/"):
                end_tag = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif (
                name
                and name not in _VOID_TAGS
                and (name == "a" or not tag["rest"].endswith("/"))
            ):
                self._enter(name, tag["rest"])
        self._add_text(html[position:])
        self._end_block()
        self._excuse_wrappers()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unshown:
            # Truncate numeric references to 8 digits, which is already beyond any valid code point.
            # Python refuses to parse integers with thousands of digits.
            text = (
                re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
                if "&#" in text
                else text
            )
            self._parts.append((unescape(text), self._open[-1]))

    def _enter(self, name: str, attribute_text: str) -> None:
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self._close(name)
        if name in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self._close("p")
        matches = _ATTRIBUTE_REGEX.findall(attribute_text) if attribute_text else ()
        attributes = {
            key.lower(): "".join(value_groups) for key, *value_groups in matches
        }
        hint_text = (
            " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
            if attributes
            else ""
        )
        is_section = name in _BLOCK_TAGS and name not in ("html", "body")
        hints = (
            set(map(str.lower, _NAME_PART_REGEX.findall(hint_text)))
            if is_section
            else set()
        )
        hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).lower().replace(" ", "")

        parent = self._open[-1]
        boilerplate = parent.furniture
        if name in _BOILERPLATE_TAGS or hints & _BOILERPLATE_KEYWORDS:
            self._furniture.append(boilerplate := _Furniture(boilerplate))
        if boilerplate and name in ("h1", "main"):
            boilerplate.holds_headline = True
        self._open_names[name] += 1
        self._open.append(
            _ElementContext(
                name,
                name if name in _BLOCK_TAGS else parent.block_tag,
                parent.linked or (name == "a" and "href" in attributes),
                parent.unshown or hidden or name in _HIDDEN_TAGS,
                parent.in_header or name == "header" or bool(hints & _HEADER_KEYWORDS),
                parent.in_article
                or name in ("article", "main")
                or bool(hints & _ARTICLE_KEYWORDS),
                boilerplate,
            )
        )

    def _close(self, name: str) -> None:
        closed_name = None
        while self._open_names[name] and closed_name != name:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        words = "".join(text for text, _ in parts).split()
        if words:
            context = next(context for text, context in parts if text.strip())
            n_link_words = sum(
                len(text.split()) for text, context in parts if context.linked
            )
            self._blocks.append(
                _TextBlock(
                    " ".join(words),
                    len(words),
                    min(1, n_link_words / len(words)),
                    context,
                )
            )
            if context.furniture:
                context.furniture.words += len(words)

    def _excuse_wrappers(self) -> None:
        """Unmark boilerplate that wraps the headline and most of the words, such as a form or a `with-sidebar` div."""
        for element in reversed(self._furniture):
            if element.outer:
                element.outer.words += element.words
                element.outer.holds_headline |= element.holds_headline
        total_words = sum(block.words for block in self._blocks)
        for element in self._furniture:
            wraps_content = element.holds_headline and 2 * element.words > total_words
            element.counts = not wraps_content or bool(
                element.outer and element.outer.counts
            )
