"""Split an HTML page into leaf blocks (runs of text between block-level tags) and extract their features.

The parser runs in linear time and tolerates unclosed and unmatched tags.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|with|no|is|tag|category)-[\w-]+|\w++-(?:open|closed))"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"comment|kommentar|comentario|repl(?:y|ies)|responses|related|advertis",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=\s*(?:=|$|[\w-]+=))|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|subscribe|newsletter|sign up|log in|advertis|sponsor|privacy|repl[iy]"
)

# HTML tag groups: boilerplate, block-level, containers that mostly hold other blocks, and void elements.
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form dialog menu button select label address".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | frozenset(
    "html body main article section div center p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption details summary "
    "ul ol li dl dt dd table caption tr td th fieldset legend option hr".split()
)
CONTAINER_TAGS = frozenset("body main article section div td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Tokens in class, id and role attributes that commonly indicate boilerplate or main content.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner footer "
    "foot contentinfo copyright legal sidebar side aside complementary rail widget related recommended popular "
    "trending teaser tags share sharing social cookie cookies consent gdpr notice alert popup modal dialog overlay "
    "newsletter subscribe signup login search form ad ads adsbygoogle advert adverts advertisement advertising sponsor "
    "sponsored promo comment comments reply replies respond responses discussion disqus feedback".split()
)
CONTENT_NAMES = frozenset(
    "article content entry main post story text body prose".split()
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``chars`` counts all descendant text, while ``prose`` scores only the nearest blocks."""

    tag: str
    parent: "Element | None"
    names: tuple[str, ...] = ()
    hidden: bool = False
    first_block: int = 0
    has_headline: bool = False
    chars: int = 0
    prose: float = 0
    marks: frozenset[str] = frozenset()


@dataclass(slots=True)
class TextBlock:
    """Unescaped, whitespace-normalized text with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


def parse_text_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's visible, non-empty blocks in document order, and its elements with parents before children."""
    current = Element("", None)
    blocks, elements, open_tags = [], [current], Counter()
    parts, link_chars, link_parent, cursor = [], 0, None, 0

    def flush_block() -> None:
        nonlocal link_chars
        raw_text = "".join(parts)
        if text := " ".join(raw_text.split()):
            blocks.append(TextBlock(text, current, link_chars / len(raw_text)))
        parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal current, link_parent
        closed, current = current, current.parent
        open_tags[closed.tag] -= 1
        link_parent = None if link_parent is closed else link_parent
        return closed.tag

    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > cursor and not current.hidden:
            parts.append(unescape(html[cursor : markup.start()]))
            link_chars += len(parts[-1]) if link_parent else 0
        cursor = markup.end()
        _, closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "a":
            link_parent = (
                None if closing_slash or "href" not in attributes.lower() else current
            )
        parse_attrs = bool(attributes) and tag not in VOID_TAGS
        hidden, names = parse_attrs and bool(_HIDDEN_PATTERN.search(attributes)), (
            _extract_name_tokens(attributes) if parse_attrs else ()
        )
        # Treat an inline element as a block if it appears between blocks and has a boilerplate name.
        is_block = tag in BLOCK_TAGS or (
            not BOILERPLATE_NAMES.isdisjoint(names)
            and current.tag in CONTAINER_TAGS
            and not "".join(parts[-3:]).strip()
        )
        if tag == "br":
            parts.append(" ")
        elif is_block or hidden or open_tags.get(tag):
            if parts and (is_block or not (hidden or current.hidden)):
                flush_block()
            if closing_slash:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while is_block and current.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                close_element()
            if tag not in VOID_TAGS and not attributes.endswith("/"):
                current = Element(
                    tag, current, names, hidden or current.hidden, len(blocks)
                )
                elements.append(current)
                open_tags[tag] += 1
    parts.append("" if current.hidden else unescape(html[cursor:]))
    flush_block()
    return blocks, elements


def extract_block_features(
    blocks: list[TextBlock], elements: list[Element]
) -> list[list[str]]:
    """Return the feature names for each block. Text features are prefixed with the block's page zone."""
    _annotate_elements(blocks, elements)
    features, seen_core = [], False
    has_content_markup = any(
        element.marks >= {"core", "content"} for element in elements
    )
    zones = [
        next(
            (zone for zone in ("frame", "core") if zone in block.element.marks), "rest"
        )
        for block in blocks
    ]
    block_types = [
        f"{zone} h1" if block.element.tag == "h1" else zone
        for block, zone in zip(blocks, zones)
    ]
    for block, prev_type, zone, next_type in zip(
        blocks, ["edge", *block_types], zones, [*block_types[1:], "edge"]
    ):
        text, element = block.text, block.element
        seen_core |= zone == "core"
        text_features = [
            element.tag,
            f"length {min(len(text).bit_length(), 10)}",
            f"links {round(3 * block.link_share)}",
            f"sentence {text[-1] in '.!?'}",
            f"notice {len(text) < 256 and bool(_NOTICE_PATTERN.search(text.lower()))}",
            f"after core {seen_core}",
            f"after {prev_type}",
            f"before {next_type} as headline {element.tag == 'h1'}",
            f"in content {'content' in element.marks} of a marked page {has_content_markup}",
        ]
        name_features = [f"named {name}" for name in element.names]
        features.append(
            [
                zone,
                *sorted(element.marks),
                *name_features,
                *[f"{zone} {feature}" for feature in text_features],
            ]
        )
    return features


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    """Tokenize an element's class, id, role and itemprop values, ignoring state names such as ``has-sidebar``."""
    if not (values := _NAME_ATTRIBUTE_PATTERN.findall(attributes)):
        return ()
    return tuple(
        map(
            str.lower,
            _NAME_PART_PATTERN.findall(_STATE_NAME_PATTERN.sub("", " ".join(values))),
        )
    )


def _annotate_elements(blocks: list[TextBlock], elements: list[Element]) -> None:
    """Propagate tag and name markers to descendants, and mark the subtree with the top prose score as ``core``."""
    for block_idx, block in enumerate(blocks):
        element = block.element
        element.chars += len(block.text)
        is_leading_heading = (
            element.tag in ("h2", "h3", "h4")
            and element.parent.first_block == block_idx
        )
        if (
            is_leading_heading
            and len(block.text) < 24
            and _BOILERPLATE_HEADING_PATTERN.search(block.text)
        ):
            element.parent.names += ("related",)
    headlines = [element for element in elements if element.tag in ("h1", "main")]
    for element in (
        headlines
        or [element for element in elements if element.tag in ("article", "h2")][:1]
    ):
        element.has_headline = True
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline
    for element in elements[1:]:
        element.marks = element.parent.marks.union(
            _get_element_markers(element, elements[0].chars)
        )

    for block in blocks:
        if "frame" not in block.element.marks:
            num_content_markers = len(block.element.marks & {"content", "in article"})
            weight = len(block.text) * (1 - block.link_share) * 5**num_content_markers
            container = block.element.parent or block.element
            container.prose += weight
            (container.parent or container).prose += weight / 2
    core = max(
        elements,
        key=lambda element: element.prose * (1.5 if element.has_headline else 1),
    )
    core.marks |= {"core"}
    for element in elements[1:]:
        if "core" in element.parent.marks:
            element.marks |= {"core"}


def _get_element_markers(element: Element, page_chars: int) -> list[str]:
    """Return an element's own markers.

    Boilerplate tags and names are ignored on a wrapper around the main content, and on an article or its heading.
    """
    has_boilerplate_name = not BOILERPLATE_NAMES.isdisjoint(
        element.names
    ) and element.tag not in ("html", "body")
    is_boilerplate = has_boilerplate_name or element.tag in BOILERPLATE_TAGS
    in_article = element.tag == "article" or "in article" in element.parent.marks
    if (
        is_boilerplate
        and element.has_headline
        and (2 * element.chars > page_chars or in_article)
    ):
        return ["content", "in article"] if in_article else ["wrapped"]
    if is_boilerplate:
        return ["frame", f"in {element.tag}"]
    if element.tag in ("article", "main") or not CONTENT_NAMES.isdisjoint(
        element.names
    ):
        return ["content", f"in {element.tag}"]
    return [f"in {element.tag}"]
