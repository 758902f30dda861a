"""Parse HTML into a sequence of leaf blocks (the text between block-level tags) and extract their features."""

import re
from bisect import bisect
from collections import Counter
from typing import NamedTuple

from ticketrail.llm.html_tokens import END, START, parse_attributes, tokens

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BREAK_TAGS = frozenset({"br", "hr", "body", "html"})
# Elements whose content is not rendered as text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block-level tag also closes a paragraph.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Keywords in tags, classes, ids and roles that commonly identify each region type.
REGION_WORDS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar",
    "header": "header masthead logo branding hdr",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "dialog notice cookie cookies consent gdpr banner alert modal popup overlay disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "trimming": "share sharing social byline meta tags author",
    "content": "main content entry post story text body prose",
    "article": "article",
}
CONTENT_REGIONS = frozenset({"content", "article"})

_REGION_BY_WORD = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|rights reserved|privacy policy|subscribe|newsletter|advertisement|sponsored"
)
_BOILERPLATE_PHRASE_CHARS = 200
# Maximum title length: the title is searched once per block, and a longer one does not help identify the headline.
_TITLE_CHARS = 4096
_SENTENCE_ENDS = tuple('.!?…。"”»')
_WORD_COUNT_BINS = [2, 4, 8, 16, 32, 64]
_RATIO_BINS = [0.01, 0.1, 0.25, 0.5, 0.75, 0.99]
_MAX_LEVEL_DISTANCE = 3

NEIGHBOUR_KINDS = _MAX_LEVEL_DISTANCE + 1


class Element:
    """An HTML element with its own (not inherited) ``regions`` and its nearest paragraph ``container`` ancestor."""

    __slots__ = ("container", "depth", "parent", "regions", "tag")

    def __init__(self, parent: "Element | None", tag: str, regions: frozenset):
        self.parent = parent
        self.tag = tag
        self.regions = regions
        self.depth = parent.depth + 1 if parent else 0
        self.container = parent and (
            parent if parent.tag in _CONTAINER_TAGS else parent.container
        )


class Block(NamedTuple):
    """A leaf block. ``climb`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_chars: int
    element: Element
    climb: int


class Page:
    """Parses any HTML, even if malformed, into ``blocks`` and ``elements``, decoding entities and normalising whitespace."""

    def __init__(self, html: str):
        self.elements = [Element(None, "body", frozenset())]
        self.blocks = []
        self.title = ""
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._climb = 0
        self._in_link = False
        self._silent = []
        self._open_silent = Counter()
        for token_type, value, attribute_text in tokens(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if token_type == START:
                self._start_tag(value, attribute_text)
            elif token_type == END:
                self._end_tag(value)
            else:
                self._add_text(value)
        self._end_block()

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in _IGNORED_TAGS or (self._silent and tag in _CONTAINER_TAGS):
            self._silent.append(tag)
            self._open_silent[tag] += 1
        elif self._silent:
            return
        elif tag == "a":
            self._in_link = "href" in parse_attributes(attribute_text)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS or "-" in tag:
            self._end_block()
            while self._current.tag == "p" or self._current.tag in _IMPLIED_ENDS.get(
                tag, ()
            ):
                self._leave()
            self._current = Element(
                self._current, tag, _infer_regions(tag, attribute_text)
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._current.tag in _HEADING_TAGS:
            tag = self._current.tag
        if self._open_silent.get(tag):
            while self._leave_silent() != tag:
                pass
        elif self._silent and not (tag in _CONTAINER_TAGS and self._open.get(tag)):
            return
        elif tag == "a":
            self._in_link = False
        elif self._open.get(tag):
            # An unclosed ignored element, such as a button, is closed along with its container.
            while self._silent:
                self._leave_silent()
            self._end_block()
            while self._leave() != tag:
                pass
        elif tag in _BREAK_TAGS or tag == "p":
            self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._silent:
            self._pieces.append(text)
            self._link_chars += len(text.strip()) * self._in_link
        elif self._silent == ["title"] and not self.title and len(text) <= _TITLE_CHARS:
            self.title = " ".join(text.split())

    def _leave_silent(self) -> str:
        tag = self._silent.pop()
        self._open_silent[tag] -= 1
        return tag

    def _leave(self) -> str:
        closed_element, self._current = self._current, self._current.parent
        self._open[closed_element.tag] -= 1
        self._climb = min(self._climb, self._current.depth)
        return closed_element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text, min(self._link_chars, len(text)), self._current, self._climb
                )
            )
            # Reset the link state so that an unclosed link does not make the rest of the page count as link text.
            self._climb, self._in_link = self._current.depth, False
        self._pieces, self._link_chars = [], 0

    def neighbour_kinds(self) -> list[int]:
        """Return the number of tree levels between each block and the previous one, capped at ``_MAX_LEVEL_DISTANCE``."""
        depths = [block.element.depth for block in self.blocks]
        max_depths = map(max, depths, [0, *depths])
        return [
            min(max(depth - block.climb - 1, 0), _MAX_LEVEL_DISTANCE)
            for depth, block in zip(max_depths, self.blocks)
        ]

    def features(self) -> list[tuple[frozenset, tuple]]:
        """Return each block's feature names: those inherited from ancestors, and local ones for its text and position."""
        h1_indices = [
            index
            for index, block in enumerate(self.blocks)
            if block.element.tag == "h1"
        ]
        headline_index = max(
            h1_indices,
            key=lambda index: _count_non_link_chars(self.blocks[index]),
            default=None,
        )
        inherited = self._ancestry(
            None if headline_index is None else self.blocks[headline_index].element
        )
        prose_totals = Counter()
        char_totals = Counter()
        link_totals = Counter()
        for block in self.blocks:
            for container in _enclosing_containers(block.element):
                prose_totals[container] += _count_non_link_chars(block) * (
                    "apart" not in inherited[block.element]
                )
                char_totals[container] += len(block.text)
                link_totals[container] += block.link_chars
        max_prose_chars = max(prose_totals.values(), default=0) or 1
        has_content_region = any(
            "marked" in inherited[block.element] for block in self.blocks
        )

        features = []
        for index, (text, link_chars, element, _) in enumerate(self.blocks):
            container = max(_enclosing_containers(element), key=prose_totals.get)
            local_features = (
                f"tag:{element.tag}",
                f"words:{bisect(_WORD_COUNT_BINS, text.count(' ') + 1)}:{text.endswith(_SENTENCE_ENDS)}",
                f"links:{bisect(_RATIO_BINS, link_chars / len(text))}",
                f"stock:{len(text) < _BOILERPLATE_PHRASE_CHARS and bool(_BOILERPLATE_PHRASE.search(text.lower()))}",
                f"in-title:{len(text) > 10 and text in self.title}",
                f"headline:{headline_index if headline_index is None else (index > headline_index) - (index < headline_index)}",
                f"holder-prose:{bisect(_RATIO_BINS, prose_totals[container] / max_prose_chars)}",
                f"holder-links:{bisect(_RATIO_BINS, link_totals[container] / char_totals[container])}",
                f"outside-marked:{has_content_region and 'marked' not in inherited[element]}",
                f"ends:{index == 0}:{index == len(self.blocks) - 1}",
            )
            features.append((inherited[element], local_features))
        return features

    def _ancestry(self, headline: Element | None) -> dict[Element, frozenset]:
        """Map each element to the features derived from it and its ancestors."""
        headline_ancestors = set()
        while headline:
            headline_ancestors.add(headline)
            headline = headline.parent
        inherited = {self.elements[0]: frozenset()}
        cache = {}
        for element in self.elements[1:]:
            cache_key = (
                inherited[element.parent],
                element.tag,
                element.regions,
                element in headline_ancestors,
            )
            inherited[element] = cache.get(cache_key) or cache.setdefault(
                cache_key, _inherit_names(*cache_key)
            )
        return inherited


def _inherit_names(
    features: frozenset, tag: str, regions: frozenset, contains_headline: bool
) -> frozenset:
    """Derive an element's feature names from its parent's ``features``.

    An element that contains the headline may be just a wrapper, whatever its regions, so it never adds the
    boilerplate feature ``apart``.
    """
    features |= {f"in:{tag if tag in _BLOCK_TAGS else 'custom'}"}
    features |= {
        f"{'wrapper' if contains_headline else 'region'}:{region}" for region in regions
    }
    if regions - CONTENT_REGIONS and not contains_headline:
        features = features - {"marked"} | {"apart"}
    elif regions & CONTENT_REGIONS and "apart" not in features:
        features |= {"marked"}
    if tag in _CONTAINER_TAGS and contains_headline:
        return features | {"with-headline"}
    if tag in _CONTAINER_TAGS and "with-headline" in features:
        return features - {"with-headline"} | {"beside-headline"}
    return features


def _count_non_link_chars(block: Block) -> int:
    return len(block.text) - block.link_chars


def _enclosing_containers(element: Element) -> tuple[Element, ...]:
    """Return the containers that a block's text counts towards. A container with direct text may act as a paragraph."""
    if element.tag not in _CONTAINER_TAGS:
        return (element.container,)
    return (
        (element, element.container)
        if element.container and element.container.parent
        else (element,)
    )


def _infer_regions(tag: str, attribute_text: str) -> frozenset:
    words = tag.split("-")
    for name, value in parse_attributes(attribute_text).items():
        if name in ("class", "id", "role", "itemprop"):
            words += map(str.lower, _NAME_WORD.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            words.append("notice")
    return frozenset(
        [_REGION_BY_WORD[word] for word in words if word in _REGION_BY_WORD]
    )
