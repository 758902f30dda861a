"""Linear-time HTML tokenizer that accepts arbitrary input.

Crawled pages contain all kinds of malformed markup, and a single page must not fail or stall its task. The standard
library's parser can do both: it raises on unknown ``<![`` sections and rescans to the end for every unclosed tag.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = range(3)

# Each alternative always succeeds once its prefix matches, consuming the rest of the page if needed, to avoid rescans.
_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?: [^>=/]+ | /(?!>) | =\s*(?: "[^"]*" | '[^']*' | [^\s>]* ) )*)
        (?P<empty>/?) >?
      | !--(?: -?> | .*?(?: --!?> | \Z ) )
      | [!?/][^>]* >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}
# Python rejects integers with thousands of digits. Truncating is safe: eight digits already exceed the last code point.
_LONG_NUMBER = re.compile(r"&#([0-9]{9,})")


def tokens(page: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``(START, tag, raw_attributes)``, ``(END, tag, "")`` and ``(TEXT, decoded_text, "")`` tokens.

    Tag names are lowercased, and comments and declarations are skipped. A ``<`` that does not open markup is treated
    as text. A self-closing ``<tag/>`` yields both ``START`` and ``END``.
    """
    pos = 0
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            yield TEXT, unescape_html(page[pos : markup.start()]), ""
        pos = markup.end()
        is_closing, tag, attribute_text, is_self_closing = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if not is_closing:
            yield START, tag, attribute_text
        if is_closing or is_self_closing:
            yield END, tag, ""
        elif tag in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[tag].search(page, pos)
            pos = end_match.start() if end_match else len(page)
    if pos < len(page):
        yield TEXT, unescape_html(page[pos:]), ""


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): unescape_html("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
    }


def unescape_html(text: str) -> str:
    """Decode HTML character references in ``text``. Invalid code points become U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
