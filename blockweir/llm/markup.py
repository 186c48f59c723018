"""Single-pass tokenizer that splits HTML into tags and text.

As in a browser, an unclosed tag, quote or comment extends to the end of the page. The standard library's
parser rescans after each one, which takes quadratic time on pages that contain many of them.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<closing>/?) (?P<name>[a-zA-Z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Closing-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"(?i)</{name}[\s/>]|\Z")
    for name in "script style textarea title".split()
}
_LONG_NUMBER_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is None. Names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokens(page: str) -> Iterator[Tag | str]:
    """Yield a page's tags and unescaped text, skipping comments, declarations and raw text such as scripts."""
    pos = 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield _decoded(page[pos : match.start()])
        pos = match.end()
        if match["name"]:
            name, attributes = match["name"].lower(), match["attributes"]
            if not match["closing"]:
                yield Tag(
                    name,
                    {
                        key.lower(): "".join(value)
                        for key, *value in _ATTRIBUTE.findall(attributes)
                    },
                )
            if match["closing"] or f" {attributes}".endswith((" /", '"/', "'/")):
                yield Tag(name, None)
            elif name in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[name].search(page, pos).start()
    yield _decoded(page[pos:])


def _decoded(text: str) -> str:
    """Unescape character references, truncating decimal ones to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return (
        html.unescape(_LONG_NUMBER_REFERENCE.sub(r"&#0\1", text))
        if "&" in text
        else text
    )
