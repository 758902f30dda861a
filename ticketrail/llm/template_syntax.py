"""Parser and abstract syntax tree for chat templates, covering the subset of Jinja that chat formats need.

``{{ value }}`` prints, ``{# ... #}`` is a comment, and ``{% ... %}`` holds ``if``/``elif``/``else``/``endif``,
``for x in xs``/``endfor``, ``set x = value`` and ``generation``/``endgeneration``, which marks the text that a
model is trained to produce. A ``-`` inside a tag's delimiter strips the whitespace on that side.

Expressions are literals, lists, names, ``a.b``, ``a[i]``, ``a[i:j]``, ``a | filter(arguments)``, ``a is [not] none``,
``a is [not] defined``, ``x if test else y``, ``raise_exception(message)`` and the operators in ``_PRECEDENCE``.
There is no syntax for calling anything else.
"""

import re
from dataclasses import dataclass

from ticketrail.errors import InvalidInputError


class TemplateError(InvalidInputError):
    """Raised when a template fails to compile or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator, lookup or filter application, identified by its operation name in the sandbox."""

    operation: str
    operands: tuple


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class Assign:
    name: str
    value: object


@dataclass(frozen=True)
class If:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


# Binary operators from lowest to highest precedence; "not" binds between "and" and the comparisons.
_PRECEDENCE = [
    ["or"],
    ["and"],
    ["==", "!=", "<", "<=", ">", ">=", "in", "not in"],
    ["+", "-"],
    ["~"],
    ["*", "//", "%"],
]
_COMPARISON_LEVEL = 2
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}

_STRING = "|".join(rf"{quote}(?:[^{quote}\\]|\\.)*{quote}" for quote in "'\"")
_TAG_OPEN = re.compile(r"(\{[{%#])(-?)")
_TOKEN = re.compile(
    rf"\s*({_STRING}|-?[%}}]\}}|not\s+in\b|\w+|[=!<>]=|//|[-+*%~|.,:=<>()\[\]])",
    re.ASCII | re.DOTALL,
)
_EOF = ""


def parse(source: str) -> tuple:
    """Parse a template into a tuple of statement nodes."""
    return _Parser(_tokens(source)).statements()[0]


def _tokens(source: str) -> list:
    """Tokenize a template. Tokens inside tags are strings, and text between tags becomes ``Constant`` nodes."""
    tokens, pos, strip_leading = [], 0, False
    while True:
        open_tag = _TAG_OPEN.search(source, pos)
        text = source[pos : open_tag.start() if open_tag else None]
        text = text.lstrip() if strip_leading else text
        tokens.append(Constant(text.rstrip() if open_tag and open_tag[2] else text))
        if not open_tag:
            return [*tokens, _EOF]
        pos = open_tag.end()
        if open_tag[1] == "{#":
            if (end := source.find("#}", pos)) < 0:
                raise TemplateError("a comment is not closed")
            pos = end + 2
            strip_leading = source[end - 1] == "-"
            continue
        tokens.append(open_tag[1])
        while tokens[-1] not in ("}}", "%}"):
            if not (token := _TOKEN.match(source, pos)):
                raise TemplateError(
                    f"cannot read the tag at character {open_tag.start()}"
                )
            pos = token.end()
            strip_leading = token[1] in ("-}}", "-%}")
            tokens.append(
                "not in"
                if token[1].split() == ["not", "in"]
                else token[1][strip_leading:]
            )


class _Parser:
    def __init__(self, tokens: list):
        self._ahead = tokens[::-1]

    def statements(self, *end_tags: str) -> tuple[tuple, str]:
        """Parse statements up to one of ``end_tags``, and return them with the tag that was reached."""
        body = []
        while (token := self._take()) != _EOF:
            if isinstance(token, Constant):
                body.append(Print(token))
            elif token == "{{":
                body.append(Print(self._value_until("}}")))
            elif (keyword := self._take()) in end_tags:
                return tuple(body), keyword
            else:
                body.append(self._statement(keyword))
        if end_tags:
            raise TemplateError(f"{end_tags[-1]} is missing")
        return tuple(body), _EOF

    def _statement(self, keyword: str):
        match keyword:
            case "if":
                return self._branches()
            case "for":
                return For(
                    self._name_before("in"),
                    self._value_until("%}"),
                    self._block("endfor"),
                )
            case "set":
                return Assign(self._name_before("="), self._value_until("%}"))
            case "generation":
                self._expect("%}")
                return Generation(self._block("endgeneration"))
        raise TemplateError(f"unexpected tag {keyword!r}")

    def _branches(self) -> If:
        test = self._value_until("%}")
        then, end_tag = self.statements("elif", "else", "endif")
        if end_tag == "elif":
            return If(test, then, (self._branches(),))
        self._expect("%}")
        return If(test, then, self._block("endif") if end_tag == "else" else ())

    def _block(self, end_tag: str) -> tuple:
        body, _ = self.statements(end_tag)
        self._expect("%}")
        return body

    def _value_until(self, end_token: str):
        value = self._value()
        self._expect(end_token)
        return value

    def _value(self):
        value = self._binary(0)
        if self._accept("if"):
            return Apply(
                "if",
                (
                    self._binary(0),
                    value,
                    self._value() if self._accept("else") else Constant(None),
                ),
            )
        return value

    def _binary(self, level: int):
        if level == len(_PRECEDENCE):
            return (
                Apply("-", (Constant(0), self._binary(level)))
                if self._accept("-")
                else self._postfix(self._atom())
            )
        if level == _COMPARISON_LEVEL and self._accept("not"):
            return Apply("not", (self._binary(level),))
        value = self._binary(level + 1)
        while self._ahead[-1] in _PRECEDENCE[level]:
            value = Apply(self._take(), (value, self._binary(level + 1)))
        return value

    def _postfix(self, value):
        while True:
            if self._accept("."):
                value = Apply("item", (value, Constant(self._name())))
            elif self._accept("["):
                value = self._subscript(value)
            elif self._accept("|"):
                value = Apply(
                    f"|{self._name()}",
                    (value, *(self._values_until(")") if self._accept("(") else ())),
                )
            elif self._accept("is"):
                negated = self._accept("not")
                value = Apply(f"is {self._name()}", (value,))
                value = Apply("not", (value,)) if negated else value
            else:
                return value

    def _subscript(self, value) -> Apply:
        start = Constant(None) if self._ahead[-1] == ":" else self._value()
        if self._accept("]"):
            return Apply("item", (value, start))
        self._expect(":")
        return Apply(
            "slice",
            (
                value,
                start,
                Constant(None) if self._accept("]") else self._value_until("]"),
            ),
        )

    def _atom(self):
        token = self._take()
        if token == "(":
            return self._value_until(")")
        if token == "[":
            return Apply("list", self._values_until("]"))
        if token == "raise_exception" and self._accept("("):
            return Apply("raise", (self._value_until(")"),))
        if token[0] in "'\"":
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda escape: _STRING_ESCAPES.get(escape[1], escape[1]),
                    token[1:-1],
                )
            )
        if token.isdigit():
            return Constant(int(token))
        if token.isidentifier():
            return (
                Constant(_LITERALS[token.lower()])
                if token.lower() in _LITERALS
                else Name(token)
            )
        raise TemplateError(f"expected a value, not {token!r}")

    def _values_until(self, end_token: str) -> tuple:
        values = []
        while not self._accept(end_token):
            if values:
                self._expect(",")
            values.append(self._value())
        return tuple(values)

    def _name(self) -> str:
        if not (token := self._take()).isidentifier():
            raise TemplateError(f"expected a name, not {token!r}")
        return token

    def _name_before(self, next_token: str) -> str:
        name = self._name()
        self._expect(next_token)
        return name

    def _take(self):
        return self._ahead.pop()

    def _accept(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._take())

    def _expect(self, token: str) -> None:
        if not self._accept(token):
            raise TemplateError(f"expected {token!r}, not {self._ahead[-1]!r}")
