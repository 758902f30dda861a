"""Chat template compiler: applies constant folding, then compiles each AST node into a closure.

The sandbox is an allowlist of operations on strings, numbers, lists and dictionaries. It never evaluates source
code or reads attributes, so templates cannot access Python objects. Loops only iterate over the lists provided,
strings cannot be multiplied, and constructed values have a maximum length.
"""

import json
import operator
from collections.abc import Callable, Mapping

from ticketrail.llm.template_syntax import (
    Apply,
    Assign,
    Constant,
    For,
    Generation,
    If,
    Name,
    Print,
    TemplateError,
    parse,
)

MAX_LENGTH = 2**27

_OPERAND_ERRORS = (TypeError, ValueError, ArithmeticError)


def _to_text(value) -> str:
    return "" if value is None else str(value)


def _check_length(length: int) -> None:
    if length > MAX_LENGTH:
        raise TemplateError(f"the template builds a value longer than {MAX_LENGTH}")


def _add(one, other):
    if isinstance(one, str | list):
        _check_length(len(one) + len(other))
    return one + other


def _replace(text, old: str, new: str) -> str:
    _check_length(len(_to_text(text)) + _to_text(text).count(old) * len(new))
    return _to_text(text).replace(old, new)


def _join(values, separator="") -> str:
    texts = [_to_text(value) for value in values]
    _check_length(sum(map(len, texts)) + len(texts) * len(separator))
    return _to_text(separator).join(texts)


def _numeric_operator(operation: Callable) -> Callable:
    def apply(one, other):
        if not all(
            isinstance(operand, int) and abs(operand) < 2**63
            for operand in (one, other)
        ):
            raise TemplateError("*, // and % take 64-bit whole numbers only")
        return operation(one, other)

    return apply


def _get_item(container, key):
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


def _raise(message):
    raise TemplateError(_to_text(message))


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, values: value in values,
    "not in": lambda value, values: value not in values,
    "not": operator.not_,
    "+": _add,
    "-": operator.sub,
    "~": lambda one, other: _add(_to_text(one), _to_text(other)),
    "*": _numeric_operator(operator.mul),
    "//": _numeric_operator(operator.floordiv),
    "%": _numeric_operator(operator.mod),
    "item": _get_item,
    "slice": lambda values, start, end: (
        values[start:end] if isinstance(values, list | str) else None
    ),
    "list": lambda *values: list(values),
    "raise": _raise,
    "is none": lambda value: value is None,
    "is defined": lambda value: value is not None,
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
    "|lower": lambda value: _to_text(value).lower(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|default": lambda value, other: other if value is None else value,
    "|replace": _replace,
    "|join": _join,
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


class _OutputBuffer:
    def __init__(self):
        self.pieces, self.length, self.spans = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)
        _check_length(self.length)

    def mark_since(self, start: int) -> None:
        while self.spans and self.spans[-1][0] >= start:
            self.spans.pop()
        if self.length > start:
            self.spans.append((start, self.length))


class Template:
    """A compiled template. ``constants`` maps names to compile-time values, such as special tokens.

    ``filters`` adds pure functions to the sandbox. Undefined names and missing keys evaluate to ``none``, which
    renders as an empty string. ``tree`` holds the AST after constant folding.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self._constants = dict(constants or {})
        self._operations = _OPERATIONS | {
            f"|{name}": function for name, function in (filters or {}).items()
        }
        try:
            self.tree = self._fold_block(parse(source))
            self._run = self._block(self.tree)
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None

    def render(self, **variables) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the code point ranges of its outermost non-empty generation blocks."""
        output = _OutputBuffer()
        try:
            self._run(variables, output)
        except _OPERAND_ERRORS as exc:
            raise TemplateError(f"the template failed: {exc}") from exc
        return "".join(output.pieces), output.spans

    def _fold_block(self, statements: tuple) -> tuple:
        """Constant-fold each statement and merge adjacent text literals."""
        folded = []
        for statement in (
            result
            for original in statements
            for result in self._fold_statement(original)
        ):
            match folded[-1:], statement:
                case [Print(Constant(previous_text))], Print(Constant(text)):
                    folded[-1] = Print(Constant(_add(previous_text, text)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _fold_statement(self, statement) -> tuple:
        match statement:
            case Assign(name) | For(name) if name in self._constants:
                raise TemplateError(f"{name} is a constant")
            case Assign(name, value):
                return (Assign(name, self._fold(value)),)
            case For(name, items, body):
                return (For(name, self._fold(items), self._fold_block(body)),)
            case Generation(body):
                return (Generation(self._fold_block(body)),)
            case If(test, then, otherwise):
                if isinstance(test := self._fold(test), Constant):
                    return self._fold_block(then if test.value else otherwise)
                return (If(test, self._fold_block(then), self._fold_block(otherwise)),)
        if not isinstance(value := self._fold(statement.value), Constant):
            return (Print(value),)
        return (Print(Constant(text)),) if (text := _to_text(value.value)) else ()

    def _fold(self, node):
        if isinstance(node, Name) and node.name in self._constants:
            return Constant(self._constants[node.name])
        if not isinstance(node, Apply):
            return node
        node = Apply(node.operation, tuple(map(self._fold, node.operands)))
        match node:
            case Apply("if", (Constant(test), then, otherwise)):
                return then if test else otherwise
            case Apply("and" | "or" as bool_op, (Constant(left), right)):
                return right if bool(left) == (bool_op == "and") else Constant(left)
            case Apply("if" | "and" | "or"):
                return node
        if node.operation not in self._operations:
            raise TemplateError(f"the sandbox has no {node.operation!r}")
        if not all(isinstance(operand, Constant) for operand in node.operands):
            return node
        try:
            return Constant(
                self._operations[node.operation](
                    *(operand.value for operand in node.operands)
                )
            )
        except _OPERAND_ERRORS:
            # Defer the error to render time, since this expression may never be evaluated.
            return node

    def _block(self, statements: tuple) -> Callable:
        steps = [self._statement(statement) for statement in statements]

        def run(scope, output):
            for step in steps:
                step(scope, output)

        return steps[0] if len(steps) == 1 else run

    def _statement(self, statement) -> Callable:
        match statement:
            case Print(Constant(text)):
                return lambda scope, output: output.write(text)
            case Print(node):
                evaluate = self._value(node)
                return lambda scope, output: output.write(_to_text(evaluate(scope)))
            case Assign(name, node):
                evaluate = self._value(node)
                return lambda scope, output: scope.update({name: evaluate(scope)})
            case If(node, then_body, else_body):
                test = self._value(node)
                then = self._block(then_body)
                otherwise = self._block(else_body)
                return lambda scope, output: (then if test(scope) else otherwise)(
                    scope, output
                )
            case For(name, items, body):
                return _compile_loop(name, self._value(items), self._block(body))
        return _generation(self._block(statement.body))

    def _value(self, node) -> Callable:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                return lambda scope: scope.get(name)
        function = self._operations.get(node.operation)
        match node.operation, [self._value(operand) for operand in node.operands]:
            case "if", [test, then, otherwise]:
                return lambda scope: then(scope) if test(scope) else otherwise(scope)
            case "and", [left, right]:
                return lambda scope: left(scope) and right(scope)
            case "or", [left, right]:
                return lambda scope: left(scope) or right(scope)
            case _, [left, right]:
                return lambda scope: function(left(scope), right(scope))
            case _, operands:
                return lambda scope: function(*[operand(scope) for operand in operands])


def _compile_loop(name: str, evaluate_items: Callable, body: Callable) -> Callable:
    def run(scope, output):
        items = list(evaluate_items(scope) or ())
        for index, item in enumerate(items):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            body(scope | {name: item, "loop": loop}, output)

    return run


def _generation(body: Callable) -> Callable:
    def run(scope, output):
        start = output.length
        body(scope, output)
        output.mark_since(start)

    return run
