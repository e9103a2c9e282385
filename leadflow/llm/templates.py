"""Chat template compiler: parse to a syntax tree, apply constant folding, and compile to closures.

The template language is the subset of Jinja needed to format a conversation::

    {{ bos }}{% for message in messages %}...{% endfor %}{% if prompt %}...{% endif %}

It supports ``{{ value }}``, ``if`` / ``elif`` / ``else``, ``generation`` blocks marking training targets,
``{# comments #}``, and ``-`` inside a delimiter to strip adjacent whitespace. A template has exactly one
loop, at the top level, over ``messages``. Inside it, each turn exposes ``role`` and ``content``, and ``loop``
exposes ``index``, ``index0``, ``first``, ``last`` and ``length``. Expressions support strings, integers, lists,
``+ - % ~``, comparisons, ``in``, ``and or not``, ``a if b else c`` and filters such as ``| trim``.

Templates are sandboxed. Names and fields are validated at compile time, and neither Python attribute
access nor function calls are allowed, so output size is bounded by the template and turn sizes.
Because a turn cannot reference other turns, a long conversation can be rendered in chunks.
"""

from __future__ import annotations

import ast
import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

_STRING = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*\'"""
_TAG_BODY = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_BODY}\}}\}}|\{{%{_TAG_BODY}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_KEYWORDS = {
    "true": True,
    "false": False,
    "none": None,
    "True": True,
    "False": False,
    "None": None,
}
_TURN_FIELDS = {"role": "role", "content": "content"}
_LOOP_FIELDS = {name: name for name in ("index", "index0", "first", "last", "length")}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = [
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
]
_COMPARISON_LEVEL = 2


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "%": lambda left, right: operator.index(left) % right,
}
_FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported name or feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """Evaluates to ``yes`` if ``test`` is truthy, otherwise ``no``. A missing branch yields the value of ``test``."""

    test: Node
    yes: Node | None
    no: Node | None


@dataclass(frozen=True)
class Emit:
    value: Node


@dataclass(frozen=True)
class Generation:
    body: Node


@dataclass(frozen=True)
class Block:
    steps: tuple


Node = Constant | Variable | Apply | Conditional | Emit | Generation | Block


@dataclass
class RenderBuffer:
    """Accumulated output: text ``pieces``, their total ``size`` in code points, and the generation ``spans``."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class Template:
    """A compiled template. ``constants`` and ``filters`` make additional names and filters available to it.

    ``trees`` holds the constant-folded syntax trees for the sections before, inside and after the loop.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        parser = _Parser(
            source, {**(constants or {}), **_KEYWORDS}, {**_FILTERS, **(filters or {})}
        )
        self.trees = tuple(map(fold, parser.template()))
        self._before, self._turn, self._after = map(_compile_node, self.trees)

    def render(
        self, turns: Iterable[tuple[str, str]], offset: int, total_turns: int
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, content)`` turns and return the text and its generation spans.

        ``turns`` starts at index ``offset`` in a conversation of ``total_turns`` turns.
        """
        out, index = RenderBuffer(), offset
        if offset == 0:
            self._before({}, out)
        for index, (role, content) in enumerate(turns, offset + 1):
            loop = {
                "index": index,
                "index0": index - 1,
                "first": index == 1,
                "last": index == total_turns,
                "length": total_turns,
            }
            self._turn({"role": role, "content": content, **loop}, out)
        if index == total_turns:
            self._after({}, out)
        return "".join(out.pieces), out.spans


def fold(node: Node | None) -> Node | None:
    """Return the tree with constant expressions evaluated, dead branches removed and adjacent literals merged."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*[argument.value for argument in arguments]))
            except (TypeError, ArithmeticError) as error:
                raise TemplateError(f"a constant expression fails: {error}") from error
        case Conditional(test, yes, no):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(yes if test.value else no) or test
            return Conditional(test, fold(yes), fold(no))
        case Emit(value):
            return Emit(fold(value))
        case Generation(body):
            return Generation(fold(body))
        case Block(steps):
            merged = []
            for step in map(fold, steps):
                for statement in step.steps if isinstance(step, Block) else [step]:
                    match merged[-1:], statement:
                        case [Emit(Constant(left))], Emit(Constant(right)):
                            merged[-1] = Emit(
                                Constant(_to_text(left) + _to_text(right))
                            )
                        case _:
                            merged.append(statement)
            return Block(tuple(merged))
    return node


def _compile_node(node: Node) -> Callable[[dict, RenderBuffer], object]:
    """Compile ``node`` to a ``(scope, out)`` closure that evaluates an expression or executes a statement."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope[name]
        case Apply(function, arguments):
            child_funcs = list(map(_compile_node, arguments))
            return lambda scope, out: function(
                *[child_func(scope, out) for child_func in child_funcs]
            )
        case Conditional(test, yes, no):
            test_func, then_func, else_func = (
                branch and _compile_node(branch) for branch in (test, yes, no)
            )

            def evaluate_conditional(scope: dict, out: RenderBuffer) -> object:
                branch = (
                    then_func if (test_value := test_func(scope, out)) else else_func
                )
                return branch(scope, out) if branch else test_value

            return evaluate_conditional
        case Emit(value):
            value_func = _compile_node(value)

            def emit(scope: dict, out: RenderBuffer) -> None:
                out.pieces.append(_to_text(value_func(scope, out)))
                out.size += len(out.pieces[-1])

            return emit
        case Generation(body):
            body_func = _compile_node(body)

            def record_span(scope: dict, out: RenderBuffer) -> None:
                start, n_prior_spans = out.size, len(out.spans)
                body_func(scope, out)
                out.spans[n_prior_spans:] = [(start, out.size)]

            return record_span
        case Block(steps):
            child_funcs = list(map(_compile_node, steps))
            return lambda scope, out: [
                child_func(scope, out) for child_func in child_funcs
            ]


class _Parser:
    """Recursive descent parser over the template's tags and the tokens within each tag."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object],
        filters: Mapping[str, Callable],
    ):
        pieces = _TAG.split(source)
        for index in range(1, len(pieces), 2):
            if pieces[index][2] == "-":
                pieces[index - 1] = pieces[index - 1].rstrip()
            if pieces[index][-3] == "-":
                pieces[index + 1] = pieces[index + 1].lstrip()
        if any(re.search(r"\{[{%#]", text) for text in pieces[::2]):
            raise TemplateError("a tag is not closed")
        self._pieces = deque(filter(None, pieces))
        self._tokens: deque[str] = deque()
        self._constants = constants
        self._filters = filters
        self._records: dict[str, Mapping[str, str]] = {}

    def template(self) -> tuple[Block, Block, Block]:
        prefix, _ = self._block("for")
        self._records = {self._next(): _TURN_FIELDS, "loop": _LOOP_FIELDS}
        self._expect("in", "messages")
        loop_body, _ = self._block("endfor")
        self._records = {}
        return prefix, loop_body, self._block(None)[0]

    def _block(self, *end_tags: str | None) -> tuple[Block, str | None]:
        """Parse up to one of ``end_tags`` (None means end of input) and return the block and the matched tag."""
        steps = []
        while True:
            if self._tokens:
                raise TemplateError(f"unexpected {self._tokens[0]!r}")
            piece = self._pieces.popleft() if self._pieces else ""
            if piece[:2] in ("{{", "{%"):
                self._tokens = deque(
                    _TOKEN.findall(piece[2:-2].removeprefix("-").removesuffix("-"))
                )
            if piece.startswith("{{"):
                steps.append(Emit(self._expression()))
            elif piece.startswith("{%") or not piece:
                tag = self._next() if piece else None
                if tag in end_tags:
                    return Block(tuple(steps)), tag
                if tag not in ("if", "generation"):
                    raise TemplateError(
                        f"expected {end_tags[-1] or 'the end'}, found {tag or 'the end'}"
                    )
                steps.append(
                    self._if()
                    if tag == "if"
                    else Generation(self._block("endgeneration")[0])
                )
            elif not piece.startswith("{#"):
                steps.append(Emit(Constant(piece)))

    def _if(self) -> Conditional:
        test = self._expression()
        body, end_tag = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return Conditional(test, body, self._if())
        return Conditional(
            test, body, self._block("endif")[0] if end_tag == "else" else Block(())
        )

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self._accept("if"):
            return value
        return Conditional(
            self._binary(0),
            value,
            self._expression() if self._accept("else") else Constant(None),
        )

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._filtered()
        if level == _COMPARISON_LEVEL and self._accept("not"):
            return Apply(operator.not_, (self._binary(level),))
        left = self._binary(level + 1)
        if level == _COMPARISON_LEVEL and self._accept("not"):
            self._expect("in")
            return Apply(
                operator.not_,
                (Apply(_OPERATORS["in"], (left, self._binary(level + 1))),),
            )
        while symbol := self._accept(*_PRECEDENCE_LEVELS[level]):
            right = self._binary(level + 1)
            if symbol in ("or", "and"):
                left = (
                    Conditional(left, None, right)
                    if symbol == "or"
                    else Conditional(left, right, None)
                )
            else:
                left = Apply(_OPERATORS[symbol], (left, right))
            if level == _COMPARISON_LEVEL:
                break
        return left

    def _filtered(self) -> Node:
        value = self._atom()
        while self._accept("|"):
            value = Apply(_known(self._filters, self._next(), "filter"), (value,))
        return value

    def _atom(self) -> Node:
        token = self._next()
        if token == "(":
            inner = self._expression()
            self._expect(")")
            return inner
        if token == "[":
            items = [self._expression()]
            while self._accept(","):
                items.append(self._expression())
            self._expect("]")
            return Apply(lambda *values: values, tuple(items))
        if token.isdecimal():
            return Constant(int(token))
        if re.fullmatch(_STRING, token, re.DOTALL):
            return Constant(
                ast.literal_eval(token.replace("\n", r"\n").replace("\r", r"\r"))
            )
        if token in self._records:
            return Variable(
                _known(self._records[token], self._field(), f"field of {token}")
            )
        return Constant(_known(self._constants, token, "name"))

    def _field(self) -> str:
        if self._accept("."):
            return self._next()
        self._expect("[")
        name = self._next().strip("'\"")
        self._expect("]")
        return name

    def _next(self) -> str:
        if not self._tokens:
            raise TemplateError("a tag ends too early")
        return self._tokens.popleft()

    def _accept(self, *options: str) -> str | None:
        return self._next() if self._tokens and self._tokens[0] in options else None

    def _expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self._accept(token):
                raise TemplateError(f"expected {token!r}")


def _known(symbol_table: Mapping[str, object], name: str, kind: str):
    if name not in symbol_table:
        raise TemplateError(f"{name!r} is not a known {kind}")
    return symbol_table[name]
