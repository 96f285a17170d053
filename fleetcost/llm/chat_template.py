"""Compile chat templates and format conversations with them.

The template language has text, ``{{ expression }}`` and the statements ``for``, ``if`` /
``elif`` / ``else`` and ``generation``; what a ``generation`` block writes is what a model
is trained to say.  A minus next to a tag's mark, as in ``{%-`` and ``-%}``, eats white space.
Expressions know strings, whole numbers, names, fields, ``loop``, comparisons, ``and``,
``or``, ``not``, ``in``, ``+`` and filters.

A template is parsed into a syntax tree, constant parts are folded, and each node becomes
a Python closure.  Templates can't do harm: no Python source is generated, fields are
looked up in mappings only, nothing can be called but the filters, and loops run over given
lists, so every template ends.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns are ``<turn role>text</turn>``; marks inside roles and texts are escaped.
TURNS = r"""
{%- for turn in turns -%}
<turn {{ turn.role | escape }}>
{%- if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
{%- else %}{{ turn.text | escape }}{% endif %}</turn>{{ "\n" }}
{%- endfor -%}
"""


def escape(text: str) -> str:
    """Put a backslash before each backslash and angle bracket, so that no text looks like a mark."""
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "trim": str.strip, "lower": str.lower, "upper": str.upper}
_COMPARE = {"==": operator.eq, "!=": operator.ne, "<=": operator.le, ">=": operator.ge, "<": operator.lt, ">": operator.gt,
            "in": lambda a, b: a in b}


class TemplateError(ValueError):
    """The template can't be parsed, or asks for something that isn't there."""


# -- syntax tree ------------------------------------------------------------------------


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function without side effects, applied to the values of expressions."""

    function: Callable
    parts: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` or ``or``: the first value if that settles it, else the second."""

    settled_by: bool
    first: object
    second: object


@dataclass(frozen=True)
class Write:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Branch:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(value: object, name: str) -> object:
    if not isinstance(value, dict) or name not in value:
        raise TemplateError(f"no field {name!r}")
    return value[name]


# -- parser -----------------------------------------------------------------------------

_TAG = re.compile(r"(\s*\{%-|\{%|\s*\{\{-|\{\{)(.*?)(-%\}\s*|%\}|-\}\}\s*|\}\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*("(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|\d+|\w+|[=!<>]=|[<>+|.()])""")
_ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """Recursive descent over the tokens of one tag."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:].strip()!r}")
            self.tokens.append(found[1])
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        """The next token if it is one of ``wanted``."""
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def name(self) -> str:
        if not self.tokens or not self.tokens[0].isidentifier():
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)

    def end(self) -> None:
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")

    def whole(self) -> object:
        value = self.either()
        self.end()
        return value

    def either(self) -> object:
        value = self.both()
        while self.take("or"):
            value = Choice(True, value, self.both())
        return value

    def both(self) -> object:
        value = self.negated()
        while self.take("and"):
            value = Choice(False, value, self.negated())
        return value

    def negated(self) -> object:
        return Apply(operator.not_, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> object:
        value, sign = self.joined(), self.take(*_COMPARE)
        return Apply(_COMPARE[sign], (value, self.joined())) if sign else value

    def joined(self) -> object:
        value = self.filtered()
        while self.take("+"):
            value = Apply(operator.add, (value, self.filtered()))
        return value

    def filtered(self) -> object:
        value = self.single()
        while sign := self.take(".", "|"):
            name = self.name()
            if sign == ".":
                value = Apply(_field, (value, Constant(name)))
            elif name in FILTERS:
                value = Apply(FILTERS[name], (value,))
            else:
                raise TemplateError(f"no filter {name!r}")
        return value

    def single(self) -> object:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a closing parenthesis is missing")
            return value
        if self.tokens and self.tokens[0][0] in "\"'":
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), self.tokens.pop(0)[1:-1], flags=re.DOTALL))
        if self.tokens and self.tokens[0].isdecimal():
            return Constant(int(self.tokens.pop(0)))
        return Name(self.name())


def parse(source: str) -> tuple:
    """The syntax tree of a template, as a sequence of statements."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        parts.append(("text", source[at: tag.start()]))
        parts.append(("write" if "{{" in tag[1] else "do", tag[2]))
        at = tag.end()
    parts.append(("text", source[at:]))
    body, last = _body(iter(parts))
    if last:
        raise TemplateError(f"unexpected {last[0]!r}")
    return body


def _body(parts: Iterator[tuple[str, str]]) -> tuple[tuple, tuple[str, _Expression] | None]:
    """Statements up to a word that ends or divides a block, and that word with what follows it."""
    out = []
    for kind, source in parts:
        if kind == "text":
            out.append(Write(Constant(source)))
            continue
        rest = _Expression(source)
        if kind == "write":
            out.append(Write(rest.whole()))
            continue
        word = rest.name()
        if word == "for":
            name = rest.name()
            if not rest.take("in"):
                raise TemplateError("'in' is missing")
            out.append(Loop(name, rest.whole(), _block(parts, "endfor")))
        elif word == "if":
            out.append(_branch(rest, parts))
        elif word == "generation":
            rest.end()
            out.append(Generation(_block(parts, "endgeneration")))
        else:
            return tuple(out), (word, rest)
    return tuple(out), None


def _block(parts: Iterator[tuple[str, str]], end: str) -> tuple:
    body, last = _body(parts)
    if not last or last[0] != end:
        raise TemplateError(f"{end!r} is missing")
    last[1].end()
    return body


def _branch(rest: _Expression, parts: Iterator[tuple[str, str]]) -> Branch:
    test, (then, last) = rest.whole(), _body(parts)
    if last and last[0] == "elif":
        return Branch(test, then, (_branch(last[1], parts),))
    if last and last[0] == "else":
        last[1].end()
        return Branch(test, then, _block(parts, "endif"))
    if not last or last[0] != "endif":
        raise TemplateError("'endif' is missing")
    return Branch(test, then, ())


# -- constant folding -------------------------------------------------------------------


def fold(node: object) -> object:
    """The same expression with constant parts worked out."""
    if isinstance(node, Apply):
        parts = tuple(map(fold, node.parts))
        if all(isinstance(p, Constant) for p in parts):
            return Constant(node.function(*[p.value for p in parts]))
        return Apply(node.function, parts)
    if isinstance(node, Choice):
        first, second = fold(node.first), fold(node.second)
        if isinstance(first, Constant):
            return first if bool(first.value) == node.settled_by else second
        return Choice(node.settled_by, first, second)
    return node


def fold_body(body: tuple) -> tuple:
    """The same statements without dead branches, and with neighbouring constant text in one piece."""
    out: list = []
    for node in body:
        if isinstance(node, Branch):
            test = fold(node.test)
            if isinstance(test, Constant):
                new = fold_body(node.then if test.value else node.otherwise)
            else:
                new = (Branch(test, fold_body(node.then), fold_body(node.otherwise)),)
        elif isinstance(node, Loop):
            new = (Loop(node.name, fold(node.items), fold_body(node.body)),)
        elif isinstance(node, Generation):
            new = (Generation(fold_body(node.body)),)
        else:
            new = (Write(fold(node.value)),)
        for x in new:
            constant = isinstance(x, Write) and isinstance(x.value, Constant)
            if constant and out and isinstance(out[-1], Write) and isinstance(out[-1].value, Constant):
                out[-1] = Write(Constant(f"{out[-1].value.value}{x.value.value}"))
            elif not constant or x.value.value != "":
                out.append(x)
    return tuple(out)


# -- closures ---------------------------------------------------------------------------


@dataclass
class Formatted:
    """A text in pieces, its length, and where generated parts begin and end, in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def _value(node: object) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: _field(scope, node.name)
    if isinstance(node, Choice):
        first, second = _value(node.first), _value(node.second)

        def choose(scope: dict) -> object:
            value = first(scope)
            return value if bool(value) == node.settled_by else second(scope)

        return choose
    parts = [_value(p) for p in node.parts]
    return lambda scope: node.function(*[p(scope) for p in parts])


def _run(body: tuple) -> Callable[[dict, Formatted], None]:
    steps = [_statement(node) for node in body]

    def run(scope: dict, out: Formatted) -> None:
        for step in steps:
            step(scope, out)

    return run


def _statement(node: object) -> Callable[[dict, Formatted], None]:
    if isinstance(node, Write):
        value = _value(node.value)

        def write(scope: dict, out: Formatted) -> None:
            piece = str(value(scope))
            out.pieces.append(piece)
            out.length += len(piece)

        return write
    if isinstance(node, Branch):
        test, then, otherwise = _value(node.test), _run(node.then), _run(node.otherwise)
        return lambda scope, out: (then if test(scope) else otherwise)(scope, out)
    body = _run(node.body)
    if isinstance(node, Generation):
        def generate(scope: dict, out: Formatted) -> None:
            begin = out.length
            body(scope, out)
            out.generated.append((begin, out.length))

        return generate
    items = _value(node.items)

    def loop(scope: dict, out: Formatted) -> None:
        every = items(scope)
        for i, item in enumerate(every, 1):
            body(scope | {node.name: item, "loop": {"index": i, "first": i == 1, "last": i == len(every)}}, out)

    return loop


@lru_cache(maxsize=64)
def compiled(source: str) -> Callable[[dict], Formatted]:
    """A function that renders the template with the given names."""
    body = _run(fold_body(parse(source)))

    def render(scope: dict) -> Formatted:
        out = Formatted()
        body(scope, out)
        return out

    return render


# -- conversations ----------------------------------------------------------------------

_TURN = re.compile(r"<turn ((?:\\.|[^\\>])*+)>((?:\\.|[^\\<])*+)</turn>\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a text that was written with ``TURNS``."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_conversations(rows: DataFrame, template: str = TURNS, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``generated``, the spans to train on.

    Turns come in the order of ``turn``, those without a number first; rows with the same
    number go by role and text.  A null role or text is empty.  A conversation becomes one
    text, so it has to fit in a task; nothing else is gathered.  Raises TemplateError
    before any work if the template can't be parsed.
    """
    compiled(template)
    turns = rows.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns"))

    @F.pandas_udf("formatted string, generated array<struct<begin:int,end:int>>")
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        done = [compiled(template)({"turns": [{"role": r, "text": t} for r, t in zip(*both)]}) for both in zip(roles, texts)]
        return pd.DataFrame({"formatted": [x.text for x in done],
                             "generated": [[{"begin": a, "end": b} for a, b in x.generated] for x in done]})

    return turns.select("conv_id", render("turns.role", "turns.text").alias("x")).select("conv_id", "x.formatted", "x.generated")


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with its ``turns`` (role, text) and ``trained_on``, the plain text of its generated spans."""
    @F.pandas_udf("turns array<struct<role:string,text:string>>, trained_on string")
    def read(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in read_turns(x)] for x in texts],
            "trained_on": ["".join(unescape(x[a:b]) for a, b in zip(*spans)) for x, *spans in zip(texts, begins, ends)]})

    return formatted.withColumn("_read", read("formatted", "generated.begin", "generated.end")).select(
        *formatted.columns, "_read.turns", "_read.trained_on")
