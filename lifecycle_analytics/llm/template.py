"""A small, sandboxed template language, compiled to Python closures.

Besides text, a template may hold

- ``{{ value }}``
- ``{% for name in value %} ... {% endfor %}``
- ``{% if value %} ... {% else %} ... {% endif %}``
- ``{% generation %} ... {% endgeneration %}`` around what a model is to learn.

A value is a string in quotes, a name, ``name.field``, ``value | filter``, or
values joined by ``+``, ``==``, ``!=``, ``not``, ``and`` and ``or``, with
parentheses.  It can reach the given data and the given filters, nothing else:
there are no calls, and a field is always a key of a mapping.

The source becomes a syntax tree, in which constant values, constant branches
and neighbouring texts are folded, and each node of the tree becomes a closure.
Rendering yields pieces as it goes, so a loop over a stream needs no more
memory than one of its items.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

Piece = tuple[str, bool]
Render = Callable[[Mapping, bool], Iterator[Piece]]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_WORDS = {"and", "or", "not"}


class TemplateError(ValueError):
    """The template is not in the language above."""


def _tokenize(text: str) -> list[tuple[str, str]]:
    tokens, at = [], 0
    text = text.strip()
    while at < len(text):
        match = _TOKENS.match(text, at)
        if not match:
            raise TemplateError(f"cannot read {text[at:]!r}")
        string, name, sign = match.groups()
        if string is not None:
            tokens.append(("text", string[1:-1]))
        elif name and name not in _WORDS:
            tokens.append(("name", name))
        else:
            tokens.append((name or sign, ""))
        at = match.end()
    return tokens


class _Values:
    """Reads one value; every method takes the operators that bind tighter first."""

    def __init__(self, text: str, filters: Mapping[str, Callable]):
        self.tokens, self.filters = _tokenize(text), filters
        self.tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]} in {text!r}")

    def take(self, *kinds: str) -> tuple[str, str] | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0][0] in kinds else None

    def need(self, *kinds: str) -> str:
        token = self.take(*kinds)
        if not token:
            raise TemplateError(f"expected {' or '.join(kinds)}")
        return token[1]

    def _chain(self, below: Callable, *signs: str) -> tuple:
        tree = below()
        while sign := self.take(*signs):
            tree = (sign[0], tree, below())
        return tree

    def either(self) -> tuple:
        return self._chain(self.both, "or")

    def both(self) -> tuple:
        return self._chain(self.inverse, "and")

    def inverse(self) -> tuple:
        return ("not", self.inverse()) if self.take("not") else self._chain(self.sum, "==", "!=")

    def sum(self) -> tuple:
        return self._chain(self.filtered, "+")

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            name = self.need("name")
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            tree = ("filter", self.filters[name], tree)
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
            return tree
        if token := self.take("text"):
            return ("constant", token[1])
        tree = ("name", self.need("name"))
        while self.take("."):
            tree = ("field", tree, self.need("name"))
        return tree


_OPERATORS = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b}


def fold(tree: tuple) -> tuple:
    """The value's tree with every part that needs no data worked out."""
    kind = tree[0]
    if kind in ("constant", "name"):
        return tree
    parts = tuple(fold(x) if isinstance(x, tuple) else x for x in tree[1:])
    tree = (kind, *parts)
    if all(not isinstance(x, tuple) or x[0] == "constant" for x in parts) and kind != "field":
        return ("constant", value_closure(tree)({}))
    return tree


def value_closure(tree: tuple) -> Callable[[Mapping], object]:
    """A function that works out the value from the data."""
    kind = tree[0]
    if kind == "constant":
        return lambda data, value=tree[1]: value
    if kind == "name":
        return lambda data, name=tree[1]: data[name]
    if kind == "field":
        return lambda data, of=value_closure(tree[1]), name=tree[2]: of(data)[name]
    if kind == "filter":
        return lambda data, apply=tree[1], of=value_closure(tree[2]): apply(of(data))
    if kind == "not":
        return lambda data, of=value_closure(tree[1]): not of(data)
    left, right = value_closure(tree[1]), value_closure(tree[2])
    if kind == "and":
        return lambda data: left(data) and right(data)
    if kind == "or":
        return lambda data: left(data) or right(data)
    return lambda data, apply=_OPERATORS[kind]: apply(left(data), right(data))


def parse(source: str, filters: Mapping[str, Callable]) -> list[tuple]:
    """The template's syntax tree, folded."""
    stack: list[tuple[str, tuple, list]] = [("", (), [])]
    at = 0

    def add(node: tuple) -> None:
        nodes = stack[-1][2]
        if node[0] == "text" and nodes and nodes[-1][0] == "text":
            node = ("text", nodes.pop()[1] + node[1])
        if node != ("text", ""):
            nodes.append(node)

    def close(*kinds: str) -> tuple[str, tuple, list]:
        if stack[-1][0] not in kinds:
            raise TemplateError(f"a tag closes {' or '.join(kinds)}, but {stack[-1][0] or 'nothing'} is open")
        return stack.pop()

    for tag in _TAGS.finditer(source):
        add(("text", source[at:tag.start()]))
        at = tag.end()
        if tag[1] is not None:
            value = fold(_Values(tag[1], filters).tree)
            add(("text", str(value[1])) if value[0] == "constant" else ("value", value))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            name, found, of = rest.partition(" in ")
            if not found or not name.strip().isidentifier():
                raise TemplateError(f"cannot read {tag[0]!r}")
            stack.append(("for", (name.strip(), _Values(of, filters).tree), []))
        elif word == "if":
            stack.append(("if", (fold(_Values(rest, filters).tree),), []))
        elif word == "else":
            _, head, nodes = close("if")
            stack.append(("else", (*head, nodes), []))
        elif word == "generation":
            stack.append(("generation", (), []))
        elif word == "endfor":
            _, head, nodes = close("for")
            add(("for", *head, nodes))
        elif word == "endgeneration":
            add(("generation", close("generation")[2]))
        elif word == "endif":
            kind, head, nodes = close("if", "else")
            yes, no = (head[1], nodes) if kind == "else" else (nodes, [])
            if head[0][0] == "constant":
                for node in yes if head[0][1] else no:
                    add(node)
            else:
                add(("if", head[0], yes, no))
        else:
            raise TemplateError(f"no tag {word!r}")
    add(("text", source[at:]))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return stack[0][2]


def _closure(nodes: list[tuple]) -> Render:
    parts = [_node_closure(node) for node in nodes]

    def render(data: Mapping, learnt: bool) -> Iterator[Piece]:
        for part in parts:
            yield from part(data, learnt)
    return render


def _node_closure(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda data, learnt, text=node[1]: iter([(text, learnt)])
    if kind == "value":
        return lambda data, learnt, of=value_closure(node[1]): iter([(str(of(data)), learnt)])
    if kind == "generation":
        return lambda data, learnt, inner=_closure(node[1]): inner(data, True)
    if kind == "if":
        test, yes, no = value_closure(node[1]), _closure(node[2]), _closure(node[3])
        return lambda data, learnt: (yes if test(data) else no)(data, learnt)
    name, items, inner = node[1], value_closure(node[2]), _closure(node[3])

    def loop(data: Mapping, learnt: bool) -> Iterator[Piece]:
        for item in items(data):
            yield from inner({**data, name: item}, learnt)
    return loop


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[[Mapping], Iterator[Piece]]:
    """A function that renders data as (text, whether a model is to learn it) pieces."""
    render = _closure(parse(source, filters or {}))
    return lambda data: render(data, False)
