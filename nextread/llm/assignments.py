"""A lexer that finds source code and config file assignments anywhere in a text.

Supports `name = value` with `=`, `:`, `:=`, `=>` and `+=` (covering JSON, YAML, TOML, INI, shell and query strings),
typed declarations, `--name value`, `ENV` and `#define`, XML elements, paired `name` and `value` entries, and URL
passwords. A value consists of strings, bare words and `$references`, concatenated with `+` or `.` or by adjacency.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:(?P<password>[^\s/@]++)@")
_ASSIGNMENT_TARGET = re.compile(
    _URL_PASSWORD.pattern + r"""
    | <(?P<element>[\w.:-]++)>\s*+(?P<content>[^<\s]++)\s*+</
    | (?<!\S)(?:--|ENV[ ]++|\#define[ ]++)(?P<option>[A-Za-z_][\w-]*+)[ ]++(?![-=])
    | (?<![\w.$-])(?P<name>[\w.$-]++) ["']?+\]?+ [ \t]*+
      (?::[ \t]*+[A-Za-z&][A-Za-z<>\[\]]*+[ \t]*+(?==[ \t]*+["'`]))?+
      (?P<operator>:=|=>|\+=|=(?!=)|:(?!:|//)) [ \t]*+ (?:\(\s*+)?+
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
      [bfruBFRU@]{0,2}(?:
          (?P<fence>\"{3}|'{3}|`)(?P<block>.*?)(?P=fence)
        | (?P<quote>["'])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote))
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&?<>(){}\[\]])++)(?P<call>[(\[])?
    """,
    re.VERBOSE | re.DOTALL,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+\+\s*+|[ \t]++\.[ \t]++|[ \t]*+(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_NAMING_KEYS = ("name", "key")


class Term(NamedTuple):
    """A literal or identifier in an assigned value, with quotes stripped."""

    start: int
    text: str
    is_quoted: bool

    @property
    def mentions(self) -> list[str]:
        """The variable names this term may reference."""
        interpolated = ["".join(groups) for groups in _INTERPOLATION.findall(self.text)]
        return interpolated if interpolated or self.is_quoted else [self.text]

    @property
    def is_template(self) -> bool:
        """Whether the term consists only of interpolated variables."""
        return not _INTERPOLATION.sub("", self.text)


class Assignment(NamedTuple):
    """A parsed assignment.

    `operator` is the source operator, or `=` if the syntax has none. Matches on a bare `:` or a space may be prose.
    """

    name: str
    operator: str
    terms: list[Term]


def parse_assignments(
    text: str, start: int = 0, stop: int | None = None
) -> Iterator[Assignment]:
    """Yield assignments in order. Those nested in a string, such as a connection string, follow their parent."""
    stop = len(text) if stop is None else stop
    pending_name = None
    while match := _ASSIGNMENT_TARGET.search(text, start, stop):
        if match.lastgroup in ("content", "password"):
            name = match["element"] or "password"
            operator = "="
            start = match.end()
            terms = [Term(match.start(match.lastgroup), match[match.lastgroup], True)]
        else:
            name = (match["name"] or match["option"]).lstrip("$-")
            operator = match["operator"] or " "
            terms, start = _parse_value(text, match.end(), stop)
        yield Assignment(
            pending_name if pending_name and name.lower() == "value" else name,
            operator,
            terms,
        )
        pending_name = (
            terms[0].text if name.lower() in _NAMING_KEYS and len(terms) == 1 else None
        )
        for term in terms:
            end = term.start + len(term.text)
            if term.is_quoted:
                yield from parse_assignments(text, term.start, end)
            elif url_match := _URL_PASSWORD.search(text, term.start, end):
                yield from parse_assignments(text, *url_match.span())


def _parse_value(text: str, position: int, stop: int) -> tuple[list[Term], int]:
    """Parse the value at `position` and return its terms and end offset.

    Parsing stops at a function call or subscript, since its result is only known at runtime.
    """
    terms = []
    while match := _TERM.match(text, position, stop):
        position = match.end()
        if match["call"]:
            break
        terms.append(
            Term(
                match.start(match.lastgroup),
                match[match.lastgroup],
                match.lastgroup != "bare",
            )
        )
        if not (concat_match := _CONCAT_OPERATOR.match(text, position, stop)):
            break
        position = concat_match.end()
    return terms, position
