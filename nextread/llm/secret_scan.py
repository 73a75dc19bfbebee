"""Scan texts for credentials in a single pass without a shuffle.

Three regexes detect the `assign`, `access` and `hex` kinds. In addition, assignments are parsed and constants are
propagated between variables, so a `literal` is detected by the name of the variable it flows into. This also catches
secrets that are short, contain arbitrary characters, are concatenated, or are first assigned to a non-sensitive name.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nextread.llm.assignments import Assignment, Term, parse_assignments
from nextread.llm.texts import map_texts

# Maps each kind to (regex, capture group to check, minimum group length). The reported span covers the whole match.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*PATTERNS, "literal")

# How strongly a variable name's suffix suggests a credential, after normalizing the name to snake_case.
NAME_WEIGHTS = {
    r"(pass_?(word|phrase)|passwd|secret|credentials?|(api|access|secret|private|signing|auth|account)_?key)$": 1.0,
    r"(token|(^|_)(pwd|pass|auth|authorization))$": 0.9,
    r"(password|passwd|secret|api_?key)_(?!(.*_)?(file|path|dir|url|name|id|field|hint|label|length|type)$)": 0.7,
    r"_(key|salt)$": 0.55,
}

# Any text with a finding matches this prefilter, so only the few matching texts are scanned in Python.
_PREFILTER_PATTERN = r"AKIA|[0-9a-f]{16}|://[^\s/:@]*:|(?i:pass|pwd|secret|credential|token|auth|key|salt)"
_PLACEHOLDER = re.compile(
    r"(?i)<.*>|.*(change_?me|your[_ -]|example|placeholder|redacted).*|undefined|required"
)
_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[\W_]+")
_MIN_LENGTH, _LONG = 6, 12
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, name: string, score: double>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    dict(
        kind=pa.string(),
        start=pa.int64(),
        end=pa.int64(),
        name=pa.string(),
        score=pa.float64(),
    )
)


class Span(NamedTuple):
    """A finding's code point offsets (`end` is exclusive). For literals, `name` is the variable that set `score`."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


@dataclass
class _Constant:
    """An assigned value: its literals, the constants it references, and a bounded summary of its full text."""

    literals: list[Term]
    sources: list["_Constant"]
    length: int
    characters: set[str]
    is_quoted: bool
    finding: tuple[float, str] = (0.0, "")


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_secrets` per row. Null or clean texts get an empty array."""

    def scan_batch(texts: pa.Array) -> pa.ListArray:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
        ).tolist()
        return pa.array(
            [find_secrets(text, min_score) if text else [] for text in candidates],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return documents.select(
        "doc_id", map_texts(documents, lambda: scan_batch, _SPANS_SCHEMA).alias("spans")
    )


def find_secrets(text: str, min_score: float = 0.5) -> list[Span]:
    """Return findings sorted by start, then `KINDS` order. Matches of one regex never overlap; different kinds may."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(
        [*spans, *_find_secret_literals(text, min_score)],
        key=lambda span: (span.start, KINDS.index(span.kind)),
    )


def _find_secret_literals(text: str, min_score: float) -> Iterator[Span]:
    """Find secret literals by propagating values forward through assignments, then scores back to their sources."""
    symbol_table, constants = {}, []
    for assignment in parse_assignments(text):
        constant = symbol_table[assignment.name] = _evaluate_assignment(
            assignment, symbol_table
        )
        score = _score_name_sensitivity(assignment.name) * _score_value_plausibility(
            constant, assignment
        )
        constant.finding = round(score, 3), assignment.name
        constants.append(constant)
    for constant in reversed(constants):
        score, name = constant.finding
        if score and score >= min_score:
            for source in constant.sources:
                source.finding = max(source.finding, constant.finding)
            for term in constant.literals:
                yield Span(
                    "literal", term.start, term.start + len(term.text), name, score
                )


def _evaluate_assignment(
    assignment: Assignment, symbol_table: dict[str, _Constant]
) -> _Constant:
    names = [name for term in assignment.terms for name in term.mentions]
    sources = [
        symbol_table[name]
        for name in names + [assignment.name] * (assignment.operator == "+=")
        if name in symbol_table
    ]
    literals = [
        term
        for term in assignment.terms
        if (term.is_quoted or term.text not in symbol_table)
        and not (term.is_template or _PLACEHOLDER.fullmatch(term.text))
    ]
    literal_text = "".join(term.text for term in literals)
    return _Constant(
        literals,
        sources,
        min(len(literal_text) + sum(source.length for source in sources), _LONG),
        set(literal_text).union(*(source.characters for source in sources)),
        any(part.is_quoted for part in [*literals, *sources]),
    )


def _score_name_sensitivity(name: str) -> float:
    normalized_name = _WORD_BOUNDARY.sub("_", name).lower().rstrip("_0123456789")
    return next(
        (
            weight
            for pattern, weight in NAME_WEIGHTS.items()
            if re.search(pattern, normalized_name)
        ),
        0.0,
    )


def _score_value_plausibility(value: _Constant, assignment: Assignment) -> float:
    """Score how closely a value resembles a secret, from 0 to 1.

    Unquoted values need a digit or a symbol; otherwise they are treated as plain words or variable names.
    """
    has_digit = any(map(str.isdigit, value.characters))
    has_symbol = not value.characters.isdisjoint("#$%*+=@^~")
    if (
        value.length < _MIN_LENGTH
        or len(value.characters) < 4
        or not (value.is_quoted or has_digit or has_symbol)
    ):
        return 0.0
    has_mixed_case = any(map(str.isupper, value.characters)) and any(
        map(str.islower, value.characters)
    )
    is_code = value.is_quoted or assignment.operator not in ": "
    weak_signals = (
        has_symbol,
        has_mixed_case,
        value.length >= _LONG,
        " " not in value.characters,
    )
    return 0.35 + 0.25 * is_code + 0.2 * has_digit + 0.05 * sum(weak_signals)
