"""Detect and mask credentials based on the names that literals are assigned to.

Text is parsed into assignments, and constants are propagated through variables, concatenation and interpolation. Each
literal is scored by the most sensitive name it reaches and by how closely that name's full value resembles a secret.
For example, ``x = "..."`` is detected if ``db_password = x`` follows. Matches of three fixed regexes are also reported.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from cellarbook.llm.assignments import parse_assignments
from cellarbook.llm.batches import map_texts
from cellarbook.llm.documents import select_ids_and_texts

# Maps each finding kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
LITERAL = "literal"
MIN_LITERAL_CHARS = 6

# Sensitivity weights, matched against a name's lowercased words joined by "_". The first matching pattern applies.
SENSITIVE_NAMES = {
    r"_(file|path|dir|url|name|id|type|length|size|count|field|label|prompt|hint|header)_$|_public_": 0.0,
    r"password|passwd|passphrase|secret_|_pwd_|_pass_": 1.0,
    r"token_|credential|(api|access|private|signing|encryption|license)_?key_": 0.9,
    r"_(auth|authorization|bearer|salt)_": 0.7,
    r"_key_": 0.55,
}

_SENSITIVE_NAMES = [
    (re.compile(pattern), weight) for pattern, weight in SENSITIVE_NAMES.items()
]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?is)(.)\1*+|<.*>|password|.*(?:changeme|example|placeholder|redacted|your[_ -]).*"
)
_CHARACTER_CLASSES = {
    "lower": r"[a-z]",
    "upper": r"[A-Z]",
    "digit": r"[0-9]",
    "sign": r"[^\w\s.]",
}
# Texts that don't match this pattern cannot have findings, so a single regex pass rules them out.
_PREFILTER_PATTERN = r"[:=>]|--|AKIA|[0-9a-f]{24}"

_FINDINGS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, secret_start: LONG, name: STRING, score: DOUBLE>>"
_FINDING_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "secret_start": "int64",
        "name": "string",
        "score": "float64",
    }
)


def scan_secrets(documents: DataFrame, *, min_score: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each row. Findings locate secrets without exposing their values.

    Each finding has a ``kind`` and the span ``[start, end)`` of its full match, in code points. The secret itself
    begins at ``secret_start``, which for ``assign`` findings comes after the name. Findings are sorted by start, then
    by kind: those in ``PATTERNS``, then ``literal``. Only literals have a ``score``, from ``min_score`` to 1, and the
    ``name`` that produced it.

    Null and empty texts have no findings, and long texts are not truncated. Every row is returned regardless of its
    id. Other columns are ignored, and empty input returns no rows.
    """
    findings = map_texts("text", partial(_scan_batch, min_score), _FINDINGS_SCHEMA)
    return select_ids_and_texts(documents).select("doc_id", findings.alias("findings"))


def mask_secrets(
    text: Column | str, *, min_score: float = 0.5, mask: str = "[SECRET]"
) -> Column:
    """Replace every secret that ``scan_secrets`` detects with ``mask``. Nulls are preserved."""
    return when(
        isnotnull(text),
        map_texts(text, partial(_mask_batch, min_score, mask), "STRING"),
    )


def _scan_batch(min_score: float, texts: pa.BinaryArray) -> pa.Array:
    prefilter_matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    rows = zip(texts.to_pylist(), prefilter_matches)
    findings = [
        _find_secrets(text.decode(errors="replace"), min_score) if matched else []
        for text, matched in rows
    ]
    return pa.array(findings, pa.list_(_FINDING_TYPE))


def _mask_batch(min_score: float, mask: str, texts: pa.BinaryArray) -> pa.Array:
    masked = []
    for encoded, findings in zip(
        texts.to_pylist(), _scan_batch(min_score, texts).to_pylist()
    ):
        text = encoded.decode(errors="replace")
        parts = []
        position = 0
        for start, end in sorted(
            (finding["secret_start"], finding["end"]) for finding in findings
        ):
            if start >= position:
                parts += [text[position:start], mask]
            position = max(position, end)
        masked.append("".join([*parts, text[position:]]))
    return pa.array(masked, pa.string())


def _find_secrets(text: str, min_score: float) -> list[tuple]:
    regex_findings = [
        (kind, *match.span(), match.start(pattern.groups), None, None)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    return sorted(
        [*regex_findings, *_find_sensitive_literals(text, min_score)],
        key=lambda finding: finding[1],
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[tuple]:
    """Yield findings by propagating values forward through assignments and scores back to their source literals."""
    assignments = parse_assignments(text)
    values = []
    best_scores = []
    for assignment in assignments:
        literal_values = [
            _Value.of(text[start:end], assignment.quoted)
            for start, end in assignment.literals
        ]
        values.append(
            sum(
                [*literal_values, *(values[source] for source in assignment.sources)],
                _Value(),
            )
        )
        best_scores.append(
            (
                _sensitivity_score(assignment.name) * values[-1].strength(),
                assignment.name,
            )
        )
    for index, assignment in reversed(list(enumerate(assignments))):
        score, name = best_scores[index]
        for source in assignment.sources:
            best_scores[source] = max(best_scores[source], best_scores[index])
        if score > 0 and score >= min_score:
            yield from (
                (LITERAL, start, end, start, name, round(score, 4))
                for start, end in assignment.literals
            )


def _sensitivity_score(name: str) -> float:
    normalized_name = "_".join(["", *_NAME_WORD.findall(name), ""]).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVE_NAMES
            if pattern.search(normalized_name)
        ),
        0.0,
    )


@dataclass(frozen=True)
class _Value:
    """Scoring features of a constant. Unlike the text itself, they stay small under repeated concatenation."""

    length: float = 0.0
    classes: frozenset[str] = frozenset()
    quoted: bool = False

    @classmethod
    def of(cls, literal: str, quoted: bool) -> "_Value":
        if _PLACEHOLDER.fullmatch(literal):
            return cls()
        classes = frozenset(
            name
            for name, pattern in _CHARACTER_CLASSES.items()
            if re.search(pattern, literal)
        )
        return cls(float(len(literal)), classes, quoted)

    def __add__(self, other: "_Value") -> "_Value":
        return _Value(
            self.length + other.length,
            self.classes | other.classes,
            self.quoted or other.quoted,
        )

    def strength(self) -> float:
        """Return a score from 0 to 1 for how closely the value resembles a secret.

        Unquoted values without digits score half, since they are more likely prose or an unresolved variable.
        """
        if self.length < MIN_LITERAL_CHARS:
            return 0.0
        complexity = min(1.0, 0.3 + 0.15 * len(self.classes) + self.length / 80)
        return complexity if self.quoted or "digit" in self.classes else complexity / 2
