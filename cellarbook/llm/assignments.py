"""Language-agnostic parser for constant assignments in source code and configuration files.

Supported forms are ``name = value`` (using ``=``, ``:``, ``:=``, ``=>`` or ``+=``; the name may be quoted, subscripted
or typed), ``<name>value``, the option ``--name value``, an entry with ``name`` (or ``key``) and ``value`` fields, and
the password in ``scheme://user:password@host``. A value is a string, a bare word, a variable, or a ``+`` concatenation
of these. Strings may interpolate variables and may contain nested assignments, as connection strings do.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Not a valid variable name, so it cannot shadow a real variable.
URL_PASSWORD = "url password"

_TARGET = re.compile(
    r"""(?<![\w.-]) (?P<name> (?P<option> -- (?=\w) )?+ [\w.-]++ )
        (?: ["']? \]? [ \t]*+ (?: : [ \t]*+ [\w.&\[\]]++ [ \t]++ (?==) )?
            (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) )
          | > (?= [^\s<>]++ </ )
          | (?(option) [ \t]++ (?!-) | (?!) ) )""",
    re.VERBOSE,
)
_VARIABLE = re.compile(r"\$?\{\{? ?([\w.-]++) ?}}?|\$(\w++)|%\((\w++)\)s")
_TERM = re.compile(
    rf"""[ \t]*+ (?: [rbuf]{{0,2}} (?P<quote> \"\"\"|'''|["'`] )
                     (?P<string> (?: [^"'`\\\n]++ | \\. | (?!(?P=quote))["'`] )*+ ) (?P=quote)
                   | (?P<variable> (?-x:{_VARIABLE.pattern}) )
                   | (?P<bare> [^\s"'`,;&=(){{}}\[\]<>]++ (?: ={{1,2}}+ (?![\w"']) )? ) (?![(\[]) )""",
    re.VERBOSE,
)
_BLOCK_STRING = re.compile(
    r"""[ \t]*+[rbuf]{0,2}(?P<quote>\"\"\"|''')(?P<string>.*?)(?P=quote)""", re.DOTALL
)
_URL_PASSWORD_PATTERN = re.compile(r"""(?P<string>[^\s"'`/@]++)@""")
_PLUS = re.compile(r"[ \t]*+\+\s*+")


@dataclass
class Assignment:
    name: str
    # The (start, end) spans of the value's literal parts, and whether any of them is quoted.
    literals: list[tuple[int, int]] = field(default_factory=list)
    quoted: bool = False
    # Indices of the earlier assignments that this value references.
    sources: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order, resolving each variable to its latest preceding assignment, if any."""
    assignments: list[Assignment] = []
    latest_index_by_name: dict[str, int] = {}
    position = 0
    while target := _TARGET.search(text, position):
        name, position = target["name"], target.end()
        terms = _iter_terms(text, position)
        if text.endswith("://", 0, target.start()) and (
            password := _URL_PASSWORD_PATTERN.match(text, position)
        ):
            name, terms = URL_PASSWORD, [password]
        elif name.lower() == "value" and assignments and _is_entry_key(assignments[-1]):
            name = text[slice(*assignments[-1].literals.pop())]
        assignment = Assignment(name)
        variables = [name] if target["operator"] == "+=" else []
        for term in terms:
            if term["string"] is not None:
                variables += _extract_variables(term["string"])
                if _VARIABLE.sub("", term["string"]):
                    assignment.literals.append(term.span("string"))
                    assignment.quoted = True
            elif term["variable"]:
                variables += _extract_variables(term["variable"])
            elif term["bare"] in latest_index_by_name:
                variables.append(term["bare"])
            else:
                assignment.literals.append(term.span("bare"))
                position = max(position, text.rfind(":", *term.span("bare")))
        assignment.sources = [
            latest_index_by_name[var]
            for var in variables
            if var in latest_index_by_name
        ]
        latest_index_by_name[name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _is_entry_key(assignment: Assignment) -> bool:
    return assignment.name.lower() in ("name", "key") and len(assignment.literals) == 1


def _iter_terms(text: str, position: int) -> Iterator[re.Match]:
    while term := _BLOCK_STRING.match(text, position) or _TERM.match(text, position):
        yield term
        if not (plus := _PLUS.match(text, term.end())):
            return
        position = plus.end()


def _extract_variables(value: str) -> list[str]:
    return [match[match.lastindex] for match in _VARIABLE.finditer(value)]
