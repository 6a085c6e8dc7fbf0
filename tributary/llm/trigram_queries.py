"""Which trigrams a text must hold before a regular expression can match it.

A query is a conjunction of clauses; a clause lists alternative sets of
trigrams, one of which must be present in full. Trigrams are lower case, to be
looked up in lower-cased text, so a query never excludes a text that matches.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as regex_parser

Clause = frozenset[frozenset[str]]

#: Alternatives followed at once before the literals gathered so far become a clause.
MAX_ALTERNATIVES = 64


def trigrams(literal: str) -> frozenset[str]:
    return frozenset(literal[i:i + 3] for i in range(len(literal) - 2))


def trigram_query(pattern: str) -> frozenset[Clause]:
    """Clauses that every match of ``pattern`` fulfils; empty if it has no mandatory trigram."""
    clauses: set[Clause] = set()

    def close(literals: set[str]) -> None:
        if literals and min(map(len, literals)) >= 3:
            options = set(map(trigrams, literals))
            clauses.add(frozenset(o for o in options if not any(other < o for other in options)))

    def strings(item) -> set[str] | None:
        """All texts that one parsed item can match, lower case, or None if there are too many."""
        kind, value = item
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.SUBPATTERN:
            return sequence(value[-1])
        if kind is op.BRANCH:
            options = [sequence(option) for option in value[1]]
            return None if None in options else set().union(*options)
        if kind is op.MAX_REPEAT and value[:2] == (0, 1):
            once = sequence(value[2])
            return None if once is None else once | {""}
        return None

    def sequence(items) -> set[str] | None:
        found = {""}
        for item in items:
            more = strings(item)
            if more is None or len(found) * len(more) > MAX_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in more}
        return found

    def walk(items) -> None:
        gathered = {""}
        for item in items:
            more = strings(item)
            if more is not None and len(gathered) * len(more) <= MAX_ALTERNATIVES:
                gathered = {a + b for a in gathered for b in more}
                continue
            close(gathered)
            gathered = more if more is not None else {""}
            kind, value = item
            if more is None and kind is op.SUBPATTERN:
                walk(value[-1])
            elif more is None and kind is op.MAX_REPEAT and value[0] > 0:
                walk(value[2])
        close(gathered)

    walk(regex_parser.parse(pattern, re.IGNORECASE))
    return frozenset(clauses)
