"""Rewrite method shape regexes so that Java can match them against values of any length.

Java's regex engine recurses on each repetition of a group unless the quantifier is possessive, so long values can
cause a stack overflow. A quantifier is made possessive only when that provably preserves the set of full matches.
"""

import re
from itertools import pairwise

# A simple character class or literal character, followed by an optional quantifier.
_ATOM = r"(\[\^?[^][\\&]+\]|[^][\\(){}|?*+.^$])([*+]?)"
_REPEATED_GROUP = re.compile(
    rf"\((?P<body>(?:{_ATOM})+)\)[*+](?=(?P<rest>(?:{_ATOM})*)\Z)"
)


def make_possessive(pattern: str) -> str:
    """Make the last repeated group possessive if one character of lookahead always determines how to match it."""
    match = _REPEATED_GROUP.search(pattern)
    if not match or "\\" in pattern or "(?" in pattern:
        return pattern
    body = re.findall(_ATOM, match["body"])
    rest = re.findall(_ATOM, match["rest"])
    next_atoms = [body[0], *rest[:1]]
    transitions = [*pairwise(body), *((body[-1], atom) for atom in next_atoms)]
    branches = [(first, second) for first, second in transitions if first[1]] + list(
        pairwise(next_atoms)
    )
    is_deterministic = all(
        quantifier != "*" and _are_disjoint(left, right)
        for (left, _), (right, quantifier) in branches
    )
    return (
        f"{pattern[: match.end()]}+{pattern[match.end() :]}"
        if is_deterministic and body[0][1] != "*"
        else pattern
    )


def _are_disjoint(left: str, right: str) -> bool:
    """Check whether two character classes are disjoint. Any overlap includes a character at or next to a range boundary."""
    candidates = "".join(
        chr(max(0, ord(char) + offset) % 0x110000)
        for char in left + right
        for offset in (-1, 0, 1)
    )
    return not re.search(f"(?={left}){right}", candidates)
