"""Static analysis and rewriting of regular expressions."""

import re
from collections.abc import Iterator
from itertools import pairwise

# Java regex tokens: quoted literals, escapes, character classes, group openers, quantifiers and
# any other character.
_ESCAPE = r"\\(?:[pPxN]\{[^}]*\}|k<\w+>|[pPc].|x..|u....|\d+|.)"
_TOKEN = re.compile(
    rf"\\Q.*?(?:\\E|\Z)|{_ESCAPE}|\[\^?\]?(?:{_ESCAPE}|[^][\\])*\]"
    r"|\((?:\?(?:[:>=!]|<[=!]|<\w+>))?|(?:[?*+]|\{[\d,]+\})[?+]?|.",
    re.DOTALL,
)
_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
# In Java, word boundaries recognize non-ASCII letters and "$" matches before a trailing newline.
_STRICT_ANCHORS = {r"\b": _WORD_BOUNDARY, r"\B": f"(?!{_WORD_BOUNDARY})", "$": r"\z"}
_MATCH_ANY = frozenset([""])


def to_rlike_pattern(pattern: str) -> str:
    """Convert a valid ``pattern`` for use with ``rlike``.

    The result ignores ASCII case, uses ASCII word boundaries and matches ``$`` only at end of input.
    """
    tokens = _tokenize(pattern)
    return "(?i)" + (
        "".join(_STRICT_ANCHORS.get(token, token) for token in tokens) or pattern
    )


def extract_required_literals(pattern: str) -> list[str]:
    """Return lowercase literals such that every match of a valid ``pattern`` contains at least one.

    Returns ``[""]`` if no required literal can be determined.
    """
    return sorted(_parse_required_literals(iter(_tokenize(pattern))))


def _tokenize(pattern: str) -> list[str]:
    """Tokenize ``pattern``; return ``[]`` if inline flags or nested classes make that ambiguous."""
    tokens = _TOKEN.findall(pattern)
    has_flags = any(
        token == "(" and next_token.startswith("?")
        for token, next_token in pairwise(tokens)
    )
    has_unsupported_class = any(
        token == "[" or (token[0] == "[" and r"\Q" in token) for token in tokens
    )
    return [] if has_flags or has_unsupported_class or r"\Q\E" in tokens else tokens


def _parse_required_literals(tokens: Iterator[str]) -> frozenset[str]:
    """Parse an alternation up to the end of its group; every branch must contribute a literal."""
    branches = [[]]
    for token in tokens:
        atoms = branches[-1]
        if token == ")":
            break
        if token == "|":
            branches.append([])
        elif token[0] == "(":
            group_literals = _parse_required_literals(tokens)
            atoms.append(_MATCH_ANY if token.endswith("!") else group_literals)
        elif token[0] in "?*+{":
            if atoms and (token[0] in "?*" or re.match(r"\{0+[,}]", token)):
                atoms.pop()
            atoms.append(_MATCH_ANY)
        elif re.fullmatch(r"\\\W|[^.^$]", token) and token.isascii():
            atoms.append(token[-1].lower())
        else:
            atoms.append(_MATCH_ANY)
    literals = frozenset().union(*map(_most_selective_literals, branches))
    return _MATCH_ANY if "" in literals else literals


def _most_selective_literals(atoms: list[str | frozenset[str]]) -> frozenset[str]:
    """Return the literals of the character run or group whose shortest literal is the longest."""
    candidates, current_run = [], ""
    for atom in (*atoms, _MATCH_ANY):
        if isinstance(atom, str):
            current_run += atom
        else:
            candidates = [*candidates, frozenset([current_run]), atom]
            current_run = ""
    return max(candidates, key=lambda literals: min(map(len, literals)))
