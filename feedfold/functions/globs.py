"""Match object keys against the feed registry's glob patterns."""

from __future__ import annotations

import re

from feedfold.functions.sql import Sql, literal
from feedfold.functions.text import escape_regex_char

_TOKEN = re.compile(r"\[(?P<negated>!?+)(?P<members>.[^\]]*)\]|.", re.DOTALL)
_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)


def matches_glob(text: Sql, pattern: str) -> Sql:
    """Check whether the entire string matches the glob ``pattern``, case-sensitively.

    ``*`` matches any string, including slashes, ``?`` one character, ``[a-m]`` one character in a set and
    ``[!a-m]`` one outside it. Everything else, including an unclosed ``[``, matches literally.
    """
    return f"({text} RLIKE {literal(glob_to_regex(pattern))})"


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into a Java regular expression."""
    segments = [""]
    for token in _TOKEN.finditer(pattern):
        if token[0] == "*":
            segments.append("")
        elif token["members"]:
            segments[-1] += _build_character_class(
                token["members"], negated=bool(token["negated"])
            )
        else:
            segments[-1] += "." if token[0] == "?" else escape_regex_char(token[0])
    head, *rest = segments
    # The earliest match of an inner segment is always optimal, so use atomic groups to avoid backtracking.
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    tail = f".*{rest[-1]}" if rest else ""
    return rf"(?s)\A{head}{inner}{tail}\z"


def _build_character_class(members: str, negated: bool) -> str:
    bounds = [(low, high or low) for low, high in _MEMBER.findall(members)]
    ranges = "".join(
        f"{escape_regex_char(low)}-{escape_regex_char(high)}"
        for low, high in bounds
        if low <= high
    )
    if not ranges:
        return "." if negated else "(?!)"
    return f"[^{ranges}]" if negated else f"[{ranges}]"
