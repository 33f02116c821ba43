"""License detection with ordered signature rules, using only built-in Spark functions and no shuffle.

Text is tokenized into words, so matching ignores case, punctuation and line breaks. Each rule lists keywords that
act as a prefilter: its regular expression runs only on texts that contain one. Most texts contain none, and
cost one split and one set lookup per word, regardless of the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedfold.functions.sql import Sql, literal
from feedfold.llm.tables import nest_input_columns, unnest_input_columns

NO_LICENSE_LABEL = "-"

# Maps each kind of evidence to its (priority, confidence).
KINDS = {
    "mention": (1, 0.4),
    "base": (2, 0.8),
    "name": (2, 0.8),
    "link": (3, 0.9),
    "wording": (4, 0.95),
    "tag": (5, 1.0),
    "denial": (6, 0.0),
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """A license detection rule."""

    kind: str
    label: str
    keywords: tuple[str, ...]
    """Every match must contain one of these words."""
    pattern: str
    """A regular expression over whole lowercase words, in which a space matches a word separator."""


def load_default_rules() -> list[Rule]:
    """Load the bundled rules in file order."""
    rules, kind = [], None
    for line in (
        (resources.files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            kind = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(Rule(kind, label, tuple(keywords.split(",")), pattern))
    return rules


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Detect licenses mentioned in each ``text``. Words are runs of ASCII letters, digits and non-ASCII characters.

    A detection is suppressed by an overlapping one of higher priority, by a longer one of equal priority that
    contains it, and by the same span found by an earlier rule. Matches of *base* rules are always reported.

    Adds ``n_words``; ``n_base``, the number of base matches; ``first_word`` and ``last_word``, the start positions of
    the first and last base match, or null; ``base_labels``; ``detections``, the unsuppressed matches with zero-based
    first and last word positions; ``labels``, the union of base and detection labels; and ``score``, the maximum
    confidence. Null or unmatched text gets empty arrays and a score of 0. Each row is scanned independently and in
    full, in time linear in its length. Other columns pass through unless they share a name with an output column.
    Empty input returns an empty result.
    """
    rules = load_default_rules() if rules is None else rules
    if not rules:
        raise ValueError("there must be at least one rule")
    keywords = literal(
        *sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    # Suffix each word with its index so that a match's position can be parsed from the matched text.
    indexed_text = (
        "array_join(transform(words, (word, place) -> ' ' || word || '@' || place), '')"
    )
    bindings = {
        "words": f"array_remove(split({_locale_safe_lower('text')}, r'{_SEPARATORS}'), '')",
        "keywords": f"array_intersect(words, array({keywords}))",
        "numbered": f"IF(size(keywords) > 0, {indexed_text}, NULL)",
        "found": f"IF(numbered IS NULL, array(), sort_array(flatten({_match_rules(rules)})))",
        "base": "filter(found, it -> it.base)",
        # A rule starts at most one match per word, so overlapping matches are at most this far apart in the array.
        "reach": "size(array_distinct(found.rule)) * array_max(transform(found, it -> it.last - it.first + 1))",
        "standing": _drop_suppressed_matches(),
    }
    results = {
        "n_words": "bigint(size(words))",
        "n_base": "bigint(size(base))",
        "first_word": "bigint(array_min(base.first))",
        "last_word": "bigint(array_max(base.first))",
        "base_labels": "sort_array(array_distinct(base.label))",
        "detections": "transform(standing, it -> struct(it.label, it.first, it.last, it.confidence))",
        "labels": "sort_array(array_union(base.label, standing.label))",
        "score": "coalesce(array_max(standing.confidence), 0D)",
    }
    scan = _bind_expressions(
        bindings,
        f"struct({', '.join(f'{value} AS {name}' for name, value in results.items())})",
    )
    return unnest_input_columns(
        nest_input_columns(documents, scan=expr(scan)).select("row", "scan.*"), *results
    )


def _locale_safe_lower(text: Sql) -> Sql:
    """Lowercase text without converting between ASCII and non-ASCII characters, regardless of locale."""
    masked = dict.fromkeys(
        "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}",
        "\N{REPLACEMENT CHARACTER}",
    )
    for letter, replacement in {"I": "i", **masked}.items():
        text = f"replace({text}, {literal(letter, replacement)})"
    return f"coalesce(lower({text}), '')"


def _bind_expressions(bindings: dict[str, Sql], result: Sql) -> Sql:
    """Bind each expression to its name so that it is evaluated once per row, however often it is referenced."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def _match_rules(rules: Sequence[Rule]) -> Sql:
    """Build SQL that returns an array of matches for each rule that passes the keyword prefilter."""
    rule_structs = ", ".join(
        _rule_to_struct(index, rule) for index, rule in enumerate(rules)
    )
    return f"""
        transform(
            filter(array({rule_structs}), rule -> arrays_overlap(rule.keywords, keywords)),
            rule -> transform(regexp_extract_all(numbered, rule.pattern, 0), match -> struct(
                int(regexp_extract(match, '@([0-9]+)', 1)) AS first, int(substring_index(match, '@', -1)) AS last,
                rule.index AS rule, rule.priority, rule.confidence, rule.base, rule.label)))"""


def _rule_to_struct(index: int, rule: Rule) -> Sql:
    priority, confidence = KINDS[rule.kind]
    pattern = f" (?:{rule.pattern.replace(' ', '(?:@[0-9]+ )')})@[0-9]+"
    return (
        f"struct({index} AS index, {priority} AS priority, {confidence}D AS confidence, {rule.kind == 'base'} AS base,"
        f" {literal(rule.label)} AS label, array({literal(*rule.keywords)}) AS keywords, {literal(pattern)} AS pattern)"
    )


def _drop_suppressed_matches() -> Sql:
    overlaps = "rival.first <= it.last AND it.first <= rival.last"
    contains = "rival.first <= it.first AND it.last <= rival.last"
    wins_tiebreak = (
        "rival.last - rival.first > it.last - it.first OR rival.rule < it.rule"
    )
    outranks = f"rival.priority > it.priority AND {overlaps}"
    suppresses = f"{outranks} OR rival.priority = it.priority AND {contains} AND ({wins_tiebreak})"
    nearby_matches = "slice(found, greatest(place + 1 - reach, 1), 2 * reach + 1)"
    return f"filter(found, (it, place) -> it.label != {literal(NO_LICENSE_LABEL)} AND NOT exists({nearby_matches}, rival -> {suppresses}))"
