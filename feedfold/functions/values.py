"""SQL expressions for CSV cell values: null handling, type inference and key canonicalization."""

from __future__ import annotations

from feedfold.functions.sql import Sql, literal

# Strings that are read as null.
NULL_STRINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
TRUE_STRINGS = ("True", "TRUE", "true")
FALSE_STRINGS = ("False", "FALSE", "false")

# Key column kinds. A column with no values has no kind and is compatible with both.
NUMERIC = "numeric"
TEXTUAL = "textual"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# One bit flag per value type. The bitwise OR over any number of cells or files determines their common type.
_INTEGER = 1
_HUGE_INTEGER = 2
_FRACTION = 4
_BOOLEAN = 8
_TEXT = 16


def value_or_null(text: Sql) -> Sql:
    """Return the cell text, or null if it is one of ``NULL_STRINGS``."""
    return f"IF({text} IN ({literal(*NULL_STRINGS)}), NULL, {text})"


def is_number(text: Sql) -> Sql:
    """Check whether the text is a decimal number, with an optional sign and exponent and no spaces."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"


def is_boolean(text: Sql) -> Sql:
    """Check whether the text is a recognized boolean string."""
    return f"({text} IN ({literal(*TRUE_STRINGS, *FALSE_STRINGS)}))"


def normalize_boolean(text: Sql) -> Sql:
    """Normalize a boolean string to the format stored in masters. Other strings are unchanged."""
    return f"""IF({is_boolean(text)}, {format_boolean(f"{text} IN ({literal(*TRUE_STRINGS)})")}, {text})"""


def canonicalize_number(number: Sql) -> Sql:
    """Return a canonical string that two numbers share if and only if they are equal, such as 007, 7.0 and 0.7e1.

    It encodes the sign, the significant digits and the position of the decimal point, so no precision is lost.
    Most keys are plain positive integers, which take a fast path to the same result.
    """
    sign = f"IF({number} LIKE '-%', '-', '')"
    digits = f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
    num_integer_digits = f"length(regexp_extract({number}, '^[+-]?0*([0-9]*)'))"
    zeros_after_point = f"length(regexp_extract({number}, '^[+-]?0*[.](0*)'))"
    exponent = f"regexp_extract({number} || 'e0', '[eE]([+-]?[0-9]+)')"
    point_position = f"string(try_cast({exponent} AS DECIMAL(36)) + {num_integer_digits} - {zeros_after_point})"
    return rf"""CASE WHEN {number} RLIKE r'\A[1-9][0-9]*\z'
                         THEN trim(TRAILING '0' FROM {number}) || 'e' || length({number})
                     WHEN {number} NOT RLIKE '^[^eE]*[1-9]' THEN '0'
                     ELSE coalesce({sign} || {digits} || 'e' || {point_position}, {number}) END"""


def infer_key_kind(all_numeric: Sql) -> Sql:
    """Return the kind of a key column, given whether all its values are numeric (null if it has no values)."""
    return f"elt(int({all_numeric}) + 1, '{TEXTUAL}', '{NUMERIC}')"


def canonicalize_key(text: Sql, kind: Sql) -> Sql:
    """Return the comparison key: the canonical number for a numeric column, otherwise the exact text."""
    return f"IF({kind} = '{NUMERIC}', {canonicalize_number(text)}, {text})"


def type_flag(value: Sql) -> Sql:
    """Return the bit flag for the value's type, or 0 for null. See :func:`infer_common_type`."""
    fits_bigint = f"try_cast({value} AS DECIMAL(19)) >= {-(2**63)} AND try_cast({value} AS DECIMAL(19)) < {2**63}"
    return f"""CASE WHEN {value} IS NULL THEN 0
                    WHEN {value} RLIKE r'{_INTEGER_PATTERN}'
                        THEN IF(octet_length({value}) < 19 OR {fits_bigint}, {_INTEGER}, {_HUGE_INTEGER})
                    WHEN {is_number(value)} THEN {_FRACTION}
                    WHEN {is_boolean(value)} THEN {_BOOLEAN}
                    ELSE {_TEXT} END"""


def combined_type_flags(values: Sql) -> Sql:
    """Return the bitwise OR of :func:`type_flag` over an array, short-circuiting at the first text value."""
    return f"aggregate({values}, 0, (_seen, _value) -> IF(_seen >= {_TEXT}, _seen, _seen | {type_flag('_value')}))"


def infer_common_type(flags: Sql) -> Sql:
    """Return the narrowest SQL type that covers the given type flags, or null if none are set.

    Integers beyond 64 bits are identifiers rather than quantities, so a column of them stays a string.
    """
    return f"""CASE WHEN {flags} = {_INTEGER} THEN 'bigint'
                    WHEN {flags} & ~{_INTEGER | _HUGE_INTEGER} = {_FRACTION} THEN 'double'
                    WHEN {flags} = {_BOOLEAN} THEN 'boolean'
                    WHEN {flags} > 0 THEN 'string' END"""


def normalize_value(value: Sql, type_name: Sql) -> Sql:
    """Normalize a value to the standard format of its column's type: ``007`` to ``7``, ``TRUE`` to ``True``.

    This is lossless: decimals are reformatted as strings, without a cast to double.
    """
    return f"""CASE {type_name} WHEN 'bigint' THEN string(try_cast({value} AS BIGINT))
                                WHEN 'double' THEN {_normalize_decimal(value)}
                                WHEN 'boolean' THEN {normalize_boolean(value)}
                                ELSE {value} END"""


def format_boolean(flag: Sql) -> Sql:
    """Format a boolean as ``True`` or ``False``, as stored in masters."""
    return f"elt(int({flag}) + 1, 'False', 'True')"


def _normalize_decimal(number: Sql) -> Sql:
    """Strip plus signs and redundant zeros, and ensure a digit on each side of the point. Keep exponent notation."""
    substitutions = [
        (r"\A\+?(-?)([0-9]*)\.?([0-9]*)", r"$1\0$2.$3\0"),
        (r"\A(-?)0*([0-9]+\.[0-9](?:[0-9]*[1-9])?)0*", "$1$2"),
        (r"[eE]\+?(-?)0*([0-9])", "e$1$2"),
    ]
    for pattern, replacement in substitutions:
        number = f"regexp_replace({number}, r'{pattern}', r'{replacement}')"
    return number
