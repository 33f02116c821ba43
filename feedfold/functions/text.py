"""Expressions for names, object keys and other short strings."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substr,
    translate,
    trim,
    try_url_decode,
    when,
)


def escape_regex_char(character: str) -> str:
    """Escape a character so that it matches literally in a Java regex, inside or outside a character class."""
    return (
        character
        if character.isalnum() or not character.isascii()
        else "\\" + character
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove a leading ``prefix`` if present, leaving later occurrences unchanged."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mask_digit_runs(key: Column) -> Column:
    """Replace each run of digits with ``*`` so that dated and numbered file names group together."""
    return regexp_replace(key, "[0-9]+", "*")


def text_shape(text: Column) -> Column:
    """Collapse runs of uppercase letters to ``A``, other letters to ``a`` and digits to ``9``."""
    letters_masked = regexp_replace(
        regexp_replace(text, r"[\p{L}&&\P{Lu}]+", "a"), r"\p{Lu}+", "A"
    )
    return regexp_replace(letters_masked, "[0-9]+", "9")


def natural_sort_key(name: Column) -> Column:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    return regexp_replace(
        regexp_replace(name, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )


def hex_sort_key(hex_string: Column) -> Column:
    """Return a sort key for an unsigned hexadecimal number of any length, or null if the string is not valid hex."""
    significant_digits = regexp_replace(ascii_lower(hex_string), "^0+", "")
    sort_key = struct(
        length(significant_digits).alias("length"), significant_digits.alias("digits")
    )
    return when(hex_string.rlike(r"\A[0-9A-Fa-f]+\z"), sort_key)


def decode_form_urlencoded(text: Column) -> Column:
    """Decode ``+`` as a space and ``%XX`` as UTF-8 bytes. Return null for a malformed escape or invalid UTF-8."""
    # The decoder emits U+FFFD for invalid bytes, so mask any already in the input before checking for it.
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    masked_decoded = try_url_decode(
        regexp_replace(text, f"(?i)%EF%BF%BD|{replacement_char}", "x")
    )
    is_decodable = ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~masked_decoded.contains(
        replacement_char
    )
    return when(is_decodable, try_url_decode(text))


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces, normalise to Unicode NFC and convert to lower case.

    Spark has no built-in NFC normalisation, and its ``lower`` depends on the machine's locale. Non-ASCII strings
    are therefore handled by ICU and Commons Lang, which ship with Spark.
    """
    trimmed = trim(text)
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trimmed, lit(False)
    )
    lowered = java_method(
        lit("org.apache.commons.lang3.StringUtils"), lit("toRootLowerCase"), composed
    )
    return when(octet_length(text) != length(text), lowered).otherwise(
        ascii_lower(trimmed)
    )
