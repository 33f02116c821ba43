"""SQL expressions to parse and format CSV text whose header varies from row to row.

Spark's CSV reader needs one schema per scan. Here each file has its own schema, so it is parsed into
arrays of fields with regular expressions:

* records end at an unquoted LF, CRLF or CR, and empty lines are skipped;
* a field that starts with a quote is quoted up to the closing quote, and a doubled quote is an escaped quote;
* all other quotes, backslashes and spaces are literal.

Repeated groups are possessive, so matching takes linear time and constant stack space for any field length.
"""

from __future__ import annotations

from dataclasses import dataclass

from feedfold.functions.sql import Sql, literal
from feedfold.functions.text import escape_regex_char
from feedfold.functions.values import value_or_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# In these patterns {D} stands for the delimiter and {Q} for the quote.
_QUOTED = "{Q}(?:[^{Q}]+|{Q}{Q})*+{Q}?"
_RECORD = r"(?:[^{Q}\r\n]+|(?<![^{D}\r\n])" + _QUOTED + "|{Q})++"
_FIELD = "((?:" + _QUOTED + ")?+[^{D}]*){D}"
_INNER_QUOTE = "(?s){Q}({Q}|.*)"


@dataclass(frozen=True)
class Dialect:
    """A CSV delimiter and quote character. All masters use the default dialect."""

    delimiter: str = ","
    quote: str = '"'

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or len(self.quote) != 1:
            raise ValueError(
                f"the delimiter and the quote must be one character each: {self}"
            )

    def split_records(self, text: Sql) -> Sql:
        """Split CSV text into records, without their line terminators."""
        return rf"regexp_extract_all({text} || '\n', {self._pattern(_RECORD)}, 0)"

    def split_fields(self, records: Sql) -> Sql:
        """Split each record in an array into its unquoted field values."""
        quote = literal(self.quote)
        fields = f"regexp_extract_all(_record || {literal(self.delimiter)}, {self._pattern(_FIELD)})"
        unquoted = (
            f"regexp_replace(substr(_field, 2), {self._pattern(_INNER_QUOTE)}, '$1')"
        )
        return f"""transform({records}, _record -> IF(
            contains(_record, {quote}),
            transform({fields}, _field -> IF(startswith(_field, {quote}), {unquoted}, _field)),
            split(_record, {self._pattern("{D}")})))"""

    def _pattern(self, template: str) -> Sql:
        return literal(
            template.format(
                D=escape_regex_char(self.delimiter), Q=escape_regex_char(self.quote)
            )
        )


def strip_bom(text: Sql) -> Sql:
    """Strip the leading byte order mark (BOM) that some programs add to UTF-8 files."""
    return (
        f"IF(startswith({text}, {literal(BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )


def has_unclosed_quote(records: Sql) -> Sql:
    """Check whether the last split record has an unclosed quote, which makes it include the trailing newline."""
    return rf"(endswith(try_element_at({records}, -1), '\n') IS TRUE)"


def max_field_count(rows: Sql) -> Sql:
    """Return the maximum field count in an array of parsed records."""
    return f"array_max(transform({rows}, _fields -> size(_fields)))"


def cell_at(fields: Sql, index: Sql | int) -> Sql:
    """Return the value at the zero-based ``index``, or null if the value is missing or the index is out of range."""
    return value_or_null(f"get({fields}, {index})")


def index_of(header: Sql, name: Sql) -> Sql:
    """Return the zero-based index of ``name`` in ``header``, or null if it is not found."""
    return f"int(nullifzero(array_position({header}, {name})) - 1)"


def column_names(header_fields: Sql) -> Sql:
    """Convert header fields to unique, non-empty column names.

    An empty field at index i becomes ``Unnamed: i``, and a duplicate ``x`` becomes the first unused name among
    ``x.1``, ``x.2`` and so on.
    """
    candidate_names = (
        "transform(sequence(1, size(_taken)), _number -> _name || '.' || _number)"
    )
    unique_name = f"IF(array_contains(_taken, _name), get(array_except({candidate_names}, _taken), 0), _name)"
    renamed = f"""aggregate(
        transform({header_fields}, (_name, _index) -> IF(_name = '', 'Unnamed: ' || _index, _name)),
        CAST(array() AS array<string>),
        (_taken, _name) -> concat(_taken, array({unique_name})))"""
    is_valid_header = (
        f"size(array_except({header_fields}, array(''))) = size({header_fields})"
    )
    return f"IF({is_valid_header}, {header_fields}, {renamed})"


def format_record(cells: Sql) -> Sql:
    """Format cells as a comma-separated record with minimal quoting. Nulls become empty fields.

    A record with a single empty field is quoted, since an empty line would be skipped on read.
    """
    field = r"""IF(_cell RLIKE r'[,"\r\n]', '"' || replace(_cell, '"', '""') || '"', _cell)"""
    return rf"""CASE WHEN array_join({cells}, '') RLIKE r'[,"\r\n]'
                         THEN array_join(transform({cells}, _cell -> {field}), ',', '')
                     WHEN size({cells}) = 1 AND array_join({cells}, '') = '' THEN '""'
                     ELSE array_join({cells}, ',', '') END"""
