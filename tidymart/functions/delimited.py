"""Parse comma- or tab-separated text into records and fields.

A field that starts with a double quote may contain separators, line breaks and escaped (doubled) quotes. Other
quotes and backslashes are treated as literals, and whitespace is not trimmed. ``from_csv`` is not used because it
cannot count a record's fields. All regex quantifiers are possessive, so they neither backtrack nor recurse,
regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = {"comma": ",", "tab": "\t"}

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^<sep>\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:<sep>{_FIELD})*+)"
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^<sep>\n]*+[<sep>\n])*+"{_QUOTED_TEXT}\z'
)
_QUOTED_AND_REST = rf'(?s)\A(?:"({_QUOTED_TEXT})")?+(.*+)'
_FIRST_RECORD = r'\A(?:\r?\n)*+((?:"[^"]*+"|[^\n])*+)'


def _build_pattern(template: str, separator: Column) -> Column:
    return F.replace(F.lit(template), F.lit("<sep>"), separator)


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is appended as is."""
    quoted, rest = (
        F.regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
    ).otherwise(field)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def detect_separator(text: Column) -> Column:
    """Return a tab if the first record contains one, otherwise a comma."""
    return F.when(
        F.regexp_extract(text, _FIRST_RECORD, 1).contains("\t"), "\t"
    ).otherwise(",")


def first_line_separator(text: Column) -> Column:
    """Return a tab if the first non-empty line contains one, otherwise a comma."""
    return F.when(text.rlike(r"\A(?:\r?\n)*+[^\t\n]*+\t"), "\t").otherwise(",")


def parse_header(content: Column) -> Column:
    """Return the fields of the first record in a file's content."""
    text = strip_byte_order_mark(content)
    return split_fields(
        F.rtrim(F.regexp_extract(text, _FIRST_RECORD, 1), F.lit("\r")),
        first_line_separator(text),
    )


def split_records(text: Column, separator: Column) -> Column:
    """Split a file's content into records, dropping LF or CRLF terminators and skipping empty lines."""
    return F.regexp_extract_all(text, _build_pattern(_RECORD, separator), 1)


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into unquoted fields, preserving empty fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, separator), _build_pattern(rf"\G({_FIELD})<sep>", separator), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator)
    )


def ends_inside_quotes(text: Column, separator: Column) -> Column:
    """Return whether a line or file, parsed from the start of a record, ends in an unterminated quoted field."""
    return text.contains('"') & F.regexp_like(
        text, _build_pattern(_ENDS_INSIDE_QUOTES, separator)
    )
