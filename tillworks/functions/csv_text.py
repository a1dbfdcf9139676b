"""Column expressions for strict parsing of incoming CSV files.

Spark's CSV reader tolerates malformed quotes and accepts many number and timestamp formats.
Validation must detect these, so lines are split and values are checked with explicit regexes.
Multiline fields are not supported and whitespace is not trimmed.

The functions take column names. They are written as SQL, which Spark builds in one call, whereas the
equivalent chain of Column methods would take hundreds of calls per run.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import sql_string_literals

# Field values treated as null, in addition to the empty string.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# This charset maps each byte to one character, so regexes can split arbitrary content losslessly.
RAW_CHARSET = "'ISO-8859-1'"
RAW_BYTE_ORDER_MARK = BOM_UTF8.decode("latin-1")

EMPTY_LINES = r"(?:\r?\n)*+"
# A non-empty line, including its terminator and any preceding empty lines.
LINE = rf"{EMPTY_LINES}[^\n]+\n?"

# A quoted or unquoted field. Possessive quantifiers avoid stack growth and backtracking on long fields.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

INTEGER = r"-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?"


def _decode_utf8(raw: str) -> str:
    return f"try_validate_utf8(string(encode({raw}, {RAW_CHARSET})))"


def split_into_blocks(raw: str, lines_per_block: int) -> Column:
    """Split ``RAW_CHARSET`` content losslessly into blocks of up to ``lines_per_block`` non-empty lines.

    An empty file yields one empty block.
    """
    block_pattern = rf"\A\z|(?!\z)(?:\A{RAW_BYTE_ORDER_MARK})?+(?:{LINE}){{0,{lines_per_block}}}+{EMPTY_LINES}"
    return F.expr(f"regexp_extract_all({raw}, r'{block_pattern}', 0)")


def first_line(raw: str) -> Column:
    """Return the first non-empty line of ``RAW_CHARSET`` content, or null if it is missing or invalid UTF-8."""
    line_expr = rf"regexp_extract({raw}, r'\A(?:{RAW_BYTE_ORDER_MARK})?+{EMPTY_LINES}([^\n]*?)(?:\r?\n|\z)')"
    return F.expr(f"nullif({_decode_utf8(line_expr)}, '')")


def split_lines(content: str, starts_file: str) -> Column:
    """Split binary content into non-empty lines, stripping line terminators and the file's byte-order mark.

    Lines that are not valid UTF-8 become null.
    """
    content = f"IF({starts_file} AND startswith({content}, X'{BOM_UTF8.hex()}'), substr({content}, 4), {content})"
    return F.expr(
        rf"""coalesce(
        array_remove(split(try_validate_utf8(string({content})), r'\r?\n'), ''),
        transform(array_remove(split(decode({content}, {RAW_CHARSET}), r'\r?\n'), ''), line -> {_decode_utf8("line")}))"""
    )


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields; null if its quoting is malformed. Lines without quotes use a plain split."""
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{FIELD}(?:,{FIELD})*+\z' THEN transform(
                 regexp_extract_all(',' || {line}, r',({FIELD})'),
                 field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END""")


def parse_field(field: str) -> Column:
    """Return the field's text, or null if it is empty or in ``NULL_TOKENS``."""
    return F.expr(
        f"IF({field} IN ({sql_string_literals(['', *NULL_TOKENS])}), NULL, {field})"
    )


def matches_format(text: str, pattern: str) -> Column:
    """Check whether the text fully matches ``pattern`` (``INTEGER``, ``NUMBER`` or ``TIMESTAMP``)."""
    return F.expr(rf"{text} RLIKE r'\A{pattern}\z'")


def cast_text(text: str, sql_type: str) -> Column:
    """Cast text to ``sql_type``. Malformed or out-of-range values become null."""
    if sql_type == "string":
        return F.expr(text)
    if sql_type == "timestamp":
        pattern = TIMESTAMP
        value_expr = f"IF(endswith({text}, 'Z'), {text}, {text} || 'Z')"
    elif sql_type in ("int", "bigint"):
        pattern, value_expr = INTEGER, text
    elif sql_type == "double" or sql_type.startswith("decimal"):
        pattern, value_expr = NUMBER, text
    else:
        raise ValueError(f"CSV fields cannot be converted to {sql_type}")
    return F.when(
        matches_format(text, pattern), F.expr(f"try_cast({value_expr} AS {sql_type})")
    )
