"""RFC 4180 CSV parsing with column expressions.

Spark's multiline CSV reader cannot number a file's records, assumes one line ending per file
and rewrites line breaks inside quotes. Bronze must preserve position and content exactly, so records
are split with a regex and ``from_csv`` only parses their fields.

Malformed quoting is handled the same way for every source: a quote opens a field only at the field's
start, and only if a later quote in the file closes it. Any other quote is a literal character.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.text import matches_fully

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
_OPEN_QUOTE = '"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_QUOTED_PART = '"(?<![^,]")(?:[^"]++|"")*+"'
_UNFINISHED_RECORD = rf'(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}'

# from_csv treats U+FFFF as end of record and U+0000 as end of input, so both are escaped before
# parsing and restored afterwards. The first entry escapes the escape character itself.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"), ("\x00", "\ufffe2"))


def extract_records(text: Column | str) -> Column:
    """Split a file's text into an array of records, header first, skipping any byte-order mark and empty lines."""
    return regexp_extract_all(regexp_replace(text, r"\A\uFEFF", ""), lit(_RECORD), 0)


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, meaning its record continues on the next line."""
    return matches_fully(
        concat(lit('"'), line) if starts_inside else line, _UNFINISHED_RECORD
    )


def can_close_quotes(line: Column) -> Column:
    """Check whether a line contains an unescaped quote, which would close an already open field."""
    return replace(line, lit('""'), lit("")).contains('"')


def field_count(record: Column | str) -> Column:
    """Return the number of fields in a record."""
    return size(split(regexp_replace(record, _QUOTED_PART, ""), ","))


def split_fields(
    records: DataFrame, schema: StructType, keep: Sequence[str]
) -> DataFrame:
    """Parse ``record_text`` into the schema's string fields, retaining the ``keep`` columns. Empty fields are null."""
    record = escaped = col("record_text")
    for character, escape in _ESCAPES:
        escaped = replace(escaped, lit(character), lit(escape))
    needs_escaping = reduce(
        operator.or_, (record.contains(character) for character, _ in _ESCAPES)
    )
    fields = from_csv(
        when(col("was_escaped"), escaped).otherwise(record),
        schema.toDDL(),
        {"escape": '"'},
    )
    parsed = records.withColumn("was_escaped", needs_escaping).withColumn(
        "fields", fields
    )
    return parsed.select(
        *keep,
        *(_unescape_field(col("fields")[name]).alias(name) for name in schema.names),
    )


def _unescape_field(field: Column) -> Column:
    unescaped = field
    for character, escape in reversed(_ESCAPES):
        unescaped = replace(unescaped, lit(escape), lit(character))
    return when(col("was_escaped"), unescaped).otherwise(field)
