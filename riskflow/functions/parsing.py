"""Taking CSV lines, JSON texts and typed-in numbers apart with built-in expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.functions.literals import bind_once, quoted

# One CSV field and its comma: in quotes with inner quotes doubled, or bare.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"({_QUOTED_FIELD}|[^,]*+),"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SECONDS_PER_DAY = 86_400


def parse_csv_line(line: Column) -> Column:
    """The fields of a CSV line, however many, unquoted and otherwise unchanged."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD}\z")
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def format_csv_line(fields: Column) -> Column:
    """The inverse of ``csv_fields``; a null field is written as an empty one."""

    def written(field: Column) -> Column:
        enclosed = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(r'[",\r]'), enclosed).otherwise(field)

    # A lone empty field needs its quotes, since an empty line is no record.
    return F.regexp_replace(
        F.array_join(F.transform(fields, written), ",", ""), r"\A\z", '""'
    )


def string_struct_type(names: Iterable[str]) -> str:
    """The type of a JSON object whose named attributes are read as text."""
    return "struct<" + ", ".join(f"{quoted(name)}: string" for name in names) + ">"


def parse_json_object(text: Column, data_type: str) -> Column:
    """A text parsed as exactly one JSON object of ``data_type``, or null.

    ``from_json`` stops after the first value and ignores what follows. So the text is parsed as
    the first element of an array, and a closing null must be found directly behind it.
    """

    def only(found: Column) -> Column:
        return F.when((F.size(found) == 2) & F.get(found, 1).isNull(), F.get(found, 0))

    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    return bind_once(F.from_json(wrapped, f"array<{data_type}>", _STRICT_JSON), only)


def parse_unsigned_int(text: Column, max_digits: int | None = None) -> Column:
    """A text of ASCII digits and nothing else as a bigint, or null."""
    digits = rf"^[0-9]{{1,{max_digits or ''}}}\z"
    return F.when(text.rlike(digits), text.try_cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
