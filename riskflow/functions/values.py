"""SQL expressions for parsing numbers and detecting blank or missing values.

These helpers take and return SQL strings. They are applied to dozens of columns at a time, and one
parsed string per column is far cheaper to build than a chain of ``Column`` calls.
"""

from __future__ import annotations

import sys

from riskflow.functions.literals import quoted
from riskflow.schema import RowSchema

# Strings treated as null in CSV fields, JSON strings and string columns.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal literal with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_LITERAL = (
    r"^ *+[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Strings containing only these characters are safe to cast directly to the column type.
_PLAIN_NUMBER_PATTERNS = {"int": r"^[-0-9]*\z", "double": r"^[-.0-9]*\z"}

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def is_blank(expr: str) -> str:
    """Check whether a string is null or a null marker; never null."""
    return f"coalesce({expr} IN ({_NULL_MARKERS_SQL}), true)"


def is_finite(expr: str) -> str:
    """Check that a double is not null, NaN or infinite; never null."""
    return f"coalesce(abs({expr}) < double('inf'), false)"


def parse_decimal(expr: str) -> str:
    """Parse a decimal literal as a double, or null if invalid. Huge exponents give infinity."""
    return f"IF({expr} RLIKE r'{_DECIMAL_LITERAL}', try_cast({expr} AS double), NULL)"


def cast_or_null(expr: str, data_type: str) -> str:
    """Coerce a string or double to ``data_type``, or to null if it is invalid for that type."""
    if data_type == "int":
        return f"IF({expr} = rint({expr}), try_cast({expr} AS int), NULL)"
    if data_type == "double":
        return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"
    return f"IF({expr} IN ({_NULL_MARKERS_SQL}), NULL, {expr})"


def parse_numbers(array_expr: str, data_type: str = "double") -> str:
    """Parse an array of strings as an array of ``data_type``; invalid elements become null.

    For most rows, a single check on the concatenated strings shows that a direct cast is exact.
    Only the remaining rows are validated element by element. ``array_expr`` appears several times
    in the generated SQL, so it should be a column or a variable.
    """
    concatenated = f"concat_ws('', {array_expr})"
    can_cast_directly = f"""octet_length({concatenated}) <= {sys.float_info.max_10_exp}
        AND array_position({array_expr}, '') = 0 AND {concatenated} RLIKE r'{_PLAIN_NUMBER_PATTERNS[data_type]}'"""
    validated_cast = f"transform(transform({array_expr}, t -> {parse_decimal('t')}), x -> {cast_or_null('x', data_type)})"
    return f"IF({can_cast_directly}, try_cast({array_expr} AS array<{data_type}>), {validated_cast})"


def has_null(array_expr: str) -> str:
    """Check whether an array of finite doubles contains a null.

    Relies on ``array_contains`` returning null when there is no match and an element is null.
    """
    return f"(array_contains({array_expr}, double('inf')) IS NULL)"


def is_null_like(expr: str, data_type: str) -> str:
    """Check whether a typed value is null, NaN, infinite or a null marker; never null."""
    if data_type == "string":
        return is_blank(expr)
    return f"(NOT {is_finite(expr)})" if data_type == "double" else f"({expr} IS NULL)"


def is_sentinel(col_name: str, schema: RowSchema) -> str:
    """Check whether a column equals its missing-value sentinel; never null."""
    if col_name not in schema.sentinels:
        return "false"
    return f"({quoted(col_name)} <=> {schema.sentinels[col_name]})"


def is_missing(col_name: str, schema: RowSchema) -> str:
    """Check whether a column is null-like or equals its sentinel; never null."""
    return f"({is_null_like(quoted(col_name), schema.types[col_name])} OR {is_sentinel(col_name, schema)})"


def is_valid_label(expr: str) -> str:
    """Check whether a value is 0 or 1; never null."""
    return f"coalesce({expr} IN (0, 1), false)"


def has_all_features(schema: RowSchema) -> str:
    """Check whether a row has no missing features."""
    any_missing = " OR ".join(
        is_missing(col_name, schema) for col_name in schema.features
    )
    return f"(NOT ({any_missing or 'false'}))"


def is_complete(schema: RowSchema) -> str:
    """Check whether a row is usable for training: it has a 0/1 label and no missing features."""
    return f"({is_valid_label(quoted(schema.label))} AND {has_all_features(schema)})"
