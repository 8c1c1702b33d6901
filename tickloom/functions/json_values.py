"""Strict parsing of JSON that may be truncated, wrongly typed or malformed.

Values are parsed as variants, which preserve distinctions that a typed schema would lose: a missing key
versus a null, and the number 5 versus the string "5". Variant conversion is expensive, so each is converted
once into a *field*, a struct that accessors such as ``as_number`` and ``as_string`` read from.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.functions.columns import with_column_no_pushdown
from tickloom.functions.numeric import is_finite

DECIMAL_PATTERN = r"^[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_MARKER_KEY = "_end_of_document"
# Randomly generated per process so that input data cannot spoof the end marker.
END_TOKEN = secrets.token_hex(8)


def parse_with_end_marker(text: str, marker: str, element_type: str) -> str:
    """Parse ``[text, marker]`` as a JSON array.

    Spark stops after the first complete value and ignores trailing content. The input is a single complete
    document only if the marker is parsed as the second of two elements. ``marker`` should contain ``END_TOKEN``.
    """
    return f"from_json(concat('[', {text}, ',{marker}]'), 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def parse_decimal(text: str) -> str:
    """Parse a decimal string with optional sign, fraction and exponent as a double; return null if invalid."""
    return f"IF({text} RLIKE r'{DECIMAL_PATTERN}', double({text}), NULL)"


def to_fields(variants: str) -> str:
    """Convert an array of variants to an array of field structs."""
    with_kind = f"transform({variants}, value -> struct(value AS value, schema_of_variant(value) AS kind))"
    text = "IF(field.kind = 'STRING', string(field.value), NULL)"
    with_text = f"transform({with_kind}, field -> struct(field.value AS value, field.kind AS kind, {text} AS text))"
    number = f"IF(field.kind IN ('STRING', 'BOOLEAN'), {parse_decimal('field.text')}, try_cast(field.value AS double))"
    passthrough = "field.value AS value, field.kind AS kind, field.text AS text"
    return f"transform({with_text}, field -> struct({passthrough}, {number} AS number))"


def is_present(field: str) -> str:
    return f"({field}.kind IS NOT NULL)"


def is_not_null(field: str) -> str:
    """Check whether a key is present and its value is not JSON null."""
    return f"coalesce({field}.kind != 'VOID', false)"


def is_numeric(field: str) -> str:
    """Check whether a field is a JSON number or numeric string."""
    return f"({field}.number IS NOT NULL)"


def as_number(field: str) -> str:
    """Return the value of a finite JSON number or numeric string, otherwise null."""
    return f"IF({is_finite(f'{field}.number')}, {field}.number, NULL)"


def as_whole_number(field: str) -> str:
    """Return the exact bigint value of a JSON number or numeric string with no fractional part, otherwise null."""
    return f"IF({field}.number % 1 = 0, try_cast(try_cast({field}.value AS decimal(38, 0)) AS bigint), NULL)"


def as_integer(field: str) -> str:
    """Return the value of a JSON integer, or null for anything else, including numeric strings."""
    return f"IF({field}.kind = 'BIGINT', bigint({field}.value), NULL)"


def as_string(field: str) -> str:
    """Return the value of a JSON string, otherwise null."""
    return f"{field}.text"


class JsonObject:
    """Extracts selected case-sensitive keys from a JSON object in a string column.

    After ``parse``, ``document[key]`` returns the SQL expression for that key's field. If the string is not
    a single complete object, ``is_complete`` evaluates to false and all keys are treated as missing.
    """

    def __init__(self, column: str, keys: Iterable[str] = ()):
        self.column = column
        self.keys = tuple(keys)
        self.fields = f"_{column}_fields"
        self.is_complete = f"({self.fields} IS NOT NULL)"

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed fields column. Keys get positional aliases because Spark resolves names case-insensitively."""
        aliases = [f"key_{index}" for index in range(len(self.keys))]
        source_schema, aliased_schema = (
            "struct<{}{}: string>".format(
                "".join(f"`{name}`: variant, " for name in names), _END_MARKER_KEY
            )
            for names in (self.keys, aliases)
        )
        parsed = parse_with_end_marker(
            self.column, f'{{"{_END_MARKER_KEY}": "{END_TOKEN}"}}', source_schema
        )
        df = with_column_no_pushdown(
            df, "_pair", f"CAST({parsed} AS array<{aliased_schema}>)"
        )
        is_valid = f"size(_pair) = 2 AND get(_pair, 0) IS NOT NULL AND get(_pair, 1).{_END_MARKER_KEY} = '{END_TOKEN}'"
        variants = f"CAST(array({', '.join(f'get(_pair, 0).{alias}' for alias in aliases)}) AS array<variant>)"
        return with_column_no_pushdown(
            df, self.fields, f"IF({is_valid}, {to_fields(variants)}, NULL)"
        ).drop("_pair")

    def __getitem__(self, key: str) -> str:
        return f"{self.fields}[{self.keys.index(key)}]"
