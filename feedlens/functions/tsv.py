r"""Parsing and formatting of TSV fields with backslash escapes and ``\N`` for null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, struct, to_csv, when
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

NULL_FIELD = r"\N"

# Escape sequences by character. The backslash itself is handled separately.
EXTRACT_ESCAPES = {"\t": r"\t", "\n": r"\n", "'": r"\'"}
FILE_ESCAPES = {**EXTRACT_ESCAPES, "\r": r"\r"}

# Casts alone would accept whitespace, plus signs and partial dates. Year 0 is invalid.
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Ordered from narrowest to widest. A column's inferred type is the widest among its fields.
INFERRED_TYPES = ("void", "bigint", "double", "string")


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def escape(text: Column) -> Column:
    return _replace_all(text, [("\\", "\\\\"), *FILE_ESCAPES.items()])


def unescape(field: Column, escapes: dict[str, str]) -> Column:
    """Decode escape sequences from left to right, leaving unrecognized ones unchanged."""
    # Fields never contain raw tabs, so a tab can safely separate an escaped backslash from the
    # next character and stop the pair from being read as another escape sequence.
    placeholder = "\\\t"
    replacements = [
        ("\\\\", placeholder),
        *((escaped, raw) for raw, escaped in escapes.items()),
        (placeholder, "\\"),
    ]
    return when(field.contains("\\"), _replace_all(field, replacements)).otherwise(
        field
    )


def format_field(value: Column, data_type: DataType) -> Column:
    """Serialize a value as a TSV field. Timestamps are written in UTC with second precision."""
    if isinstance(data_type, StringType):
        text = escape(value)
    elif isinstance(data_type, TimestampType):
        csv_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "timeZone": "UTC"}
        text = to_csv(struct(value), csv_options)
    else:
        text = value.cast("string")
    return when(value.isNull(), NULL_FIELD).otherwise(text)


def parse_field(field: Column, data_type: DataType, escapes: dict[str, str]) -> Column:
    """Parse a field as ``data_type``, returning null for the null marker or malformed input."""
    if isinstance(data_type, StringType):
        return when(field != NULL_FIELD, unescape(field, escapes))
    if isinstance(data_type, IntegralType):
        return when(field.rlike(_INTEGER), field.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(field.rlike(_DATE), field.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return when(
            field.rlike(_TIMESTAMP), concat(field, lit("Z")).try_cast(data_type)
        )
    return field.try_cast(data_type)


def is_malformed(field: Column, parsed_value: Column) -> Column:
    """Return whether :func:`parse_field` produced null for a field other than the null marker."""
    return parsed_value.isNull() & (field != NULL_FIELD)


def type_rank(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent a field."""
    return (
        when(field.isin("", NULL_FIELD), INFERRED_TYPES.index("void"))
        .when(~field.rlike(_DECIMAL), INFERRED_TYPES.index("string"))
        .when(
            field.contains(".") | field.try_cast("long").isNull(),
            INFERRED_TYPES.index("double"),
        )
        .otherwise(INFERRED_TYPES.index("bigint"))
    )
