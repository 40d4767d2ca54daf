"""Strict parsing of untrusted JSON inside the JVM.

`from_json` alone is too permissive for API request bodies: it coerces numbers to strings and ignores
trailing content after the first value. Scalar fields are therefore parsed as VARIANT, which preserves
their JSON type, and converted by the functions below.

This module modifies a body before parsing: it appends a sentinel and quotes numbers that the parser would
round or reject. Both are tagged with the body's SHA-256 digest, which the body cannot feasibly contain.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Object schema: maps each field name to `SCALAR` or to the element schema of a required array of objects.
Fields = Mapping[str, "Fields | None"]
SCALAR = None

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "__corrupt",
}
_DIGEST_COLUMN = "_body_digest"
_NUMBER_PATTERN = r"\A(-?)(\d++)(?:\.(\d++))?(?:[eE]([-+]?\d++))?\z"

# Resume at the previous match and skip strings and plain numbers until a very long number or one with an exponent.
_SAFE_TOKEN_PATTERN = (
    r"""[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,19}+(?:\.\d{1,19}+)?+(?![\d.eE])"""
)
_LONG_OR_EXPONENT_NUMBER_PATTERN = rf"\G((?:{_SAFE_TOKEN_PATTERN})*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,\]}}])"


def with_parsed_object(
    df: DataFrame, body_col: str, fields: Fields, output_col: str
) -> DataFrame:
    """Parse `fields` from `body_col` into the struct `output_col`, or null if the body is not a strict JSON object.

    Undeclared fields are ignored, and duplicate keys take the last value. Convert fields with the `as_` functions.
    """
    parsed = F.col(output_col)
    document = _extract_document(F.col(output_col))

    def has_valid_last_values(untyped: Column) -> Column:
        return untyped["__corrupt"].isNull() & _matches_last_values(
            document, _extract_document(untyped), fields
        )

    is_recoverable = F.exists(
        F.array(_parse_with_sentinel(F.col(body_col), _build_string_ddl(fields))),
        has_valid_last_values,
    )
    valid_document = F.when(parsed["__corrupt"].isNull(), document).when(
        is_recoverable, document
    )
    df = df.withColumn(_DIGEST_COLUMN, F.sha2(body_col, 256)).withColumn(
        output_col, _parse_with_sentinel(F.col(body_col), _build_typed_ddl(fields))
    )
    return df.withColumn(
        output_col, F.when(_ends_with_sentinel(parsed), valid_document)
    )


def is_absent(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the decoded JSON string, or null for any other type."""
    text = value.cast("string")
    return F.when(
        (F.schema_of_variant(value) == "STRING")
        & ~text.startswith(F.col(_DIGEST_COLUMN)),
        text,
    )


def as_number(value: Column, data_type: str) -> Column:
    """Round a quoted or unquoted number to a decimal type, returning null if non-numeric or out of range."""
    text = _number_text(value)
    # Check the magnitude first, because rounding a decimal with a huge exponent is extremely slow.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, text),
    ).try_cast(data_type)


def as_integer(value: Column, data_type: str) -> Column:
    """Cast a value like 3, 3.0 or "3" to an integer type, or null if fractional, non-numeric or out of range.

    The check is exact: after stripping trailing zeros, no digits may remain past the decimal point.
    """
    text = _number_text(value)
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    num_zeros = (
        F.zeroifnull(exponent.try_cast("double"))
        + F.length(integer_part)
        - F.length(digits)
    )
    expanded = F.when(digits == "", "0").when(
        num_zeros.between(0, 18),
        F.concat(sign, digits, F.repeat(F.lit("0"), num_zeros.cast("int"))),
    )
    return (
        F.when(text.rlike(r"\A-?\d++\z"), text)
        .when(text.rlike(_NUMBER_PATTERN), expanded)
        .try_cast(data_type)
    )


def _number_text(value: Column) -> Column:
    return F.replace(value.cast("string"), F.col(_DIGEST_COLUMN))


def _parse_with_sentinel(body: Column, fields_ddl: str) -> Column:
    """Parse a body as the first element of an array that ends with a sentinel."""
    quoted = F.regexp_replace(
        body,
        F.lit(_LONG_OR_EXPONENT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), _DIGEST_COLUMN, F.lit('$2"')),
    )
    wrapped = F.concat(
        F.lit('{"__enclosed":['),
        quoted,
        F.lit(',{"__end":"'),
        _DIGEST_COLUMN,
        F.lit('"}]}'),
    )
    schema = f"__enclosed array<struct<{fields_ddl}, __end string>>, __corrupt string"
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _build_typed_ddl(fields: Fields) -> str:
    return ", ".join(
        f"{n} array<struct<{_build_typed_ddl(f)}>>" if f else f"{n} variant"
        for n, f in fields.items()
    )


def _build_string_ddl(fields: Fields) -> str:
    return ", ".join(f"{name} string" for name in fields)


def _extract_document(parsed: Column) -> Column:
    return F.get(parsed["__enclosed"], 0)


def _ends_with_sentinel(parsed: Column) -> Column:
    """Return whether the sentinel is the second and last element, meaning the body is exactly one JSON value."""
    return (F.array_size(parsed["__enclosed"]) == 2) & (
        F.get(parsed["__enclosed"], 1)["__end"] == F.col(_DIGEST_COLUMN)
    )


def _matches_last_values(typed: Column, untyped: Column, fields: Fields) -> Column:
    """Return whether each typed field holds its key's last value, not an earlier duplicate that fit the schema.

    Any value can be parsed as a string, so `untyped` always holds the last value.
    """

    def matches_last_value(name: str) -> Column:
        typed_value = typed[name]
        last_value = untyped[name]
        nested = fields[name]
        if nested is SCALAR:
            return (
                last_value.isNull()
                | ~last_value.rlike(r"\A[\[{]")
                | (typed_value.cast("string") == last_value)
            )
        typed_items, untyped_items = (
            F.from_json(last_value, f"array<struct<{build_ddl(nested)}>>")
            for build_ddl in (_build_typed_ddl, _build_string_ddl)
        )
        item_matches = F.zip_with(
            typed_items, untyped_items, lambda a, b: _matches_last_values(a, b, nested)
        )
        is_same_array = last_value.startswith("[") & (
            typed_value.cast("string") == typed_items.cast("string")
        )
        return is_same_array & F.forall(item_matches, lambda is_match: is_match)

    return reduce(and_, map(matches_last_value, fields))
