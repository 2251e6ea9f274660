"""Strict parsing of JSON objects with Spark's built-in parser."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagwood.functions.numeric import is_finite

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def parse_string_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the given fields as strings. Return null unless the text is exactly one JSON object.

    Standard syntax is required, except for unquoted ``NaN``, ``Infinity`` and ``-Infinity``.
    ``from_json`` is lenient in two ways. It continues after some errors, reporting them only in
    the corrupt record column. It also ignores trailing content, so the text is wrapped in an array
    ending in a sentinel that holds its hash. The sentinel is reached only if there is no such content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name} string" for name in [*field_names, "_seal"])
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(record: Column) -> Column:
        has_sentinel = (F.size(record["items"]) == 2) & (
            F.get(record["items"], 1)["_seal"] == sentinel
        )
        return record["corrupt"].isNull() & has_sentinel

    valid_record = F.get(F.filter(F.array(parsed), is_valid), 0)
    return F.when(~_has_nonstandard_infinity(text), F.get(valid_record["items"], 0))


def parse_variant_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Like :func:`parse_string_fields`, but return variants, preserving each value's JSON type.

    A variant cannot hold an object with duplicate keys. Such a value becomes null, whereas Spark
    alone would fall back to an earlier value of the same field.
    """
    field_names = list(field_names)
    variants = F.from_json(
        text, ", ".join(f"{name} variant" for name in field_names), _STRICT_JSON_OPTIONS
    )

    def resolve_fields(raw: Column, typed: Column) -> Column:
        def resolve_field(name: str) -> Column:
            is_unparseable = (
                raw[name].rlike(r"\A[\[{]") & F.try_parse_json(raw[name]).isNull()
            )
            return F.when(~is_unparseable, typed[name]).alias(name)

        return F.when(raw.isNotNull(), F.struct(*map(resolve_field, field_names)))

    return F.zip_with(
        F.array(parse_string_fields(text, field_names)),
        F.array(variants),
        resolve_fields,
    )[0]


def json_number(value: Column) -> Column:
    """Cast a variant to a double if it is a finite JSON number."""
    number = _cast_variant(value, r"BIGINT|DOUBLE|DECIMAL.*", "double")
    return F.when(is_finite(number), number)


def json_integer(value: Column) -> Column:
    """Cast a variant to a bigint if it is a JSON integer."""
    return _cast_variant(value, "BIGINT", "bigint")


def json_boolean(value: Column) -> Column:
    """Cast a variant to a boolean if it is a JSON boolean."""
    return _cast_variant(value, "BOOLEAN", "boolean")


def json_strings(value: Column) -> Column:
    """Cast a variant to an array if it is a JSON array containing only strings."""
    items = _cast_variant(value, "ARRAY<(STRING|VOID)>", "array<string>")
    return F.when(F.forall(items, lambda item: item.isNotNull()), items)


def _cast_variant(value: Column, type_pattern: str, spark_type: str) -> Column:
    matches_type = F.schema_of_variant(value).rlike(f"^({type_pattern})$")
    return F.when(matches_type, value.try_cast(spark_type))


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect unquoted ``+INF``, ``-INF`` and ``+Infinity``, which Spark would otherwise accept."""

    def has_infinity_token(column: Column) -> Column:
        return column.contains("INF") | column.contains("+Infinity")

    return has_infinity_token(text) & has_infinity_token(
        F.regexp_replace(text, _STRING_LITERAL, "")
    )
