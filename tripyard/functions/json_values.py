"""Strictly typed accessors for JSON variant columns.

Spark's built-in casts coerce ``"12"`` to 12 and 1.5 to 1. The ``as_*`` accessors return the value
at the path ``keys`` only if its JSON type matches the requested type, and null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions import ColumnOrName, as_column
from tripyard.functions.temporal import parse_iso_instant

SCALAR_KINDS = ("bigint", "double", "bool", "timestamp", "text")

_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*+|[^"\d-]++'


def get_variant(value: ColumnOrName, *keys: str) -> Column:
    """Return the variant at ``keys``, preserving JSON null, or SQL null if the path is missing."""
    return _variant_get(value, keys, "variant") if keys else as_column(value)


def as_list(value: ColumnOrName, *keys: str) -> Column:
    """Extract a JSON array as ``array<variant>``."""
    return _variant_get(value, keys, "array<variant>")


def as_map(value: ColumnOrName, *keys: str) -> Column:
    """Extract a JSON object as ``map<string,variant>``."""
    return _variant_get(value, keys, "map<string,variant>")


def as_string(value: ColumnOrName, *keys: str) -> Column:
    """Extract and unescape a JSON string."""
    return _variant_get_strict(value, keys, "STRING")


def as_bool(value: ColumnOrName, *keys: str) -> Column:
    """Extract a JSON boolean."""
    return _variant_get_strict(value, keys, "BOOLEAN")


def as_bigint(value: ColumnOrName, *keys: str) -> Column:
    """Extract a JSON number that has no fraction or exponent and fits in 64 bits."""
    return _variant_get_strict(value, keys, "BIGINT")


def as_double(value: ColumnOrName, *keys: str) -> Column:
    """Extract a JSON number as a double, excluding those that :func:`as_bigint` accepts."""
    variant_type = F.schema_of_variant(get_variant(value, *keys))
    return F.when(
        variant_type.rlike("^(DECIMAL|DOUBLE)"), _variant_get(value, keys, "double")
    )


def as_timestamp(value: ColumnOrName, *keys: str) -> Column:
    """Extract a timestamp from a JSON string such as ``2021-03-04T05:06:00.000Z``."""
    return parse_iso_instant(as_string(value, *keys))


def as_json(value: ColumnOrName, *keys: str) -> Column:
    """Serialize a value of any type to a JSON string."""
    return F.to_json(get_variant(value, *keys))


def json_type(value: ColumnOrName) -> Column:
    """Return ``string``, ``number`` or ``boolean``, or null for nulls, objects and arrays."""
    return _classify_scalar(value, "string", "boolean", "number", "number")


def scalar_kind(value: ColumnOrName) -> Column:
    """Classify a value as one of :data:`SCALAR_KINDS`, or null for nulls, objects and arrays."""
    kind = _classify_scalar(value, "text", "bool", "bigint", "double")
    is_timestamp = parse_iso_instant(_variant_get(value, (), "string")).isNotNull()
    return F.when((kind == "text") & is_timestamp, "timestamp").otherwise(kind)


def normalize_numbers(json_text: Column) -> Column:
    """Normalize the numbers in ``to_json`` output so that equal values serialize identically.

    ``to_json`` on a variant already sorts keys and normalizes whitespace and escapes, but it still
    distinguishes ``100`` from ``1e2``.
    """

    def normalize_token(token: Column) -> Column:
        number = token.cast("double")
        integer_text = F.when(
            number == F.rint(number), token.try_cast("decimal(38,0)").cast("string")
        )
        is_float_literal = token.rlike(r"^-?\d++[.E]")
        return F.when(
            is_float_literal, F.coalesce(integer_text, number.cast("string"))
        ).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(json_text, F.lit(_TOKEN_PATTERN), 0), normalize_token
        ),
        "",
    )


def _classify_scalar(
    value: ColumnOrName,
    string_label: str,
    bool_label: str,
    int_label: str,
    float_label: str,
) -> Column:
    """Return the label for the value's type: string, boolean, 64-bit integer or other number."""
    variant_types = F.lit(["STRING", "BOOLEAN", "BIGINT", "DECIMAL", "DOUBLE"])
    labels = F.map_from_arrays(
        variant_types,
        F.lit([string_label, bool_label, int_label, float_label, float_label]),
    )
    return F.try_element_at(
        labels, F.substring_index(F.schema_of_variant(value), "(", 1)
    )


def _variant_get(value: ColumnOrName, keys: tuple[str, ...], data_type: str) -> Column:
    if any('"' in key for key in keys):
        # Variant paths cannot escape quotes, so fall back to a map lookup.
        return _variant_get(
            F.try_element_at(as_map(value), F.lit(keys[0])), keys[1:], data_type
        )
    path = "".join(f'["{key}"]' for key in keys)
    return F.try_variant_get(value, f"${path}", data_type)


def _variant_get_strict(
    value: ColumnOrName, keys: tuple[str, ...], data_type: str
) -> Column:
    variant_type = F.schema_of_variant(get_variant(value, *keys))
    return F.when(variant_type == data_type, _variant_get(value, keys, data_type))
