"""JSON text handling as built-in column expressions.

Message values are bytes; they are read as UTF-8 with every invalid byte
sequence replaced by U+FFFD. Parsing uses ``from_json`` for typed events and
the variant type where the job must tell JSON types apart (``0`` from ``"0"``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact JSON text of null, false, the empty string and numeric zeros: 0, -0, 0.0, 0E+5 ...
_FALSY = r'^(null|false|""|-?0+(\.0+)?([eE][+-]?[0-9]+)?)\z'


def decoded_text(value: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences shown as U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is costly to compute: as a function's argument it is computed once for all its uses."""
    return F.transform(F.array(value), use)[0]


def json_value(text: Column) -> Column:
    """The text parsed as a variant; null when it is not exactly one complete JSON value.

    The parser stops after the first value. Wrapped in an array before a checksum of itself, a text with anything after
    its value leaves the checksum out of place or the array broken. Of repeated keys the last counts (see ``use_utc``).
    """
    checksum = F.hex(F.xxhash64(text))

    def checked(wrapped: Column) -> Column:
        alone = (F.try_variant_get(wrapped, "$[1]", "string") == checksum) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))

    return computed_once(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))), checked)


def is_json_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_json_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def field_json(v: Column, name: str) -> Column:
    """Compact JSON text of one top-level field; SQL null when the field is absent."""
    return F.to_json(F.try_variant_get(v, f"$.{name}", "variant"))


def is_truthy(field_text: Column) -> Column:
    """Truthiness of a JSON value given as its JSON text (as a script would see it).

    Falsy: absent, null, false, any numeric zero and the empty string. Everything
    else is truthy, including "0", -1, [] and {}.
    """
    return ~F.coalesce(field_text, F.lit("null")).rlike(_FALSY)


def has_scalar_element(v: Column) -> Column:
    """True when a JSON array holds a number, string or boolean element."""
    return F.exists(
        F.try_variant_get(v, "$", "array<variant>"),
        lambda e: ~(
            F.is_variant_null(e)
            | F.try_variant_get(e, "$", "map<string,variant>").isNotNull()
            | F.try_variant_get(e, "$", "array<variant>").isNotNull()
        ),
    )
