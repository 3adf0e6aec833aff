"""Strict JSON parsing on top of Spark's variant type.

Spark's ``try_parse_json`` ignores text after the first JSON value, and
``from_json`` also accepts single quotes. A model answer such as
``{"intent": "A"} thanks`` must count as invalid, so the text is wrapped as
``[<text>,"<sentinel>"]`` and parsed once: it is one strict JSON value
exactly when the wrapper parses to a two-element array ending in the
sentinel. ``NaN`` is rejected, as the JSON grammar requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "§intentarena-json-end§"

_OBJECT_START = r"^[ \t\r\n]*\{"
_ARRAY_START = r"^[ \t\r\n]*\["


def wrap(c: Column) -> Column:
    """Variant of ``[c, sentinel]``, or null when that does not parse."""
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{SENTINEL}"]')))


def wrapped_ok(w: Column) -> Column:
    """True when the wrapped text held exactly one strict JSON value."""
    return F.coalesce(
        (F.try_variant_get(w, "$[1]", "string") == F.lit(SENTINEL))
        & F.try_variant_get(w, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def wrapped_value(w: Column) -> Column:
    return F.try_variant_get(w, "$[0]", "variant")


def strict_json(c: Column) -> Column:
    """Variant of ``c`` if it is one strict JSON value, else null.

    References the parse three times; inside lambdas prefer
    :func:`parse_strict_array`, which parses each element once.
    """
    w = wrap(c)
    return F.when(wrapped_ok(w), wrapped_value(w))


def parse_strict_array(texts: Column, objects_only: bool = False) -> Column:
    """``array<struct(text, v)>``: each text with its strict JSON value (null if invalid).

    Each element is parsed once: the wrapped variant is materialised in a
    first ``transform`` and only read in the second.
    """
    wrapped = F.transform(texts, lambda t: F.struct(t.alias("text"), wrap(t).alias("w")))

    def value(x: Column) -> Column:
        ok = wrapped_ok(x["w"])
        if objects_only:
            ok = ok & starts_object(x["text"])
        return F.struct(x["text"].alias("text"), F.when(ok, wrapped_value(x["w"])).alias("v"))

    return F.transform(wrapped, value)


def starts_object(c: Column) -> Column:
    """The (valid JSON) text is an object: its first non-blank character is ``{``."""
    return c.rlike(_OBJECT_START)


def starts_array(c: Column) -> Column:
    return c.rlike(_ARRAY_START)


def strict_object(c: Column) -> Column:
    """Variant of ``c`` if it is one strict JSON object, else null."""
    return F.when(starts_object(c), strict_json(c))


def get_string(v: Column, path: str) -> Column:
    """String at ``path`` only if the JSON value there is a string, else null."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def get_text(v: Column, path: str) -> Column:
    """Value at ``path`` as text: strings as-is, numbers and booleans as their JSON text."""
    return F.try_variant_get(v, path, "string")


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.to_json(v).startswith("{"), F.lit(False))
