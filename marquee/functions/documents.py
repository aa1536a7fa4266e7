"""JSON document expressions over Spark's variant type.

Preferences are stored as JSON text. Operators parse them once with ``try_parse_json``;
invalid text becomes a SQL NULL, which is told apart from a NULL document by looking at
the stored text. A missing key is a SQL NULL, while a JSON ``null`` is a variant null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse(text) -> Column:
    """The document as a variant; NULL for a NULL text and for one that is not exactly one
    JSON value.

    The parser ignores what follows a value, so the text is also parsed inside an array,
    where it must be the only element, and inside an object. Of a repeated key the last
    value counts; the session setting this needs is switched on here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = _c(text)
    only = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(only, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(only, "$[0]", "variant"))


def is_valid(text) -> Column:
    """NULL for a NULL text, otherwise whether the text is one complete JSON value."""
    t = _c(text)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(parse(t).isNotNull())


def kind(v) -> Column:
    """JSON kind of a variant: object, array, null, string, boolean or number."""
    s = F.schema_of_variant(_c(v))
    return (
        F.when(_c(v).isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def get(v, path: str) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the path is missing."""
    return F.try_variant_get(_c(v), path, "variant")


def text_value(v) -> Column:
    """Text of a JSON value as the ``->>`` operator gives it: strings unquoted, other
    scalars and containers as JSON text, JSON null as NULL."""
    x = _c(v)
    k = kind(x)
    return (
        F.when(k.isNull() | (k == "null"), F.lit(None).cast("string"))
        .when(k == "string", F.try_variant_get(x, "$", "string"))
        .otherwise(F.to_json(x))
    )


def has_key(v, key: str) -> Column:
    """Whether an object holds ``key`` (its value may be JSON null); FALSE for
    non-objects, NULL for a NULL variant."""
    x = _c(v)
    keys = F.json_object_keys(F.to_json(x))
    return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.array_contains(keys, key), F.lit(False))
    )


def as_object_map(v) -> Column:
    """An object as map<string, variant>; NULL when the value is not an object."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def quote(text) -> Column:
    """A string as a JSON string literal."""
    listed = F.to_json(F.array(_c(text)))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)
