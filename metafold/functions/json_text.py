"""JSON text handling with built-in expressions.

Payloads arrive as JSON text. They are checked with the variant parser, cleaned with one
regular expression, and serialised back with ``to_json``; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An object member whose value is JSON null: the \G anchor walks the text token by token,
# stepping over whole string literals, so a ":null" inside a string is never touched.
_NULL_MEMBER = r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*null))*+):\s*null'
_JSON_WS = " \t\n\r"


def accept_repeated_keys() -> None:
    """Let the session's variant parser take objects that name a key twice.

    Such text is valid JSON; the key's last value counts. Spark only offers this as a
    session setting, which must still hold when a plan runs, so it stays on. A stream
    copies the settings when it starts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _sealed(text: Column) -> tuple[Column, Column]:
    """An array of the value of ``text`` and a seal, and whether ``text`` is exactly one value.

    ``try_parse_json`` stops after the first value and ignores what follows. Here that value
    is ``[text, seal]``, whose second element is the seal only if ``text`` is one value: a
    stray ``]`` ends the array before it and a stray ``,`` puts another element there. The
    seal is a hash of the text, so the text can't bring its own.
    """
    accept_repeated_keys()
    seal = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    return array, F.coalesce(F.try_variant_get(array, "$[1]", "bigint") == seal, F.lit(False))


def parse_strict(text: Column) -> Column:
    """The variant of ``text`` when it is exactly one JSON value, else null.

    An object may name a key twice (``accept_repeated_keys``).
    """
    array, one = _sealed(text)
    return F.when(one, F.try_variant_get(array, "$[0]", "variant"))


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is one valid JSON value, false otherwise, null for null."""
    return F.when(text.isNotNull(), _sealed(text)[1])


def json_top_type(text: Column) -> Column:
    """Kind of the top-level value of a valid JSON text, from its first character."""
    head = F.substring(F.ltrim(F.btrim(text, F.lit(_JSON_WS))), 1, 1)
    return (
        F.when(head == "{", "object")
        .when(head == "[", "array")
        .when(head == '"', "string")
        .when(head.isin("t", "f"), "boolean")
        .when(head == "n", "null")
        .otherwise("number")
    )


def member_count(text: Column) -> Column:
    """Number of members of a top-level JSON object text, null for any other value."""
    return F.size(F.json_object_keys(text)).cast("int")


def fill_nulls(text: Column) -> Column:
    """Replace every JSON null object member by the string "None", at any depth.

    Array elements that are null stay null and string contents are left alone. The text
    must be valid JSON; everything else in it is kept byte for byte.
    """
    return F.when(F.contains(text, F.lit("null")), F.regexp_replace(text, _NULL_MEMBER, '$1:"None"')).otherwise(text)


def _is_empty(text: Column) -> Column:
    return text.isNull() | F.btrim(text, F.lit(_JSON_WS)).isin("null", '"None"')


def default_empty(text: Column) -> Column:
    """``{}`` for SQL null, JSON null or the JSON string "None"; other text unchanged."""
    return F.when(_is_empty(text), F.lit("{}")).otherwise(text)


def clean_payload(text: Column) -> Column:
    """The stored form of a run payload: nulls filled, empty payloads as ``{}``."""
    return F.when(_is_empty(text), F.lit("{}")).otherwise(fill_nulls(text))


def json_member(value: Column, path: str) -> Column:
    """Variant of the member at ``path`` (``$.a.b``), SQL null when it is absent."""
    return F.try_variant_get(value, path, "variant")


def variant_text(value: Column) -> Column:
    """JSON text of a variant, keeping null members; SQL null for absent or JSON null."""
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def json_member_text(value: Column, path: str) -> Column:
    """JSON text of the member at ``path``; SQL null when absent or JSON null."""
    return variant_text(json_member(value, path))


def member_string(value: Column, path: str) -> Column:
    """Text of a scalar member; SQL null when absent, JSON null or not a scalar."""
    return F.try_variant_get(value, path, "string")


def string_member(value: Column, path: str) -> Column:
    """The member at ``path`` if it is a JSON string; SQL null for anything else."""
    member = json_member(value, path)
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))
