"""Decoding of saved response bodies.

A body is read as UTF-8 with invalid bytes dropped, stripped of whitespace
and parsed as JSON; a result that is a JSON string is stripped and parsed
once more, so bodies encoded twice still work. Parsing goes to Spark's
VARIANT type, so each page is parsed once and every field is read from the
binary form.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import strip_ws
from murmur.schemas import REPLY_ELEMENT

_REPLACEMENT = "\ufffd"
# Stands in for genuine U+FFFD characters while the ones that mark invalid
# bytes are removed. A raw NUL cannot occur in valid JSON text.
_PLACEHOLDER = "\u0000\ufffe\u0000"

STATUS_NO_BODY = "no_body"
STATUS_NOT_JSON = "not_json"
STATUS_NOT_OBJECT = "not_object"
STATUS_BAD_CODE = "bad_code"
STATUS_OK = "ok"


def utf8_text(body: Column) -> Column:
    """Body bytes as text, dropping bytes that are not valid UTF-8."""
    raw = body.cast("string")
    kept = F.replace(raw, F.lit(_REPLACEMENT), F.lit(_PLACEHOLDER))
    cleaned = F.replace(F.make_valid_utf8(kept), F.lit(_REPLACEMENT), F.lit(""))
    restored = F.replace(cleaned, F.lit(_PLACEHOLDER), F.lit(_REPLACEMENT))
    return F.when(F.is_valid_utf8(raw), raw).otherwise(restored)


def parse_json(text: Column) -> Column:
    """Whole-document JSON parse to VARIANT; null when it does not parse.

    Spark's parsers stop after the first value. Text after it can't fit both an
    array and an object around it, so a document must parse inside both. Of a
    repeated key the last value counts, given ``allow_repeated_keys``.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    wrapped = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(alone, F.try_variant_get(wrapped, "$.v", "variant"))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let VARIANT parsing take JSON objects that repeat a key, as JSON parsers commonly do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _bind(df, **cols: Column):
    """Add columns through a one-row generator.

    Later expressions and filters then read the stored values instead of
    having the optimizer copy the defining expressions into each use, which
    keeps each decoding step evaluated once per row and the generated code
    small.
    """
    row = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline(F.array(row)))


def with_payload(df, body_col: str = "body"):
    """Add ``payload`` (parsed VARIANT), ``payload_kind``, ``status`` and ``code``.

    ``payload_kind`` is the first character of the parsed text: ``{`` for an
    object. ``status`` is one of no_body, not_json, not_object, bad_code, ok.
    """
    body = F.col(body_col)
    text = utf8_text(body) if dict(df.dtypes)[body_col] == "binary" else body
    df = _bind(df, _text1=strip_ws(text))
    is_str = F.substring("_text1", 1, 1) == '"'
    df = _bind(df, _v1=parse_json(F.col("_text1")), _is_str=is_str)
    df = _bind(df, _text2=F.when(F.col("_is_str"), strip_ws(F.try_variant_get("_v1", "$", "string"))))
    df = _bind(
        df,
        payload=F.when(F.col("_is_str"), parse_json(F.col("_text2"))).otherwise(F.col("_v1")),
        payload_kind=F.substring(F.when(F.col("_is_str"), F.col("_text2")).otherwise(F.col("_text1")), 1, 1))
    is_object = F.col("payload_kind") == "{"
    code_v = F.try_variant_get("payload", "$.code", "variant")
    code_numeric = F.coalesce(F.schema_of_variant(code_v) != "STRING", F.lit(False))
    code_zero = F.coalesce(F.try_variant_get("payload", "$.code", "double") == 0.0, F.lit(False))
    status = (F.when(body.isNull(), F.lit(STATUS_NO_BODY))
              .when(F.col("payload").isNull(), F.lit(STATUS_NOT_JSON))
              .when(~is_object, F.lit(STATUS_NOT_OBJECT))
              .when(~(code_numeric & code_zero), F.lit(STATUS_BAD_CODE))
              .otherwise(F.lit(STATUS_OK)))
    code = F.when(is_object & code_numeric, F.try_variant_get("payload", "$.code", "bigint"))
    df = _bind(df, status=status, code=code)
    return df.drop("_text1", "_v1", "_is_str", "_text2")


def replies_of(payload: Column) -> Column:
    """``data.replies`` as an array of (rpid, content.message) structs."""
    return F.try_variant_get(payload, "$.data.replies", REPLY_ELEMENT)


def reply_count(payload: Column) -> Column:
    """Number of elements of ``data.replies``; 0 when null or absent."""
    arr = F.try_variant_get(payload, "$.data.replies", "array<variant>")
    return F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0)).cast("int")


def valid_rpid(rpid: Column) -> Column:
    """A usable reply id: present, not empty and not zero."""
    return F.coalesce(~rpid.isin("", "0"), F.lit(False))


def next_cursor(payload: Column) -> Column:
    """The cursor an ok page points to: next_offset, else cursor.next."""
    offset = F.try_variant_get(payload, "$.data.cursor.pagination_reply.next_offset", "string")
    nxt = F.try_variant_get(payload, "$.data.cursor.next", "string")
    return F.when(offset.isNotNull() & ~offset.isin("", "0"), offset).otherwise(nxt)
