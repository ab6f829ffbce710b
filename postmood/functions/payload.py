"""JSON encoding and decoding of message payloads.

Payloads are UTF-8 JSON objects.  Decoding reads the three fields the scorer
needs as strings, so a 19-digit id keeps every digit and an object in a text
field comes back as its JSON text.  Anything that is not a single JSON
object decodes to three nulls and is still kept as a row downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood.functions.dates import format_created_at
from postmood.schemas import DECODED


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str) -> Column:
    """The message value as UTF-8 text (null stays null)."""
    return _col(value).cast("string")


# Where the parser leaves a text that it can't read, and its strict settings.
_BROKEN = "_broken"
_PARSED = T.StructType([*DECODED.fields, T.StructField(_BROKEN, T.StringType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": _BROKEN}


def _parsed(text: Column) -> Column:
    """The fields of a JSON text, read by the letter of the standard."""
    return F.from_json(text, _PARSED, _STRICT)


def is_json_object(value: Column | str) -> Column:
    """True when the value is exactly one JSON object, with nothing before or after it.

    The strict parser rejects single quotes, raw line breaks in strings, ``NaN`` and
    truncated text, but stops after the first value.  So the text is also read
    as the first element of an array with one more: anything but a single value
    then gives another length or no array.  An object may repeat a key.
    """
    text = payload_text(value)
    length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce(text.rlike(r"^\s*\{") & (length == 2) & _parsed(text)[_BROKEN].isNull(), F.lit(False))


# Strings of a JSON text, and the stretches between them.
_JSON_PARTS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'
_JSON_NUMBER = r"(-?[0-9][0-9.eE+-]*)"


def _numbers_as_text(text: Column) -> Column:
    """Put every number of a JSON text in quotes, so that its digits stay as they are."""
    parts = F.regexp_extract_all(text, F.lit(_JSON_PARTS), 0)
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith('"'), part).otherwise(
        F.regexp_replace(part, _JSON_NUMBER, '"$1"'))), "")


def decode_payload(value: Column | str) -> Column:
    """Decode a payload into a struct of three strings: id, created_at, text.

    Keys are matched case-sensitively and extra keys are ignored.  Numbers keep
    the digits they are written with.  A value that is not a JSON object yields
    a struct of nulls.
    """
    text = payload_text(value)
    parsed, exact = _parsed(text), _parsed(_numbers_as_text(text))
    # An object or array in a field comes back as its own text, numbers unquoted.
    plain = F.struct(*[parsed[f.name].alias(f.name) for f in DECODED.fields])
    fields = F.struct(*[F.when(plain[f.name].rlike(r"^[\[{]"), plain[f.name]).otherwise(exact[f.name])
                        .alias(f.name) for f in DECODED.fields])
    nulls = F.struct(*[F.lit(None).cast("string").alias(f.name) for f in DECODED.fields])
    # The parser would write 1.50 as 1.5 and -0 as 0.
    rewritten = text.rlike(r":\s*(-?[0-9]+[.eE]|-0)")
    return F.when(is_json_object(value), F.when(rewritten, fields).otherwise(plain)).otherwise(nulls)


def author_of(value: Column | str) -> Column:
    """The payload's ``author_id`` as text, whether written as a string or a number; null if there is none."""
    text = payload_text(value)
    author = F.from_json(text, T.StructType([T.StructField("author_id", T.StringType())]), _STRICT)["author_id"]
    return F.when(is_json_object(value), author)


def shape_payload(id_col: Column | str = "id", created_at: Column | str = "created_at",
                  text: Column | str = "text", author_id: Column | str = "author_id") -> Column:
    """The published fields: numeric id, text form of created_at, text, author_id."""
    return F.struct(
        _col(id_col).cast("long").alias("id"),
        format_created_at(created_at).alias("created_at"),
        _col(text).alias("text"),
        _col(author_id).alias("author_id"),
    )


def encode_payload(record: Column) -> Column:
    """Serialise a struct as one compact UTF-8 JSON object, nulls written as null."""
    return F.to_json(record, {"ignoreNullFields": "false"})
