"""Lenient JSON helpers built on Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A plain decimal number spelled as text ("12.5", "-3"); exponents, signs like "+" and line ends do not count.
_NUMBER_TEXT = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_NUMBER_TYPES = r"\A(BIGINT|DOUBLE|FLOAT|DECIMAL.*)\z"
# Plain JSON: no single quotes, no bare NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK = r"^\s*$"
# One complete JSON value that is not an object (the parser accepts trailing text, so check the shape).
_WHOLE_NON_OBJECT = r'(?s)^\s*(\[.*\]|".*"|null|true|false|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$'


# JSON's white space characters.
_JSON_SPACE = " \t\r\n"


def ends_an_object(text: Column) -> Column:
    """The text's last non-blank character closes an object (cheaper than a regex over the whole text)."""
    return F.btrim(text, F.lit(_JSON_SPACE)).endswith("}")


def is_single_value(text: Column) -> Column:
    """Nothing follows the text's first JSON value.

    JSON parsers stop after the first value. So the text becomes the first element of a list whose
    second element is the text's digest: it is found there only if the first value ends where the text does.
    """
    digest = F.md5(text)
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "$[1]") == digest, F.lit(False))


def _parses_as_object(text: Column) -> Column:
    return F.from_json(text, "map<string,string>", _STRICT).isNotNull()


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object (nothing but white space after it)."""
    return ends_an_object(text) & _parses_as_object(text) & is_single_value(text)


def json_kind(text: Column) -> Column:
    """Classify message text: 'object', 'empty', 'not_json' or 'not_object'."""
    return (
        F.when(text.isNull(), F.lit("empty"))
        .when(is_json_object(text), F.lit("object"))
        .when(text.rlike(_BLANK), F.lit("empty"))
        .when(text.rlike(r"^\s*\{"), F.lit("not_json"))
        .when(F.try_parse_json(text).isNull() | ~text.rlike(_WHOLE_NON_OBJECT) | ~is_single_value(text), F.lit("not_json"))
        .otherwise(F.lit("not_object"))
    )


def lenient_number(value: Column) -> Column:
    """A field read as a variant -> DOUBLE: JSON numbers and plain-decimal text, else NULL."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return F.when(kind == "STRING", F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))).when(
        kind.rlike(_NUMBER_TYPES), F.try_variant_get(value, "$", "double")
    )


def parse_objects(df: DataFrame, text: Column, schema: StructType, probe: list[str], keep: list[str], out: str = "m") -> DataFrame:
    """Rows of ``df`` whose text is one JSON object, with the object parsed by ``schema`` into ``out``.

    Each text is parsed into columns once. A syntax error makes ``from_json`` return only NULL
    fields, so a row where any ``probe`` field is set is a complete object; only
    rows with every probe field NULL (``{}``, junk, non-objects) are checked again
    in full. The filter runs in a generator over the parsed column, which keeps
    the optimizer from copying the parse into a separate filter.
    """
    parsed = df.select(*keep, text.alias("_text"), F.from_json(text, schema, _STRICT).alias(out))
    seen = F.coalesce(*[F.col(out)[f] for f in probe]).isNotNull()
    whole = ends_an_object(F.col("_text")) & (seen | _parses_as_object(F.col("_text"))) & is_single_value(F.col("_text"))
    return parsed.select(*keep, F.explode(F.when(whole, F.array(F.col(out)))).alias(out))
