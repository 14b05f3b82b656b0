"""JSON encoding and decoding of request records.

A record decodes from one UTF-8 JSON object. The five text fields must be JSON
strings and the two integer fields JSON integers; a missing field, a JSON
null or a value of another JSON type reads as null, and extra fields are
ignored; of a repeated key the last value counts. Anything else (null bytes,
invalid UTF-8, malformed or cut-short JSON, text after the object, a JSON value
that is not an object) is undecodable.

Decoding goes through Spark's VARIANT type, which keeps the JSON type of every
value, so ``"200"`` and ``200.0`` are told apart from ``200``. Text is read as an
array of VARIANTs with a mark put after its last element: each element is parsed
alone, so a file may be larger than one VARIANT, and a missing mark shows that
the text goes on after its value ends.
The parsed value is cast once to a struct of seven VARIANT fields (field
names match exactly; other keys are ignored; anything but an object gives
null), and each field is then typed on its own. Everything stays in JVM
expressions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reqlens.schema import INTEGER_FIELDS, LOG_FIELDS, TEXT_FIELDS

# The variant type names of JSON integers that fit in a BIGINT.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


END_MARK = "\u241cend of the records\u241c"
# Spark's parser takes single quotes, NaN and Infinity by default; they are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key in this session; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _marked_elements(text: Column) -> Column:
    """Elements of a JSON array whose last one is the end mark, without it; null for any other text."""
    parsed = F.from_json(text, "array<variant>", STRICT_JSON)
    last = lambda elements: F.try_variant_get(F.element_at(elements, -1), "$", "string")
    # The one-element array binds the parsed value, so the text is parsed once.
    return F.transform(
        F.array(parsed),
        lambda found: F.when((F.size(found) > 0) & (last(found) == END_MARK), F.slice(found, 1, F.size(found) - 1)),
    )[0]


def json_variant(text) -> Column:
    """Text that is wholly one JSON value, as a VARIANT; null for null and any other text."""
    found = _marked_elements(F.concat(F.lit("["), _col(text), F.lit(f',"{END_MARK}"]')))
    return F.transform(F.array(found), lambda elements: F.when(F.size(elements) == 1, elements[0]))[0]


def json_array(text) -> Column:
    """Text that is wholly one JSON array, as an array of VARIANTs; null for null and any other text."""
    text = _col(text)
    marked = F.regexp_replace(text, r"\]\s*$", f',"{END_MARK}"]')
    nothing = F.array().cast("array<variant>")
    return F.when(text.rlike(r"^\s*\[\s*\]\s*$"), nothing).otherwise(_marked_elements(marked))


def utf8_json_variant(data) -> Column:
    """UTF-8 bytes that are wholly one JSON value, as a VARIANT; null for anything else."""
    text = _col(data).cast("string")
    return F.when(F.is_valid_utf8(text), json_variant(text))


# A JSON object read as the seven record fields, each still a VARIANT.
RECORD_VARIANTS = "struct<" + ", ".join(f"{name}: variant" for name in LOG_FIELDS) + ">"


def record_struct(v) -> Column:
    """The seven record fields of a JSON object, as VARIANTs; null for any other value."""
    return F.try_variant_get(_col(v), "$", RECORD_VARIANTS)


def variant_kind(v) -> Column:
    """The JSON type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    """True when the variant is a JSON object; false when it is another value or null."""
    return F.coalesce(record_struct(v).isNotNull(), F.lit(False))


def text_value(field) -> Column:
    """A VARIANT holding a JSON string, as text; null for any other JSON type."""
    field = _col(field)
    return F.when(variant_kind(field) == "STRING", F.try_variant_get(field, "$", "string"))


def integer_value(field) -> Column:
    """A VARIANT holding a JSON integer, as BIGINT; null for any other JSON type."""
    field = _col(field)
    return F.when(variant_kind(field).isin(*_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint"))


def struct_columns(record) -> list[Column]:
    """The seven typed record fields from a :func:`record_struct` column, in field order."""
    record = _col(record)
    out = []
    for name in LOG_FIELDS:
        typed = text_value if name in TEXT_FIELDS else integer_value
        assert name in TEXT_FIELDS or name in INTEGER_FIELDS
        out.append(typed(record[name]).alias(name))
    return out


def record_columns(v) -> list[Column]:
    """The seven record fields of a decoded JSON object variant, in field order."""
    return struct_columns(record_struct(v))


def record_json(*, keep_nulls: bool = True) -> Column:
    """One JSON object text per row, with the seven raw record fields.

    With ``keep_nulls`` a null field is written as JSON null, so every object
    has exactly the seven fields.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*[F.col(c) for c in LOG_FIELDS]), options)


def record_message_value() -> Column:
    """The UTF-8 bytes of :func:`record_json`, as a message value."""
    return record_json().cast("binary")
