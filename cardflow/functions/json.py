"""JSON decoding as column expressions.

Two decoders cover every job:

* **Transactions** (``accountId``, ``timestamp``, ``amount``) use
  ``from_json`` with every field typed as a string.  Spark's parser then hands
  back the raw text of numbers and the JSON text of objects, arrays and
  booleans, so one regular expression tells a number (or a string holding
  one) from everything the lenient rule rejects.  Unknown fields are skipped
  by the streaming parser without being materialised, which keeps the decode
  cheap on records with long memos.
* **Schemaless documents** use ``from_json(..., 'variant')``.  The variant
  keeps every value with its JSON kind, so integers, numbers, strings and
  nested values stay distinguishable after parsing.

Both run with strict-JSON options: single quotes and ``NaN`` are errors.
Both take the first complete JSON value of the text and ignore what follows
it, and both keep the last value of a repeated key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cardflow.defaults import TRANSACTION_FIELDS
from cardflow.functions.time import col_of

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "mode": "PERMISSIVE",
}
CORRUPT = "_corrupt_record"

# A JSON number, or a string that holds one.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Reasons a record is set aside, in the order they are tested.
NULL_VALUE = "null_value"
BLANK = "blank"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"


def clean_text(text: str | Column) -> Column:
    """Drop surrounding white space, carriage returns and a leading byte-order mark."""
    return F.regexp_replace(col_of(text), r"^[\s\x{FEFF}]+|\s+$", "")


def utf8_text(value: str | Column) -> Column:
    """Decode a binary message value as UTF-8 text (null stays null).

    Invalid byte sequences become U+FFFD instead of failing the job.
    """
    return F.make_valid_utf8(col_of(value).cast("string"))


def _raw_fields(clean: Column, fields: Sequence[str]) -> Column:
    schema = ", ".join(f"`{f}` string" for f in fields) + f", `{CORRUPT}` string"
    options = dict(STRICT_JSON, columnNameOfCorruptRecord=CORRUPT)
    return F.from_json(clean, schema, options)


def _whole_number(raw: Column) -> Column:
    """Raw JSON text of an integer field to a long, truncating any fraction toward zero.

    Absent or null gives 0; anything that is not a number (or a string holding
    one), or that overflows 64 bits, gives null, which the caller rejects.
    """
    exponent = raw.try_cast("double").try_cast("bigint")
    plain = F.regexp_extract(raw, r"^-?[0-9]+", 0).try_cast("bigint")
    number = F.when(raw.rlike("[eE]"), exponent).otherwise(plain)
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).when(raw.rlike(NUMBER_TEXT), number)


def _real_number(raw: Column) -> Column:
    return F.when(raw.isNull(), F.lit(0.0)).when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))


def raw_transaction(
    clean: str | Column, *, with_id: bool = False, fields: Sequence[str] = TRANSACTION_FIELDS
) -> Column:
    """Parse cleaned text once into the raw text of the transaction fields.

    A struct of strings (``accountId``, ``timestamp``, ``amount``, optionally
    ``id``) plus ``_corrupt_record``, set when the text does not begin with a
    JSON object.
    """
    names = list(fields) + (["id"] if with_id else [])
    return _raw_fields(col_of(clean), names)


def classify_transaction(
    raw: Column,
    clean: Column,
    is_null: Column,
    *,
    with_id: bool = False,
    fields: Sequence[str] = TRANSACTION_FIELDS,
) -> list[Column]:
    """Reason and typed fields from the output of :func:`raw_transaction`.

    ``reason`` is null for an accepted record, else the first of
    ``null_value``, ``blank``, ``not_json``, ``not_object``, ``bad_field``
    that applies.  Absent or null fields decode to 0.  ``id`` never causes a
    rejection: an absent, null or unusable id decodes to null.
    """
    account_f, time_f, amount_f = fields
    account = _whole_number(raw[account_f])
    ts = _whole_number(raw[time_f])
    amount = _real_number(raw[amount_f])
    reason = (
        F.when(is_null, F.lit(NULL_VALUE))
        .when(clean == "", F.lit(BLANK))
        .when(
            raw[CORRUPT].isNotNull(),
            F.when(clean.startswith("{"), F.lit(NOT_JSON))
            .when(parse_document(clean).isNotNull(), F.lit(NOT_OBJECT))
            .otherwise(F.lit(NOT_JSON)),
        )
        .when(account.isNull() | ts.isNull() | amount.isNull(), F.lit(BAD_FIELD))
    )
    out = [reason.alias("reason"), account.alias("account_id"), ts.alias("ts_ms"), amount.alias("amount")]
    if with_id:
        raw_id = raw["id"]
        out.append(F.when(raw_id.rlike(NUMBER_TEXT), _whole_number(raw_id)).alias("id"))
    return out


def transaction_struct(
    text: str | Column,
    *,
    text_is_null: Column | None = None,
    with_id: bool = False,
    fields: Sequence[str] = TRANSACTION_FIELDS,
) -> Column:
    """Decode one JSON transaction by the lenient rule, as a single struct column.

    Fields as in :func:`classify_transaction`.  Field names match exactly;
    other fields are ignored.  For DataFrames that filter on the result, the
    two-step form in :func:`cardflow.operators.decode.decode_text` parses
    each record once.
    """
    raw_text = col_of(text)
    clean = clean_text(raw_text)
    is_null = raw_text.isNull() if text_is_null is None else text_is_null
    raw = raw_transaction(clean, with_id=with_id, fields=fields)
    return F.struct(*classify_transaction(raw, clean, is_null, with_id=with_id, fields=fields))


def top_level_keys(text: str | Column) -> Column:
    """Top-level field names of a JSON object text, repeats included."""
    return F.json_object_keys(clean_text(text))


ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def keep_last_duplicate_key(spark: SparkSession | None = None) -> None:
    """Let variant parsing accept repeated object keys, keeping the last value.

    Without it Spark rejects such objects outright; JSON producers do repeat
    keys, and the rule for documents is that the last one wins.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set(ALLOW_DUPLICATE_KEYS, "true")


def parse_document(clean: str | Column) -> Column:
    """Parse the first complete JSON value of already-cleaned text into a variant.

    Null when the text does not begin with one; a JSON ``null`` gives a
    variant null, which is a parsed document like any other value.  A
    repeated key keeps its last value.
    """
    keep_last_duplicate_key()
    c = col_of(clean)
    return F.when(c != "", F.from_json(c, "variant", STRICT_JSON))


def document(text: str | Column) -> Column:
    """Clean then parse a line of text as a schemaless JSON document."""
    return parse_document(clean_text(text))


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def variant_type(v: Column) -> Column:
    """Spark type name of a variant value, such as ``BIGINT`` or ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def json_kind(v: Column, text: Column | None = None) -> Column:
    """Kind of a parsed JSON value: object, array, string, integer, number, boolean or null.

    An integer is a number written without fraction or exponent.  A variant
    doesn't keep how numbers beyond 18 digits were written; ``text``, the
    value's own JSON text, decides those.  It is computed for such numbers only.
    """
    t = variant_type(v)
    wide = t.rlike(r"^(DOUBLE|DECIMAL\((19|[2-9][0-9]),0\))$")
    digits = F.lit(None) if text is None else text.rlike("^-?[0-9]+$")
    by_type = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL(") & wide
    return (
        F.when(v.isNull(), F.lit(None))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(F.when(wide, F.coalesce(digits, by_type)).otherwise(by_type), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def field_text(document: str | Column, name: Column) -> Column:
    """Text of an object's top-level field (its last, if repeated); fractions and exponents stay visible in numbers."""
    fields = F.map_entries(F.from_json(document, "map<string,string>"))
    return F.try_element_at(F.filter(fields, lambda e: e["key"] == name), F.lit(-1))["value"]


def is_object(v: Column) -> Column:
    """Whether a parsed document is a JSON object (false for null)."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """Top-level field of a variant object, by exact name."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def integer_field(v: Column, name: str) -> Column:
    """A field's value when it is a JSON integer that fits 64 bits, else null."""
    f = field(v, name)
    return F.when(variant_type(f).isin(*_INTEGER_TYPES), F.try_variant_get(f, "$", "bigint"))


def string_field(v: Column, name: str) -> Column:
    """A field's value when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(variant_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def document_text(v: Column) -> Column:
    """JSON text of a parsed document."""
    return F.to_json(v)
