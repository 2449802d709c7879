"""Row messages: decode, parse once, validate with the row rules.

Everything about the row topic derives from :func:`parse_row_messages`,
which keeps one row per record with its position and the four reading
fields as text, and :func:`validate_rows`, which applies the row rules.
The JSON is parsed exactly once: the parse sits under a generator, so
filters on parsed fields are not pushed below it (which would copy the
parse into every predicate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.messages import (CORRUPT, READING_FIELDS, decode_payload,
                                        is_malformed, parse_json, text_schema,
                                        typed_schema, READING_SCHEMA)
from assayer.functions.rules import READING_RULES, RowSchema, Validation, validate

MALFORMED = "message:malformed"

# Record columns kept next to the parsed reading; the record's own
# ``timestamp`` and ``value`` are renamed so they do not clash with the
# reading's fields.
RECORD_COLUMNS = {"key": "key", "topic": "topic", "partition": "partition",
                  "offset": "offset", "timestamp": "broker_time", "value": "raw_value"}


def producer_name(key_col: str = "key"):
    """Producer name: the record key decoded as UTF-8 (null for unkeyed records)."""
    return decode_payload(F.col(key_col))


def parse_row_messages(records: DataFrame, fields: Sequence[str] = READING_FIELDS,
                       keep: Sequence[str] = tuple(RECORD_COLUMNS)) -> DataFrame:
    """One row per record: position, ``payload`` text, ``malformed`` and each field as text.

    Record columns named in ``keep`` are carried along where the input has
    them (renamed as in ``RECORD_COLUMNS``).

    A record is malformed when its value is null, empty, not valid UTF-8 or
    not one JSON object; its field texts are then null.  Fields are taken by
    exact, case-sensitive name; a JSON string gives its content, any other
    value its JSON text, a missing field or JSON null gives null.
    """
    keep = [c for c in keep if c in records.columns]
    payload = decode_payload(F.col("value"))
    parsed = parse_json(payload, text_schema(fields))
    kept = [F.col(c).alias(RECORD_COLUMNS.get(c, c)) for c in keep]
    staged = records.select(*kept, F.inline(F.array(F.struct(
        payload.alias("payload"), parsed.alias("_m")))))
    bad = is_malformed(F.col("_m"))
    return staged.select(
        *[RECORD_COLUMNS.get(c, c) for c in keep], "payload",
        bad.alias("malformed"),
        *[F.when(~bad, F.col("_m").getField(f)).alias(f) for f in fields])


def parse_rows_typed(records: DataFrame, schema: str = READING_SCHEMA,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The lenient typed parse: fields that do not fit their type become null.

    ``corrupt`` is true where the payload is not a readable JSON object or a
    present field could not be converted; a null or empty payload gives null
    fields and ``corrupt`` false.
    """
    payload = decode_payload(F.col("value"))
    parsed = parse_json(payload, typed_schema(schema))
    names = [part.strip().split()[0].strip("`") for part in schema.split(",")]
    staged = records.select(*keep, F.inline(F.array(F.struct(
        payload.alias("payload"), parsed.alias("_m")))))
    empty = F.col("payload").isNull() | (F.col("payload") == "")
    corrupt = F.when(empty, F.lit(False)).otherwise(
        F.coalesce(F.col("_m").getField(CORRUPT).isNotNull(), F.lit(True)))
    return staged.select(*keep, *[F.col("_m").getField(n).alias(n) for n in names],
                         corrupt.alias("corrupt"))


def validate_rows(parsed: DataFrame, schema: RowSchema = READING_RULES) -> Validation:
    """Validate the well-formed parsed rows with the row rules."""
    return validate(parsed.filter(~F.col("malformed")), schema)


def row_validation(records: DataFrame, schema: RowSchema = READING_RULES) -> Validation:
    """Decode, parse and validate row messages in one pass."""
    return validate_rows(parse_row_messages(records), schema)


def cleansed_readings(records: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                      schema: RowSchema = READING_RULES) -> DataFrame:
    """Readings passing every rule, cast to their types, with the kept record columns."""
    fields = [r.column for r in schema.rules] + list(schema.types)
    ordered = [f for f in READING_FIELDS if f in fields] + [f for f in fields if f not in READING_FIELDS]
    return row_validation(records, schema).valid.select(*keep, *ordered)


def reading_outcomes(records: DataFrame, schema: RowSchema = READING_RULES) -> DataFrame:
    """Every record with ``malformed``, ``violations`` and ``valid`` (null when malformed)."""
    parsed = parse_row_messages(records)
    v = validate(parsed, schema)
    return parsed.select(
        *parsed.columns,
        F.when(~F.col("malformed"), v.violations).alias("violations"),
        F.when(~F.col("malformed"), v.passes).alias("valid"))
