"""Envelope messages: one JSON object of parallel arrays, one element per reading.

:func:`parse_envelopes` reads each field as an array of element texts in
one parse and classifies the message.  It is *malformed* when the payload is
null, empty, not valid UTF-8 or not one JSON object, or when one of the
fields is present as a non-null non-array (a row message); *ragged* when a
field is missing or null, or the arrays differ in length, since positions
then cannot be trusted.  :func:`unpack_envelopes` turns each good envelope
into one row per position; four empty arrays yield no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.messages import (READING_FIELDS, decode_payload, envelope_schema,
                                        is_malformed, parse_json)
from assayer.functions.rules import ENVELOPE_RULES, RowSchema, Validation, validate
from assayer.operators.readings import RECORD_COLUMNS

RAGGED = "message:ragged"


def parse_envelopes(records: DataFrame, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
    """One row per record: the record columns there are, ``malformed``, ``ragged``, ``n`` and the arrays."""
    payload = decode_payload(F.col("value"))
    parsed = parse_json(payload, envelope_schema(fields))
    own = {c: name for c, name in RECORD_COLUMNS.items() if c in records.columns}
    kept = [F.col(c).alias(name) for c, name in own.items()]
    staged = records.select(*kept, F.inline(F.array(F.struct(parsed.alias("_m")))))
    bad = is_malformed(F.col("_m"))
    arrays = [F.col("_m").getField(f) for f in fields]
    sizes = [F.size(a) for a in arrays]
    missing = F.lit(False)
    for a in arrays:
        missing = missing | a.isNull()
    uneven = F.lit(False)
    for s in sizes[1:]:
        uneven = uneven | (s != sizes[0])
    ragged = ~bad & (missing | F.coalesce(uneven, F.lit(True)))
    good = ~bad & ~ragged
    return staged.select(
        *own.values(), bad.alias("malformed"), ragged.alias("ragged"),
        F.when(good, sizes[0]).alias("n"),
        *[F.when(good, a).alias(f) for a, f in zip(arrays, fields)])


def message_code(malformed: Column, ragged: Column) -> Column:
    """Quarantine code of a faulty message, null for a good one."""
    return (F.when(malformed, F.lit("message:malformed"))
            .when(ragged, F.lit(RAGGED)))


def unpack_envelopes(parsed: DataFrame, fields: Sequence[str] = READING_FIELDS,
                     keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per array position of each good envelope: ``pos`` and each element as text."""
    good = parsed.filter(~F.col("malformed") & ~F.col("ragged"))
    zipped = F.arrays_zip(*[F.col(f) for f in fields])
    exploded = good.select(*keep, F.posexplode(zipped).alias("pos", "_e"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           *[F.col("_e").getField(f).alias(f) for f in fields])


def envelope_validation(records: DataFrame, schema: RowSchema = ENVELOPE_RULES,
                        keep: Sequence[str] = ("partition", "offset")) -> Validation:
    """Unpack every good envelope and validate each reading."""
    return validate(unpack_envelopes(parse_envelopes(records), keep=keep), schema)


def pack_envelopes(df: DataFrame, batch_key: Sequence[str], order_by: Sequence[Column],
                   fields: Sequence[str]) -> DataFrame:
    """Pack rows into one row per batch with an array per field, in ``order_by`` order.

    Rows are collected as whole structs, so null fields keep their place and
    the arrays stay aligned.  One batch must fit in one task and in one
    message; producers bound it by their batch size.
    """
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order_by)],
                     *[F.col(f).alias(f) for f in fields])
    g = df.groupBy(*batch_key).agg(F.count(F.lit(1)).alias("n"),
                                   F.sort_array(F.collect_list(keyed)).alias("_rows"))
    return g.select(*batch_key, "n", *[F.transform("_rows", _field_of(f)).alias(f) for f in fields])


def _field_of(name: str):
    return lambda r: r.getField(name)
