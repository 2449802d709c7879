"""Message decoding and encoding as column expressions.

A message is UTF-8 JSON bytes.  Two layouts occur: a *row* message is one
JSON object holding one reading, and an *envelope* is one JSON object of
parallel arrays, one element per reading.  The caller names the layout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a reading, in the order of the reading schema.
READING_FIELDS = ("id", "timestamp", "value", "type")

# The typed parse schema of a reading (every field nullable).
READING_SCHEMA = "id int, timestamp timestamp, value double, type string"

CORRUPT = "_corrupt_record"

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range
# a timestamp can hold.
EPOCH_MIN_SECONDS = -62135596800
EPOCH_MAX_SECONDS = 253402300799


_NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"


def decode_payload(value: Column) -> Column:
    """Message bytes as UTF-8 text; null where the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True where the bytes are present and valid UTF-8, false otherwise."""
    return F.coalesce(F.is_valid_utf8(value.cast("string")), F.lit(False))


def text_schema(fields: Sequence[str] = READING_FIELDS) -> str:
    """Schema that reads each field as its text, plus the corrupt-record field."""
    return ", ".join([f"`{f}` string" for f in fields] + [f"{CORRUPT} string"])


def envelope_schema(fields: Sequence[str] = READING_FIELDS) -> str:
    """Schema that reads each field as an array of element texts."""
    return ", ".join([f"`{f}` array<string>" for f in fields] + [f"{CORRUPT} string"])


def typed_schema(schema: str = READING_SCHEMA) -> str:
    return f"{schema}, {CORRUPT} string"


def parse_json(payload: Column, schema: str, raw: bool = False,
               options: dict[str, str] | None = None) -> Column:
    """Parse JSON text against an explicit schema, keeping a corrupt-record field.

    With ``raw=True`` every field of ``schema`` is read as text instead: a
    string gives its content, any other JSON value its JSON text.

    The text must be one strict JSON object and nothing else.  The JSON reader
    ignores what follows the first value, so the text is read as the second of three
    elements of an array.  The others name the text's own hash, which no text can
    hold, so nothing within a text can end the array, add to it or replace it.  Bare NaN and
    Infinity are no JSON; as the text of a floating-point field they are numbers.
    """
    parts = [part.strip() for part in schema.split(",") if CORRUPT not in part]
    names, types = zip(*[(part.split()[0].strip("`"), part.split(maxsplit=1)[1]) for part in parts], strict=True)
    if raw:
        types = ("string",) * len(names)
    opts = {"timeZone": "UTC", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    opts.update(options or {})
    fields = ", ".join(f"`{name}`: {kind}" for name, kind in zip(names, types, strict=True)) + ", _mark: string"
    decimal = not {"double", "float"}.isdisjoint(types)

    def marked(text: Column, digest: Column) -> Column:
        mark = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
        whole = F.concat(F.lit('{"messages":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))

        def read(schema: str, numbers: bool = False) -> Column:
            return F.from_json(whole, f"messages array<struct<{schema}>>, {CORRUPT} string",
                               opts | ({"allowNonNumericNumbers": "true"} if numbers else {}))

        # Only that option reads "NaN" as a number, but it lets bare NaN pass as well.
        strict = (~text.rlike("NaN|INF|Infinity") | read("_mark: string").getField(CORRUPT).isNull()) if decimal else F.lit(True)
        return _once(read(fields, decimal), lambda found: message(found, digest, strict))

    def message(found: Column, digest: Column, strict: Column) -> Column:
        first, own, last = (F.get(found.getField("messages"), F.lit(i)) for i in range(3))
        fine = (found.getField(CORRUPT).isNull() & (F.size(found.getField("messages")) == 3) & own.isNotNull()
                & (first.getField("_mark") == digest) & (last.getField("_mark") == digest) & strict)
        return F.struct(*[own.getField(name).alias(name) for name in names],
                        F.when(~F.coalesce(fine, F.lit(False)), F.lit("")).alias(CORRUPT))

    return _once(payload, lambda text: _once(F.xxhash64(text).cast("string"), lambda digest: marked(text, digest)))


def field_kinds(payload: Column) -> Column:
    """The top-level fields of a JSON object as sorted ``name:kind`` texts.

    Kinds are string, number, boolean, array, object and null.  The result is null
    unless the text is one strict JSON object and nothing else, which is made sure
    of as in :func:`parse_json`.
    """
    def marked(text: Column, digest: Column) -> Column:
        mark = F.concat(F.lit('{"_mark":"'), digest, F.lit('"}'))
        whole = F.concat(F.lit("["), mark, F.lit(","), text, F.lit(","), mark, F.lit("]"))
        found = F.from_json(whole, "array<map<string, variant>>",
                            {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
        return _once(found, lambda messages: fields(messages, digest))

    def fields(messages: Column, digest: Column) -> Column:
        first, own, last = (F.get(messages, F.lit(i)) for i in range(3))
        marks = [F.try_variant_get(F.try_element_at(end, F.lit("_mark")), "$", "string") for end in (first, last)]
        named = F.transform(F.map_entries(own), lambda entry: F.concat(entry["key"], F.lit(":"), kind(entry["value"])))
        return F.when((F.size(messages) == 3) & (marks[0] == digest) & (marks[1] == digest), F.array_sort(named))

    def kind(value: Column) -> Column:
        sort = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (F.when(value.isNull() | (sort == "VOID"), "null")
                .when(sort.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), F.lower(sort)).otherwise("number"))

    return _once(payload, lambda text: _once(F.xxhash64(text).cast("string"), lambda digest: marked(text, digest)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is named there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def flatten_struct(df, column: str, keep=()):
    """Promote the fields of struct ``column`` to columns, next to the ``keep`` columns.

    Written as a generator over a one-element array, so an expensive
    expression producing the struct (a JSON parse) is evaluated once even
    when later filters refer to several of its fields.
    """
    return df.select(*keep, F.inline(F.array(F.col(column))))


def is_malformed(parsed: Column) -> Column:
    """True where parsed text was not one readable JSON object.

    Null, empty, blank and truncated text, arrays, scalars, anything after the
    object and fields that do not fit the schema set the corrupt record.
    """
    return parsed.isNull() | parsed.getField(CORRUPT).isNotNull()


def to_number(text: Column) -> Column:
    """Numeric text as a double: decimal digits with sign and exponent, NaN or Infinity.

    Other forms that the JVM reads as numbers, such as ``1f`` or ``0x1p3``, give null.
    """
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def from_epoch(seconds: Column) -> Column:
    """Epoch seconds (a double) as a timestamp rounded to the microsecond.

    Values outside years 1 to 9999, NaN and infinities give null.
    """
    in_range = seconds.between(F.lit(EPOCH_MIN_SECONDS), F.lit(EPOCH_MAX_SECONDS))
    micros = F.round(seconds * F.lit(1_000_000.0)).cast("long")
    return F.when(in_range, F.timestamp_micros(micros))


def utc_floor(ts: Column, seconds: int) -> Column:
    """A timestamp truncated to a whole number of ``seconds`` since the epoch (UTC).

    Unlike ``date_trunc`` this does not depend on the session time zone:
    hours are UTC hours even in a session set to a zone with a half-hour
    offset.
    """
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step).cast("long") * step)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    import datetime
    moment = datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=datetime.timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))


def to_epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds, exact to the microsecond."""
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000.0)


def encode_json(*cols: Column | str) -> Column:
    """A struct of the given columns as UTF-8 JSON bytes; null fields are left out.

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    struct = F.struct(*cols)
    return F.to_json(struct, {"timestampFormat": "yyyy-MM-dd HH:mm:ss",
                              "timeZone": "UTC",
                              "ignoreNullFields": "true"}).cast("binary")


def json_array_length(text: Column) -> Column:
    """Number of elements of JSON array text, or null if it is not a valid array."""
    return F.json_array_length(text)
