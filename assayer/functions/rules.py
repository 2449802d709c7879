"""Row rules: column predicates that split rows into valid and invalid.

A :class:`RowSchema` is an ordered list of column rules.  :func:`validate`
evaluates all of them in one projection and returns a :class:`Validation`
holding the annotated rows, the valid rows cast to their types and the
invalid rows with their raw values and violation codes.

Semantics:

* every input row is either valid or invalid, duplicates included, so each
  rule predicate is true or false, never null;
* a null breaks only the not-null rule; a non-null value that does not
  convert breaks the column's type rule, even in a nullable column;
* violation codes read ``<column>:<rule>`` and keep rule order; the rule
  names are ``not_null``, ``int``, ``max_length``, ``mask`` and ``epoch``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, IntegerType, NumericType, StringType,
                               TimestampNTZType, TimestampType)

from assayer.functions.messages import EPOCH_MIN_SECONDS, from_epoch, to_number

VIOLATIONS = "violations"
VALID = "valid"

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Pattern letters a timestamp mask may use, each a fixed number of digits.
_MASK_LETTERS = "yMdHmsS"


def mask_regex(mask: str) -> str:
    """A regular expression that matches text of exactly the mask's shape."""
    out, i = [], 0
    while i < len(mask):
        ch = mask[i]
        if ch == "'":
            end = mask.index("'", i + 1)
            out.append(re.escape(mask[i + 1:end]) if end > i + 1 else "'")
            i = end + 1
            continue
        if ch.isalpha():
            if ch not in _MASK_LETTERS:
                raise ValueError(f"unsupported pattern letter {ch!r} in mask {mask!r}")
            j = i
            while j < len(mask) and mask[j] == ch:
                j += 1
            out.append(f"[0-9]{{{j - i}}}")
            i = j
            continue
        out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "$"


@dataclass(frozen=True)
class Rule:
    """A rule on one column.  Subclasses define conversion and conformance."""

    column: str
    nullable: bool = True
    rule_name = "type"

    def converted(self, c: Column, dtype: DataType) -> Column:
        raise NotImplementedError

    def conforms(self, c: Column, dtype: DataType) -> Column:
        """For a non-null value: does it satisfy the rule (never null)."""
        return self.converted(c, dtype).isNotNull()

    def passes(self, dtype: DataType) -> Column:
        c = F.col(self.column)
        return F.when(c.isNull(), F.lit(self.nullable)).otherwise(
            F.coalesce(self.conforms(c, dtype), F.lit(False)))

    def violation(self, dtype: DataType) -> Column:
        c = F.col(self.column)
        on_null = F.lit(None).cast("string") if self.nullable else F.lit(f"{self.column}:not_null")
        return (F.when(c.isNull(), on_null)
                .when(~F.coalesce(self.conforms(c, dtype), F.lit(False)),
                      F.lit(f"{self.column}:{self.rule_name}")))

    def codes(self) -> list[str]:
        own = [f"{self.column}:{self.rule_name}"]
        return ([] if self.nullable else [f"{self.column}:not_null"]) + own


@dataclass(frozen=True)
class IntRule(Rule):
    """A 32-bit integer: decimal text with an optional sign, or a lossless number."""

    rule_name = "int"

    def converted(self, c: Column, dtype: DataType) -> Column:
        if isinstance(dtype, StringType):
            return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))
        if isinstance(dtype, IntegerType):
            return c
        if isinstance(dtype, NumericType):
            as_int = c.try_cast("int")
            return F.when(as_int == c, as_int)
        return F.lit(None).cast("int")


@dataclass(frozen=True)
class StringRule(Rule):
    """Text of at most ``max_length`` characters (code points); empty text passes."""

    max_length: int | None = None
    rule_name = "max_length"

    def converted(self, c: Column, dtype: DataType) -> Column:
        return c.cast("string")

    def conforms(self, c: Column, dtype: DataType) -> Column:
        if self.max_length is None:
            return F.lit(True)
        return F.char_length(c.cast("string")) <= F.lit(self.max_length)


@dataclass(frozen=True)
class TimestampRule(Rule):
    """A timestamp: text of exactly the mask's form naming a real UTC time.

    A column that is already a timestamp passes.  ``mask=None`` reads epoch
    seconds instead (rule name ``epoch``), accepting years 1 to 9999.
    """

    mask: str | None = "yyyy-MM-dd HH:mm:ss"

    @property
    def rule_name(self) -> str:
        return "mask" if self.mask else "epoch"

    def converted(self, c: Column, dtype: DataType) -> Column:
        if isinstance(dtype, TimestampType):
            return c
        if isinstance(dtype, TimestampNTZType):
            # A time without zone is read as UTC, whatever the session's zone.
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            return F.to_timestamp(F.concat(text, F.lit("Z")), "yyyy-MM-dd HH:mm:ss.SSSSSSX")
        if self.mask is None:
            return from_epoch(to_number(c) if isinstance(dtype, StringType) else c.try_cast("double"))
        text = c.cast("string")
        parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(self.mask + "X"))
        # Years run from 1 to 9999, as for epoch seconds.
        return F.when(text.rlike(mask_regex(self.mask)) & (F.unix_seconds(parsed) >= EPOCH_MIN_SECONDS), parsed)


@dataclass(frozen=True)
class LenientTimeRule(TimestampRule):
    """A timestamp in the mask's form, or as epoch seconds."""

    def converted(self, c: Column, dtype: DataType) -> Column:
        masked = super().converted(c, dtype)
        return F.coalesce(masked, TimestampRule(self.column, mask=None).converted(c, dtype))


@dataclass(frozen=True)
class RowSchema:
    """Ordered column rules, plus target types for columns without a rule."""

    rules: tuple[Rule, ...]
    types: dict[str, str] = field(default_factory=dict)

    def __init__(self, *rules: Rule, types: dict[str, str] | None = None):
        object.__setattr__(self, "rules", tuple(rules))
        object.__setattr__(self, "types", dict(types or {}))

    def codes(self) -> list[str]:
        return [code for rule in self.rules for code in rule.codes()]


@dataclass(frozen=True)
class Validation:
    """Result of :func:`validate`.

    ``annotated`` holds every input row with ``violations`` (codes in rule
    order, empty when valid) and ``valid``.  ``valid`` holds the passing rows
    with ruled columns converted; ``invalid`` the failing rows, raw, with
    their violations.
    """

    source: DataFrame
    schema: RowSchema
    passes: Column
    violations: Column
    casts: dict[str, Column]

    @property
    def annotated(self) -> DataFrame:
        return self.source.withColumns({VIOLATIONS: self.violations, VALID: self.passes})

    @property
    def valid(self) -> DataFrame:
        # The filter tests the rule predicates directly, so the violations
        # array is never built for valid rows.
        return self.source.filter(self.passes).withColumns(self.casts)

    @property
    def invalid(self) -> DataFrame:
        return self.source.filter(~self.passes).withColumn(VIOLATIONS, self.violations)


def validate(df: DataFrame, schema: RowSchema) -> Validation:
    """Apply every rule of ``schema`` to each row of ``df`` in one projection."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    missing = [r.column for r in schema.rules if r.column not in dtypes]
    if missing:
        raise ValueError(f"columns not in the data: {missing}")
    passes = reduce(lambda a, b: a & b, [r.passes(dtypes[r.column]) for r in schema.rules],
                    F.lit(True))
    violations = F.array_compact(F.array(*[r.violation(dtypes[r.column]) for r in schema.rules]))
    casts = {r.column: r.converted(F.col(r.column), dtypes[r.column]) for r in schema.rules}
    for name, target in schema.types.items():
        as_number = target == "double" and isinstance(dtypes.get(name), StringType)
        casts[name] = to_number(F.col(name)) if as_number else F.col(name).try_cast(target)
    return Validation(df, schema, passes, violations, casts)


# The cleanse job's row schema: id a non-null integer, type non-null text of
# at most 20 characters, timestamp non-null text of mask yyyy-MM-dd HH:mm:ss.
# value has no rule and is read as a double.
READING_RULES = RowSchema(
    IntRule("id", nullable=False),
    StringRule("type", nullable=False, max_length=20),
    TimestampRule("timestamp", nullable=False, mask="yyyy-MM-dd HH:mm:ss"),
    types={"value": "double"},
)

# The same rules for readings unpacked from envelopes, whose times are
# fractional epoch seconds.
ENVELOPE_RULES = RowSchema(
    IntRule("id", nullable=False),
    StringRule("type", nullable=False, max_length=20),
    TimestampRule("timestamp", nullable=False, mask=None),
    types={"value": "double"},
)

# The rules of single readings, accepting both forms of time.
LENIENT_TIME_RULES = RowSchema(
    IntRule("id", nullable=False),
    StringRule("type", nullable=False, max_length=20),
    LenientTimeRule("timestamp", nullable=False),
    types={"value": "double"},
)
