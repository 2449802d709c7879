"""Dataset checks: metrics, constraint results and check status.

A constraint is a metric with inclusive bounds; a check groups constraints
under a level (``warning`` or ``error``).  The metrics:

* ``size``: row count;
* ``completeness(c)``: non-null rows / rows;
* ``uniqueness(cols)``: rows whose tuple has no null and occurs exactly once / rows;
* ``compliance_range(c)``: rows where c is null or in [min, max) / rows;
* ``compliance_set(c)``: rows where c is null or exactly one of the allowed values / rows.

A ratio over no rows is null, and a null metric fails.  All metrics that are
plain counts share one aggregation; each uniqueness constraint adds one
aggregation on its tuple, which combines map-side, so a key held by a large
share of the rows is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITY = {"success": 0, "warning": 1, "error": 2}
METRICS = ("size", "completeness", "uniqueness", "compliance_range", "compliance_set")


@dataclass(frozen=True)
class Constraint:
    constraint_id: int
    check_name: str
    level: str
    metric: str
    columns: tuple[str, ...]
    range_min: float | None = None
    range_max: float | None = None
    allowed: tuple[str, ...] | None = None
    lower: float | None = None
    upper: float | None = None

    def numerator(self) -> Column:
        """Count of rows meeting the constraint (not used for uniqueness)."""
        return F.expr(self.numerator_sql())

    def numerator_sql(self) -> str:
        """The numerator as Spark SQL over the checked table's columns."""
        if self.metric == "size":
            return "count(1)"
        c = f"`{self.columns[0]}`"
        if self.metric == "completeness":
            return f"count({c})"
        if self.metric == "compliance_range":
            lo, hi = _sql_double(self.range_min), _sql_double(self.range_max)
            return f"count_if({c} IS NULL OR coalesce({c} >= {lo} AND {c} < {hi}, false))"
        if self.metric == "compliance_set":
            allowed = list(self.allowed or ())
            if not allowed:
                return f"count_if({c} IS NULL)"
            values = ", ".join(_sql_string(v) for v in allowed)
            return f"count_if({c} IS NULL OR coalesce(CAST({c} AS STRING) IN ({values}), false))"
        raise ValueError(f"unknown metric {self.metric!r}")


def _sql_string(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST('{float(v)!r}' AS DOUBLE)"


def constraints_from_specs(specs: DataFrame) -> list[Constraint]:
    """Read a constraint table (one row per constraint) into constraint objects.

    The table is configuration of fixed size, so it is read to the driver to
    build the metric expressions.
    """
    out = []
    for r in specs.orderBy("constraint_id").collect():
        if r["metric"] not in METRICS:
            raise ValueError(f"unknown metric {r['metric']!r} in constraint {r['constraint_id']}")
        out.append(Constraint(
            int(r["constraint_id"]), r["check_name"], r["level"], r["metric"],
            tuple(r["columns"] or ()), r["range_min"], r["range_max"],
            tuple(r["allowed"]) if r["allowed"] is not None else None,
            r["lower"], r["upper"]))
    return out


def measure(df: DataFrame, constraints: Sequence[Constraint], by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, constraint): ``n``, ``constraint_id``, ``metric`` and ``value``.

    Groups are the distinct values of ``by`` (null is one group); with no
    ``by`` the whole frame is one group, also when it is empty.
    """
    by = list(by)
    counted = [c for c in constraints if c.metric != "uniqueness"]
    aggs = [F.count(F.lit(1)).alias("n")] + [
        c.numerator().alias(f"m{c.constraint_id}") for c in counted]
    base = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"{c.constraint_id}L, CAST(m{c.constraint_id} AS BIGINT)" for c in counted)
    parts = []
    if counted:
        parts.append(base.selectExpr(
            *[f"`{b}`" for b in by], "n",
            f"stack({len(counted)}, {pairs}) AS (constraint_id, hits)"))
    unique = [c for c in constraints if c.metric == "uniqueness"]
    if unique:
        # One row per (row, uniqueness constraint) holding that constraint's
        # tuple, so all uniqueness metrics share one aggregation and one scan.
        key_cols = sorted({col for c in unique for col in c.columns})
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        entries = []
        for c in unique:
            complete = F.lit(True)
            for col in c.columns:
                complete = complete & F.col(col).isNotNull()
            entries.append(F.struct(
                F.lit(c.constraint_id).cast("bigint").alias("constraint_id"), complete.alias("_complete"),
                *[(F.col(k) if k in c.columns else F.lit(None).cast(dtypes[k])).alias(f"_k_{k}")
                  for k in key_cols]))
        keyed = df.select(*by, F.inline(F.array(*entries)))
        per_tuple = keyed.groupBy(*by, "constraint_id", "_complete", *[f"_k_{k}" for k in key_cols]) \
            .agg(F.count(F.lit(1)).alias("_k"))
        # n comes from the same aggregation, so no join with the counts is needed.
        uniq = per_tuple.groupBy(*by, "constraint_id").agg(
            F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n"),
            F.sum(F.when(F.col("_complete") & (F.col("_k") == 1), F.lit(1)).otherwise(F.lit(0))
                  ).cast("bigint").alias("hits"))
        if not by:
            # Over an empty input every uniqueness constraint still gets its
            # row (n = 0); the constraint list is fixed-size configuration.
            ids = df.sparkSession.createDataFrame([(c.constraint_id,) for c in unique],
                                                  "constraint_id bigint")
            uniq = F.broadcast(ids).join(uniq, "constraint_id", "left").select(
                "constraint_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "hits")
        parts.append(uniq.select(*by, "n", "constraint_id", "hits"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    metric_of = F.create_map(*[x for c in constraints
                               for x in (F.lit(c.constraint_id), F.lit(c.metric))])
    is_size = F.element_at(metric_of, F.col("constraint_id")) == F.lit("size")
    value = F.when(is_size, F.col("n").cast("double")).otherwise(
        F.try_divide(F.coalesce(F.col("hits"), F.lit(0)).cast("double"),
                     F.when(F.col("n") > 0, F.col("n").cast("double"))))
    return rows.select(*by, "n", F.col("constraint_id").cast("bigint").alias("constraint_id"),
                       F.element_at(metric_of, F.col("constraint_id")).alias("metric"),
                       value.alias("value"))


def constraint_status(value: Column, lower: Column, upper: Column) -> Column:
    """'success' when value is not null and within the inclusive bounds (null bound = open)."""
    ok = (value.isNotNull() & (lower.isNull() | (value >= lower))
          & (upper.isNull() | (value <= upper)))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("success")).otherwise(F.lit("failure"))


def _lookup(constraints: Sequence[Constraint], attr: str, dtype: str) -> Column:
    """A constraint attribute looked up by ``constraint_id`` from a literal map."""
    pairs = [x for c in constraints
             for x in (F.lit(c.constraint_id).cast("bigint"), F.lit(getattr(c, attr)).cast(dtype))]
    return F.element_at(F.create_map(*pairs), F.col("constraint_id"))


def verify(df: DataFrame, constraints: Sequence[Constraint], by: Sequence[str] = ()) -> DataFrame:
    """Metrics with their constraint's check, level and status.

    The constraint attributes are literals of the plan (the constraint list
    is fixed-size configuration), so no join is needed.
    """
    metrics = measure(df, constraints, by)
    lower, upper = _lookup(constraints, "lower", "double"), _lookup(constraints, "upper", "double")
    return metrics.select(*by, "n", "constraint_id",
                          _lookup(constraints, "check_name", "string").alias("check_name"),
                          _lookup(constraints, "level", "string").alias("level"), "metric", "value",
                          constraint_status(F.col("value"), lower, upper).alias("status"))


def _severity_rank(status: Column) -> Column:
    return (F.when(status == "error", F.lit(2)).when(status == "warning", F.lit(1))
            .otherwise(F.lit(0)))


def _status_of_rank(rank: Column) -> Column:
    return (F.when(rank == 2, F.lit("error")).when(rank == 1, F.lit("warning"))
            .otherwise(F.lit("success")))


def summarize(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll constraint results up: one status per check, and one for the suite.

    A check's status is its level if any of its constraints fails, else
    ``success``; the suite (``check_name`` null) takes the most severe check
    status.  Counts of failed and total constraints add up.
    """
    failing_rank = F.when(F.col("status") == "failure", _severity_rank(F.col("level"))).otherwise(0)
    per_check = (results.groupBy(*by, "check_name").agg(
        F.max(failing_rank).alias("_rank"),
        F.count_if(F.col("status") == "failure").alias("failed"),
        F.count(F.lit(1)).alias("constraints")))
    suite = (per_check.groupBy(*by).agg(
        F.max("_rank").alias("_rank"), F.sum("failed").alias("failed"),
        F.sum("constraints").alias("constraints"))
        .withColumn("check_name", F.lit(None).cast("string")))
    both = per_check.unionByName(suite)
    return both.select(*by, "check_name", _status_of_rank(F.col("_rank")).alias("status"),
                       F.col("failed").cast("bigint").alias("failed"),
                       F.col("constraints").cast("bigint").alias("constraints"))


def check_statuses(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each result with ``check_status``: its check's rolled-up status.

    A window over the check's few constraints rolls up the status without
    computing the results a second time for a join.
    """
    failing_rank = F.when(F.col("status") == "failure", _severity_rank(F.col("level"))).otherwise(0)
    w = Window.partitionBy(*by, "check_name")
    return results.withColumn("check_status", _status_of_rank(F.max(failing_rank).over(w)))


def verify_sql(constraints: Sequence[Constraint], view: str, types: dict[str, str]) -> str:
    """Spark SQL computing :func:`verify` (without grouping) over the table ``view``.

    Built once from the constraint list and run once per micro-batch, so a
    batch pays for one analysed statement instead of a chain of DataFrame
    steps.  ``types`` gives the SQL type of each column a uniqueness
    constraint may name.
    """
    counted = [c for c in constraints if c.metric != "uniqueness"]
    unique = [c for c in constraints if c.metric == "uniqueness"]
    parts = []
    ctes = []
    if counted:
        nums = ", ".join(f"{c.numerator_sql()} AS m{c.constraint_id}" for c in counted)
        pairs = ", ".join(f"{c.constraint_id}L, CAST(m{c.constraint_id} AS BIGINT)" for c in counted)
        ctes.append(f"base AS (SELECT count(1) AS n, {nums} FROM {view})")
        ctes.append(f"counted AS (SELECT n, stack({len(counted)}, {pairs}) AS (constraint_id, hits) FROM base)")
        parts.append("SELECT n, constraint_id, hits FROM counted")
    if unique:
        keys = sorted({col for c in unique for col in c.columns})
        structs = []
        for c in unique:
            complete = " AND ".join(f"`{col}` IS NOT NULL" for col in c.columns) or "true"
            fields = ", ".join(
                f"'k_{k}', " + (f"`{k}`" if k in c.columns else f"CAST(NULL AS {types[k]})") for k in keys)
            structs.append(f"named_struct('constraint_id', {c.constraint_id}L, '_complete', ({complete}), {fields})")
        kcols = ", ".join(f"k_{k}" for k in keys)
        ctes.append(f"keyed AS (SELECT inline(array({', '.join(structs)})) FROM {view})")
        ctes.append(f"per_tuple AS (SELECT constraint_id, _complete, {kcols}, count(1) AS _k FROM keyed "
                    f"GROUP BY constraint_id, _complete, {kcols})")
        ctes.append("uniq AS (SELECT constraint_id, sum(_k) AS n, "
                    "sum(CASE WHEN _complete AND _k = 1 THEN 1 ELSE 0 END) AS hits "
                    "FROM per_tuple GROUP BY constraint_id)")
        ids = ", ".join(f"({c.constraint_id}L)" for c in unique)
        parts.append(f"SELECT coalesce(u.n, 0) AS n, i.constraint_id, u.hits FROM (VALUES {ids}) AS i(constraint_id) "
                     "LEFT JOIN uniq u ON u.constraint_id = i.constraint_id")
    ctes.append("metric_rows AS (" + " UNION ALL ".join(parts) + ")")

    def case(attr, render):
        whens = " ".join(f"WHEN {c.constraint_id} THEN {render(getattr(c, attr))}" for c in constraints)
        return f"CASE constraint_id {whens} END"

    value = ("CASE WHEN metric = 'size' THEN CAST(n AS DOUBLE) "
             "WHEN n > 0 THEN CAST(coalesce(hits, 0) AS DOUBLE) / n END")
    attrs = (f"{case('check_name', _sql_string)} AS check_name, {case('level', _sql_string)} AS level, "
             f"{case('metric', _sql_string)} AS metric, {case('lower', _sql_double)} AS lower, "
             f"{case('upper', _sql_double)} AS upper")
    status = ("CASE WHEN value IS NOT NULL AND (lower IS NULL OR value >= lower) "
              "AND (upper IS NULL OR value <= upper) THEN 'success' ELSE 'failure' END")
    return (f"WITH {', '.join(ctes)}, "
            f"described AS (SELECT CAST(n AS BIGINT) AS n, constraint_id, hits, {attrs} FROM metric_rows), "
            f"valued AS (SELECT *, {value} AS value FROM described) "
            f"SELECT CAST(constraint_id AS BIGINT) AS constraint_id, check_name, level, metric, n, value, "
            f"{status} AS status FROM valued")
