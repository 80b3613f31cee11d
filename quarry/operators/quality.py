"""Declarative data-quality metrics and leveled checks as native aggregates.

Metrics follow the analyzer/constraint model of "Automating Large-Scale Data
Quality Verification" (Schelter et al., PVLDB 2018): size, completeness,
compliance, maximum and uniqueness. All scalar metrics of a table are
computed in **one** aggregation pass; each uniqueness metric needs one extra
grouped aggregation over its key, which Spark pre-aggregates map-side.

Results are long tables. ``analyze`` returns ``entity, instance, name,
value``; ``verify`` returns one verdict row per constraint
(``check, check_level, check_status, constraint, constraint_status, value``)
where a NULL metric fails its constraint and a failure is a row, never an
exception.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import count_if, dealt, non_null_share, share_if

METRIC_COLUMNS = ["entity", "instance", "name", "value"]
VERDICT_COLUMNS = ["check", "check_level", "check_status", "constraint",
                   "constraint_status", "value"]


@dataclass(frozen=True)
class Metric:
    """One metric: a single-row aggregate, or a uniqueness share over ``key``."""
    entity: str
    instance: str
    name: str
    expr: Column | None = None
    key: tuple[str, ...] | None = None
    parts: int = 1


def size() -> Metric:
    """Row count."""
    return Metric("Dataset", "*", "Size", F.count(F.lit(1)).cast("double"))


def completeness(column: str) -> Metric:
    """Share of rows where the column is not NULL (empty strings count)."""
    return Metric("Column", column, "Completeness", non_null_share(column))


def compliance(instance: str, predicate: Column) -> Metric:
    """Share of all rows where ``predicate`` is true (NULL counts as false)."""
    return Metric("Column", instance, "Compliance", share_if(predicate))


def maximum(column: str) -> Metric:
    """Largest non-NULL value."""
    return Metric("Column", column, "Maximum", F.max(column).cast("double"))


def uniqueness(columns: list[str], instance: str | None = None, parts: int = 1) -> Metric:
    """Share of rows (with a non-NULL key) whose key value occurs exactly once.

    With several columns the key is the whole tuple and NULLs compare equal.
    Nearly distinct keys of a large table are counted in ``parts`` parts.
    """
    return Metric("Column", instance or ",".join(columns), "Uniqueness", key=tuple(columns), parts=parts)


def _scalar_rows(df: DataFrame, metrics: list[Metric], tag: Callable[[Metric], Column]) -> DataFrame:
    aggs = [m.expr.cast("double").alias(f"_m{i}") for i, m in enumerate(metrics)]
    one_row = df.agg(*aggs)
    return one_row.select(F.inline(F.array(*[
        F.struct(tag(m).alias("_tag"), F.col(f"_m{i}").alias("value"))
        for i, m in enumerate(metrics)]))).select("_tag.*", "value")


def _uniqueness_row(df: DataFrame, m: Metric, tag: Callable[[Metric], Column]) -> DataFrame:
    keys = list(m.key)
    base = df.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else df
    counts = dealt(base, m.parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    value = F.try_divide(F.sum(F.when(F.col("_n") == 1, F.col("_n"))).cast("double"),
                         F.sum("_n").cast("double"))
    return counts.agg(F.coalesce(value, F.when(F.sum("_n").isNotNull(), F.lit(0.0)))
                      .alias("value")).select(tag(m).alias("_tag"), "value").select(
        "_tag.*", "value")


def _long_rows(df: DataFrame, metrics: list[Metric],
               tag: Callable[[Metric], Column]) -> DataFrame:
    scalar = [m for m in metrics if m.key is None]
    keyed = [m for m in metrics if m.key is not None]
    parts = []
    if scalar:
        parts.append(_scalar_rows(df, scalar, tag))
    parts += [_uniqueness_row(df, m, tag) for m in keyed]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _metric_tag(m: Metric) -> Column:
    return F.struct(F.lit(m.entity).alias("entity"), F.lit(m.instance).alias("instance"),
                    F.lit(m.name).alias("name"))


def analyze(df: DataFrame, metrics: list[Metric]) -> DataFrame:
    """Compute metrics as rows ``entity, instance, name, value``."""
    return _long_rows(df, metrics, _metric_tag).select(*METRIC_COLUMNS)


# ------------------------------------------------------------------------ checks

@dataclass(frozen=True)
class Constraint:
    """A named assertion over one metric's value (a Column -> Column predicate)."""
    name: str
    metric: Metric
    assertion: Callable[[Column], Column]


@dataclass
class Check:
    """A named group of constraints; a failure gives the group its level."""

    name: str
    level: str  # 'Warning' or 'Error'
    constraints: list[Constraint] = field(default_factory=list)


def equals_one(v: Column) -> Column:
    return v == 1.0


def has_max(column: str, assertion: Callable[[Column], Column], name: str) -> Constraint:
    return Constraint(name, maximum(column), assertion)


def is_complete(column: str) -> Constraint:
    return Constraint(f"complete({column})", completeness(column), equals_one)


def is_non_negative(column: str) -> Constraint:
    pred = F.col(column).isNull() | (F.col(column) >= 0)
    return Constraint(f"non_negative({column})",
                      compliance(f"{column} is non-negative", pred), equals_one)


def is_contained_in(column: str, values: list) -> Constraint:
    pred = F.col(column).isNull() | F.col(column).isin(*values)
    return Constraint(f"contained_in({column})",
                      compliance(f"{column} contained in {values}", pred), equals_one)


def has_size(assertion: Callable[[Column], Column], name: str) -> Constraint:
    return Constraint(name, size(), assertion)


def is_unique(column: str) -> Constraint:
    return Constraint(f"unique({column})", uniqueness([column]), equals_one)


def verify(df: DataFrame, checks: list[Check]) -> tuple[DataFrame, DataFrame]:
    """Evaluate checks; return (verdict rows, metric rows behind them)."""
    entries = [(c, k) for c in checks for k in c.constraints]
    by_name = {k.name: k for _, k in entries}
    if len(by_name) != len(entries):
        raise ValueError("constraint names must be unique across checks")

    def tag(m: Metric) -> Column:
        owners = [(c, k) for c, k in entries if k.metric is m]
        c, k = owners[0]
        return F.struct(F.lit(c.name).alias("check"), F.lit(c.level).alias("check_level"),
                        F.lit(k.name).alias("constraint"), F.lit(m.entity).alias("entity"),
                        F.lit(m.instance).alias("instance"), F.lit(m.name).alias("name"))

    metrics = [k.metric for _, k in entries]
    values = _long_rows(df, metrics, tag)
    status = F.lit(None).cast("string")
    for name, k in by_name.items():
        ok = F.coalesce(k.assertion(F.col("value")), F.lit(False))
        status = F.when(F.col("constraint") == name,
                        F.when(ok, F.lit("Success")).otherwise(F.lit("Failure"))).otherwise(status)
    evaluated = values.withColumn("constraint_status", status)
    per_check = Window.partitionBy("check")
    verdicts = evaluated.withColumn(
        "check_status",
        F.when(F.min(F.when(F.col("constraint_status") == "Success", 1).otherwise(0))
               .over(per_check) == 1, F.lit("Success")).otherwise(F.col("check_level")))
    return (verdicts.select(*VERDICT_COLUMNS),
            evaluated.select(*METRIC_COLUMNS).distinct())
