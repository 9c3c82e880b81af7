"""Integrity constraints for the serving schema, validated by query because Parquet does not enforce them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickcast.functions.numeric import null_to_false
from kickcast.operators.forecasts import VARIANTS
from kickcast.operators.joins import join_group_aggregates


class DeadlineConstraint(NamedTuple):
    """A ``rule`` requiring a timestamp to be strictly before ``column`` in the row referenced by foreign key ``via``."""

    rule: str
    via: str
    column: str


@dataclass(frozen=True)
class Constraints:
    """Constraints for one table. ``references`` maps each foreign key column to its target ``table.column``.

    Each ``unique`` column must be unique within groups defined by the ``scope`` columns. The store fills nulls
    using the ``defaults``, which receive the commit timestamp, and also enforces the ``deadlines``.
    """

    unique: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    required: Sequence[str] = ()
    scope: Sequence[str] = ()
    deadlines: Mapping[str, DeadlineConstraint] = field(default_factory=dict)
    defaults: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


SERVING_CONSTRAINTS = {
    "teams": Constraints(unique=("team_id", "slug"), required=("team_name", "slug")),
    "fixtures": Constraints(
        unique=("match_id",),
        references={"home_team_id": "teams.team_id", "away_team_id": "teams.team_id"},
        allowed={"status": ("scheduled", "finished")},
        required=("season", "gameweek", "kickoff_utc"),
    ),
    "model_runs": Constraints(
        unique=("run_id",),
        allowed={"status": ("ok", "gated", "failed")},
        required=("status",),
    ),
    "predictions": Constraints(
        unique=("prediction_id",),
        references={"run_id": "model_runs.run_id", "match_id": "fixtures.match_id"},
        allowed={"model_variant": VARIANTS},
        required=("run_id", "match_id", "model_variant"),
    ),
}


def count_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, Constraints] = SERVING_CONSTRAINTS,
) -> DataFrame:
    """Return one row per constraint with its table's row count and the number of violations."""
    reports = [
        _build_table_report(name, rules, tables) for name, rules in constraints.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def with_violations(
    df: DataFrame,
    rules: Constraints,
    read_existing: Callable[[Sequence[str]], DataFrame],
    read_parent: Callable[[str, Mapping[str, str]], DataFrame],
    pending_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add a ``faults`` array with the ``column_name`` and ``rule`` of each constraint that a new row violates.

    ``read_existing(columns)`` returns existing rows that may conflict. All rows sharing a duplicate key are flagged.
    ``read_parent(table, types)`` returns the requested columns of a referenced table, key first. A foreign key
    may also resolve to a row in ``pending_tables`` with the same ``_unit``.
    """
    checked, types = df, dict(df.dtypes)
    conditions = {(column, "not_null"): F.isnull(column) for column in rules.required}
    conditions |= {
        (column, "enum"): ~F.col(column).isin(*values)
        for column, values in rules.allowed.items()
    }
    for column in rules.unique:
        key = [*rules.scope, column]
        key_counts = (
            df.select(*key)
            .union(read_existing(key).select(*key))
            .groupBy(*key)
            .agg(F.count("*").alias(f"_n_{column}"))
        )
        conditions[column, "unique"] = F.col(f"_n_{column}") > 1
        checked = join_group_aggregates(
            checked, key_counts.where(conditions[column, "unique"]), key, "left"
        )
    for column, target in rules.references.items():
        (table, key), parent = target.split("."), F.col(f"_to_{column}")
        deadlines = {
            name: deadline
            for name, deadline in rules.deadlines.items()
            if deadline.via == column
        }
        parent_types = {
            key: types[column],
            **{deadline.column: types[name] for name, deadline in deadlines.items()},
        }
        parents, has_parent = (
            read_parent(table, parent_types).withColumn("_is_stored", F.lit(True)),
            parent["_is_stored"],
        )
        if table in pending_tables:
            parents = parents.unionByName(
                pending_tables[table].select(*parent_types, "_unit"),
                allowMissingColumns=True,
            )
            has_parent |= parent["_unit"] == F.col("_unit")
        parent_agg = F.struct(
            *(F.max(name).alias(name) for name in parents.columns if name != key)
        ).alias(f"_to_{column}")
        checked = join_group_aggregates(
            checked,
            parents.groupBy(F.col(key).alias(column)).agg(parent_agg),
            [column],
            "left",
        )
        conditions[column, "reference"] = F.isnotnull(column) & ~null_to_false(
            has_parent
        )
        conditions |= {
            (name, rule): F.col(name) >= parent[deadline_col]
            for name, (rule, _, deadline_col) in deadlines.items()
        }
    violations = (
        F.when(
            condition,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for (column, rule), condition in conditions.items()
    )
    return checked.select(
        *df.columns, F.array_compact(F.array(*violations)).alias("faults")
    )


def _build_table_report(
    name: str, rules: Constraints, tables: Mapping[str, DataFrame]
) -> DataFrame:
    df = tables[name]
    row_checks = {
        **{
            (column, "enum"): F.count_if(~F.col(column).isin(*values))
            for column, values in rules.allowed.items()
        },
        **{
            (column, "not_null"): F.count_if(F.col(column).isNull())
            for column in rules.required
        },
    }
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(n.alias("_".join(check)) for check, n in row_checks.items()),
    )
    checks = {
        **{
            (column, "unique"): _count_duplicates(df, column, rules.scope)
            for column in rules.unique
        },
        **{
            (column, "reference"): _count_orphans(df, column, target, tables)
            for column, target in rules.references.items()
        },
        **{check: F.col("_".join(check)) for check in row_checks},
    }
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("n_violations"),
        )
        for (column, rule), count in checks.items()
    ]
    report = counts.withColumn("lines", F.array(*entries)).select(
        "n_rows", F.inline("lines")
    )
    return report.select(
        F.lit(name).alias("table_name"), "column_name", "rule", "n_rows", "n_violations"
    )


def _count_duplicates(df: DataFrame, column: str, scope: Sequence[str]) -> Column:
    values = df.select(column, *scope).dropna()
    return values.agg(F.count(column) - F.count_distinct(column, *scope)).scalar()


def _count_orphans(
    df: DataFrame, column: str, target: str, tables: Mapping[str, DataFrame]
) -> Column:
    table, key = target.split(".")
    key_counts = (
        df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(key)).count()
    )
    orphans = key_counts.join(tables[table].select(key), key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
