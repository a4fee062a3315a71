"""Data checks over staged, allocated and mart relations.

Each check is a query whose rows are violations; the report counts them and
grades each check ``pass``, ``warn`` or ``error``. Counts are computed with
one aggregate per relation (all not-null checks of a table in one pass), so
the report scans each relation once per check family, never row by row on
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonledger.config import DEFAULT, Parameters
from carbonledger.functions import round_half_away

# Columns that must never be NULL, per relation, in check order.
NOT_NULL = {
    "stg_sku_bills": ["sku_description", "provider", "total_emissions_kgco2", "usage_category", "is_uncategorized"],
    "stg_project_usage": ["project_id", "sku_description", "region", "usage_pct_of_total", "is_admin_project"],
    "int_co2_allocated": ["project_id", "region", "sku_description", "usage_category", "co2_allocated_kgco2"],
    "mart_co2_by_project": ["project_id", "region", "total_co2_kg", "pct_of_total_co2", "co2_rank"],
    "mart_co2_by_region": ["region", "total_co2_kg", "project_count", "co2_per_project_kg", "greenness_rank"],
    "mart_co2_forecast": [
        "current_projects",
        "current_total_co2_kg",
        "projected_co2_kg",
        "optimistic_co2_target_kg",
    ],
}

REPORT_COLUMNS = ["table_name", "check_name", "column_name", "failures", "status"]


@dataclass(frozen=True)
class Relations:
    """The six relations the checks read.

    The allocation may be given as its stored state, whose row counts save computing it again.
    """

    stg_sku_bills: DataFrame
    stg_project_usage: DataFrame
    int_co2_allocated: DataFrame
    mart_co2_by_project: DataFrame
    mart_co2_by_region: DataFrame
    mart_co2_forecast: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


# --- individual checks -------------------------------------------------------


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("_c"),
    ).select("table_name", "_c.column_name", F.col("_c.null_rows").cast("long").alias("null_rows"))


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on two or more rows, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: tuple[str, ...] | list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact text), with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def missing_parent(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a left anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def shares_off_total(staged_usage: DataFrame, params: Parameters = DEFAULT) -> DataFrame:
    """Zero rows when the shares total 1 within tolerance (or there are none),
    else one row with the total in percent and the deviation."""
    s = staged_usage.agg(F.sum("usage_pct_of_total").alias("_s"))
    dev = F.abs(F.col("_s") - F.lit(1.0))
    return s.where(dev > F.lit(params.share_tolerance)).select(
        round_half_away(F.col("_s") * F.lit(100), 6).alias("total_pct"),
        dev.alias("deviation_from_100pct"),
    )


def mart_key_duplicates(project_mart: DataFrame, region_mart: DataFrame) -> DataFrame:
    """Project ids and regions that occupy more than one row of their mart."""
    proj = duplicated_values(project_mart, "project_id").select(
        F.lit("mart_co2_by_project").alias("mart"), F.col("project_id").alias("key_value"), "n_rows"
    )
    reg = duplicated_values(region_mart, "region").select(
        F.lit("mart_co2_by_region").alias("mart"), F.col("region").alias("key_value"), "n_rows"
    )
    return proj.unionByName(reg)


def staged_not_null(rel: Relations) -> DataFrame:
    """Null counts of the checked columns of the staged and allocated relations."""
    parts = [null_counts(rel.get(t), t, NOT_NULL[t]) for t in ("stg_sku_bills", "stg_project_usage", "int_co2_allocated")]
    return reduce(DataFrame.unionByName, parts)


# --- the report ----------------------------------------------------------------


def _one_pass(df: DataFrame, table: str, checks: list[tuple[str, str, Column, str]]) -> DataFrame:
    """Several checks of one relation from a single aggregate, one row each.

    ``checks`` holds (check name, column, failure count expression,
    severity); all failure counts are computed in the same pass.
    """
    counts = df.agg(*[expr.alias(f"_f{i}") for i, (_, _, expr, _) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(column).alias("column_name"),
                F.col(f"_f{i}").cast("long").alias("failures"),
                F.lit(severity).alias("severity"),
            )
            for i, (check, column, _, severity) in enumerate(checks)
        ]
    )
    return counts.select(F.lit(table).alias("table_name"), F.explode(rows).alias("_c")).select(
        "table_name",
        "_c.check_name",
        "_c.column_name",
        "_c.failures",
        F.when(F.col("_c.failures") == 0, F.lit("pass")).otherwise(F.col("_c.severity")).alias("status"),
    )


def _not_null(table: str) -> list[tuple[str, str, Column, str]]:
    return [("not_null", c, F.count_if(F.col(c).isNull()), "error") for c in NOT_NULL[table]]


def _allocation_not_null(allocated: DataFrame) -> list[tuple[str, str, Column, str]]:
    if "allocated_rows" not in allocated.columns:
        return _not_null("int_co2_allocated")

    def rows(column: str) -> Column:
        if column == "co2_allocated_kgco2":
            return F.sum("rows_without_co2")
        stored = "sku" if column == "sku_description" else column
        return F.sum(F.when(F.col(stored).isNull(), F.col("allocated_rows")).otherwise(F.lit(0)))

    columns = NOT_NULL["int_co2_allocated"]
    return [("not_null", c, F.coalesce(rows(c), F.lit(0)), "error") for c in columns]


def _count_rows(df: DataFrame, table: str, check: str, column: str, severity: str) -> DataFrame:
    return _one_pass(df, table, [(check, column, F.count(F.lit(1)), severity)])


def quality_report(rel: Relations, params: Parameters = DEFAULT) -> DataFrame:
    """All 36 checks, one row each: failures and status.

    ``error`` is the default severity; the duplicated-SKU, relationship and
    shares-total checks only warn. Checks that count over a whole relation
    share one pass per relation (the staged usage's not-null counts and its
    share total, the bills' not-null and accepted-value counts); uniqueness
    and relationships need their own grouping or join. The checks read the
    relations they are given and never block building them.
    """
    bills, usage = rel.stg_sku_bills, rel.stg_project_usage
    share_sum = F.sum("usage_pct_of_total")
    off_total = F.when(F.abs(share_sum - F.lit(1.0)) > F.lit(params.share_tolerance), F.lit(1)).otherwise(F.lit(0))

    def unaccepted(col: str, accepted) -> Column:
        return F.count_distinct(F.when(~F.col(col).isin(list(accepted)), F.col(col)))

    parts = [
        _one_pass(
            bills,
            "stg_sku_bills",
            _not_null("stg_sku_bills")
            + [
                ("accepted_values", "provider", unaccepted("provider", params.providers), "error"),
                ("accepted_values", "usage_category", unaccepted("usage_category", params.categories), "error"),
            ],
        ),
        _one_pass(
            usage,
            "stg_project_usage",
            _not_null("stg_project_usage") + [("shares_total", "usage_pct_of_total", off_total, "warn")],
        ),
        _one_pass(rel.int_co2_allocated, "int_co2_allocated", _allocation_not_null(rel.int_co2_allocated)),
        _one_pass(rel.mart_co2_by_project, "mart_co2_by_project", _not_null("mart_co2_by_project")),
        _one_pass(rel.mart_co2_by_region, "mart_co2_by_region", _not_null("mart_co2_by_region")),
        _one_pass(rel.mart_co2_forecast, "mart_co2_forecast", _not_null("mart_co2_forecast")),
        _count_rows(duplicated_values(bills, "sku_description"), "stg_sku_bills", "unique", "sku_description", "warn"),
        _count_rows(
            duplicated_values(rel.mart_co2_by_project, "project_id"), "mart_co2_by_project", "unique", "project_id", "error"
        ),
        _count_rows(duplicated_values(rel.mart_co2_by_region, "region"), "mart_co2_by_region", "unique", "region", "error"),
        _count_rows(
            missing_parent(usage, "sku_description", bills, "sku_description"),
            "stg_project_usage",
            "relationships",
            "sku_description",
            "warn",
        ),
    ]
    return reduce(DataFrame.unionByName, parts).select(*REPORT_COLUMNS)


# --- freshness and profiling --------------------------------------------------


def source_freshness(
    sources: dict[str, DataFrame],
    as_of: Column,
    loaded_at: str = "loaded_at",
    params: Parameters = DEFAULT,
) -> DataFrame:
    """Latest load time, age in days and status per source table.

    ``age_days`` is fractional and negative when the latest load is after
    ``as_of``; an empty table has no age and grades ``error``.
    """
    parts = []
    for name, df in sources.items():
        latest = df.agg(F.max(loaded_at).alias("maxloaded_at"))
        age = (F.unix_micros(as_of) - F.unix_micros(F.col("maxloaded_at"))) / F.lit(86_400_000_000.0)
        parts.append(latest.select(F.lit(name).alias("source_table"), "maxloaded_at", age.alias("age_days")))
    out = reduce(DataFrame.unionByName, parts)
    status = (
        F.when(F.col("age_days").isNull(), F.lit("error"))
        .when(F.col("age_days") > F.lit(params.freshness_error_days), F.lit("error"))
        .when(F.col("age_days") > F.lit(params.freshness_warn_days), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("source_table", "maxloaded_at", "age_days", status.alias("status"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and null count of every column of every table, one pass each."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.col("_total").alias("total_rows"),
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                            for i, c in enumerate(cols)
                        ]
                    )
                ).alias("_c"),
            ).select(
                "table_name",
                "_c.column_name",
                F.col("total_rows").cast("long").alias("total_rows"),
                F.col("_c.null_rows").cast("long").alias("null_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
