"""Checking summary tables against their stored-table contracts before writing.

A contract names required columns (present and non-null), exact types and allowed
values. A table with any failing row is not written at all, so a failed contract never
leaves a partial table behind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadlens.schemas import Contract
from roadlens.sources import sinks


Check = tuple[str, str, Column]


def check_required(df: DataFrame, contract: Contract) -> list[Check]:
    """A required column must exist and be non-null in every row."""
    present = set(df.columns)
    return [(c, "required", F.col(c).isNull() if c in present else F.lit(True)) for c in contract.required]


def check_types(df: DataFrame, contract: Contract) -> list[Check]:
    """A typed column must have exactly its type (an int does not pass as a long)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [(c, "type", F.lit(True)) for c, t in contract.types.items() if c in types and types[c] != t]


def check_enum(df: DataFrame, contract: Contract) -> list[Check]:
    """A non-null value of an enumerated column must be one of its values."""
    present = set(df.columns)
    return [
        (c, "enum", F.col(c).isNotNull() & ~F.col(c).isin(values))
        for c, values in contract.enums.items()
        if c in present
    ]


def _checks(df: DataFrame, contract: Contract) -> list[Check]:
    """``(column, rule, row_fails)`` for every rule that applies to ``df``."""
    return check_required(df, contract) + check_types(df, contract) + check_enum(df, contract)


def contract_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per (column, rule) with failing rows: ``column_name, rule, failing_rows``."""
    checks = _checks(df, contract)
    if not checks:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, failing_rows bigint")
    counts = df.agg(*[F.count_if(fails).alias(f"c{i}") for i, (_, _, fails) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"c{i}").alias("failing_rows"))
            for i, (c, r, _) in enumerate(checks)
        ]
    )
    out = counts.select(F.explode(rows).alias("v")).select("v.*")
    return out.where(F.col("failing_rows") > 0).withColumn("failing_rows", F.col("failing_rows").cast("long"))


def split_valid(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """``(valid_rows, rejected_rows)``; rejected rows carry ``broken_rules``."""
    checks = _checks(df, contract)
    broken = F.array_compact(F.array(*[F.when(fails, F.lit(f"{c}:{r}")) for c, r, fails in checks]))
    marked = df.withColumn("broken_rules", broken)
    return (
        marked.where(F.size("broken_rules") == 0).drop("broken_rules"),
        marked.where(F.size("broken_rules") > 0),
    )


class ContractError(ValueError):
    """Raised when a table breaks its contract; nothing has been written."""


@dataclass(frozen=True)
class WriteReport:
    """What a checked write found: all rows, failing rows, and these by column and rule."""

    row_count: int
    rejected_rows: int
    violations: dict[tuple[str, str], int]
    rows: DataFrame

    @property
    def written(self) -> bool:
        return not self.rejected_rows


def checked_write(df: DataFrame, contract: Contract, path: str, mode: str = "overwrite") -> WriteReport:
    """Write ``df`` to the table at ``path`` if every row meets ``contract``.

    Failing rows are counted while ``df`` is written to a folder of its own, so it is
    computed once. Only a table without any is then copied to ``path``; otherwise what is
    there stays as it was.
    """
    checks = _checks(df, contract)
    fails = reduce(lambda a, b: a | b, (f for _, _, f in checks), F.lit(False))
    metrics = [F.count(F.lit(1)).alias("rows"), F.count_if(fails).alias("rejected")]
    seen = Observation()
    rows = sinks.staged(df.observe(seen, *metrics, *[F.count_if(f).alias(f"c{i}") for i, (_, _, f) in enumerate(checks)]))
    found = seen.get
    violations = {(c, rule): found[f"c{i}"] for i, (c, rule, _) in enumerate(checks) if found[f"c{i}"]}
    report = WriteReport(found["rows"], found["rejected"], violations, rows)
    if report.written:
        rows.write.mode(mode).parquet(path)
    return report


def validated_write(df: DataFrame, contract: Contract, path: str, mode: str = "overwrite", return_rejected: bool = False):
    """:func:`checked_write` for callers that can't go on with a broken table.

    Raises a ``ContractError`` naming the broken rules or, with ``return_rejected``,
    returns the failing rows (with ``broken_rules``). Returns ``None`` after a write.
    """
    report = checked_write(df, contract, path, mode)
    if report.written:
        return None
    if return_rejected:
        return split_valid(report.rows, contract)[1]
    detail = ", ".join(f"{column}:{rule} ({n} rows)" for (column, rule), n in report.violations.items())
    raise ContractError(f"{contract.name}: {detail}")
