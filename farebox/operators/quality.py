"""Declared data tests and their report.

Each ``check_*`` returns the offending rows or keys (empty means pass). ``run_tests``
evaluates many tests at once: row-level tests of one model share a single
aggregation pass (``count_if`` per test), key tests aggregate partially before their
shuffle, and relationship tests are anti joins against the (broadcast when small)
parent keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.relational import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"
RELATIONSHIPS = "relationships"
UNIQUE_COMBINATION = "unique_combination"


class DataTestFailure(RuntimeError):
    """Raised when a run must fail because a data test failed."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        super().__init__(f"{len(failed)} data test(s) failed: {failed}")


@dataclass
class DataTest:
    model: str
    frame: DataFrame
    test: str
    columns: list[str]
    values: list = field(default_factory=list)
    parent: DataFrame | None = None
    parent_key: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return check_unique_combination(df, [col])


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-NULL values (or combinations) seen more than once, with their counts."""
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_accepted(df: DataFrame, col: str, values: list) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row."""
    keys = parent.select(F.col(key).alias(col)).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def _row_level(tests: list[DataTest]) -> DataFrame:
    """All row-level tests of one model in one aggregation pass."""
    aggs = []
    for i, t in enumerate(tests):
        c = F.col(t.columns[0])
        cond = c.isNull() if t.test == NOT_NULL else (c.isNotNull() & ~c.isin(t.values))
        aggs.append(F.count_if(cond).alias(f"t{i}"))
    counts = tests[0].frame.agg(*aggs)
    entries = [F.struct(F.lit(t.model).alias("model"), F.lit(t.test).alias("test"),
                        F.lit(t.column_name).alias("column_name"),
                        F.col(f"t{i}").cast("bigint").alias("failures"))
               for i, t in enumerate(tests)]
    return counts.select(F.inline(F.array(*entries)))


def _one(t: DataTest) -> DataFrame:
    if t.test in (UNIQUE, UNIQUE_COMBINATION):
        bad = check_unique_combination(t.frame, t.columns)
    elif t.test == RELATIONSHIPS:
        bad = check_relationship(t.frame, t.columns[0], t.parent, t.parent_key)
    else:
        raise ValueError(t.test)
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(t.model).alias("model"), F.lit(t.test).alias("test"),
        F.lit(t.column_name).alias("column_name"), "failures")


def run_tests(tests: list[DataTest]) -> DataFrame:
    """Failures per test and a 'pass' or 'fail' status, as one DataFrame."""
    parts = []
    row_level: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.test in (NOT_NULL, ACCEPTED):
            row_level.setdefault(t.model, []).append(t)
        else:
            parts.append(_one(t))
    parts = [_row_level(ts) for ts in row_level.values()] + parts
    report = union_all(parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.lit("fail")))


def failed_tests(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failing tests of a (stored, small) report."""
    return [(r.model, r.test, r.column_name, r.failures)
            for r in report.filter(F.col("status") == "fail").collect()]


def check_contract(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Column-by-column comparison of ``df``'s schema with a declared contract.

    Names match ignoring case (the contract's spelling is reported when present);
    types are SQL type names; nullability is ignored.
    """
    spark = df.sparkSession
    expected = spark.createDataFrame(
        [(n.lower(), n, t, i) for i, (n, t) in enumerate(columns)],
        "key string, name string, expected_type string, pos int")
    actual = spark.createDataFrame(
        [(f.name.lower(), f.name, f.dataType.simpleString(), i)
         for i, f in enumerate(df.schema.fields)],
        "key string, actual_name string, actual_type string, actual_pos int")
    joined = expected.join(actual, "key", "full_outer")
    return joined.select(
        F.coalesce("name", "actual_name").alias("column_name"),
        "expected_type", "actual_type",
        (F.col("expected_type").isNotNull() & F.col("actual_type").isNotNull()
         & (F.col("expected_type") == F.col("actual_type"))).alias("matches"),
    )
