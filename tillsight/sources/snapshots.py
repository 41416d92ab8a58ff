"""Reloadable Parquet snapshots.

Fact tables are written partitioned by month so a reader of one month lists
and opens only that month's files (partition pruning). Rows are clustered by
month before the write so each task writes few files, and adaptive execution splits
a large month over several tasks. Each snapshot goes to a new folder: a sale
that has moved to another month since an earlier export can't appear twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.tables import SCHEMAS

SNAPSHOT_MONTH = "month"


def with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn(SNAPSHOT_MONTH, F.date_format(F.col("datetime"), "yyyy-MM"))


def export_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as a snapshot at ``path``, which must not exist yet."""
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)


def export_sales(sales: DataFrame, path: str) -> None:
    export_table(with_month(sales), path, SNAPSHOT_MONTH)


def export_expenses(expenses: DataFrame, path: str) -> None:
    """Expenses partitioned by the month of their date (the stored ``month``
    text may be free-form, so the partition is derived from ``date``)."""
    export_table(expenses.withColumn("expense_month", F.date_format(F.col("date"), "yyyy-MM")),
                 path, "expense_month")


def read_sales_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a sales snapshot back with the stored schema plus ``month``.
    A null month is stored in Spark's default partition and reads back as null."""
    schema = T.StructType([*SCHEMAS["shop_sales"].fields,
                           T.StructField(SNAPSHOT_MONTH, T.StringType(), True)])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[c.name for c in schema.fields])
