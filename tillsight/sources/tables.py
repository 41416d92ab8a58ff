"""Typed scans of the shop tables.

Every table has one explicit schema; nothing is inferred. Tables are Parquet
files named ``<table>.parquet`` under a root folder. Scans are lazy, so filters
and projections applied later reach the Parquet reader (pushdown and pruning).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "DECIMAL(10,2)": MONEY, "DECIMAL(20,2)": TOTAL,
}


def _schema(columns: str) -> T.StructType:
    """Schema from ``name TYPE`` pairs, built without a Spark session so that
    executors and plain imports can use it."""
    fields = []
    for item in columns.replace(",2)", ";2)").split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _TYPES[dtype.replace(";", ",")], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "shop_sales": _schema(
        "id BIGINT, transactionid STRING, orders_json STRING, qty INT, total DECIMAL(10,2), "
        "datetime TIMESTAMP_NTZ, customer STRING, computer DECIMAL(10,2), ps4 DECIMAL(10,2), "
        "mode_of_payment STRING, credit DECIMAL(10,2), student_discount BOOLEAN, "
        "discount DECIMAL(10,2), subtotal DECIMAL(10,2)"
    ),
    "commands": _schema("seq BIGINT, ts TIMESTAMP, action STRING, body STRING"),
    "expenses": _schema(
        "id BIGINT, expense STRING, month STRING, date DATE, amount DECIMAL(10,2), "
        "mode_of_payment STRING, credit BOOLEAN, paid_by STRING, settled_by STRING, "
        "image_path STRING, date_settled TIMESTAMP"
    ),
    "members": _schema(
        "id BIGINT, name STRING, date_joined TIMESTAMP_NTZ, total_load DECIMAL(20,2), "
        "coffee DECIMAL(20,2), total_spent DECIMAL(20,2), last_spent TIMESTAMP_NTZ, "
        "current_load DECIMAL(20,2)"
    ),
    "products": _schema(
        "id BIGINT, product STRING, price DECIMAL(10,2), stocks DECIMAL(20,2), barista BOOLEAN"
    ),
    "foods": _schema(
        "id BIGINT, product STRING, price DECIMAL(10,2), stocks INT, available BOOLEAN, "
        "utensils BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "beverage": _schema(
        "id BIGINT, product STRING, price DECIMAL(10,2), stocks INT, available BOOLEAN, "
        "created_at TIMESTAMP_NTZ"
    ),
    "inventory": _schema("id BIGINT, product STRING, category STRING, brand STRING, stocks INT"),
    "whitelist": _schema(
        "id BIGINT, imei STRING, ip STRING, enabled BOOLEAN, created_at TIMESTAMP_NTZ"
    ),
    "access_log": _schema("request_id BIGINT, ts TIMESTAMP, ip STRING, imei STRING"),
    "stock_moves": _schema("seq BIGINT, ts TIMESTAMP, item STRING, kind STRING, quantity INT"),
    "sheet_rows": _schema(
        "file STRING, row_no INT, name STRING, balance STRING, balance_is_number BOOLEAN"
    ),
    "kaha": _schema("id BIGINT, amount DECIMAL(10,2)"),
    "users": _schema("id BIGINT, name STRING, email STRING"),
    "user_edits": _schema("seq BIGINT, ts TIMESTAMP, id BIGINT, name STRING, email STRING"),
    "paid_by": _schema("id BIGINT, name STRING"),
    "mode_of_payment": _schema("id BIGINT, mode_of_payment STRING"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed, unordered scan of one shop table. Side outputs written by the
    jobs (quarantines, reports) are read with the schema stored in their files."""
    # Where a JSON object repeats a key, as in some baskets, its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(root, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-supported storage."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


# Where a folder of changed tables lists the folders that it continues.
SOURCES = "snapshot_sources"

# What a job may write in place of a whole sales table: new rows with the seq that added them, or
# whole months, with a list of the months.
ADDED_SALES = "appended_sales"
SALES_MONTHS = "sales_months"
CHANGED_MONTHS = "changed_months"


def sale_month(datetime: Column) -> Column:
    """The month that a sale is stored under: ``yyyy-MM``, or ``none`` without a time."""
    return F.coalesce(F.date_format(datetime, "yyyy-MM"), F.lit("none"))


class ShopTables:
    """Lazy accessors for the tables under one root folder.

    A job's output folder holds only the tables it changed, and a list of the folders
    that it read. A table missing under ``root`` is read from the first of these
    that has it, then from ``base`` and the folders that ``base`` continues. So any
    number of jobs in a row leaves one complete, current set of tables.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root
        self.base = base

    @cached_property
    def layers(self) -> list[str]:
        """The folders to look for a table in, the newest first."""
        out: list[str] = []
        for folder in (self.root, self.base):
            if folder is None:
                continue
            out.append(folder)
            listed = table_path(folder, SOURCES)
            if path_exists(self.spark, listed):
                rows = self.spark.read.schema("position int, folder string").parquet(listed)
                out += [r["folder"] for r in rows.orderBy("position").collect()]
        return list(dict.fromkeys(out))

    def folder_of(self, name: str) -> str:
        if len(self.layers) > 1:
            for folder in self.layers:
                if path_exists(self.spark, table_path(folder, name)):
                    return folder
        return self.root

    def has(self, name: str) -> bool:
        return path_exists(self.spark, table_path(self.folder_of(name), name))

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.folder_of(name), name)

    def load_all(self, name: str, schema: str) -> DataFrame:
        """A table that every job adds rows to: those of all folders together. ``layer`` tells
        the folders apart, from 0 for the newest."""
        out = self.spark.createDataFrame([], f"{schema}, layer int")
        for n, folder in enumerate(self.layers):
            if path_exists(self.spark, table_path(folder, name)):
                rows = self.spark.read.schema(schema).parquet(table_path(folder, name))
                out = out.unionByName(rows.withColumn("layer", F.lit(n)))
        return out

    @cached_property
    def sales(self) -> DataFrame:
        """The stored sales. Going back from the newest folder, a month's rows are those added since
        it was last written whole, and those written then."""
        names = SCHEMAS["shop_sales"].fieldNames()
        parts: list[DataFrame] = []
        known: set[str] = set()

        def take(rows: DataFrame) -> None:
            if known:
                rows = rows.filter(~sale_month(F.col("datetime")).isin(*sorted(known)))
            parts.append(rows.select(*names))

        for folder in self.layers if len(self.layers) > 1 else ():
            def has(name: str) -> bool:
                return path_exists(self.spark, table_path(folder, name))

            if has("shop_sales"):
                take(load_table(self.spark, folder, "shop_sales"))
                break
            if has(CHANGED_MONTHS):
                # A row for each calendar month at most.
                listed = self.spark.read.schema("month string").parquet(
                    table_path(folder, CHANGED_MONTHS))
                months = {r["month"] for r in listed.collect()}
                schema = T.StructType([*SCHEMAS["shop_sales"], T.StructField("month", T.StringType())])
                rows = self.spark.read.schema(schema).parquet(table_path(folder, SALES_MONTHS))
                take(rows.filter(~F.col("month").isin(*sorted(known))) if known else rows)
                known |= months
            elif has(ADDED_SALES):
                take(self.spark.read.schema(SCHEMAS["shop_sales"]).parquet(
                    table_path(folder, ADDED_SALES)))
        if not parts:
            return self.load("shop_sales")
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def added_sales(self) -> DataFrame:
        """``id`` and ``added_seq`` (the message that added it) of every sale from the log."""
        return self.load_all(ADDED_SALES, "id bigint, added_seq bigint").drop("layer")

    @cached_property
    def commands(self) -> DataFrame:
        return self.load("commands")

    @cached_property
    def expenses(self) -> DataFrame:
        return self.load("expenses")

    @cached_property
    def members(self) -> DataFrame:
        return self.load("members")

    @cached_property
    def products(self) -> DataFrame:
        return self.load("products")

    @cached_property
    def foods(self) -> DataFrame:
        return self.load("foods")

    @cached_property
    def beverage(self) -> DataFrame:
        return self.load("beverage")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.load("inventory")

    @cached_property
    def whitelist(self) -> DataFrame:
        return self.load("whitelist")

    @cached_property
    def access_log(self) -> DataFrame:
        return self.load("access_log")

    @cached_property
    def stock_moves(self) -> DataFrame:
        return self.load("stock_moves")

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return self.load("sheet_rows")


# Defaults for columns a table gained after it was first created: member
# amounts start at 0; every other absent column is null.
LATER_COLUMN_DEFAULTS = {
    "members": {"total_load": 0, "coffee": 0, "total_spent": 0, "current_load": 0},
}


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Bring an older snapshot of ``name`` to the current schema.

    Only absent columns are added (with the table's defaults, else null);
    present columns keep their values and are cast to the current types.
    Conforming an already current table changes nothing.
    """
    schema = SCHEMAS[name]
    defaults = LATER_COLUMN_DEFAULTS.get(name, {})
    columns = []
    for field in schema.fields:
        if field.name in df.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            columns.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def load_jdbc_table(spark: SparkSession, url: str, name: str,
                    properties: dict[str, str] | None = None, num_partitions: int = 64,
                    bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read one shop table from a database over JDBC, conformed to its schema.

    The caller supplies the JDBC driver on the classpath and the connection
    properties. With ``bounds`` (lowest and highest id), the read is split into
    ``num_partitions`` id ranges that run in parallel; without them it is a
    single query. Columns are cast to the schema, and absent ones are added
    as for older snapshots.
    """
    props = dict(properties or {})
    if bounds is not None:
        df = spark.read.jdbc(url, name, column="id", lowerBound=bounds[0],
                             upperBound=bounds[1], numPartitions=num_partitions,
                             properties=props)
    else:
        df = spark.read.jdbc(url, name, properties=props)
    return conform_table(df, name)
