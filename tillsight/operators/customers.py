"""Who owes, who returns and who is listed twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import money as M
from tillsight.functions.joins import broadcast_if_small


def credit_ageing(sales: DataFrame, day) -> DataFrame:
    """Per customer, what is owed for sales up to ``day``, by the age of the sale in days."""
    rows = (sales.filter("credit <> 0")
            .select("customer", "credit", F.to_date("datetime").alias("date"))
            .withColumn("age", F.date_diff(F.lit(day), "date")).filter("age IS NULL OR age >= 0"))
    age = F.col("age")
    return rows.groupBy("customer").agg(
        M.total_or_zero(F.col("credit")).alias("owed"),
        *[M.total_or_zero(F.when(part, F.col("credit"))).alias(name) for name, part in (
            ("days_0_30", age <= 30), ("days_31_60", age.between(31, 60)),
            ("days_61_90", age.between(61, 90)), ("over_90", age > 90),
            ("undated", age.isNull()))],
        F.min("date").alias("oldest"))


def member_retention(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Members who return and what they spend, by the month of their first visit.

    Visits are reduced to one row per name and month before anything else, so a customer
    with very many sales costs no more than the others.
    """
    names = members.select(F.col("name").alias("customer")).distinct()
    months = (sales.filter("datetime IS NOT NULL")
              .groupBy("customer", F.trunc(F.to_date("datetime"), "month").alias("month"))
              .agg(F.sum("total").alias("income"))
              .join(broadcast_if_small(names), "customer", "left_semi")
              .withColumn("cohort", F.min("month").over(Window.partitionBy("customer"))))
    after = F.months_between("month", "cohort").cast("int")
    counted = months.groupBy("cohort", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("members"), M.total_or_zero(F.col("income")).alias("income"))
    # Everyone in a cohort visited in its first month.
    size = F.max("members").over(Window.partitionBy("cohort"))
    return counted.select("cohort", "months_after", "members",
                          (F.col("members") / size).alias("share"), "income")


def _with_one_left_out(text: Column) -> Column:
    """A text and every text made by leaving out one of its characters."""
    length = F.char_length(text)
    return F.array_distinct(F.concat(F.array(text), F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)))))


def likely_duplicate_members(members: DataFrame) -> DataFrame:
    """Pairs of member names that are equal but for case, spaces and at most one character.

    Two texts one edit apart have a text in common among those with one character left
    out, so names meet by equality and no name is compared with all others.
    """
    form = F.trim(F.regexp_replace(F.lower("name"), " +", " "))
    names = (members.groupBy("name").agg(F.count(F.lit(1)).alias("members"))
             .withColumn("form", form).filter("form <> ''"))
    # A name becomes as many rows as it has characters, which Spark does not foresee: it would put
    # most names into one task. So the number of tasks is fixed before and after that step.
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = names.select("form").repartition(parts, "form").distinct().select(
        "form", F.explode(_with_one_left_out(F.col("form"))).alias("key")).repartition(parts, "key")
    close = (keys.join(keys.withColumnRenamed("form", "other"), "key").filter("form < other")
             .select("form", "other").distinct()
             .filter(F.levenshtein("form", "other") == 1)
             .withColumn("edits", F.lit(1)))
    same = names.select("form", F.col("form").alias("other"), F.lit(0).alias("edits")).distinct()
    left = names.select("form", F.col("name").alias("l"), F.col("members").alias("l_members"))
    right = names.select(F.col("form").alias("other"), F.col("name").alias("r"),
                         F.col("members").alias("r_members"))
    pairs = (close.unionByName(same).join(left, "form").join(right, "other")
             .filter("edits = 1 OR l < r"))
    first = F.col("l") < F.col("r")
    return pairs.select(
        F.least("l", "r").alias("name_a"), F.greatest("l", "r").alias("name_b"), "edits",
        F.when(first, F.col("l_members")).otherwise(F.col("r_members")).alias("members_a"),
        F.when(first, F.col("r_members")).otherwise(F.col("l_members")).alias("members_b"))
