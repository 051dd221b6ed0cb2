"""Global row numbering without a single-partition window.

A window with no partition (or with a low-cardinality partition such as a class
label) sorts every row in one task. Here rows are range partitioned on the
ordering into many slices, numbered inside each slice, and each slice's numbers
are shifted by the sizes of the slices before it. Only the slice-size table,
one row per (group, slice), is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_running_sum(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       weight: Column, out_col: str, slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the running sum of ``weight`` within each group, in ``order``.

    Rows are range partitioned on (group, order) into slices; each slice sums
    locally and adds the total of the slices before it. The range partitioning
    is checkpointed so the slice of every row is fixed before summing, even if
    parts of the plan are recomputed after a lost executor. Ties in ``order``
    are summed in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    sort_keys = [F.col(c).asc() for c in group_cols] + list(order)
    sliced = (df.withColumn("_w", weight)
              .repartitionByRange(n, *sort_keys)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = (Window.partitionBy(*group_cols, "_slice").orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = sliced.withColumn("_local", F.sum("_w").over(in_slice))
    sizes = sliced.groupBy(*group_cols, "_slice").agg(F.sum("_w").alias("_size"))
    base = Window.partitionBy(*group_cols) if group_cols else Window
    before = base.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_slice",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # The offsets table has one row per (group, slice): its size is bounded by
    # the slice count times the number of groups, never by the row count.
    return (summed.join(F.broadcast(offsets), [*group_cols, "_slice"])
            .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_slice", "_local", "_offset", "_w"))


def global_row_number(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                      out_col: str, slices: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group.

    ``order`` must be a total order within each group.
    """
    return global_running_sum(df, group_cols, order, F.lit(1), out_col, slices)


def dense_codes(values: DataFrame, value_col: str, out_col: str, first_code: Column | int = 0,
                slices: int | None = None) -> DataFrame:
    """Dense 0-based codes for the distinct non-null values of ``value_col``.

    Codes follow Spark's binary string order (UTF-8 bytes) and start at
    ``first_code``.
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    start = first_code if isinstance(first_code, Column) else F.lit(first_code)
    numbered = global_row_number(distinct, [], [F.col(value_col).asc()], "_pos", slices)
    return numbered.select(value_col, (F.col("_pos") - 1 + start).cast("int").alias(out_col))
