"""The row before each row of its group, also where a group is too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cubewright.session import fresh_dir


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``values`` of the last row before each row in its group, null for the first.

    Rows are range-partitioned by group and order, so a large group is cut into
    slices; the first row of a slice takes the last row of the slice before it.
    ``order`` must tell the rows of a group apart, and group values must not be
    null.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "work", "ordered")
    rows.repartitionByRange(*group, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    slices = spark.read.parquet(path)
    inside = Window.partitionBy("_slice", *group).orderBy(*order)
    own = slices.withColumn("previous", F.lag(F.struct(*values)).over(inside))
    last = slices.groupBy("_slice", *group).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    before = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*group).orderBy("_slice")))
    carried = before.where("_before IS NOT NULL").drop("_last")  # groups that span slices
    return own.join(carried, ["_slice", *group], "left") \
        .withColumn("previous", F.coalesce("previous", "_before")).drop("_slice", "_before")
