"""Assign consecutive row numbers without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from candleworks.runtime import checkpoint_to_shared_folder

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition ID in the upper bits.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Add `output_column` with consecutive row numbers in the given order, starting at 1.

    Rows are range-partitioned, sorted and checkpointed, which keeps partitions stable even if an executor is lost. Only
    one row count per partition is collected to the driver, to compute each partition's starting offset.
    """
    indexed_rows = checkpoint_to_shared_folder(
        df.orderBy(*order).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, ROW_BITS).cast("int")
    row_index = col(output_column).bitwiseAND(2**ROW_BITS - 1)
    partition_sizes = dict(indexed_rows.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return indexed_rows.withColumn(
        output_column, offset_array[partition_id] + row_index
    )
