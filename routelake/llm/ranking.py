"""Global row numbering for tables of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routelake.llm.workspace import TempWorkspace


def with_rank(
    df: DataFrame, workspace: TempWorkspace, *order_by: Column | str
) -> DataFrame:
    """Add a unique 1-based ``rank``, with each task sorting only its own range partition."""
    position_columns = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = workspace.store(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = sorted_df.groupBy("_part").agg(
        F.min("_row").alias("first"), F.count("*").alias("size")
    )
    preceding_rows = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets = partition_stats.select(
        "_part", (preceding_rows - F.col("first") + 1).alias("_shift")
    )
    # Safe to broadcast: there is only one row per partition.
    with_offsets = sorted_df.join(F.broadcast(offsets), "_part")
    return with_offsets.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("rank")
    )
