"""Split an extract into batches by delivery time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortloom.functions.times import timestamp_ntz_literal


def split_delivery_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into equal ``delivered_at`` intervals, oldest first. Each delivery stays in a single batch."""
    delivered_at = col("delivered_at")
    min_time, max_time = df.agg(F.min(delivered_at), F.max(delivered_at)).first()
    batches, remaining_df = [], df
    for index in range(1, n_batches if min_time != max_time else 1):
        cutoff = timestamp_ntz_literal(
            min_time + (max_time - min_time) * index / n_batches
        )
        batches.append(remaining_df.filter(delivered_at < cutoff))
        remaining_df = df.filter(delivered_at >= cutoff)
    return [*batches, remaining_df]
