"""Limit the number of rows each task sorts, regardless of the input file layout.

Spark sizes input splits by bytes on disk and never splits a Parquet row group. Polling logs
compress so well that a typical 128 MB row group holds about 15 million rows, which take gigabytes
to sort.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# A log row takes about 200 bytes of sort memory.
ROWS_PER_TASK = 1_000_000

# Splits up to this multiple of ROWS_PER_TASK aren't worth a shuffle.
_SPLIT_TOLERANCE_FACTOR = 4


def repartition_oversized_splits(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition ``df`` by ``order`` only if an input split is too large to sort.

    Eagerly counts the rows in each split, which reads no columns from a Parquet table.
    """
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    if max(row_counts, default=0) <= _SPLIT_TOLERANCE_FACTOR * ROWS_PER_TASK:
        return df
    return df.repartitionByRange(math.ceil(sum(row_counts) / ROWS_PER_TASK), *order)
