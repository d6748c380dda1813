"""Profile stored tables: row and column counts, previews and timestamp ranges."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from stopwise.functions.times import epoch_to_timestamp
from stopwise.operators.quantiles import (
    count_where,
    weighted_mean,
    quantile,
    ranked_values,
)


def profile_epochs(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, min, max, mean and exact quartiles of epoch seconds, overall or per ``by``.

    Zeros are counted and included in the statistics, so a missing time shows as a minimum in 1970.
    """
    return (
        ranked_values(df, by, column)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("n")).alias("row_count"),
            count_where(col(column) == 0).alias("zero_count"),
            epoch_to_timestamp(F.min(column)).alias("earliest"),
            epoch_to_timestamp(F.max(column)).alias("latest"),
            weighted_mean(column).alias("mean_epoch"),
            quantile(column, 0.25).alias("q25_epoch"),
            quantile(column, 0.5).alias("median_epoch"),
            quantile(column, 0.75).alias("q75_epoch"),
        )
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts, per ``fetched_at`` if it has that column."""

    def compute_shape(name: str, df: DataFrame) -> DataFrame:
        has_fetched_at = "fetched_at" in df.columns
        return (
            df.groupBy(["fetched_at"] if has_fetched_at else [])
            .count()
            .select(
                lit(name).alias("table_name"),
                (
                    "fetched_at"
                    if has_fetched_at
                    else lit(None).cast("timestamp").alias("fetched_at")
                ),
                col("count").alias("row_count"),
                lit(len(df.columns)).cast("long").alias("column_count"),
            )
        )

    return reduce(
        DataFrame.union, [compute_shape(name, df) for name, df in tables.items()]
    )


def preview_rows(df: DataFrame, sort_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``sort_by`` then all other columns, with a ``row_no``."""
    order = [*sort_by, *(name for name in df.columns if name not in sort_by)]
    first_rows = df.orderBy(*order).limit(limit)
    collected = first_rows.select(
        sort_array(collect_list(struct(*order))).alias("rows")
    )
    return collected.select(posexplode("rows")).select(
        (col("pos") + 1).cast("long").alias("row_no"),
        *(col("col")[name].alias(name) for name in df.columns),
    )


def sample_groups(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Deterministically sample a ``fraction`` of groups by key hash, keeping all their rows."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
    return df.where(uniform < fraction)
