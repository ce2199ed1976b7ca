"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension table may have to be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The row count is measured, not assumed; a larger table is returned as is
    and joined by shuffle (adaptive execution may still broadcast it if its
    shuffled size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_collect(df: DataFrame, max_rows: int) -> list:
    """Collect a table that is known to be small, failing loudly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, the table has more")
    return rows


def require_rows(df: DataFrame, message: str) -> None:
    """Raise ``ValueError(message)`` when ``df`` has no row."""
    if not df.take(1):
        raise ValueError(message)


def day_range(spark, first, last, name: str = "lexicon_date") -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias(name))


def global_position(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3 ... in the order of ``order_cols`` without one-task windows.

    Rows are range-partitioned on the order columns, each partition numbers
    its own rows, and the row counts of the partitions (one number per
    partition) give each partition's offset.  The order must be total.
    """
    from pyspark.sql import Window

    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(parts, *order_cols)
              .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").count()
    offsets = counts.select("_pid", (F.sum("count").over(Window.orderBy("_pid")) - F.col("count")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols))
    return (ranged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))


def dealt_by(df: DataFrame, *cols: str) -> DataFrame:
    """Rows dealt by ``cols`` to as many tasks as the session's ``spark.sql.shuffle.partitions`` says.

    For small rows that later steps unfold to many: without an explicit count, adaptive execution would merge them into few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def by_partition_folders(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the columns of a partitioned write, one task per group of folders.

    The shuffle gets an explicit partition count (the session's
    ``spark.sql.shuffle.partitions``): adaptive execution would otherwise
    merge the small shuffle partitions of a table with many small folders
    (one per day) into a few tasks that then create every folder in turn.
    Rows are dealt by a hash of the columns: rows that a window has already
    grouped by the columns themselves would not be shuffled again, and their
    earlier shuffle has no fixed count.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.xxhash64(*cols))
