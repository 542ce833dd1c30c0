"""Tables stored in a total order, with an index of the text of their rows.

A table is cut into ranges of its order.  A page of the sorted view then reads
only the ranges it lies in, however large the table is.

The text index lists, for each piece of three letters, the blocks of
neighbouring rows in which it occurs.  A search reads only ranges with a block
that has every piece of the searched text, and compares the rows of those blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaptrail.operators.joins import checked_broadcast
from snaptrail.session import stored

RANGE_ROWS = 200_000
#: Rows of a block of the text index.
BLOCK_ROWS = 64
PIECE = 3
#: Low bits of ``monotonically_increasing_id`` that number the rows of a partition.
ROW_BITS = 33


def write_ordered(df: DataFrame, order: list[Column], path: str, range_rows: int = RANGE_ROWS) -> None:
    """Store ``df`` at ``path`` in the given order, in ranges of about ``range_rows`` rows.

    End ``order`` with a unique column, so that equal values can be split among
    ranges.  The columns ``order_range`` and ``order_row`` say where a row lies.
    """
    ranges = 1 + df.count() // range_rows
    at = F.monotonically_increasing_id()
    rows = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("order_at", at)
    rows = rows.withColumns({
        "order_range": F.shiftright("order_at", ROW_BITS).cast("int"),
        "order_row": F.col("order_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)),
    })
    rows = rows.drop("order_at")
    df.sparkSession.createDataFrame([], rows.schema).write.parquet(f"{path}/columns")  # an empty table has no other file
    rows.write.partitionBy("order_range").parquet(f"{path}/rows")
    sizes = read_ordered(df.sparkSession, path).groupBy("order_range").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("order_range").rowsBetween(Window.unboundedPreceding, 0)  # one row per range
    sizes.withColumn("first", F.sum("rows").over(before) - F.col("rows") + 1).coalesce(1).write.parquet(f"{path}/ranges")


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """All rows, with ``order_range`` and ``order_row``."""
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/rows")


def read_page(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The rows at the 1-based positions ``first`` to ``last`` of the stored order, with ``position``."""
    ranges = spark.read.parquet(f"{path}/ranges").where((F.col("first") <= last) & (F.col("first") + F.col("rows") > first))
    touched = [r["order_range"] for r in ranges.select("order_range").collect()]  # the ranges of one page
    rows = read_ordered(spark, path).where(F.col("order_range").isin(touched))
    placed = rows.join(checked_broadcast(ranges.select("order_range", "first")), "order_range")
    placed = placed.withColumn("position", F.col("first") + F.col("order_row"))
    return placed.where(F.col("position").between(first, last)).drop("order_range", "order_row", "first")


def write_searchable(df: DataFrame, text: Column, order: list[Column], path: str, range_rows: int = RANGE_ROWS) -> None:
    """Store ``df`` in the given order with an index of ``text``, which is lower-cased.

    The better the order brings similar texts together, the less a search reads.
    """
    write_ordered(df.withColumn("search_text", text), order, path, range_rows)
    pieces = F.regexp_extract_all("search_text", F.lit(f"(?s)(?=({'.' * PIECE}))"), F.lit(1))
    block = F.floor(F.col("order_row") / BLOCK_ROWS).alias("block")
    postings = read_ordered(df.sparkSession, path).select("order_range", block, F.explode(F.array_distinct(pieces)).alias("piece")).distinct()
    # In order of the pieces, so that a search skips the others by the statistics of the files.
    place = ["piece", "order_range", "block"]
    postings.repartitionByRange(*place).sortWithinPartitions(*place).write.parquet(f"{path}/pieces")


def candidate_blocks(spark: SparkSession, path: str, query: str) -> DataFrame | None:
    """order_range, block: the blocks with every piece of ``query``; None if it is too short to have one."""
    query = query.lower()
    pieces = sorted({query[i: i + PIECE] for i in range(len(query) - PIECE + 1)})
    if not pieces:
        return None
    found = spark.read.parquet(f"{path}/pieces").where(F.col("piece").isin(pieces))
    return found.groupBy("order_range", "block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(pieces)).drop("n")


def search_stored(spark: SparkSession, path: str, query: str) -> DataFrame:
    """The stored rows whose text contains ``query``, ignoring case; a query of one or two letters reads all rows."""
    rows, blocks = read_ordered(spark, path), candidate_blocks(spark, path, query)
    if blocks is not None:
        blocks = stored(blocks, "candidates")
        ranges = [r["order_range"] for r in blocks.select("order_range").distinct().collect()]  # one for each range of the table
        rows = rows.where(F.col("order_range").isin(ranges)).withColumn("block", F.floor(F.col("order_row") / BLOCK_ROWS))
        rows = rows.join(blocks, ["order_range", "block"], "left_semi").drop("block")
    return rows.where(F.contains("search_text", F.lit(query.lower()))).drop("search_text", "order_range", "order_row")
