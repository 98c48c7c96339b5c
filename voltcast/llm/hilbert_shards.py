"""Sharding along a Hilbert curve through the documents' metadata.

Each metadata column is quantised into 16 levels by its quantiles, a cell's position on
the curve orders the rows, and equal runs of that order become the shards. Rows of a
shard are then close in every dimension at once, so minimum and maximum statistics of
its files prune filters on any of them.

Ranks need no global sort: counts per cell and bucket give each bucket's offset, and only
the rows of one bucket are ordered among themselves. The bucket number starts with a hash
of the text, which keeps equal texts side by side, and ends with a hash of the id, which
splits a text that many rows share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.tables import read_text_table, text_or_empty
from voltcast.session import cut_lineage

LEVEL_BITS = 4
TEXT_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def hilbert_index(point: Sequence[int], bits: int) -> int:
    """Position of a grid point on the Hilbert curve of ``len(point)`` dimensions."""
    x, n = list(point), len(point)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(n):
            if x[i] & bit:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] ^ flip) >> level & 1
    return index


def _curve(cell: Column, dimensions: int) -> Column:
    """Curve position of a cell number, from a table of all cells."""
    side = 1 << LEVEL_BITS
    order = [hilbert_index([cell_no >> LEVEL_BITS * i & side - 1 for i in range(dimensions)],
                           LEVEL_BITS) for cell_no in range(side ** dimensions)]
    return F.element_at(F.expr(f"array({','.join(map(str, order))})"), cell + 1)


def _ordinal(df: DataFrame, column: str) -> Column:
    """A number in the column's own order; strings count by their first six bytes."""
    if dict(df.dtypes)[column] == "string":
        digits = F.rpad(F.substring(F.hex(F.encode(column, "UTF-8")), 1, 12), 12, "0")
        return F.conv(digits, 16, 10).cast("double")
    return F.col(column).cast("double")


def assign_shards(rows: DataFrame, shards: int, dimensions: Sequence[str], key: str = "doc_id",
                  group: str = "group_hash") -> DataFrame:
    """Add ``shard`` and ``slot`` so that shard sizes differ by one row at most.

    ``dimensions`` names up to three metadata columns; a null counts as the lowest value.
    ``group`` is a hash shared by rows that should lie side by side, ``key`` splits and
    orders them. Rows that are equal in every column may trade places. Columns named
    ``shard`` and ``slot`` are replaced. An empty table stays empty.
    """
    low = float("-inf")
    ordinals = {f"_o{i}": F.coalesce(_ordinal(rows, c), F.lit(low)) for i, c in enumerate(dimensions)}
    rows = cut_lineage(rows.drop("shard", "slot").withColumns(ordinals))
    side = 1 << LEVEL_BITS
    shares = [i / side for i in range(1, side)]
    summary = rows.agg(F.count(F.lit(1)).alias("n"),
                       *[F.percentile_approx(o, shares).alias(o) for o in ordinals]).first()
    cell = F.lit(0)
    for i, o in enumerate(ordinals):
        for bound in summary[o] or []:
            cell = cell + F.when(F.col(o) > bound, 1 << LEVEL_BITS * i).otherwise(0)

    salts = max(64, math.ceil(summary.n / ROWS_PER_BUCKET))
    bucket = F.pmod(F.col(group), F.lit(TEXT_BUCKETS)) * salts + F.pmod(F.xxhash64(key), F.lit(salts))
    placed = (rows.withColumn("_cell", cell).drop(*ordinals)
              .withColumns({"_curve": _curve(F.col("_cell"), len(dimensions)), "_bucket": bucket})
              .drop("_cell"))

    sizes = placed.groupBy("_curve", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    within = (Window.partitionBy("_curve").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One row per cell: 4,096 at most for three dimensions.
    along = Window.orderBy("_curve").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = (sizes.groupBy("_curve").agg(F.sum("_n").alias("_cell_n"))
             .select("_curve", (F.sum("_cell_n").over(along) - F.col("_cell_n")).alias("_cell_start")))
    starts = (sizes.withColumn("_start", F.sum("_n").over(within) - F.col("_n"))
              .join(F.broadcast(cells), "_curve")
              .select("_curve", "_bucket", (F.col("_start") + F.col("_cell_start")).alias("_start")))

    nth = F.row_number().over(Window.partitionBy("_curve", "_bucket").orderBy(group, key))
    n = F.lit(max(summary.n, 1))
    shard = F.call_function("div", F.col("_rank") * shards, n)
    first = F.call_function("div", F.col("shard") * n + shards - 1, F.lit(shards))
    return (placed.join(starts, ["_curve", "_bucket"])
            .withColumn("_rank", F.col("_start") + nth - 1)
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", (F.col("_rank") - first).cast("long"))
            .drop("_curve", "_bucket", "_start", "_rank"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of the shards, near documents like it.

    The dimensions are size, source and language. The number of rows per shard is the
    one that is kept equal, so ``law`` is ``rows`` and no placement for a grown number
    of shards is given.
    """
    text = text_or_empty()
    rows = read_text_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang",
        F.xxhash64(text).alias("group_hash"))
    return assign_shards(rows, shards, ["size", "source", "lang"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
