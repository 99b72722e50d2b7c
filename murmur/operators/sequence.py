"""Running totals and top-k per group that stay spread over the cluster.

A plain window partitioned by thread puts a whole thread into one task, and
one thread may hold a large share of all rows. These helpers cut each group
into blocks of the ordering value, scan inside blocks in parallel, and carry
block totals forward with a window over the much smaller block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096


def running_scan(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                 how: str = "sum", block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: the running ``how`` (sum or max) of ``value`` per ``keys``.

    Rows must be unique in ``keys + [order]`` and ``order`` must be an
    integer column. The running value includes the current row. Max ignores
    nulls and is null until the first non-null value.
    """
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    blk = "_blk"
    df = df.withColumn(blk, F.expr(f"`{order}` div {int(block_size)}"))
    inner = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local", agg(value).over(inner))
    blocks = df.groupBy(*keys, blk).agg(agg(value).alias("_bval"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_boff", agg("_bval").over(before)).drop("_bval")
    joined = local.join(offsets, keys + [blk], "inner")
    if how == "sum":
        total = F.coalesce(F.col("_boff"), F.lit(0)) + F.col("_local")
    else:
        total = F.greatest(F.col("_boff"), F.col("_local"))
    return joined.withColumn(out, total).drop(blk, "_local", "_boff")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``.

    With ``salt_col``, each group is first cut into ``salt_buckets`` parts and
    the top ``k`` of every part is kept; the final
    ranking then sees at most ``salt_buckets * k`` rows per group, so a large
    group never lands whole in one task. The result is exact because the
    overall top ``k`` lies in the union of the parts' top ``k``.

    Up to a limit of its own, Spark keeps the top ``k`` of every part within each task
    before it moves rows. A task's rows then form one part of each group, so that it
    moves ``k`` rows of a group and not of each part. For a larger ``k`` all rows move,
    and a hash of ``salt_col`` deals them evenly.
    """
    groups = list(groups)
    if salt_col is not None:
        cut_in_tasks = k <= int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
        salt = F.pmod(F.spark_partition_id() if cut_in_tasks else F.xxhash64(salt_col), F.lit(salt_buckets))
        df = df.withColumn("_salt", salt)
        w_part = Window.partitionBy(*groups, "_salt").orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w_part)).where(F.col("_r") <= k).drop("_r", "_salt")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ordered_runs(df: DataFrame, keys: Sequence[str], order: str, value: str, flag: Column,
                 block_size: int = BLOCK_SIZE) -> DataFrame:
    """Running position, running sum and last flagged position in one pass.

    Adds, per ``keys`` in ``order`` (unique within the keys, integer):
    ``idx`` the 1-based position, ``running_total`` the sum of ``value`` up
    to this row, and ``last_flagged`` the position of the latest row up to
    this one where ``flag`` holds (null before the first). Rows are scanned
    inside blocks of ``order`` in parallel; block totals are carried forward
    over the small block table, so a large group never sits in one task.
    """
    keys = list(keys)
    blk = "_blk"
    df = df.withColumn(blk, F.expr(f"`{order}` div {int(block_size)}")).withColumn("_flag", flag)
    w = Window.partitionBy(*keys, blk).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = (df.withColumn("_li", F.row_number().over(w))
             .withColumn("_ls", F.sum(value).over(upto))
             .withColumn("_lf", F.max(F.when(F.col("_flag"), F.col("_li"))).over(upto)))
    blocks = local.groupBy(*keys, blk).agg(
        F.count(F.lit(1)).alias("_bn"), F.sum(value).alias("_bs"),
        F.max(F.when(F.col("_flag"), F.col("_li"))).alias("_bf"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.withColumn("_on", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
               .withColumn("_os", F.coalesce(F.sum("_bs").over(before), F.lit(0)))
               .withColumn("_gf", F.when(F.col("_bf").isNotNull(), F.col("_on") + F.col("_bf"))))
    offsets = offsets.withColumn("_of", F.max("_gf").over(before)).select(*keys, blk, "_on", "_os", "_of")
    joined = local.join(offsets, keys + [blk], "inner")
    return (joined
            .withColumn("idx", (F.col("_on") + F.col("_li")).cast("long"))
            .withColumn("running_total", (F.col("_os") + F.col("_ls")).cast("long"))
            .withColumn("last_flagged", F.coalesce(F.col("_on") + F.col("_lf"), F.col("_of")).cast("long"))
            .drop(blk, "_flag", "_li", "_ls", "_lf", "_on", "_os", "_of"))


def row_positions(df: DataFrame, keys: Sequence[str], order: str, out: str = "position", total: str = "n",
                  block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add each row's 1-based position per ``keys`` and the number of rows of its group.

    Rows with equal ``order``, an integer column without nulls, take
    neighbouring positions in any order. They are ranked inside blocks of
    ``order``, whose sizes are carried forward, so a large group never sits in
    one task.
    """
    keys, blk = list(keys), "_blk"
    df = df.withColumn(blk, F.expr(f"`{order}` div {int(block_size)}"))
    sizes = df.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(*keys)
    before = group.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, blk, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                           F.sum("_size").over(group).alias(total))
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys, blk).orderBy(order)))
    return (ranked.join(offsets, keys + [blk]).withColumn(out, F.col("_before") + F.col("_rank"))
            .drop(blk, "_rank", "_before"))


def equal_runs(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "run",
               block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``, which is equal for neighbouring rows of equal ``value`` and differs between runs of one value.

    ``value`` is 1 or -1; rows with another value, not null, stand between runs and are left out.
    A row's run is named by the last row before it with another value. Rows must be
    unique in ``keys + [order]``, with an integer ``order``; scans are blocked by it.
    """
    for sign in (1, -1):
        df = df.withColumn("_other", F.when(F.col(value) != sign, F.col(order)))
        df = running_scan(df, keys, order, "_other", f"_before{sign}", how="max", block_size=block_size)
    run = F.when(F.col(value) == 1, F.col("_before1")).otherwise(F.col("_before-1"))
    return df.where(F.abs(value) == 1).withColumn(out, run).drop("_other", "_before1", "_before-1")
