"""Global order without a single-partition window.

``Window.orderBy`` with no partition columns moves every row into one task.
Here a global sort range-partitions the rows instead; each row gets its
position inside its sorted partition, the partitions' row counts (one small
row per partition) give running offsets, and offset plus local position is the
global position.  The sorted rows are checkpointed to reliable storage first,
so the positions stay fixed if a task or an executor is lost and recomputed.

Ranks follow from positions: a competition rank is one plus the position of
the first row with the same value, relative to the first row of its group.
Those firsts come from small aggregations (partially aggregated map-side) that
are joined back, so a hot group or a value shared by a third of all rows never
lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 0-based, gap-free position (bigint) of each row in ``order``.

    ``order`` should be a total order (ties broken by unique columns) so that
    the numbering is deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per sorted partition: bounded by the partition count, so it is
    # safe both to number these in one task and to broadcast them.
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"),
    )
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + local)
        .drop("_mid", "_part", "_off")
    )


def number_chunks(df: DataFrame, chunk: Sequence[str], order: Column, name: str,
                  restart: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based, gap-free position (bigint) to rows that come in ordered chunks.

    Rows are ordered by the ``chunk`` columns, none of them null, then by
    ``order``; numbering restarts with each value of ``restart``.  A chunk is
    numbered in one task, so callers bound its size.  Nothing is sorted
    globally: the chunks' row counts give the offsets.
    """
    sizes = df.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*restart).orderBy(*[c for c in chunk if c not in restart])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*chunk).orderBy(order)) - 1
    return (df.withColumn("_local", local).join(offsets, list(chunk))
            .withColumn(name, F.col("_off") + F.col("_local")).drop("_off", "_local"))


def rank_by(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    rank_col: str = "rank",
    position_col: str | None = None,
    index_col: str | None = None,
) -> DataFrame:
    """Competition rank of ``value`` (highest first, nulls last) within groups.

    rank is 1 plus the number of rows of the group with a strictly greater
    value; ties share a rank and leave a gap; null values share the rank after
    all non-null ones.  Optional outputs: a gap-free 1-based position within
    the group (ties ordered by ``tiebreak``) and a 0-based index over the whole
    table in (group, rank, tiebreak) order.
    """
    order = ([F.col(c).asc() for c in partition_by] + [F.col(value).desc_nulls_last()]
             + [F.col(c).asc() for c in tiebreak])
    positioned = with_position(df, order, "_pos")

    value_keys = [F.col(c).alias(f"_vk{i}") for i, c in enumerate(partition_by)] + [F.col(value).alias("_vv")]
    value_first = positioned.groupBy(*value_keys).agg(F.min("_pos").alias("_v0"))
    cond = [positioned[c].eqNullSafe(value_first[f"_vk{i}"]) for i, c in enumerate(partition_by)]
    cond.append(positioned[value].eqNullSafe(value_first["_vv"]))
    out = positioned.join(value_first, cond).drop(*[f"_vk{i}" for i in range(len(partition_by))], "_vv")

    if partition_by:
        group_keys = [F.col(c).alias(f"_gk{i}") for i, c in enumerate(partition_by)]
        group_first = out.groupBy(*group_keys).agg(F.min("_pos").alias("_g0"))
        gcond = [out[c].eqNullSafe(group_first[f"_gk{i}"]) for i, c in enumerate(partition_by)]
        out = out.join(group_first, gcond).drop(*[f"_gk{i}" for i in range(len(partition_by))])
    else:
        out = out.withColumn("_g0", F.lit(0).cast("long"))

    out = out.withColumn(rank_col, (F.col("_v0") - F.col("_g0") + 1).cast("int"))
    if position_col:
        out = out.withColumn(position_col, (F.col("_pos") - F.col("_g0") + 1).cast("int"))
    if index_col:
        out = out.withColumn(index_col, F.col("_pos").cast("int"))
    return out.drop("_pos", "_v0", "_g0")


def with_index(df: DataFrame, order: Sequence[Column], name: str = "idx", as_type: str = "long") -> DataFrame:
    """A contiguous 0-based index in ``order`` (see :func:`with_position`)."""
    out = with_position(df, order, "_idx")
    return out.withColumn(name, F.col("_idx").cast(as_type)).drop("_idx")
