"""Keep one row per key, re-key duplicates and number rows in a total order.

All of these are written to survive a key that holds a large share of the
rows: the choice of the surviving row is an aggregate (partially combined on
the map side before the shuffle), exact copies are collapsed to one row with
a count before anything is joined, and no step depends on the physical
order or position of rows, so recomputing a lost partition gives the same
result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.joins import spread

COPIES = "_copies"

#: Repeated keys that are sent to all executors; with more of them, the rows move to the keys.
BROADCAST_KEYS = 2_000_000


def _sortable(df: DataFrame, name: str, ascending: bool) -> Column:
    """A column whose ascending order is the requested order of ``name``."""
    col = F.col(name)
    if ascending:
        return col
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return -_local_micros(col)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"descending order on {dtype} is not supported for {name}")


def _local_micros(col: Column) -> Column:
    """Microseconds since 1970 of a local time, from its own fields.

    Built from the date and the time of day, so the result does not depend
    on the session time zone (a conversion to an instant would move times
    in a daylight-saving gap by an hour and break their order).
    """
    seconds = F.hour(col) * 3600 + F.minute(col) * 60
    return (F.unix_date(F.to_date(col)).cast("long") * 86_400_000_000
            + seconds.cast("long") * 1_000_000
            + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """One row per key: the first row in ``order`` (a list of ``(column, ascending)``).

    The survivor is the minimum of a struct of the order columns followed by
    the other columns, so rows that tie on ``order`` are decided by their
    remaining values and the result is fully determined.  NULLs sort first.
    """
    others = [c for c in df.columns if c not in keys]
    ranking = F.struct(*[_sortable(df, c, asc).alias(f"_o{i}") for i, (c, asc) in enumerate(order)],
                       *[F.col(c) for c in others])
    return (df.groupBy(*keys).agg(F.min(ranking).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])
            .select(*df.columns))


def tag_first_copies(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Distinct rows with their number of copies and whether they are the first of their key.

    Rows are collapsed to distinct rows with a ``_copies`` count, and the
    first ``order`` value of each key is an aggregate over those; the
    distinct row equal to it on ``order`` gets ``_first`` true.  NULL is a
    key like any other.  Rows that tie on ``key`` and ``order`` must be
    identical.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    winners = (distinct.groupBy(F.col(key).alias("_key"))
               .agg(F.min(F.struct(*[F.col(c).alias(c) for c in order])).alias("_w")))
    same = F.struct(*[F.col(c).alias(c) for c in order]).eqNullSafe(F.col("_w"))
    return (distinct.join(winners, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_first", same).drop("_key", "_w"))


# Copies that one generator call writes out.
COPIES_PER_CALL = 1 << 16


def expand_copies(df: DataFrame, index: str | None = None, per_call: int = COPIES_PER_CALL) -> DataFrame:
    """Turn distinct rows with a ``_copies`` count back into that many rows.

    A row's copies are dealt out in stretches of at most ``per_call``, which
    are spread over tasks before they are written out, so no call and no task
    grows with the number of copies.  With ``index`` the copies are numbered
    1..n in that column, which lets a later sort split identical rows too.
    """
    number = index or "_i"
    before = F.col("_stretch") * per_call
    stretches = (df.withColumn("_stretch", F.explode(F.sequence(
                     F.lit(0).cast("long"), F.floor((F.col(COPIES) - 1) / per_call).cast("long"))))
                 .repartition("_stretch", *[c for c in df.columns if c != COPIES]))
    out = stretches.withColumn(number, F.explode(F.sequence(before + 1, F.least(before + per_call, F.col(COPIES)))))
    return out.drop("_stretch", COPIES, *([] if index else ["_i"]))


def repeated_keys(df: DataFrame, key: str, rows: int) -> DataFrame:
    """(_repeated): the keys that more than one of the about ``rows`` rows has, stored once.

    Only the keys are shuffled, in parts of bounded size.  Where few keys
    repeat, joins with them leave the rows of ``df`` in place.
    """
    keys = (spread(df.select(F.col(key).alias("_repeated")), rows, "_repeated")
            .groupBy("_repeated").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_repeated")
            .checkpoint(eager=True))
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def rekey_duplicates(df: DataFrame, key: str, order: Sequence[tuple[str, bool]],
                     unique: bool = False, max_key=None, rows: int | None = None) -> DataFrame:
    """Give every row but the first of each key a new key above the maximum.

    The first row of a key (by ``order``, all ascending) keeps it.  With
    ``unique=False`` all other rows share the single key ``max + 1``; with
    ``unique=True`` they get ``max + 1, max + 2, ...`` in the order of
    (key, order columns).  NULL is a key like any other.

    One count per key finds the repeated ones; only their rows are compared
    with each other, all others pass through as they are.  A caller that knows
    the largest key and about how many rows there are saves a pass over ``df``.
    """
    if any(not asc for _, asc in order):
        raise ValueError("rekey_duplicates orders ascending only")
    cols = df.columns
    top = max_key
    if top is None or rows is None:
        largest, rows = df.agg(F.max(key), F.count(F.lit(1))).first()
        top = max_key if max_key is not None else largest or 0
    key_type = df.schema[key].dataType
    repeated = repeated_keys(df, key, rows)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    single = df.join(repeated, same, "left_anti")
    copies = expand_copies(tag_first_copies(df.join(repeated, same, "left_semi"), key, [c for c, _ in order]), "_copy")
    keeps = F.col("_first") & (F.col("_copy") == 1)
    if not unique:
        return single.unionByName(copies.withColumn(
            key, F.when(keeps, F.col(key)).otherwise(F.lit(top + 1).cast(key_type))).select(*cols))
    numbered = sequence_by(copies.where(~keeps), [(key, True), *order, ("_copy", True)], "_seq")
    moved = numbered.withColumn(key, (F.lit(top) + F.col("_seq")).cast(key_type)).select(*cols)
    return single.unionByName(copies.where(keeps).select(*cols)).unionByName(moved)


def sequence_by(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "seq") -> DataFrame:
    """Number rows 1..n in a total order without a single-partition window.

    Rows are range-partitioned and sorted, each row takes its position within
    its partition from ``monotonically_increasing_id`` (partition index in the
    high bits, position in the low 33 bits), and a per-partition offset comes
    from a table with one row per partition (its size is bounded by the
    partition count, so it is broadcast).  The numbered rows are checkpointed
    to the shared checkpoint folder so that recomputation cannot shift them.
    """
    keys = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
             .withColumn("_mid", F.monotonically_increasing_id())
             .withColumn("_part", F.shiftright("_mid", 33))
             .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(_ordered_frame("_part")) - F.col("_n")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
            .drop("_mid", "_part", "_pos", "_offset"))


def _ordered_frame(col: str):
    from pyspark.sql import Window
    return Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
