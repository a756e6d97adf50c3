"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A window partitioned by ``device_id`` alone sends every row of a device to one task, so a
device holding a third of all lines would run a third of the job in one task. These scans
partition by ``(key, bucket)`` instead, where the bucket is a coarse range of the order
column (a seq range or a time slice), and carry each bucket's result into the next:

1. the rows are shuffled once by ``(key, bucket)`` and sorted by the order; repeated
   copies of a row are dropped in that same pass, so de-duplication costs no shuffle;
2. each scan (running max, previous row) runs inside its bucket;
3. the same input is aggregated per bucket with order-free aggregates (max, last row by
   ``max_by``) that copies cannot change; these are combined map-side, so this branch
   shuffles one row per bucket and task, never the rows themselves;
4. the per-bucket values are scanned across the buckets of each key (a small table) and
   joined back on ``(key, bucket)``; the large side keeps its partitioning.

The results equal a plain window over the key, for every bucket width; the width only
bounds how many rows one window partition holds.

Groups of consecutive rows (runs, sessions, alerts) are found by marking the row that
starts each group and taking the running max of the start's order key: every row then
carries the key of the group it belongs to, and an ordinary grouping finishes the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seq values per bucket. Seqs are distinct within a device after de-duplication, so a
# bucket never holds more rows than this.
SEQ_BUCKET_WIDTH = 1 << 16

# Seconds of capture time per bucket for scans ordered by time.
TIME_BUCKET_SECONDS = 600


def seq_bucket(seq: Column | str, width: int = SEQ_BUCKET_WIDTH) -> Column:
    """Bucket of a seq value: consecutive ranges of ``width`` seqs."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(width)).cast("bigint")


def time_bucket(ts: Column | str, seconds: int = TIME_BUCKET_SECONDS) -> Column:
    """Bucket of a timestamp: consecutive slices of ``seconds``, aligned to the epoch."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(seconds * 1_000_000)).cast("bigint")


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _value(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def ordered_scan(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 *, distinct_on: Sequence[str] | None = None,
                 running_max: Mapping[str, str | Column] | None = None,
                 running_max_before: Mapping[str, str | Column] | None = None,
                 previous: Sequence[str] | None = None, prefix: str = "prev_",
                 null_safe_keys: bool = False) -> DataFrame:
    """Scan the rows of each key in ``order`` and add running results as columns.

    - ``distinct_on``: drop rows repeating these columns within the key (identical
      copies; they sort next to each other under ``order``).
    - ``running_max``: ``{out: value}``, max of value over rows up to and including this one.
    - ``running_max_before``: the same over strictly earlier rows.
    - ``previous``: columns whose value on the previous row is added as ``prefix + col``.

    NULL values are ignored by the maxima. ``bucket`` must be a column of ``df`` that is
    non-decreasing in ``order`` within a key. Values may be structs (compared field by
    field).
    """
    running_max = dict(running_max or {})
    running_max_before = dict(running_max_before or {})
    previous = list(previous or [])
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    base = df
    if distinct_on:
        row = F.struct(*[F.col(c) for c in distinct_on])
        base = (base.withColumn("_same_as_prev", F.coalesce(F.lag(row).over(w) == row,
                                                            F.lit(False)))
                .where(~F.col("_same_as_prev")).drop("_same_as_prev"))

    local, per_bucket, carry, final = [], [], [], []
    for i, (out, v) in enumerate(running_max.items()):
        local.append(F.max(_value(v)).over(upto).alias(f"_lmax{i}"))
        per_bucket.append(F.max(_value(v)).alias(f"_bmax{i}"))
        carry.append((F.max(f"_bmax{i}"), f"_cmax{i}"))
        final.append(F.greatest(f"_lmax{i}", f"_cmax{i}").alias(out))
    for i, (out, v) in enumerate(running_max_before.items()):
        local.append(F.max(_value(v)).over(before).alias(f"_lmaxb{i}"))
        per_bucket.append(F.max(_value(v)).alias(f"_bmaxb{i}"))
        carry.append((F.max(f"_bmaxb{i}"), f"_cmaxb{i}"))
        final.append(F.greatest(f"_lmaxb{i}", f"_cmaxb{i}").alias(out))
    if previous:
        row = F.struct(*[F.col(c) for c in previous])
        local.append(F.lag(row).over(w).alias("_lprev"))
        per_bucket.append(F.max_by(row, F.struct(*_cols(order))).alias("_blast"))

    local_df = base.select("*", *local)
    # Order-free, copy-insensitive aggregates straight from the input: combined map-side.
    buckets = df.groupBy(*keys, bucket).agg(*per_bucket)
    across = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry_cols = [fn.over(across).alias(name) for fn, name in carry]
    if previous:
        carry_cols.append(F.lag("_blast").over(Window.partitionBy(*keys).orderBy(bucket))
                          .alias("_cprev"))
    carry_df = buckets.select(*keys, bucket, *carry_cols)

    if null_safe_keys:
        names = [*keys, bucket]
        renamed = carry_df.select(
            *[F.col(n).alias(f"_ck{i}") for i, n in enumerate(names)],
            *[c for c in carry_df.columns if c not in names])
        cond = [local_df[n].eqNullSafe(renamed[f"_ck{i}"]) for i, n in enumerate(names)]
        joined = (local_df.join(renamed, cond, "left")
                  .drop(*[f"_ck{i}" for i in range(len(names))]))
    else:
        joined = local_df.join(carry_df, [*keys, bucket], "left")

    if previous:
        prev = F.coalesce("_lprev", "_cprev")
        final += [prev[c].alias(prefix + c) for c in previous]
    helper = [c for c in joined.columns
              if c.startswith(("_lmax", "_cmax", "_lprev", "_cprev"))]
    return joined.select(*[c for c in joined.columns if c not in helper], *final)


def running_max(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                value: str | Column, out: str, include_current: bool = True,
                distinct_on: Sequence[str] | None = None,
                null_safe_keys: bool = False) -> DataFrame:
    """Add ``out``: the max of ``value`` over the key's rows up to this row (or before it)."""
    if include_current:
        return ordered_scan(df, keys, bucket, order, distinct_on=distinct_on,
                            running_max={out: value}, null_safe_keys=null_safe_keys)
    return ordered_scan(df, keys, bucket, order, distinct_on=distinct_on,
                        running_max_before={out: value}, null_safe_keys=null_safe_keys)


def previous_row(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 fields: Sequence[str], prefix: str = "prev_",
                 distinct_on: Sequence[str] | None = None,
                 null_safe_keys: bool = False) -> DataFrame:
    """Add ``prefix + f`` for each field: its value on the previous row of the same key."""
    return ordered_scan(df, keys, bucket, order, distinct_on=distinct_on, previous=fields,
                        prefix=prefix, null_safe_keys=null_safe_keys)


def group_start(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                starts: Column | str, out: str, distinct_on: Sequence[str] | None = None,
                null_safe_keys: bool = False) -> DataFrame:
    """Add ``out``: the order key (a struct of ``order``) of the latest row at or before
    this one where ``starts`` holds; NULL before the key's first start.

    Rows sharing ``(keys, out)`` form one group of consecutive rows.
    """
    key = F.struct(*[F.col(c) for c in order])
    return ordered_scan(df, keys, bucket, order, distinct_on=distinct_on,
                        running_max={out: F.when(_value(starts), key)},
                        null_safe_keys=null_safe_keys)


def running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one. Every row counts, copies too."""
    w = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.groupBy(*keys, bucket).agg(F.sum(value).alias("_sum"))
             .select(*keys, bucket, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_carry")))
    return (df.withColumn("_local", F.sum(value).over(w)).join(carry, [*keys, bucket])
            .withColumn(out, F.col("_local") + F.col("_carry")).drop("_local", "_carry"))


def joined_runs(rows: DataFrame, key: str, gap_us: int,
                totals: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Runs of each key's rows in which every row starts at most ``gap_us`` microseconds
    after the rows before it end.

    Rows span ``first_at`` to ``last_at`` and may be runs themselves: runs of single
    micro-batches join into those of the whole stream, in whatever order rows arrived.
    ``totals`` names an aggregate for each further column. A first pass joins within
    slices of time, so a busy key is spread over many tasks.
    """
    span = F.unix_micros("last_at") - F.unix_micros("first_at") + gap_us
    window = F.session_window("first_at", F.concat(span.cast("string"), F.lit(" microseconds")))
    values = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
              *[total(c).alias(c) for c, total in totals.items()]]
    sliced = rows.withColumn("slice", time_bucket("first_at"))
    return (sliced.groupBy(key, "slice", window).agg(*values).drop("slice", "session_window")
            .groupBy(key, window).agg(*values).drop("session_window"))
