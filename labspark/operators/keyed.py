"""Table primitives: latest row per key, keyed updates, upserts, deletes and id assignment.

The back office keeps every table as a mutable row store where "latest" means "highest id"
and a batch of changes must equal applying them one by one in arrival (``seq``) order. On
Spark each primitive returns the next snapshot as a new DataFrame:

* the last change per key is a ``max_by`` aggregate, which combines map-side before the
  shuffle, so a key holding a third of all rows never lands whole in one task;
* a change is applied with a matched flag and ``when(matched, new).otherwise(old)`` so that a
  NULL in a change overwrites, while an unknown key changes nothing and adds no row;
* new ids continue above the table's high-water mark with no gaps (``assign_ids``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labspark.session import materialize


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_col: str = "id",
    columns: Sequence[str] | None = None,
    *,
    pick: str = "max",
) -> DataFrame:
    """One row per key: the row with the highest (``pick='max'``) or lowest ``order_col``.

    ``order_col`` must be unique within a key (ids are). NULL keys form one group. The
    aggregate is partial, so each map task reduces its rows per key before the shuffle.
    """
    keys = _cols(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    if order_col not in cols:
        cols = [order_col, *cols]
    agg = F.max_by if pick == "max" else F.min_by
    return (
        df.groupBy(*keys)
        .agg(agg(F.struct(*cols), F.col(order_col)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
    )


def high_water_mark(table: DataFrame, id_col: str = "id") -> Column:
    """The table's largest id as a scalar subquery column, 0 for an empty table.

    Deleted top rows are not remembered here; pass an explicit mark where that matters.
    """
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def _range_number(rows: DataFrame, column: str, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a row lies in when the column's values are cut at their quantiles; NULLs come last."""
    kind = rows.schema[column].dataType.typeName()
    value = F.col(column).cast("timestamp") if kind.startswith(("date", "timestamp")) else F.col(column)
    value = value.cast("double")
    cuts = rows.agg(F.percentile_approx(value, [i / parts for i in range(1, parts)] or [0.5], max(10_000, 20 * parts))).first()[0]
    cuts = sorted(set(cuts or []))

    def place(low: int, high: int) -> Column:
        """How many of the cuts ``low`` to ``high`` - 1, and of those before, the value reaches."""
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < cuts[middle], place(low, middle)).otherwise(place(middle + 1, high))

    return F.when(value.isNull(), F.lit(len(cuts) + 1)).otherwise(place(0, len(cuts))).cast("long")


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str],
    last_id: Column | int = 0,
    id_col: str = "id",
    num_buckets: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Number ``rows`` ``last_id + 1, last_id + 2, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be a total order (end it with a unique column) and begin with a number, date
    or time; NULLs come last. Rows are dealt into ranges of that first column with about as many rows each and numbered inside
    each; a range starts after the counts of those before it, a table with one row per range that is
    broadcast. Ranges depend on values alone, so counts and rows agree however often either is computed. The
    rows are computed three times (cuts, counts, numbers): write them first if that is dear. With ``only``, rows that don't meet it get a NULL id.
    """
    parts = num_buckets or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = F.lit(1) if only is None else F.coalesce(only, F.lit(False)).cast("int")
    dealt = rows.withColumns({"_range": _range_number(rows, order_by[0], parts), "_counted": counted})
    sizes = dealt.groupBy("_range").agg(F.sum("_counted").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")
    starts = sizes.select("_range", before.alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*(F.asc_nulls_last(c) for c in order_by))
    place = F.sum("_counted").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    base = last_id if isinstance(last_id, Column) else F.lit(last_id)
    numbered = dealt.withColumn("_place", place).join(F.broadcast(starts), "_range").withColumn(
        id_col, F.when(F.col("_counted") == 1, base + F.col("_start") + F.col("_place")).cast("long")
    )
    return numbered.select(id_col, *(c for c in rows.columns if c != id_col))


def renumbering(table: DataFrame, last_id: Column | int = 0, most_blocks: int = 16_384) -> DataFrame:
    """New ids for the rows of ``table``: ``last_id + 1, last_id + 2, ...`` in the order of the old ones; see ``with_new_id``.

    Ids are handed out one after another, so a bit for each of a block of 32,768 says which exist, and a new id is the number of bits up
    to the old one. Such blocks are small enough to broadcast, and the rows that name an id needn't be shuffled. Where ids lie in more than
    ``most_blocks`` blocks (4 kB each) or repeat, the result is a row per id instead.
    """
    ids = table.select("id").filter(F.col("id").isNotNull())
    blocks = ids.groupBy(F.shiftright("id", 15).alias("_block"))
    if blocks.count().count() <= most_blocks:
        held = blocks.agg(F.bitmap_construct_agg(F.col("id").bitwiseAND(F.lit(32_767))).alias("_held"), F.count(F.lit(1)).alias("_n"))
        before = (last_id if isinstance(last_id, Column) else F.lit(last_id)) + F.sum("_n").over(Window.orderBy("_block")) - F.col("_n")
        found = materialize(held.withColumn("_before", before), "new-ids")
        if found.filter(F.bitmap_count("_held") != F.col("_n")).isEmpty():
            piece = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_piece"))  # 512 ids each, so that few bits are counted per row
            return piece.select(
                (64 * F.col("_block") + F.col("_piece")).alias("_block"),
                F.substring("_held", 64 * F.col("_piece") + 1, F.lit(64)).alias("_held"),
                (F.col("_before") + F.bitmap_count(F.substring("_held", F.lit(1), 64 * F.col("_piece")))).alias("_before"),
            ).filter(F.bitmap_count("_held") > 0)
    return materialize(assign_ids(ids.select(F.col("id").alias("_old")), ["_old"], last_id), "new-ids")


def with_new_id(rows: DataFrame, column: str, numbers: DataFrame, new_column: str, how: str = "left") -> DataFrame:
    """Add ``new_column``: the new id, by ``renumbering``, of the row that ``column`` names; NULL if there is none.

    For the renumbered table's own ids, ``how`` can be ``inner``; this leaves out rows without an id.
    """
    if "_held" not in numbers.columns:
        found = numbers.select(F.col("_old").alias("_named"), F.col("id").alias(new_column))
        return rows.join(found, F.col(column) == F.col("_named"), how).drop("_named")
    place = F.col(column).bitwiseAND(F.lit(511)).cast("int")
    byte, bit = F.shiftright(place, 3), place.bitwiseAND(F.lit(7))
    last = F.conv(F.hex(F.substring("_held", byte + 1, F.lit(1))), 16, 10).cast("int")
    upto = F.bitmap_count(F.substring("_held", F.lit(1), byte)) + F.bit_count(last.bitwiseAND(F.call_function("shiftleft", F.lit(2), bit) - 1))
    joined = rows.join(F.broadcast(numbers), F.shiftright(column, 9) == F.col("_block"), how)
    return joined.withColumn(new_column, F.when(F.getbit(last, bit) == 1, F.col("_before") + upto)).drop(*numbers.columns)


def apply_keyed_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    set_columns: Mapping[str, str] | Iterable[str],
    seq_col: str = "seq",
    change_key: str | None = None,
) -> DataFrame:
    """Apply a batch of changes as if one by one in ``seq`` order.

    ``changes`` holds ``change_key`` (default ``key``), ``seq`` and the new values; the
    mapping gives, per table column, the change column carrying its value. Per key the
    highest-seq change wins and its NULLs overwrite; keys matching no row do nothing; no row
    is added or removed, and every other column is kept.
    """
    mapping = (
        dict(set_columns) if isinstance(set_columns, Mapping) else {c: c for c in set_columns}
    )
    ck = change_key or key
    last = (
        changes.filter(F.col(ck).isNotNull())
        .groupBy(F.col(ck).alias("_key"))
        .agg(
            F.max_by(
                F.struct(*[F.col(src).alias(f"_new_{dst}") for dst, src in mapping.items()]),
                F.col(seq_col),
            ).alias("_chg")
        )
        .select("_key", "_chg.*", F.lit(True).alias("_matched"))
    )
    joined = table.join(last, table[key] == last["_key"], "left")
    out = []
    for c in table.columns:
        if c in mapping:
            out.append(
                F.when(F.col("_matched"), F.col(f"_new_{c}"))
                .otherwise(table[c])
                .cast(table.schema[c].dataType)
                .alias(c)
            )
        else:
            out.append(table[c])
    return joined.select(*out)


def delete_rows(table: DataFrame, ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Hard delete by id with no cascade; unknown or NULL ids delete nothing."""
    keys = ids.select(F.col(ids.columns[0]).alias("_del_id")).filter(F.col("_del_id").isNotNull())
    return table.join(keys, table[id_col] == keys["_del_id"], "left_anti")


def insert_if_absent(
    table: DataFrame,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    last_id: Column | int | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Rows whose ``key`` is not present yet, each new key once (the first in ``order_by``).

    Returns only the inserted rows, numbered above ``last_id`` (the table's high-water mark
    by default). NULL keys never collide: every such row is inserted.
    """
    first_cols = [c for c in rows.columns if c != key]
    non_null = rows.filter(F.col(key).isNotNull())
    order_struct = F.struct(*order_by)
    firsts = (
        non_null.groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in first_cols]), order_struct).alias("_r"))
        .select(key, "_r.*")
    )
    present = table.select(F.col(key).alias("_present")).filter(F.col("_present").isNotNull())
    fresh = firsts.join(present, firsts[key] == present["_present"], "left_anti")
    candidates = fresh.unionByName(rows.filter(F.col(key).isNull()))
    mark = high_water_mark(table, id_col) if last_id is None else last_id
    return assign_ids(candidates, order_by, mark, id_col)


def _dealt_groups(df: DataFrame, keys: list[str], order_col: str, num_buckets: int | None, largest_group: int) -> DataFrame:
    """Adds ``_large``, true in groups of more than ``largest_group`` rows, and the ``_range`` of ``order_col`` a row of these lies in; 0 in others."""
    parts = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > largest_group)
    marked = df.join(F.broadcast(large.select(*keys, F.lit(True).alias("_large"))), keys, "left")
    return marked.withColumn("_range", F.when(F.col("_large"), _range_number(df, order_col, parts)).otherwise(F.lit(0)))


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str | Sequence[str],
    rank_col: str = "step",
    num_buckets: int | None = None,
    largest_group: int = 100_000,
    only: Column | None = None,
) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... by ``order_by`` within each group, without group skew.

    Groups of more than ``largest_group`` rows are cut into ranges of the first order column that are ranked side by
    side; each range goes on where the one before it ended. Only such groups are in the tables that are
    broadcast, at most one in ``largest_group`` rows. The first order column must be a number or time (NULLs come last),
    all together unique within a group, and group keys must be non-NULL. With ``only``, just the rows that meet it are
    counted, and every row gets the count up to and including itself.
    """
    keys, order = list(group_cols), [F.asc_nulls_last(c) for c in _cols(order_by)]
    counted = F.lit(1) if only is None else F.coalesce(only, F.lit(False)).cast("int")
    dealt = _dealt_groups(df, keys, _cols(order_by)[0], num_buckets, largest_group).withColumn("_counted", counted)
    sizes = dealt.filter("_large").groupBy(*keys, "_range").agg(F.sum("_counted").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
    starts = sizes.select(*keys, "_range", before.alias("_start"))
    inside = Window.partitionBy(*keys, "_range").orderBy(*order)
    place = F.row_number().over(inside) if only is None else F.sum("_counted").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranked = dealt.withColumn("_place", place).join(F.broadcast(starts), [*keys, "_range"], "left")
    return ranked.select(*df.columns, (F.coalesce("_start", F.lit(0)) + F.col("_place")).cast("int").alias(rank_col))


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    num_buckets: int | None = None,
    largest_group: int = 100_000,
) -> DataFrame:
    """Add ``previous_<column>``: the values of the row before this one by ``order_col`` in its group, NULL for the first.

    Large groups are cut into ranges as in ``rank_within_group``, on the same conditions; the first row of a range gets the last one of the
    range before.
    """
    keys = list(group_cols)
    dealt = _dealt_groups(df, keys, order_col, num_buckets, largest_group)
    values = F.struct(*columns)
    ends = dealt.filter("_large").groupBy(*keys, "_range").agg(F.max_by(values, F.col(order_col)).alias("_end"))
    carried = ends.select(*keys, "_range", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_range")).alias("_carried"))
    own = F.lag(values).over(Window.partitionBy(*keys, "_range").orderBy(order_col))
    found = dealt.withColumn("_own", own).join(F.broadcast(carried), [*keys, "_range"], "left").withColumn("_previous", F.coalesce("_own", "_carried"))
    return found.select(*df.columns, *(F.col("_previous")[c].alias(f"previous_{c}") for c in columns))
