"""Cleaning the work log: from raw list items to validated work entries.

Raw items are text. Cleaning parses the clock-in and clock-out times, the
quantity and the order barcode, then keeps two kinds of item:

* closed entries with a duration of at most ``max_hours``, a quantity that is
  NULL or at most ``max_quantity`` and an order number of at most
  ``max_id_length`` characters (the duration then loses one hour when the
  entry spans the lunch break), and
* open entries, still clocked in: no quantity and no clock-out yet.

Everything else is rejected with a reason (:func:`work_log_rejects`). All of it
is a single projection and filter over the items, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorline.functions.parsing import (
    numeric_text,
    parse_day_first_timestamp,
    parse_utc_instant,
    seconds_of_day,
)
from floorline.functions.text import clean_order_barcode
from floorline.sources.worklog import LIST_FIELDS

CLEAN_COLUMNS = ("order_id", "quantity", "started_at", "ended_at", "hours", "item_id",
                 "modified", "created")

LUNCH_START = 12 * 3600
LUNCH_END = 13 * 3600


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name."""
    return df.toDF(*[name.upper() for name in df.columns])


def _col(df: DataFrame, name: str) -> Column:
    """A list field by name in any case."""
    for column in df.columns:
        if column.upper() == name.upper():
            return df[column]
    raise KeyError(name)


def revision_order(df: DataFrame) -> Column:
    """The order in which revisions of one item win.

    The greatest ``Modified`` wins; at the same second a revision with a
    clock-out date beats one without; remaining ties go to the greatest tuple
    of the twelve field values, compared as text in field order with NULL
    lowest. The order is total, so the winner never depends on arrival order,
    batch boundaries or repeated pages.
    """
    return F.struct(
        parse_utc_instant(_col(df, "Modified")).alias("modified_at"),
        _col(df, "DataSaida").isNotNull().alias("has_end"),
        *[_col(df, name).alias(f"f_{i:02d}") for i, name in enumerate(LIST_FIELDS)],
    )


def latest_revision(items: DataFrame, gather: str | None = None) -> DataFrame:
    """One raw revision per item ``ID``: the winner of :func:`revision_order`.

    The rank itself carries the twelve field values, so the winner's rank is
    the winning row. Item IDs are nearly unique (a few revisions each), so a
    map-side partial maximum would shrink nothing and only sort every input
    row before the shuffle; the rows are shuffled by ID first and reduced
    once, in parallel, after it.

    ``gather`` is an SQL expression on the ID with few values. The same shuffle
    then brings rows of one value to few tasks, ready to be stored by it.
    """
    near = []
    if gather:
        shares = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8 + 1
        items = items.withColumns({"_gather": F.expr(gather), "_share": F.pmod(F.xxhash64(_col(items, "ID")), F.lit(shares))})
        near = ["_gather", "_share"]
    items = items.repartition(*(near or [_col(items, "ID")]))
    ranked = items.select(*near, _col(items, "ID").alias("_key"), revision_order(items).alias("_rank"))
    best = ranked.groupBy(*near, "_key").agg(F.max("_rank").alias("_best"))
    return best.select(*[F.col("_best")[f"f_{i:02d}"].alias(n) for i, n in enumerate(LIST_FIELDS)])


def high_water_mark(items: DataFrame) -> DataFrame:
    """One row, ``mark``: the greatest ``Modified`` instant, NULL when there are no items."""
    return items.agg(F.max(parse_utc_instant(_col(items, "Modified"))).alias("mark"))


def filter_modified_since(items: DataFrame, since, inclusive: bool = False) -> DataFrame:
    """Keep revisions modified after ``since`` (at or after with ``inclusive``).

    ``since`` is a timestamp literal or Column; None keeps everything.
    """
    if since is None:
        return items
    modified = parse_utc_instant(_col(items, "Modified"))
    bound = since if isinstance(since, Column) else F.lit(since)
    return items.where(modified >= bound if inclusive else modified > bound)


def _evaluated_once(df: DataFrame) -> DataFrame:
    """Keep the computed columns of ``df`` computed once per row.

    A filter on parsed columns would otherwise be pushed below the projection
    that parses them, with every reference replaced by the whole parsing
    expression, so each timestamp would be parsed several times per row. A
    one-element generator is a boundary that filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_items(items: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of raw items: the parsed fields next to the verbatim ones and the columns ``also``."""
    started = parse_day_first_timestamp(_col(items, "Data"), _col(items, "Hora"))
    ended = parse_day_first_timestamp(_col(items, "DataSaida"), _col(items, "HoraSaida"))
    verbatim = [n for n in LIST_FIELDS if n not in ("Modified", "Created")]
    typed = items.select(
        *[_col(items, n).alias(n) for n in verbatim],
        clean_order_barcode(_col(items, "OrdemProducao")).alias("order_id"),
        numeric_text(_col(items, "Quantidade")).alias("quantity"),
        started.alias("started_at"),
        ended.alias("ended_at"),
        _col(items, "ID").try_cast("bigint").alias("item_id"),
        parse_utc_instant(_col(items, "Modified")).alias("modified"),
        _col(items, "Created").alias("created"),
        *also,
    ).withColumn("elapsed_seconds", F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")))
    return _evaluated_once(typed)


def _closed_valid(max_hours: float, max_quantity: float, max_id_length: int) -> Column:
    return (F.col("elapsed_seconds").isNotNull()
            & (F.col("elapsed_seconds") <= F.lit(max_hours * 3600))
            & (F.col("quantity").isNull() | (F.col("quantity") <= F.lit(max_quantity)))
            & (F.col("order_id").isNull() | (F.length("order_id") <= F.lit(max_id_length))))


def _open_entry() -> Column:
    return F.col("quantity").isNull() & F.col("ended_at").isNull()


def filter_valid_closed(parsed: DataFrame, max_hours: float = 24, max_quantity: float = 10000,
                        max_id_length: int = 7) -> DataFrame:
    """Parsed items with a duration of at most ``max_hours``, a quantity that is
    NULL or at most ``max_quantity`` and an order number of at most
    ``max_id_length`` characters. A missing duration fails; there are no
    lower bounds."""
    return parsed.where(_closed_valid(max_hours, max_quantity, max_id_length))


def filter_open(parsed: DataFrame) -> DataFrame:
    """Parsed items still clocked in: no quantity and no clock-out, whatever else they hold."""
    return parsed.where(_open_entry())


def spans_lunch(started: Column, ended: Column, lunch_start: int = LUNCH_START,
                lunch_end: int = LUNCH_END) -> Column:
    """Clock-in strictly before the lunch start and clock-out strictly after its end.

    Only times of day count, so dates and partial overlaps are ignored.
    """
    return (seconds_of_day(started) < F.lit(lunch_start)) & (seconds_of_day(ended) > F.lit(lunch_end))


def _worked_hours(closed: Column, lunch_start: int = LUNCH_START, lunch_end: int = LUNCH_END) -> Column:
    """Hours of a parsed item, less the lunch hour of a valid closed one that spans it."""
    hours = F.col("elapsed_seconds") / F.lit(3600.0)
    lunch = spans_lunch(F.col("started_at"), F.col("ended_at"), lunch_start, lunch_end)
    return F.when(closed & lunch, hours - F.lit(1.0)).otherwise(hours)


def judge_items(items: DataFrame, also: tuple[str, ...] = (), max_hours: float = 24, max_quantity: float = 10000,
                max_id_length: int = 7) -> DataFrame:
    """Every item parsed, with ``in_log``, whether :func:`clean_work_log` keeps it, and its ``hours`` there."""
    closed = _closed_valid(max_hours, max_quantity, max_id_length)
    in_log = F.coalesce(closed | _open_entry(), F.lit(False))
    return parse_items(items, also).withColumns({"in_log": in_log, "hours": F.when(in_log, _worked_hours(closed))})


def clean_work_log(items: DataFrame, since=None, max_hours: float = 24, max_quantity: float = 10000,
                   max_id_length: int = 7, lunch_start: int = LUNCH_START,
                   lunch_end: int = LUNCH_END, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validated work entries, one per input item (items should be one per ID).

    Columns: order_id, quantity, started_at, ended_at, hours, item_id,
    modified, created, then the raw list fields named in ``keep`` (such as
    ``Celula``). ``hours`` is NULL for open entries. With ``since``, only
    items modified after it are cleaned.
    """
    parsed = parse_items(filter_modified_since(items, since))
    closed = _closed_valid(max_hours, max_quantity, max_id_length)
    return (parsed.where(closed | _open_entry())
            .select("order_id", "quantity", "started_at", "ended_at",
                    _worked_hours(closed, lunch_start, lunch_end).alias("hours"),
                    "item_id", "modified", "created", *keep))


REJECT_REASONS = ("no_duration", "over_24h", "quantity_over_limit", "order_id_too_long")
REJECT_COLUMNS = ("item_id", "order_id", "reason", "OrdemProducao", "Data", "Hora", "DataSaida", "HoraSaida", "Quantidade")


def reject_reason(max_hours: float = 24, max_quantity: float = 10000, max_id_length: int = 7) -> Column:
    """The first reason that applies to a parsed item which the log does not keep."""
    return (F.when(F.col("elapsed_seconds").isNull(), F.lit("no_duration"))
            .when(F.col("elapsed_seconds") > F.lit(max_hours * 3600), F.lit("over_24h"))
            .when(F.col("quantity") > F.lit(max_quantity), F.lit("quantity_over_limit"))
            .when(F.length("order_id") > F.lit(max_id_length), F.lit("order_id_too_long")))


def work_log_rejects(items: DataFrame, max_hours: float = 24, max_quantity: float = 10000,
                     max_id_length: int = 7) -> DataFrame:
    """The items :func:`clean_work_log` drops, each with the first reason that applies.

    Reasons: ``no_duration`` (no duration although a quantity or clock-out is
    present), ``over_24h`` (longer than ``max_hours`` before any lunch
    deduction), ``quantity_over_limit`` and ``order_id_too_long``.
    """
    parsed = parse_items(items)
    closed = _closed_valid(max_hours, max_quantity, max_id_length)
    return (parsed.where(~(closed | _open_entry()))
            .withColumn("reason", reject_reason(max_hours, max_quantity, max_id_length)).select(*REJECT_COLUMNS))


CHANGE_COLUMNS = ("order_id", "quantity", "started_at", "ended_at", "hours", "modified", "created")


def work_log_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which clean work-log items a merge inserted, updated or deleted.

    Items are matched on ``item_id``; NULL equals NULL when comparing. Rows
    carry the new values (all NULL for a deletion). Unchanged items give no row.
    """
    b = before.select("item_id", *[F.col(c).alias(f"b_{c}") for c in CHANGE_COLUMNS],
                      F.lit(True).alias("b_present"))
    a = after.select("item_id", *[F.col(c).alias(f"a_{c}") for c in CHANGE_COLUMNS],
                     F.lit(True).alias("a_present"))
    joined = b.join(a, "item_id", "full_outer")
    same = F.lit(True)
    for c in CHANGE_COLUMNS:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    change = (F.when(F.col("b_present").isNull(), F.lit("inserted"))
              .when(F.col("a_present").isNull(), F.lit("deleted"))
              .when(~same, F.lit("updated")))
    return (joined.select("item_id", change.alias("change"),
                          *[F.col(f"a_{c}").alias(c) for c in
                            ("order_id", "quantity", "started_at", "ended_at", "modified")])
            .where(F.col("change").isNotNull()))
