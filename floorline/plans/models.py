"""The model graph over one folder of input tables.

``ShopFloorModels`` builds every staging, intermediate and mart DataFrame
lazily and at most once per instance, so a job that needs several marts
shares one logical plan for the clean work log, the order dimension and the
cycle time. The order dimension and the known intervals, which most marts
read more than once, are written once as tables in the shared folder when
first used (``materialize``); apart from that, nothing runs an action except
the one-row read of the default "today" (``as_of``) when none is given.

The input folder holds one Parquet table per source, ``<dir>/<name>.parquet``:
``shop_entries`` (list snapshot), ``entry_pages`` (change-feed pages) and the
ERP tables ``ords1``, ``ords2``, ``produtos``, ``fotos_produtos``,
``class_fiscal``, ``marcas`` and ``grupos``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.functions.parsing import local_date_of_instant
from floorline.operators import cleaning, erp, marts, staging
from floorline.session import materialize
from floorline.sources.worklog import feed_revisions, read_pages, read_snapshot

# Local wall-clock offset of the shop floor (hours from UTC).
FLOOR_UTC_OFFSET = -3


def feed_day(pages: DataFrame, utc_offset_hours: int = FLOOR_UTC_OFFSET) -> DataFrame:
    """One row: the local date of the earliest page fetch, the day the feed covers."""
    return pages.agg(local_date_of_instant(F.min("fetched_at"), utc_offset_hours).alias("day"))


def merge_feed(stored_items: DataFrame, revisions: DataFrame) -> DataFrame:
    """Stored raw items upserted with feed revisions: one winning revision per item ID.

    Every delivered revision takes part, also one older than other items'
    revisions: an item may first arrive late. The winner is a maximum over a
    total order, so neither the order of delivery nor repeated pages matter,
    and the stored items need not be one per ID yet.
    """
    return cleaning.latest_revision(stored_items.unionByName(revisions))


class ShopFloorModels:
    """Lazily built models over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=None, min_year: int = 2021,
                 materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._as_of = as_of
        self.min_year = min_year
        self.materialize = materialize

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Compute a model that several marts read once, as a table in the shared folder.

        Marts filter their inputs differently (today's starts, closed
        intervals), so their plans would otherwise each rebuild the whole
        work-log and ERP chains.
        """
        return materialize(df, f"models/{name}") if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    # ---- inputs -------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return read_snapshot(self.spark, f"{self.data_dir}/shop_entries.parquet")

    @cached_property
    def pages(self) -> DataFrame:
        return read_pages(self.spark, f"{self.data_dir}/entry_pages.parquet")

    @cached_property
    def as_of(self) -> dt.date:
        """"Today": the given date, else the local date of the first page fetch."""
        if self._as_of is not None:
            value = self._as_of
            return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])
        return feed_day(self.pages).first()["day"]

    # ---- work log -----------------------------------------------------
    @cached_property
    def snapshot_items(self) -> DataFrame:
        """The snapshot, one raw revision per item ID."""
        return cleaning.latest_revision(self.snapshot)

    @cached_property
    def snapshot_log(self) -> DataFrame:
        """Clean work log of the snapshot alone (what a full load stores)."""
        return cleaning.clean_work_log(self.snapshot_items)

    @cached_property
    def snapshot_log_with_cell(self) -> DataFrame:
        """Clean snapshot log that keeps the free-typed work-cell label."""
        return cleaning.clean_work_log(self.snapshot_items, keep=("Celula",))

    @cached_property
    def merged_items(self) -> DataFrame:
        """Raw items after applying the change feed to the snapshot."""
        return merge_feed(self.snapshot, feed_revisions(self.pages))

    @cached_property
    def work_log(self) -> DataFrame:
        """The current clean work log: snapshot plus change feed."""
        return cleaning.clean_work_log(self.merged_items)

    @cached_property
    def revisions(self) -> DataFrame:
        """Every raw revision that the snapshot and the feed delivered."""
        return self.snapshot.unionByName(feed_revisions(self.pages))

    @cached_property
    def halls_log(self) -> DataFrame:
        """The current work log of the main and the finishing hall, with the work-cell label."""
        finishing = read_snapshot(self.spark, f"{self.data_dir}/finish_entries.parquet", id_type="bigint")
        return cleaning.clean_work_log(self.merged_items, keep=("Celula",)).unionByName(
            cleaning.clean_work_log(cleaning.latest_revision(finishing), keep=("Celula",)))

    @cached_property
    def intervals(self) -> DataFrame:
        return staging.work_intervals(self.work_log)

    # ---- ERP ----------------------------------------------------------
    @cached_property
    def order_lines(self) -> DataFrame:
        return erp.erp_order_lines(self.table("ords2"), self.table("ords1"), self.table("produtos"),
                                   self.min_year)

    @cached_property
    def catalog(self) -> DataFrame:
        return erp.product_catalog(self.table("produtos"), self.table("class_fiscal"),
                                   self.table("marcas"), self.table("grupos"),
                                   self.table("fotos_produtos"))

    @cached_property
    def orders_extract(self) -> DataFrame:
        return erp.erp_orders_extract(self.order_lines, self.catalog)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return erp.latest_order_row(self.orders_extract)

    @cached_property
    def orders(self) -> DataFrame:
        return self._shared(erp.order_dimension(self.latest_orders), "order_dimension")

    # ---- intermediate and marts --------------------------------------
    @cached_property
    def known(self) -> DataFrame:
        return self._shared(staging.known_order_intervals(self.intervals, self.orders),
                            "known_order_intervals")

    @cached_property
    def produced(self) -> DataFrame:
        return marts.orders_produced(self.known, self.orders)

    @cached_property
    def cycle(self) -> DataFrame:
        return marts.product_cycle_time(self.produced)

    @cached_property
    def detail(self) -> DataFrame:
        return marts.interval_plan_detail(self.known, self.orders, self.cycle)

    @cached_property
    def today(self) -> DataFrame:
        return marts.orders_today(self.known, self.orders, self.cycle, self.as_of)

    @cached_property
    def weekly(self) -> DataFrame:
        return marts.weekly_output(self.known)

    def marts(self) -> dict[str, DataFrame]:
        """Every mart, by name."""
        return {
            "orders_produced": self.produced,
            "product_cycle_time": self.cycle,
            "current_order": marts.current_order(self.known, self.orders, self.as_of),
            "current_order_forecast": marts.current_order_forecast(self.known, self.orders,
                                                                   self.cycle, self.as_of),
            "orders_today": self.today,
            "quantity_today": marts.quantity_today(self.today),
            "daily_output_30d": marts.daily_output(self.known, self.as_of),
            "weekly_output": self.weekly,
            "today_vs_average": marts.today_vs_average(self.known, self.as_of),
            "interval_plan_detail": self.detail,
            "actual_vs_planned": marts.actual_vs_planned(self.detail, self.as_of),
        }

    def staging_models(self) -> dict[str, DataFrame]:
        return {
            "work_intervals": self.intervals,
            "latest_order_rows": self.latest_orders,
            "known_order_intervals": self.known,
            "order_dimension": self.orders,
        }
