"""Reference SQL for the named jobs, as a cross-check of the Spark plans.

Each model is one ``SELECT`` in ``sql/<file>.sql`` over the raw input tables
(registered as views under their names) or over other models. A query's
statement is its model preceded, as common table expressions, by every model
it depends on. Some read the ERP order lines and the product catalogue as
views of their own (``GIVEN``). The SQL is written for
DuckDB and states the same result as the Spark job by other means (window
``row_number`` instead of aggregates, ``IN`` instead of semi joins).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# model -> (SQL file, placeholder values, models it reads)
MODELS: dict[str, tuple[str, dict[str, str], tuple[str, ...]]] = {
    "as_of": ("as_of", {}, ()),
    "snapshot_items": ("snapshot_items", {}, ()),
    "page_revisions": ("page_revisions", {}, ()),
    "merged_items": ("merged_items", {}, ("snapshot_items", "page_revisions")),
    "snapshot_parsed": ("parsed_items", {"items": "snapshot_items"}, ("snapshot_items",)),
    "snapshot_log": ("clean_log", {"parsed": "snapshot_parsed"}, ("snapshot_parsed",)),
    "merged_parsed": ("parsed_items", {"items": "merged_items"}, ("merged_items",)),
    "work_log": ("clean_log", {"parsed": "merged_parsed"}, ("merged_parsed",)),
    "worklog_rejects": ("worklog_rejects", {}, ("snapshot_parsed",)),
    "worklog_changes": ("worklog_changes", {}, ("snapshot_log", "work_log")),
    "work_intervals": ("work_intervals", {}, ("work_log",)),
    "erp_orders_load": ("erp_orders_load", {}, ("erp_order_lines", "product_catalog")),
    "latest_order_rows": ("latest_order_rows", {}, ("erp_orders_load",)),
    "order_dimension": ("order_dimension", {}, ("latest_order_rows",)),
    "known_order_intervals": ("known_order_intervals", {}, ("work_intervals", "order_dimension")),
    "orders_produced": ("orders_produced", {}, ("known_order_intervals", "order_dimension")),
    "product_cycle_time": ("product_cycle_time", {}, ("orders_produced",)),
    "interval_plan_detail": ("interval_plan_detail", {},
                             ("known_order_intervals", "order_dimension", "product_cycle_time")),
    "orders_today": ("orders_today", {},
                     ("known_order_intervals", "order_dimension", "product_cycle_time", "as_of")),
    "current_order": ("current_order", {}, ("known_order_intervals", "order_dimension", "as_of")),
    "current_order_forecast": ("current_order_forecast", {},
                               ("known_order_intervals", "order_dimension", "product_cycle_time",
                                "as_of")),
    "quantity_today": ("quantity_today", {}, ("orders_today",)),
    "daily_output_30d": ("daily_output_30d", {}, ("known_order_intervals", "as_of")),
    "weekly_output": ("weekly_output", {}, ("known_order_intervals", "order_dimension")),
    "weekly_output_iso_year": ("weekly_output_iso_year", {},
                               ("known_order_intervals", "order_dimension")),
    "weekly_output_for_year": ("weekly_output_for_year", {}, ("weekly_output", "as_of")),
    "today_vs_average": ("today_vs_average", {}, ("daily_output_30d", "as_of")),
    "actual_vs_planned": ("actual_vs_planned", {}, ("interval_plan_detail", "as_of")),
    "check_order_not_null": ("check_order_not_null", {}, ("snapshot_log",)),
    "check_order_unique": ("check_order_unique", {}, ("snapshot_log",)),
    "check_quantity_accepted": ("check_quantity_accepted", {}, ("snapshot_log",)),
    "catalog_missing_lookups": ("catalog_missing_lookups", {}, ()),
    "order_progress": ("order_progress", {}, ("order_dimension", "known_order_intervals")),
    "orders_past_due": ("orders_past_due", {}, ("latest_order_rows", "as_of")),
    "order_lead_time": ("order_lead_time", {}, ("order_dimension", "known_order_intervals")),
    "orders_without_work": ("orders_without_work", {}, ("order_dimension", "known_order_intervals")),
    "work_without_order": ("work_without_order", {}, ("work_log", "order_dimension")),
    "stale_open_entries": ("stale_open_entries", {}, ("known_order_intervals", "as_of")),
    "open_work_forecast": ("open_work_forecast", {},
                           ("known_order_intervals", "order_dimension", "product_cycle_time")),
    "planner_cell_workload": ("planner_cell_workload", {}, ("erp_order_lines",)),
    "snapshot_log_cells": ("snapshot_log_cells", {}, ("snapshot_parsed",)),
    "cell_daily_output": ("cell_daily_output", {}, ("snapshot_log_cells",)),
    "product_line_monthly_output": ("product_line_monthly_output", {},
                                    ("orders_produced", "order_dimension")),
    "product_monthly_cycle_time": ("product_monthly_cycle_time", {}, ("orders_produced",)),
    "top_products_by_month": ("top_products_by_month", {}, ("orders_produced",)),
    "hourly_output_profile": ("hourly_output_profile", {}, ("known_order_intervals",)),
    "double_entries": ("double_entries", {}, ("work_log",)),
    "slow_intervals": ("slow_intervals", {}, ("interval_plan_detail",)),
    "daily_totals": ("daily_totals", {}, ("known_order_intervals", "as_of")),
    "rolling_7day_output": ("rolling_7day_output", {}, ("daily_totals", "as_of")),
    "output_year_over_year": ("output_year_over_year", {}, ("daily_totals",)),
    "calendar_spine": ("calendar_spine", {}, ("as_of",)),
    "calendar_days": ("calendar_days", {}, ("calendar_spine",)),
    "calendar_weeks": ("calendar_weeks", {}, ("calendar_spine",)),
    "calendar_iso_weeks": ("calendar_iso_weeks", {}, ("calendar_spine",)),
    "calendar_periods": ("calendar_periods", {}, ("calendar_spine",)),
    "calendar_prior_year": ("calendar_prior_year", {}, ("calendar_spine",)),
    "order_busy_spans": ("order_busy_spans", {}, ("work_log",)),
    "order_peak_concurrency": ("order_peak_concurrency", {}, ("work_log",)),
    "order_remaining_work": ("order_remaining_work", {},
                             ("order_progress", "order_dimension", "product_cycle_time")),
}

# Tables that statements read besides the inputs. Their rules are tested on rows worked out by hand.
GIVEN = ("erp_order_lines", "product_catalog")

# Named job -> the model whose rows it returns.
QUERY_MODELS = {
    "page_items": "page_revisions",
    "worklog_full_load": "snapshot_log",
    "worklog_incremental_upsert": "work_log",
}


def _body(model: str) -> str:
    file, values, _ = MODELS[model]
    text = (SQL_DIR / f"{file}.sql").read_text()
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    lines = [line for line in text.strip().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines)


def _ordered_dependencies(model: str, seen: list[str]) -> list[str]:
    for dependency in MODELS[model][2]:
        if dependency not in seen and dependency not in GIVEN:
            _ordered_dependencies(dependency, seen)
            seen.append(dependency)
    return seen


def reference_sql(query: str) -> str:
    """A self-contained statement returning the rows of ``query``."""
    model = QUERY_MODELS.get(query, query)
    needed = _ordered_dependencies(model, []) + [model]
    ctes = ",\n".join(f"{name} AS (\n{_body(name)}\n)" for name in needed)
    return f"WITH {ctes}\nSELECT * FROM {model}"


def reference_queries() -> list[str]:
    """Every named job that has reference SQL."""
    internal = {"as_of", "snapshot_items", "page_revisions", "merged_items", "snapshot_parsed",
                "snapshot_log", "merged_parsed", "work_log", "snapshot_log_cells", "daily_totals",
                "calendar_spine"}
    return sorted((set(MODELS) - internal) | set(QUERY_MODELS))


def needs_given(query: str) -> bool:
    """Whether the statement of ``query`` reads one of the ``GIVEN`` tables."""
    model = QUERY_MODELS.get(query, query)
    return any(name in GIVEN for part in [*_ordered_dependencies(model, []), model] for name in MODELS[part][2])


def compose_sql(select: str, needs: tuple[str, ...]) -> str:
    """A statement running ``select`` over the named models (and what they read)."""
    needed: list[str] = []
    for model in needs:
        for name in _ordered_dependencies(model, []) + [model]:
            if name not in needed:
                needed.append(name)
    ctes = ",\n".join(f"{name} AS (\n{_body(name)}\n)" for name in needed)
    return f"WITH {ctes}\n{select}"
