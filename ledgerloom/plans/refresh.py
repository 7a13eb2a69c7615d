"""Entry points for a full warehouse refresh: write the layers, reconcile them, then publish."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from ledgerloom.controls.reconciliation import get_reconciled_totals
from ledgerloom.dashboard.kpis import compute_dashboard_measures
from ledgerloom.plans.bronze import ingest_workbook
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import STANDARD_CLEANING, Cleaning
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import read_exports
from ledgerloom.sources.sheets import SHEETS
from ledgerloom.sources.storage import fingerprint, qualify_path
from ledgerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables within a step are written concurrently and read the stored output of earlier steps.
SILVER_STEPS = (
    ("silver_sales", "silver_customers", "silver_targets", "silver_pricing"),
    ("silver_sales_rejects", "silver_customer_rejects"),
)
GOLD_STEPS = (
    (
        "gold_fact_sales",
        "gold_actuals_by_month",
        "gold_targets_long",
        "gold_compliance_exceptions",
    ),
    ("gold_sales_vs_target",),
)
REPORTING_TABLES = (
    "gold_fact_sales",
    "gold_sales_vs_target",
    "gold_compliance_exceptions",
    "dim_date",
)

# The column summed to compute each table's control total.
CONTROL_COLUMNS = {
    "silver_sales": "net_amount_clean",
    "silver_sales_rejects": "net_amount_clean",
    "silver_customers": "outstanding",
    "silver_customer_rejects": "outstanding",
    "silver_targets": "annual_target",
    "silver_pricing": "base_price",
    "gold_fact_sales": "net_amount",
    "gold_actuals_by_month": "actual_amount",
    "gold_targets_long": "target_amount",
    "gold_sales_vs_target": "actual_amount",
    "gold_compliance_exceptions": None,
}


class Refresh:
    """A single run of a full refresh.

    Each refresh writes a warehouse edition under its own id, which is not visible to readers until it
    is published. Each table's metadata records the run that completed it. A resumed run reuses
    only those tables, so a partial write is never treated as complete.
    """

    def __init__(self, warehouse: Warehouse, log: dict[str, Any]) -> None:
        self.warehouse = warehouse
        self.log = {"refresh_id": uuid.uuid4().hex, "run": 1, **log}
        self.edition = warehouse.edition(self.log["refresh_id"])
        self.layers = Layers.of_refresh(self.edition, self.log)

    @classmethod
    def from_sheets(
        cls,
        data_dir: str,
        warehouse: Warehouse,
        cleaning: Cleaning = STANDARD_CLEANING,
        resume: bool = False,
        loaded_before: str | None = None,
    ) -> Refresh:
        """Start a refresh from landed sheets, optionally filtering rows by the ``loaded_before`` cutoff.

        ``resume`` continues an unfinished refresh if its inputs and options are unchanged.
        """
        spark = warehouse.spark
        log = {
            "source_dir": qualify_path(spark, data_dir),
            "inputs": {
                sheet.table: fingerprint(spark, sheet.path_in(data_dir))
                for sheet in SHEETS
            },
            "cleaning": asdict(cleaning),
            "loaded_before": loaded_before,
        }
        previous_log = warehouse.read_log()
        if resume and all(previous_log.get(key) == log[key] for key in log):
            if not warehouse.edition(previous_log["refresh_id"]).has_log():
                log |= {
                    "refresh_id": previous_log["refresh_id"],
                    "run": previous_log["run"] + 1,
                }
        refresh = cls(warehouse, log)
        # Open each sheet to validate its columns before anything is written.
        run_concurrently(
            spark, [partial(refresh.layers.raw, sheet) for sheet in SHEETS]
        )
        warehouse.write_log(refresh.log)
        return refresh

    @classmethod
    def from_exports(
        cls,
        export_dir: str,
        warehouse: Warehouse,
        cleaning: Cleaning = STANDARD_CLEANING,
    ) -> Refresh:
        """Start a refresh from CSV exports, ingesting them as the edition's bronze tables."""
        exports = read_exports(warehouse.spark, export_dir)
        refresh = cls(
            warehouse, {"export_dir": str(export_dir), "cleaning": asdict(cleaning)}
        )
        warehouse.write_log(refresh.log)
        ingest_workbook(exports, refresh.edition)
        return refresh

    def build(self, *steps: Sequence[str]) -> None:
        """Write the tables in each step, skipping any that this refresh has already completed."""
        for step in steps:
            run_concurrently(
                self.warehouse.spark,
                [partial(self._build_table, table) for table in step],
            )

    def publish(self, database: str | None = None) -> DataFrame:
        """Reconcile the stored layers and publish them for reporting only if reconciliation passes.

        Records the reporting tables and their locations in the edition's log and creates a temp view
        for each. With ``database``, also registers persistent views in that catalog database for BI tools.
        Returns the :meth:`summary`.
        """
        summary_df = self.summary()
        stored_tables = self.layers.stored
        published_paths = {
            table: self.edition.location(table)
            for table in REPORTING_TABLES
            if table in stored_tables
        }
        self.edition.write_log(
            {**self.log, "tables": sorted(stored_tables), "published": published_paths}
        )
        self.warehouse.publish(self.log["refresh_id"])
        for table in published_paths:
            stored_tables[table].createOrReplaceTempView(table)
            if database:
                self.edition.register(table, database)
        return summary_df

    def summary(self) -> DataFrame:
        """Return each silver and gold table's row count, control total and build run. Raise if reconciliation fails."""
        totals_df = get_reconciled_totals(self.layers, CONTROL_COLUMNS)
        run_numbers = [self.edition.record(table)["run"] for table in CONTROL_COLUMNS]
        run_by_table = map_from_arrays(lit(list(CONTROL_COLUMNS)), lit(run_numbers))
        return totals_df.withColumn("built_in_run", run_by_table[col("table_name")])

    def _build_table(self, table: str) -> None:
        if self.edition.record(table):
            logger.info("Keeping %s from an earlier run", table)
            self.layers.stored[table] = self.edition.read(table)
        else:
            logger.info("Writing %s", table)
            self.layers.store(table, self.edition, run=self.log["run"])


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    resume: bool = False,
    keep_sign: bool = False,
    case_sensitive: bool = False,
    with_calendar: bool = False,
) -> DataFrame:
    """Rebuild and publish the eleven silver and gold tables; return each one's row count and control total.

    With ``database``, the reporting tables are also registered as views in that catalog database. With
    ``resume``, an interrupted refresh reuses its completed tables. ``keep_sign`` leaves
    refunds negative, and ``case_sensitive`` treats lowercase tax ids as malformed.
    ``with_calendar`` also publishes ``dim_date``.
    """
    cleaning = Cleaning(keep_sign, case_sensitive)
    refresh = Refresh.from_sheets(
        data_dir, Warehouse(spark, warehouse_dir), cleaning, resume
    )
    refresh.build(*SILVER_STEPS, *GOLD_STEPS, ["dim_date"] if with_calendar else [])
    return refresh.publish(database).drop("built_in_run")


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stop a refresh after silver, resume it from persisted state, and report which run built each table."""
    warehouse = Warehouse(spark, warehouse_dir)
    Refresh.from_sheets(data_dir, warehouse).build(*SILVER_STEPS)
    resumed_refresh = Refresh.from_sheets(data_dir, warehouse, resume=True)
    resumed_refresh.build(*SILVER_STEPS, *GOLD_STEPS)
    return resumed_refresh.publish()


def workbook_to_dashboard(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    keep_sign: bool = False,
    case_sensitive: bool = False,
) -> DataFrame:
    """Process the workbook's CSV exports through bronze, silver and gold; return the dashboard measures.

    See ``warehouse_full_refresh`` for the options.
    """
    refresh = Refresh.from_exports(
        export_dir, Warehouse(spark, warehouse_dir), Cleaning(keep_sign, case_sensitive)
    )
    refresh.build(*SILVER_STEPS, *GOLD_STEPS, ["dim_date"])
    refresh.publish(database)
    return compute_dashboard_measures(refresh.layers)
