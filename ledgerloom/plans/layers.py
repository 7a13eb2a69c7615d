"""One place from which every job takes its silver and gold rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial, wraps
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators.duplicates import first_copies
from ledgerloom.plans import gold, silver
from ledgerloom.plans.bronze import read_bronze_sheet
from ledgerloom.plans.reps import resolve_rep_names
from ledgerloom.plans.silver import (
    CUSTOMER_RULES,
    SALE_RULES,
    STANDARD_CLEANING,
    Cleaning,
)
from ledgerloom.sources.loads import arrived_before
from ledgerloom.sources.sheets import (
    CUSTOMERS,
    PRICING,
    SALES,
    TARGETS,
    Sheet,
    read_sheet,
)
from ledgerloom.sources.storage import fingerprint, stage
from ledgerloom.sources.warehouse import IncompleteTableError, Warehouse

# How large tables are stored, so that a reader of valid rows, of rejects or of one period skips the others.
_PARTITIONED_BY = {"silver_sales": "record_status"}
_SORTED_BY = {"gold_fact_sales": "txn_date"}


class SourceChangedError(ValueError):
    """A landed sheet is no longer the one that a warehouse was built from."""


def _read_source(edition: Warehouse, log: dict[str, Any], sheet: Sheet) -> DataFrame:
    """A raw sheet as the logged refresh saw it. One that has changed since would contradict the stored tables."""
    spark = edition.spark
    source_dir = log.get("source_dir")
    if not source_dir:
        return read_bronze_sheet(edition, sheet)
    if sheet.table in log["inputs"] and log["inputs"][sheet.table] != fingerprint(
        spark, sheet.path_in(source_dir)
    ):
        raise SourceChangedError(
            f"{sheet.path_in(source_dir)} has changed since the refresh; refresh again"
        )
    rows = read_sheet(spark, source_dir, sheet)
    moment = log.get("loaded_before")
    return (
        rows.where(arrived_before(moment))
        if moment and sheet.has_arrival_time
        else rows
    )


def _table(derive: Callable[[Layers], DataFrame]) -> property:
    """A layer table: the stored rows if there are any, else a lazy plan that derives them."""

    @wraps(derive)
    def rows(layers: Layers) -> DataFrame:
        stored = layers.stored.get(derive.__name__)
        return derive(layers) if stored is None else stored

    return property(rows)


class Layers:
    """The tables of the warehouse, and the views of them that reports start from.

    A table that is not stored is a lazy plan down to the raw sheets. Spark prunes that plan to the
    columns a report uses, so a report on landed sheets cleans only what it needs. On a refreshed
    warehouse the same report reads the stored tables and cleans nothing.
    """

    def __init__(
        self,
        read_raw: Callable[[Sheet], DataFrame],
        cleaning: Cleaning = STANDARD_CLEANING,
    ) -> None:
        self.raw = cache(read_raw)
        self.sale_rules = SALE_RULES.under(cleaning)
        self.customer_rules = CUSTOMER_RULES.under(cleaning)
        self.stored: dict[str, DataFrame] = {}
        # Planning a silver table samples its keys, so each is planned once.
        self._silver = cache(lambda rules, sheet: rules.silver(self.raw(sheet)))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Layers:
        """Open a folder of landed sheets, a warehouse as it was last published, or one edition of a warehouse."""
        warehouse = Warehouse(spark, data_dir)
        if not warehouse.has_log():
            return cls(partial(read_sheet, spark, data_dir))
        edition = warehouse.published() or warehouse
        log = edition.read_log()
        if "published" not in log:
            raise IncompleteTableError(f"No refresh of {data_dir} has finished")
        layers = cls.of_refresh(edition, log)
        layers.stored = {table: edition.read(table) for table in log["tables"]}
        return layers

    @classmethod
    def of_refresh(cls, edition: Warehouse, log: dict[str, Any]) -> Layers:
        """The layers over the inputs and with the options that a refresh has logged."""
        return cls(partial(_read_source, edition, log), Cleaning(**log["cleaning"]))

    def stage_columns(self, table: str, *columns: str) -> None:
        """Derive some columns of a table once, for a job that reads it often and needs no others. Those become null."""
        if table not in self.stored:
            rows = getattr(self, table)
            self.stored[table] = stage(rows.select(*columns)).to(
                rows.schema.toNullable()
            )

    def store(self, table: str, warehouse: Warehouse, **details: Any) -> DataFrame:
        """Derive a table afresh and write it. Tables that depend on it read the written rows from now on."""
        self.stored.pop(table, None)
        rows = getattr(self, table)
        if table in _SORTED_BY:
            rows = rows.sortWithinPartitions(_SORTED_BY[table])
        self.stored[table] = warehouse.write(
            table, rows, _PARTITIONED_BY.get(table), **details
        )
        return self.stored[table]

    def sales_with(self, *raw_columns: Column | str) -> DataFrame:
        """The sales, cleaned afresh so that they can carry raw columns that silver doesn't keep."""
        return self.sale_rules.clean(self.raw(SALES), *raw_columns)

    def customers_with(self, *raw_columns: Column | str) -> DataFrame:
        """The customer records, cleaned afresh so that they can carry raw columns that silver doesn't keep."""
        return self.customer_rules.clean(self.raw(CUSTOMERS), *raw_columns)

    @_table
    def silver_sales(self) -> DataFrame:
        """Every sale, cleaned and marked valid or rejected."""
        return self._silver(self.sale_rules, SALES)

    @_table
    def silver_sales_rejects(self) -> DataFrame:
        """The rejected sales with their reasons."""
        return SALE_RULES.rejects(self.silver_sales)

    @_table
    def silver_customers(self) -> DataFrame:
        """Every customer record, cleaned and marked valid or rejected."""
        return self._silver(self.customer_rules, CUSTOMERS)

    @_table
    def silver_customer_rejects(self) -> DataFrame:
        """The rejected customer records with their reasons."""
        return CUSTOMER_RULES.rejects(self.silver_customers)

    @_table
    def silver_targets(self) -> DataFrame:
        """The typed targets sheet."""
        return silver.cast_targets(self.raw(TARGETS))

    @_table
    def silver_pricing(self) -> DataFrame:
        """The typed price list."""
        return silver.cast_pricing(self.raw(PRICING))

    @_table
    def gold_fact_sales(self) -> DataFrame:
        """Each valid sale with its customer's details."""
        return gold.fact_sales(
            self.valid_sales,
            self.valid_customers,
            gold.find_hot_customer_keys(self.cleaned_sales),
        )

    @_table
    def gold_actuals_by_month(self) -> DataFrame:
        """Net sales per rep and month."""
        return gold.aggregate_monthly_actuals(self.sale_facts, self.silver_targets)

    @_table
    def gold_targets_long(self) -> DataFrame:
        """One target per listed rep and month."""
        return gold.unpivot_targets(self.silver_targets)

    @_table
    def gold_sales_vs_target(self) -> DataFrame:
        """Each monthly target beside its actual."""
        return gold.sales_vs_target(self.gold_targets_long, self.gold_actuals_by_month)

    @_table
    def gold_compliance_exceptions(self) -> DataFrame:
        """Every sale and customer record with a bad tax id."""
        return gold.compliance_exceptions(self.cleaned_sales, self.cleaned_customers)

    @_table
    def dim_date(self) -> DataFrame:
        """The fiscal calendar over the span of the facts."""
        return gold.build_fiscal_calendar(self.sale_facts)

    @property
    def cleaned_sales(self) -> DataFrame:
        """All silver sales, for work that needs neither rank nor status, and so no shuffle."""
        return self.silver_sales if "silver_sales" in self.stored else self.sales_with()

    @property
    def cleaned_customers(self) -> DataFrame:
        """All silver customer records, for work that needs neither rank nor status."""
        return (
            self.silver_customers
            if "silver_customers" in self.stored
            else self.customers_with()
        )

    @property
    def valid_sales(self) -> DataFrame:
        """The valid silver sales."""
        cleaned = self.cleaned_sales
        return (
            cleaned.where(silver.is_valid())
            if "silver_sales" in self.stored
            else SALE_RULES.valid(cleaned)
        )

    @property
    def valid_customers(self) -> DataFrame:
        """The valid silver customer records, at most one per customer."""
        cleaned = self.cleaned_customers
        return (
            cleaned.where(silver.is_valid())
            if "silver_customers" in self.stored
            else CUSTOMER_RULES.valid(cleaned)
        )

    @property
    def sale_facts(self) -> DataFrame:
        """The facts with their tax flags but without the master's details, which spares the customer join."""
        return gold.to_fact_schema(self.valid_sales.drop("customer_name"))

    @property
    def rep_names(self) -> DataFrame:
        """Each spelling of a rep's name with the roster name it stands for."""
        return resolve_rep_names(self.cleaned_sales, self.silver_targets)

    @property
    def price_list(self) -> DataFrame:
        """The terms per ``product_key``. Of a product listed twice, the first listing applies."""
        listed = self.silver_pricing.where(col("product_name") != "").withColumn(
            "product_key", silver.product_key()
        )
        return first_copies(listed, "product_key", "row_id").drop(
            "row_id", "product_name", "product_category"
        )
