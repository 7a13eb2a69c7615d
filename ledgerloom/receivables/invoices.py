"""Ageing of open invoices and allocation of unapplied payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    struct,
    upper,
    when,
)

from ledgerloom.functions.aggregates import or_unknown, total, total_or_zero
from ledgerloom.functions.numbers import MONEY, MONEY_TOTAL
from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.operators.ordered import RangePartitionedGroups
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import customer_key
from ledgerloom.receivables.payments import get_valid_payments
from ledgerloom.sources.sheets import PAYMENTS
from ledgerloom.sources.storage import stage

AS_OF = "2025-03-31"
# Nothing is owed on a sale with one of these statuses.
NON_RECEIVABLE_STATUSES = ("Cancelled", "Failed", "Refunded")

_INVOICE_KEY_COLUMNS = ("customer_key", "invoice_key")


def _invoice_keys() -> tuple[Column, Column]:
    return customer_key(), upper("invoice_no").alias("invoice_key")


def get_payments_as_of(layers: Layers, as_of_date: Column) -> DataFrame:
    """Return valid payments made on or before ``as_of_date``, with their customer and invoice keys."""
    payments = get_valid_payments(layers.raw(PAYMENTS)).where(
        col("paid_on") <= as_of_date
    )
    return payments.select(
        *_invoice_keys(), "payment_id", "row_id", "paid_on", "amount_clean"
    )


def compute_invoice_balances(
    layers: Layers, payments: DataFrame, as_of_date: Column
) -> DataFrame:
    """Return ``balance`` (sales up to ``as_of_date`` minus payments) and ``invoice_date`` per customer and invoice.

    If ``is_invoice`` is false, no sale has that invoice number and its payments are unapplied. Sales and
    payments are unioned and aggregated rather than joined, so an invoice can have any number of either.
    """
    is_receivable = col("net_amount").isNotNull() & ~or_unknown("status").isin(
        *NON_RECEIVABLE_STATUSES
    )
    sales = layers.sale_facts.where(
        is_receivable & (coalesce("txn_date", as_of_date) <= as_of_date)
    )
    debit_entries = sales.select(
        *_invoice_keys(), "txn_date", "net_amount", lit(True).alias("is_sale")
    )
    credit_entries = payments.select(
        *_INVOICE_KEY_COLUMNS,
        (-col("amount_clean")).alias("net_amount"),
        lit(False).alias("is_sale"),
    )
    return (
        union_all([debit_entries, credit_entries])
        .groupBy(*_INVOICE_KEY_COLUMNS)
        .agg(
            total("net_amount").alias("balance"),
            F.min("txn_date").alias("invoice_date"),
            bool_or("is_sale").alias("is_invoice"),
        )
    )


def receivables_ageing(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Bucket each customer's unpaid invoices by age at ``as_of`` and reconcile with the customer master balance."""
    layers = Layers.open(spark, data_dir)
    as_of_date = lit(as_of).cast("date")
    balance = col("balance")
    is_invoice = col("is_invoice")
    age = datediff(as_of_date, "invoice_date")
    ageing_buckets = {
        "days_0_30": age <= 30,
        "days_31_60": age.between(31, 60),
        "days_61_90": age.between(61, 90),
        "days_over_90": age > 90,
        "undated": age.isNull(),
    }
    unpaid = when(is_invoice & (balance > 0), balance)
    master = layers.valid_customers.select(customer_key(), "outstanding")
    return (
        union_all(
            [
                compute_invoice_balances(
                    layers, get_payments_as_of(layers, as_of_date), as_of_date
                ),
                master,
            ]
        )
        .groupBy("customer_key")
        .agg(
            *(
                total_or_zero(when(in_bucket, unpaid)).alias(name)
                for name, in_bucket in ageing_buckets.items()
            ),
            total_or_zero(when(is_invoice & (balance < 0), -balance)).alias("overpaid"),
            total_or_zero(when(~is_invoice, -balance)).alias("unapplied"),
            total_or_zero(balance).alias("ledger_balance"),
            F.max("outstanding").alias("master_outstanding"),
        )
        .withColumn(
            "difference",
            (col("ledger_balance") - col("master_outstanding")).cast(MONEY_TOTAL),
        )
    )


def unapplied_cash_allocation(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Propose a FIFO allocation of unapplied payments to each customer's open invoices.

    Payments and invoice balances each become cumulative amount intervals per customer, oldest first. A payment
    is allocated to the invoices it overlaps. Returned payments reduce the available cash, newest first.
    """
    layers = Layers.open(spark, data_dir)
    as_of_date = lit(as_of).cast("date")
    payments = stage(get_payments_as_of(layers, as_of_date))
    balances = stage(compute_invoice_balances(layers, payments, as_of_date))
    unmatched = balances.where(~col("is_invoice"))
    unapplied_cash = lookup_join(
        payments.where(col("amount_clean") > 0),
        unmatched,
        *_INVOICE_KEY_COLUMNS,
        how="left_semi",
    )
    open_invoices = balances.where(col("is_invoice") & (col("balance") > 0)).withColumn(
        "undated", isnull("invoice_date")
    )
    overlaps = _join_overlapping_intervals(
        _build_cumulative_intervals(
            unapplied_cash,
            "cash",
            "payment_id",
            "amount_clean",
            order=["paid_on", "row_id"],
        ),
        _build_cumulative_intervals(
            open_invoices,
            "debt",
            "invoice_key",
            "balance",
            order=["undated", "invoice_date", "invoice_key"],
        ),
    )

    unapplied_totals = unmatched.groupBy("customer_key").agg(
        total(-col("balance")).alias("unapplied")
    )
    start = greatest("cash.start", "debt.start")
    end = least("cash.end", "debt.end", "unapplied")
    return (
        lookup_join(overlaps, unapplied_totals, "customer_key")
        .where(end > start)
        .select(
            "cash.payment_id",
            "debt.invoice_key",
            "customer_key",
            (end - start).cast(MONEY).alias("allocated"),
            (col("debt.end") - end).cast(MONEY_TOTAL).alias("balance_after"),
        )
    )


def _build_cumulative_intervals(
    df: DataFrame, side: str, id_col: str, amount_col: str, order: list[str]
) -> DataFrame:
    """Return each row's 1-based ``<side>_number`` per customer and a ``side`` struct of its ID, start and end."""
    running_totals = (
        RangePartitionedGroups.of(df, ["customer_key"], order)
        .with_running_sums(number=lit(1), end=col(amount_col))
        .rows
    )
    start = (col("end") - col(amount_col)).cast(MONEY_TOTAL)
    end = col("end").cast(MONEY_TOTAL)
    interval = struct(id_col, start.alias("start"), end.alias("end"))
    return stage(
        running_totals.select(
            "customer_key", col("number").alias(f"{side}_number"), interval.alias(side)
        )
    )


def _join_overlapping_intervals(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join overlapping payment and invoice intervals without a per-customer cross join.

    Every overlap ends at a payment or invoice endpoint. Counting each side's earlier endpoints
    gives the two row numbers used as join keys.
    """
    by_endpoint = union_all([payments, invoices]).groupBy(
        "customer_key", coalesce("cash.end", "debt.end").alias("end")
    )
    endpoints = by_endpoint.agg(
        count("cash").alias("cash"), count("debt").alias("debt")
    )
    ordered_endpoints = RangePartitionedGroups.of(endpoints, ["customer_key"], ["end"])
    running_counts = ordered_endpoints.with_running_sums(
        cash_ends=col("cash"), debt_ends=col("debt")
    ).rows
    row_numbers = (
        (col(f"{side}_ends") - col(side) + 1).alias(f"{side}_number")
        for side in ("cash", "debt")
    )
    with_payments = lookup_join(
        running_counts.select("customer_key", *row_numbers),
        payments,
        "customer_key",
        "cash_number",
        how="inner",
    )
    return lookup_join(
        with_payments, invoices, "customer_key", "debt_number", how="inner"
    )
