"""Silver: typed, standardised rows, each marked valid or rejected. No row is ever dropped.

Two kinds of validity are kept apart. A row is rejected if it lacks a required field or repeats an
earlier row's id. A malformed tax id, phone or PIN code only sets a flag: it is a gap in the
paperwork, and the sale happened all the same.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    lit,
    trim,
    upper,
    when,
)

from ledgerloom.functions import labels
from ledgerloom.functions.dates import parse_onboarding_date, parse_sale_date
from ledgerloom.functions.identifiers import (
    GST_PATTERN,
    PAN_PATTERN,
    PHONE_PATTERN,
    PIN_CODE_PATTERN,
    format_flag,
)
from ledgerloom.functions.numbers import (
    PERCENT,
    loose_decimal,
    loose_integer,
    plain_decimal,
    plain_integer,
    signed_decimal,
)
from ledgerloom.functions.text import digits_only, match_key, trimmed
from ledgerloom.operators.duplicates import first_copies, rank_sparse_duplicates
from ledgerloom.sources.sheets import TARGET_MONTHS

VALID = "VALID"
REJECT = "REJECT"


@dataclass(frozen=True)
class Cleaning:
    """Optional departures from the standard rules.

    With ``keep_sign``, amounts typed as '-5' or '(5)' stay negative. With ``case_sensitive``, a tax
    id in lower case counts as malformed.
    """

    keep_sign: bool = False
    case_sensitive: bool = False

    def money(self, text: str) -> Column:
        """The amount in a hand-typed cell."""
        return signed_decimal(text) if self.keep_sign else loose_decimal(text)

    def tax_flags(self) -> dict[str, Column]:
        """The format flags of a raw row's PAN and GST number."""
        return {
            "is_valid_pan": format_flag(trim("pan"), PAN_PATTERN, self.case_sensitive),
            "is_valid_gst": format_flag(
                trim("gst_no"), GST_PATTERN, self.case_sensitive
            ),
        }


STANDARD_CLEANING = Cleaning()


def _alias_columns(**rules: Column) -> tuple[Column, ...]:
    return tuple(rule.alias(name) for name, rule in rules.items())


@cache
def _sale_columns(cleaning: Cleaning) -> tuple[Column, ...]:
    return _alias_columns(
        transaction_id=trimmed("transaction_id"),
        txn_date=parse_sale_date("sale_date"),
        customer_id=trimmed("customer_id"),
        customer_name=trimmed("customer_name"),
        region_clean=labels.standard_region("region"),
        branch_clean=labels.standard_branch("branch"),
        product_category_clean=labels.standard_category("product_category"),
        product_name=trimmed("product_name"),
        qty_clean=loose_integer("qty"),
        unit_price_clean=cleaning.money("unit_price"),
        total_amount_clean=cleaning.money("total_amount"),
        discount_pct_clean=loose_decimal("discount_pct", PERCENT),
        net_amount_clean=cleaning.money("net_amount"),
        payment_mode_clean=match_key("payment_mode"),
        sales_rep=trimmed("sales_rep"),
        status_clean=labels.standard_status("status"),
        invoice_no=trimmed("invoice_no"),
        gst_no_raw=trimmed("gst_no"),
        pan_raw=trimmed("pan"),
        **cleaning.tax_flags(),
    )


@cache
def _customer_columns(cleaning: Cleaning) -> tuple[Column, ...]:
    return _alias_columns(
        customer_id=trimmed("customer_id"),
        customer_name=trimmed("customer_name"),
        contact_person=trimmed("contact_person"),
        phone_clean=digits_only("phone"),
        email_clean=trimmed("email"),
        address=trimmed("address"),
        city=trimmed("city"),
        state=trimmed("state"),
        pin_code_clean=digits_only("pin_code"),
        gst_no_raw=trimmed("gst_no"),
        pan_raw=trimmed("pan"),
        credit_limit=cleaning.money("credit_limit"),
        outstanding=cleaning.money("outstanding"),
        risk_rating=match_key("risk_rating"),
        onboarding_date_clean=parse_onboarding_date("onboarding_date"),
        kyc_status_clean=labels.standard_kyc_status("kyc_status"),
        **cleaning.tax_flags(),
        is_valid_phone=format_flag(digits_only("phone"), PHONE_PATTERN),
        is_valid_pin=format_flag(digits_only("pin_code"), PIN_CODE_PATTERN),
    )


@dataclass(frozen=True)
class RecordRules:
    """How the rows of a keyed sheet are cleaned, and which of them are valid.

    Copies are ranked before they are tested, so when the first copy of an id is incomplete, no copy is valid.
    """

    source_type: str
    columns: Callable[[Cleaning], Sequence[Column]]
    id_column: str
    also_required: tuple[str, ...]
    duplicate_flag: str
    cleaning: Cleaning = STANDARD_CLEANING

    def under(self, cleaning: Cleaning) -> RecordRules:
        """The same rules with other cleaning options."""
        return replace(self, cleaning=cleaning)

    def key(self) -> Column:
        """What copies of a record share, on raw and cleaned rows alike. Rows without an id share ''."""
        return coalesce(upper(trim(self.id_column)), lit(""))

    def has_required_fields(self) -> Column:
        """Whether a cleaned row has the fields that are required besides its id."""
        return reduce(
            operator.and_, (col(name).isNotNull() for name in self.also_required)
        )

    def is_complete(self) -> Column:
        """Whether a cleaned row has its id and all other required fields."""
        return col(self.id_column).isNotNull() & self.has_required_fields()

    def missing_fields(self) -> Column:
        """A reason such as 'missing_invoice_no' for each required field that a cleaned row lacks."""
        required = (self.id_column, *self.also_required)
        return array_compact(
            array([when(col(name).isNull(), f"missing_{name}") for name in required])
        )

    def reject_reasons(self) -> Column:
        """Every reason for which a silver row is rejected; empty on a valid row."""
        missing = self.missing_fields()
        return when(col("dup_rank") > 1, array_append(missing, "duplicate")).otherwise(
            missing
        )

    def clean(self, raw: DataFrame, *extra: Column | str) -> DataFrame:
        """Apply the rules that need one row only, carrying along ``extra`` raw columns. Works on streams too."""
        return raw.select("row_id", *self.columns(self.cleaning), *extra)

    def rank(self, rows: DataFrame) -> DataFrame:
        """Add ``dup_rank``, which numbers the copies of each id in sheet order."""
        return rank_sparse_duplicates(rows, self.key(), "row_id", "dup_rank")

    def mark(self, ranked: DataFrame) -> DataFrame:
        """Add the duplicate flag and ``record_status`` to cleaned rows that have a ``dup_rank``."""
        is_duplicate = col("dup_rank") > 1
        status = when(self.is_complete() & ~is_duplicate, VALID).otherwise(REJECT)
        return ranked.withColumns(
            {self.duplicate_flag: is_duplicate.cast("int"), "record_status": status}
        )

    def silver(self, raw: DataFrame) -> DataFrame:
        """The silver table of a raw sheet."""
        return self.mark(self.clean(self.rank(raw), "dup_rank"))

    def rejects(self, silver: DataFrame) -> DataFrame:
        """The rejected rows of a silver table, with ``reject_reasons``."""
        return silver.where(col("record_status") == REJECT).withColumn(
            "reject_reasons", self.reject_reasons()
        )

    def first_copies(self, cleaned: DataFrame) -> DataFrame:
        """The first copy of each id among cleaned rows, complete or not."""
        return first_copies(
            cleaned.where(col(self.id_column).isNotNull()),
            upper(self.id_column),
            "row_id",
        )

    def valid(self, cleaned: DataFrame) -> DataFrame:
        """The valid rows among cleaned ones. Cheaper than :meth:`silver`, as later copies need no number."""
        # Tested before the shuffle, the required fields need not travel for a report that doesn't use them.
        tested = cleaned.withColumn("_is_complete", self.has_required_fields())
        return self.first_copies(tested).where("_is_complete").drop("_is_complete")


SALE_RULES = RecordRules(
    source_type="Sales Transaction",
    columns=_sale_columns,
    id_column="transaction_id",
    also_required=("customer_id", "invoice_no"),
    duplicate_flag="is_duplicate_txn",
)
CUSTOMER_RULES = RecordRules(
    source_type="Customer Record",
    columns=_customer_columns,
    id_column="customer_id",
    also_required=("customer_name",),
    duplicate_flag="is_duplicate_customer",
)


def is_valid() -> Column:
    """Whether a silver row is valid."""
    return col("record_status") == VALID


def customer_key() -> Column:
    """The cleaned customer id in the form that links sales to the master."""
    return upper("customer_id").alias("customer_key")


def product_key() -> Column:
    """The cleaned product name in the form that links sales to the price list."""
    return upper("product_name").alias("product_key")


def cast_targets(raw: DataFrame) -> DataFrame:
    """Type the targets sheet. It is maintained with care, so it is neither cleaned nor checked."""
    amounts = {name: plain_decimal(name) for name in (*TARGET_MONTHS, "annual_target")}
    return raw.select(
        "row_id",
        *_alias_columns(sales_rep=trim("sales_rep"), region=trim("region"), **amounts),
    )


def cast_pricing(raw: DataFrame) -> DataFrame:
    """Type the price list. Like the targets, it is neither cleaned nor checked."""
    columns = _alias_columns(
        product_category=trim("product_category"),
        product_name=trim("product_name"),
        base_price=plain_decimal("base_price"),
        gst_rate_pct=plain_decimal("gst_rate_pct", PERCENT),
        commission_pct=plain_decimal("commission_pct", PERCENT),
        min_qty=plain_integer("min_qty"),
        max_discount_pct=plain_decimal("max_discount_pct", PERCENT),
    )
    return raw.select("row_id", *columns)
