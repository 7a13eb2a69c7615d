"""Schemas and readers for the four sales workbook sheets and the two supplementary registers.

Each sheet lands as the Parquet table ``<data_dir>/<table>.parquet``, with all source columns stored
as raw strings. The loader adds ``row_id``, the unique row position used to order duplicates, and,
for the large sheets, the ingestion timestamp ``loaded_at``.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerloom.sources.storage import fingerprint

# Month columns of the targets sheet in fiscal order, and their period labels.
TARGET_MONTHS = tuple(
    "apr_24 may_24 jun_24 jul_24 aug_24 sep_24 oct_24 nov_24 dec_24 jan_25 feb_25 mar_25".split()
)
TARGET_PERIODS = tuple(month.capitalize().replace("_", "-") for month in TARGET_MONTHS)

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class SheetSchemaError(ValueError):
    """Raised when a declared column is missing from a landing table or has the wrong type."""


@dataclass(frozen=True)
class Sheet:
    """A source sheet definition: its name in the workbook, landing table name and ordered string fields."""

    name: str
    table: str
    fields: tuple[str, ...]
    has_arrival_time: bool = False

    @property
    def text_schema(self) -> StructType:
        """The schema of the source columns, all typed as strings."""
        return StructType([StructField(field, StringType()) for field in self.fields])

    @property
    def schema(self) -> StructType:
        """The landing table schema: ``row_id``, the source columns and, if applicable, ``loaded_at``."""
        arrival_fields = (
            [StructField("loaded_at", TimestampNTZType())]
            if self.has_arrival_time
            else []
        )
        return StructType(
            [StructField("row_id", LongType()), *self.text_schema, *arrival_fields]
        )

    def path_in(self, data_dir: str) -> str:
        """Return the path of the landing table under ``data_dir``."""
        return f"{data_dir}/{self.table}.parquet"


SALES = Sheet(
    name="sales",
    table="sales_transactions",
    fields=tuple(
        """transaction_id sale_date customer_name customer_id region branch product_category product_name
        qty unit_price total_amount discount_pct net_amount payment_mode sales_rep status invoice_no
        gst_no pan remarks""".split()
    ),
    has_arrival_time=True,
)
CUSTOMERS = Sheet(
    name="customers",
    table="customer_master",
    fields=tuple(
        """customer_id customer_name contact_person phone email address city state pin_code gst_no pan
        credit_limit outstanding risk_rating onboarding_date kyc_status""".split()
    ),
    has_arrival_time=True,
)
TARGETS = Sheet(
    name="targets",
    table="monthly_targets",
    fields=("sales_rep", "region", *TARGET_MONTHS, "annual_target"),
)
PRICING = Sheet(
    name="pricing",
    table="product_pricing",
    fields=tuple(
        "product_category product_name base_price gst_rate_pct commission_pct min_qty max_discount_pct".split()
    ),
)
SHEETS = (SALES, CUSTOMERS, TARGETS, PRICING)

PAYMENTS = Sheet(
    name="payments",
    table="payments_received",
    fields=("payment_id", "customer_id", "invoice_no", "payment_date", "amount"),
    has_arrival_time=True,
)
REFUND_REFERENCES = Sheet(
    name="refund_references",
    table="refund_references",
    fields=("transaction_id", "original_transaction_id"),
    has_arrival_time=True,
)
REGISTERS = (PAYMENTS, REFUND_REFERENCES)


def read_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Read a sheet's declared columns. Validate the schema first, since missing columns would read as null."""
    path = sheet.path_in(data_dir)
    _validate_schema(spark, path, sheet, fingerprint(spark, path))
    return spark.read.schema(sheet.schema).parquet(path)


@lru_cache
def _validate_schema(spark: SparkSession, path: str, sheet: Sheet, _state: str) -> None:
    """Check column names and types. Cached per session and table fingerprint because it triggers a Spark job."""
    try:
        actual_types = {
            field.name.lower(): field.dataType
            for field in spark.read.parquet(path).schema
        }
    except AnalysisException as exc:
        if exc.getCondition() == _SCHEMA_INFERENCE_ERROR:
            return
        raise
    mismatches = [
        field.simpleString()
        for field in sheet.schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise SheetSchemaError(
            f"{sheet.table} lacks the declared columns {', '.join(mismatches)}"
        )
