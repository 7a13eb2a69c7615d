"""The dashboard's period and status slicers."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions import fiscal
from ledgerloom.functions.aggregates import UNKNOWN
from ledgerloom.functions.labels import STATUSES

_SLICER_PATTERNS = {
    "fiscal_year": "FY[0-9]{4}",
    "fiscal_quarter": "FQ[1-4]",
    "month_year": "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2}",
    "status": "|".join([*STATUSES, UNKNOWN]),
}


@dataclass(frozen=True)
class Slicers:
    """Selected slicer values, e.g. 'FY2025', 'FQ2', 'Completed' and 'Aug-24'. None means no filter."""

    fiscal_year: str | None = None
    fiscal_quarter: str | None = None
    status: str | None = None
    month_year: str | None = None

    def __post_init__(self) -> None:
        for slicer, pattern in _SLICER_PATTERNS.items():
            value = getattr(self, slicer)
            if value is not None and not re.fullmatch(pattern, value):
                raise ValueError(f"{value!r} is not a {slicer}; it must fit {pattern}")

    def apply(self, facts: DataFrame) -> DataFrame:
        """Filter facts by the selected values. A null date matches no period, and a null status matches 'Unknown'."""
        if self.fiscal_year:
            facts = facts.where(fiscal.in_fiscal_year("txn_date", self.fiscal_year))
        if self.fiscal_quarter:
            facts = facts.where(
                fiscal.fiscal_quarter("txn_date") == self.fiscal_quarter
            )
        if self.month_year:
            facts = facts.where(fiscal.month_label("txn_date") == self.month_year)
        if self.status:
            facts = facts.where(
                col("status").isNull()
                if self.status == UNKNOWN
                else col("status") == self.status
            )
        return facts
