"""Controlled vocabularies: canonical labels for regions, branches, categories and statuses."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, find_in_set, get, lit, trim, upper

from ledgerloom.functions.text import sentence_case

# Canonical labels and their known variants in the source sheets.
REGIONS = ("North", "South", "East", "West", "Central")
REGION_INITIALS = {"N": "North", "S": "South", "E": "East", "W": "West"}
CATEGORIES = ("Loans", "Mutual Funds", "Fixed Deposits", "Credit Cards", "Insurance")
CATEGORY_TYPOS = {"Lonas": "Loans"}
STATUSES = ("Completed", "Pending", "Cancelled", "Failed", "In Process", "Refunded")
KYC_STATUSES = ("Completed", "Pending", "Expired")
KYC_SYNONYMS = {"Done": "Completed"}
RISK_RATINGS = ("LOW", "MEDIUM", "HIGH")
BRANCH_TYPOS = {
    "Ahemdabad": "Ahmedabad",
    "Bangalroe": "Bangalore",
    "Hyderbad": "Hyderabad",
    "Jaippur": "Jaipur",
    "Nagppur": "Nagpur",
    "Patana": "Patna",
}


def standardize_label(
    text: Column | str, labels: Iterable[str], variants: Mapping[str, str] | None = None
) -> Column:
    """Map text to its canonical label, ignoring case and surrounding spaces. Return null if none matches."""
    label_map = {label: label for label in labels} | dict(variants or {})
    position = find_in_set(upper(trim(text)), lit(",".join(label_map).upper()))
    return get(lit(list(label_map.values())), position - 1)


def standard_region(text: Column | str) -> Column:
    """Map a region name or initial to one of the five canonical regions."""
    return standardize_label(text, REGIONS, REGION_INITIALS)


def standard_branch(text: Column | str) -> Column:
    """Correct known branch typos. Branches are not a fixed set, so other values are just trimmed and sentence-cased."""
    return coalesce(
        standardize_label(text, (), BRANCH_TYPOS), sentence_case(trim(text))
    )


def standard_category(text: Column | str) -> Column:
    """Map text to one of the five canonical product categories."""
    return standardize_label(text, CATEGORIES, CATEGORY_TYPOS)


def standard_status(text: Column | str) -> Column:
    """Map text to one of the six canonical sale statuses."""
    return standardize_label(text, STATUSES)


def standard_kyc_status(text: Column | str) -> Column:
    """Map text to one of the three canonical KYC statuses."""
    return standardize_label(text, KYC_STATUSES, KYC_SYNONYMS)
