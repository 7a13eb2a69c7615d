"""Builders for small raw test datasets. All names, tax IDs, phone numbers and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.sources.exports import ARCHIVE
from ledgerloom.sources.sheets import (
    CUSTOMERS,
    PAYMENTS,
    PRICING,
    REFUND_REFERENCES,
    REGISTERS,
    SALES,
    SHEETS,
    TARGET_MONTHS,
    TARGETS,
    Sheet,
)

Record = dict[str, object]

LOADED_AT = datetime(2024, 6, 1)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BLANKS = (None, "", "  ")


def sale(transaction_id: str | None, **overrides: object) -> Record:
    """Build a raw sales record with valid defaults and optional field overrides."""
    return {
        "transaction_id": transaction_id,
        "sale_date": "15-May-2024",
        "customer_id": "C1",
        "customer_name": "Alpha Mills",
        "region": "North",
        "branch": "Patna",
        "product_category": "Loans",
        "product_name": "Home Loan",
        "qty": "1",
        "unit_price": "100",
        "total_amount": "100",
        "discount_pct": "0",
        "net_amount": "100",
        "payment_mode": "UPI",
        "sales_rep": "Asha Rao",
        "status": "Completed",
        "invoice_no": f"INV/{transaction_id}",
        "gst_no": "27ABCDE1234F1Z5",
        "pan": "ABCDE1234F",
    } | overrides


def customer(customer_id: str | None, **overrides: object) -> Record:
    """Build a raw customer record with an ID, a name and optional field overrides."""
    return {
        "customer_id": customer_id,
        "customer_name": f"Firm {customer_id}",
    } | overrides


def target(sales_rep: str | None, amount: str = "100", **overrides: object) -> Record:
    """Build a raw sales target record with the same amount for every month."""
    return (
        {"sales_rep": sales_rep, "region": "North"}
        | dict.fromkeys(TARGET_MONTHS, amount)
        | overrides
    )


def write_rows(path: Path, sheet: Sheet, records: Iterable[Record]) -> None:
    """Write records to a single Parquet file. ``row_id`` defaults to each record's 1-based position."""
    types = {"row_id": pa.int64(), "loaded_at": pa.timestamp("us")}
    schema = pa.schema(
        [(name, types.get(name, pa.string())) for name in sheet.schema.names]
    )
    rows = [
        {"row_id": row_id, "loaded_at": LOADED_AT} | record
        for row_id, record in enumerate(records, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.replace(path)


def write_sheets(folder: Path, **records: Iterable[Record]) -> str:
    """Write every raw sheet and register from records keyed by name. Omitted ones are written empty."""
    for sheet in (*SHEETS, *REGISTERS):
        write_rows(Path(sheet.path_in(str(folder))), sheet, records.get(sheet.name, ()))
    return str(folder)


def to_csv(sheet: Sheet, records: Iterable[Mapping[str, object]]) -> str:
    """Serialize records to CSV text with the sheet's header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, sheet.fields, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def write_exports(
    folder: Path,
    files: Sequence[tuple[str, str, str]],
    name: str = ARCHIVE,
    first_id: int = 1,
    days: Sequence[int] = (),
) -> str:
    """Write (sheet, file name, text) tuples to a Parquet archive, loaded at ``days`` offsets or one day apart."""
    file_ids = range(first_id, first_id + len(files))
    cols = {
        column: pa.array([file[index] for file in files], pa.string())
        for index, column in enumerate(("sheet", "file_name", "csv_text"))
    }
    loaded_at = pa.array(
        [LOADED_AT + timedelta(days=day) for day in days or range(len(files))],
        pa.timestamp("us"),
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            {"file_id": pa.array(file_ids, pa.int64()), **cols, "loaded_at": loaded_at}
        ),
        folder / name,
    )
    return str(folder)


def write_loose_files(folder: Path, files: Sequence[tuple[str, str, str]]) -> str:
    """Write (sheet, file name, text) tuples as individual CSV files."""
    folder.mkdir(parents=True, exist_ok=True)
    for _, name, text in files:
        (folder / name).write_bytes(text.encode())
    return str(folder)


def make_edge_case_records(seed: int = 0, sales: int = 900) -> dict[str, list[Record]]:
    """Generate sheets from small pools of edge-case values to produce ties, duplicates, blanks and overflows.

    Keys are skewed: a third of the sales share one transaction ID, and a third of the customers share one customer ID.
    Row IDs are sparse, sometimes negative, and independent of load order.
    """
    rng = random.Random(seed)

    def pick_or_blank(*values: str) -> str | None:
        return rng.choice(BLANKS) if rng.random() < 0.08 else rng.choice(values)

    def pick_noisy(*values: str) -> str | None:
        value = rng.choice(values)
        return pick_or_blank(value, value, value.lower(), value.upper(), f" {value} ")

    def make_key(prefix: str, count: int) -> str | None:
        number = 0 if rng.random() < 1 / 3 else rng.randrange(count)
        return pick_noisy(
            f"{prefix}-{number}"
            + rng.choices(["", NO_BREAK_SPACE, "\t", "é"], [40, 1, 1, 1])[0]
        )

    def make_amount() -> str | None:
        edge_cases = (
            "0",
            "-250",
            "(99.5)",
            "INR -5",
            "5/-",
            "₹1,23,456.505",
            "Rs. 1.50",
            ".5",
            "12.",
            ".",
            "1.02E+06",
            "९५",
        )
        extremes = (
            "9999999999999999.99",
            "9999999999999999.995",
            "1" * 45,
            "0" * 50 + "7",
        )
        return pick_or_blank(
            *rng.choices(
                [
                    ("100", "250.00"),
                    (f"{rng.uniform(0, 900):.2f}",),
                    edge_cases,
                    extremes,
                ],
                [9, 6, 4, 0.2],
            )[0]
        )

    def make_date() -> str | None:
        day = rng.choice(
            [date(2024, 3, 25), date(2024, 12, 20), date(2025, 3, 20)]
        ) + timedelta(rng.randrange(45))
        parseable = (
            f"{day:%d-%b-%Y}",
            f"{day.day}-{day:%b-%Y}".upper(),
            str((day - date(1899, 12, 30)).days),
        )
        edge_cases = (
            "5-Apr-1924",
            "0045400",
            "0",
            "31-Feb-2024",
            "1-Jan-0000",
            "2958466",
            " 45400",
            "45400\n",
            str(day),
        )
        return pick_or_blank(*(parseable if rng.random() < 0.85 else edge_cases))

    def make_tax_ids() -> Record:
        pan, other_pan = (f"ABCDE{rng.randrange(150):04}F" for _ in range(2))
        return {
            "pan": pick_noisy(
                *[pan] * 6, pan[:-1], pan + "\n", "\N{KELVIN SIGN}" + pan[1:]
            ),
            "gst_no": pick_noisy(
                *[f"27{pan}1Z5"] * 4, f"27{other_pan}AZC", f"27{pan}1X5", "APPLIED"
            ),
        }

    def add_load_metadata(records: list[Record]) -> list[Record]:
        row_ids = rng.sample(range(-(10**12), 10**12), len(records))
        start_times = (
            datetime(2024, 3, 28),
            datetime(2024, 9, 25),
            datetime(2024, 12, 25),
            datetime(2025, 4, 1),
        )
        return [
            record
            | {
                "row_id": row_id,
                "loaded_at": rng.choice(start_times)
                + timedelta(hours=12 * rng.randrange(30)),
            }
            for record, row_id in zip(records, row_ids)
        ]

    reps = (
        "Asha Rao",
        "Dev Narao",
        "Mira Rao",
        "Émile Côté",
        "Solo",
        "Lia " + "Long" * 8,
        "Max X" + "Long" * 8,
    )
    products = ("Home Loan", "Gold Card", "Term Plan")
    names = (
        "Alpha Mills",
        "Alpha Mill",
        "Alpha Hills",
        "Álpha Mills",
        "Beta Works",
        "Bet Work",
        "A",
        "Gamma " * 50,
    )
    numbers = ("100", " 250.005 ", "0", "-40", "+.5", "TBD", "1,000", "1" * 20)
    edge_case_invoices = ("TBA", "7", "9" * 18, "9" * 19)
    sheets = {
        SALES.name: add_load_metadata(
            [
                {
                    "transaction_id": make_key("TX", 2 * sales),
                    "sale_date": make_date(),
                    "customer_name": pick_noisy(*names),
                    "customer_id": make_key("CU", 200),
                    "region": pick_noisy(
                        "North", "N", "South", "E", "Central", "C", "Nor th"
                    ),
                    "branch": pick_noisy(
                        *["Port Élan"] * 90,
                        "Port Elan",
                        "Prot Élan",
                        "Patana",
                        "Patna",
                        "ñ",
                    ),
                    "product_category": pick_noisy(
                        "Loans", "Lonas", "Mutual Funds", "Crypto"
                    ),
                    "product_name": pick_noisy(*products, "Unlisted"),
                    "qty": pick_or_blank(
                        "1", "1", "2", "3 units", "-2.0", "two", "9" * 18, "9" * 19
                    ),
                    "unit_price": make_amount(),
                    "total_amount": make_amount(),
                    "discount_pct": pick_or_blank(
                        "0", "7.5%", "10", "12.345", "150", "999.995"
                    ),
                    "net_amount": make_amount(),
                    "payment_mode": pick_noisy("UPI", "Cheque"),
                    "sales_rep": pick_noisy(
                        *reps, "A. Rao", "Rao, Asha", "Marisolo", "Web Desk"
                    ),
                    "status": pick_noisy(
                        "Completed",
                        "Completed",
                        "In Process",
                        "Failed",
                        "Cancelled",
                        "Done",
                    ),
                    "invoice_no": pick_noisy(
                        *[f"B{rng.randrange(2)}/{rng.randrange(400):05}"] * 9,
                        *edge_case_invoices,
                    ),
                    "remarks": pick_or_blank('said "no",\nthen yes', "x" * 3000),
                    **make_tax_ids(),
                }
                for _ in range(sales)
            ]
        ),
        CUSTOMERS.name: add_load_metadata(
            [
                {
                    "customer_id": make_key("CU", 180),
                    "customer_name": pick_noisy(*names),
                    "phone": pick_or_blank(
                        *[f"10000-{rng.randrange(200):05}"] * 4,
                        "+91 1000000001",
                        "none",
                    ),
                    "email": pick_noisy(
                        *[f"desk{rng.randrange(300)}@firm.example"] * 3, "n/a"
                    ),
                    "address": pick_or_blank("1, Mill Road\nFloor 2"),
                    "city": pick_noisy("Patna", "Port Élan"),
                    "state": pick_noisy("Upland", "Lowland"),
                    "pin_code": pick_or_blank("100001", "100 001", "100002", "10000"),
                    "credit_limit": make_amount(),
                    "outstanding": make_amount(),
                    "risk_rating": pick_noisy(*["Low", "Medium"] * 3, "High", "Watch"),
                    "onboarding_date": pick_or_blank(
                        *(
                            "2024-03-05",
                            "2024/04/30",
                            "5-mar-2024",
                            "05 APR 2024",
                            "MAY 1, 2024",
                            "December 21, 2024",
                        ),
                        *(
                            "05/06/2024",
                            "6/6/2024",
                            "04/21/2024",
                            "21/4/2024",
                            "13/13/2024",
                            "0/5/2024",
                        ),
                        *(
                            "Aug 21, 2024",
                            "0000-01-01",
                            "2024-02-30",
                            "2024-3-5",
                            "45400",
                            "2024-03-05 ",
                        ),
                    ),
                    "kyc_status": pick_noisy(
                        "Completed", "Done", "Pending", "Expired", "?"
                    ),
                    **make_tax_ids(),
                }
                for _ in range(sales // 3)
            ]
        ),
        TARGETS.name: add_load_metadata(
            [
                {
                    "sales_rep": pick_noisy(*reps),
                    "region": pick_noisy("North", "South", "N"),
                }
                | {
                    month: pick_or_blank(*numbers)
                    for month in (*TARGET_MONTHS, "annual_target")
                }
                for _ in range(25)
            ]
        ),
        PRICING.name: add_load_metadata(
            [
                {
                    "product_category": pick_noisy("Loans"),
                    "product_name": pick_noisy(*products),
                }
                | {
                    "min_qty": pick_or_blank("2", " 3", "few"),
                    "base_price": pick_or_blank(*numbers),
                }
                | {
                    field: pick_or_blank("10", "1.255", "-1", "18%", "1000")
                    for field in PRICING.fields
                    if field.endswith("_pct")
                }
                for _ in range(12)
            ]
        ),
    }

    refunds = rng.sample(sheets[SALES.name], sales // 8)
    for refund in refunds:
        refund["status"] = "Refunded"
    references = [
        {
            "transaction_id": refund["transaction_id"],
            "original_transaction_id": original["transaction_id"],
        }
        for refund, original in zip(
            rng.choices(refunds, k=sales // 4),
            rng.choices(sheets[SALES.name][:40], k=sales),
        )
    ]
    payments = [
        {
            "payment_id": make_key("RC", 4 * sales),
            "customer_id": paid_sale["customer_id"],
            "invoice_no": rng.choice(
                [paid_sale["invoice_no"], paid_sale["invoice_no"], None, "TBA"]
            ),
            "payment_date": make_date(),
            "amount": make_amount(),
        }
        for paid_sale in rng.choices(sheets[SALES.name], k=sales)
    ]
    return sheets | {
        PAYMENTS.name: add_load_metadata(payments),
        REFUND_REFERENCES.name: add_load_metadata(references),
    }
