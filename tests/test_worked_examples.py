"""Tests for reports against hand-computed results, to catch bugs shared by a job and its SQL. All data is synthetic."""

from datetime import date, datetime

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.dashboard.chart_table import read_chart
from ledgerloom.dashboard.slicers import Slicers
from ledgerloom.sources.warehouse import Warehouse
from tests.made_up import customer, sale, target, write_sheets


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_job(job_name, options=None, **records):
        result_df = JOBS[job_name](
            spark, write_sheets(tmp_path / "in", **records), **(options or {})
        )
        return [tuple(row) for row in result_df.sort(result_df.columns).collect()]

    return run_job


def payment(payment_id, amount, invoice_no=None, **overrides):
    defaults = {"customer_id": "c1", "payment_date": "1-Mar-2025"}
    return (
        defaults
        | {"payment_id": payment_id, "invoice_no": invoice_no, "amount": amount}
        | overrides
    )


def test_customer_fields_standardised(rows_of):
    raw_customer = customer(
        "C1",
        phone="10000-00001",
        pin_code="100 00",
        risk_rating=" low",
        kyc_status="done",
    )
    assert rows_of("customer_fields_standardised", customers=[raw_customer]) == [
        (
            1,
            "10000-00001",
            "1000000001",
            1,
            "100 00",
            "10000",
            0,
            " low",
            "LOW",
            "done",
            "Completed",
        )
    ]


def test_sales_repair_proposals(rows_of):
    sales = [
        sale("T1", sale_date=" 45000 ", net_amount="Rs. 1,234.50"),
        sale(
            "T2",
            sale_date="05/06/2024",
            net_amount="#VALUE!",
            total_amount="200",
            discount_pct="7.5",
        ),
        sale("T3", sale_date="soon"),
        sale("T3", sale_date="2024-05-15"),
        sale("T4"),
    ]
    assert rows_of("sales_repair_proposals", sales=sales) == [
        (1, "T1", "net_amount", "Rs. 1,234.50", "1234.50", "currency_mark_removed"),
        (1, "T1", "sale_date", " 45000 ", "2023-03-15", "padding_removed"),
        (2, "T2", "net_amount", "#VALUE!", "185.00", "total_less_discount"),
        (2, "T2", "sale_date", "05/06/2024", "2024-06-05", "day_first_assumed"),
        (3, "T3", "sale_date", "soon", None, None),
    ]


def test_ignored_corrections(rows_of):
    sales = [
        sale("T1"),
        sale("T1", qty="9"),
        sale("t1", net_amount="90", product_name="HOME LOAN"),
    ]
    sales += [sale("T2", invoice_no=None), sale("T2"), sale("T3"), sale("T3")]
    assert rows_of("ignored_corrections", sales=sales) == [
        ("T1", 3, "net_amount", "100.00", "90.00")
    ]


def test_target_sheet_footing(rows_of):
    targets = [target("A", annual_target="1200"), target("B", annual_target="1250")]
    targets.append(target("C", jun_24="TBD", annual_target="1100"))
    assert rows_of("target_sheet_footing", targets=targets) == [
        (2, "B", 1250, 1200, 0, 50),
        (3, "C", 1100, 1100, 1, 0),
    ]


def test_rep_attribution_conflicts(rows_of):
    sales = [
        sale(f"T{n}", sales_rep=rep)
        for n, rep in enumerate(["Asha Rao", "Mira Rao", "MIRA RAO", "M. Rao"])
    ]
    targets = [target("Asha Rao"), target("Mira Rao")]
    assert rows_of("rep_attribution_conflicts", sales=sales, targets=targets) == [
        ("MIRA RAO", "Asha Rao", 2, 200)
    ]


def test_period_cutoff_test(rows_of):
    sale_dates = [
        "2-Apr-2024",
        "31-Mar-2024",
        "3-Apr-2024",
        "30-Apr-2024",
        "1-May-2024",
    ]
    sales = [
        sale(f"T{n}", invoice_no=f"B1/{n}", sale_date=day)
        for n, day in enumerate(sale_dates, start=8)
    ]
    assert rows_of("period_cutoff_test", sales=sales) == [
        ("T9", "B1/", 9, date(2024, 3, 31), date(2024, 4, 1), 100)
    ]


def test_sales_without_kyc(rows_of):
    customers = [
        customer(
            "C1",
            risk_rating="High",
            kyc_status="Pending",
            loaded_at=datetime(2024, 5, 2),
        ),
        customer(
            "C1",
            risk_rating="High",
            kyc_status="Done",
            loaded_at=datetime(2024, 5, 20, 23),
        ),
    ]
    sales = [sale(f"T{day}", sale_date=f"{day}-May-2024") for day in (1, 19, 20, 21)]
    assert rows_of("sales_without_kyc", sales=sales, customers=customers) == [
        (date(2024, 5, 1), None, 1, 1, 100),
        (date(2024, 5, 1), "HIGH", 3, 1, 100),
    ]


def test_product_growth_bridge(rows_of):
    sales = [
        sale("T1", sale_date="31-Mar-2024"),
        sale("T2", net_amount="150"),
        sale("T3", net_amount="130"),
    ]
    sales.append(sale("T4", product_name="Gold Card"))
    assert rows_of("product_growth_bridge", sales=sales) == [
        ("GOLD CARD", 0, 0, 1, 100, 100, 0),
        ("HOME LOAN", 1, 100, 2, 280, 100, 80),
    ]


def test_ageing_and_allocation(rows_of):
    sale_dates = {
        "A": "1-Mar-2025",
        "B": "28-Feb-2025",
        "C": None,
        "D": "1-Apr-2025",
        "E": "1-Jan-2024",
    }
    sales = [
        sale(key, invoice_no=key, sale_date=day) for key, day in sale_dates.items()
    ] + [sale("F", status="Failed")]
    payments = [
        payment("P1", "40", "b"),
        payment("P2", "130", "E"),
        payment("P3", "70"),
        payment("P4", "200", "D"),
    ]
    payments += [
        payment("P5", "(90)"),
        payment("p3", "999"),
        payment("P6", "999", payment_date="1-Apr-2025"),
    ]
    records = {
        "sales": sales,
        "payments": payments,
        "customers": [customer("C1", outstanding="45")],
    }
    assert rows_of("receivables_ageing", **records) == [
        ("C1", 100, 60, 0, 0, 100, 30, 180, 50, 45, 5)
    ]
    assert rows_of("unapplied_cash_allocation", **records) == [
        ("P3", "A", "C1", 10, 90),
        ("P3", "B", "C1", 60, 0),
        ("P4", "A", "C1", 90, 0),
        ("P4", "C", "C1", 20, 80),
    ]


def test_refund_matching(rows_of):
    amounts = {"R1": "-60", "R2": "60", "R3": None, "R4": "1", "R5": "1"}
    sales = [
        sale("T1"),
        *(
            sale(key, status="Refunded", net_amount=amount)
            for key, amount in amounts.items()
        ),
    ]
    id_pairs = [
        ("R1", " "),
        (" r1", "t1"),
        ("R1", "T9"),
        ("R2", "T1"),
        ("R3", "T1"),
        ("R4", "R1"),
    ]
    references = [
        {"transaction_id": refund, "original_transaction_id": original}
        for refund, original in id_pairs
    ]
    assert rows_of("refund_matching", sales=sales, refund_references=references) == [
        ("R1", 60, "T1", 100, 60, "matched"),
        ("R2", 60, "T1", 100, 120, "above_amount"),
        ("R3", None, "T1", 100, 120, "amount_unknown"),
        ("R4", 1, "R1", None, None, "no_original"),
        ("R5", 1, None, None, None, "no_reference"),
    ]


def test_month_and_unknown_status_slicers_filter_trend_breakdown_and_stored_charts(
    spark, tmp_path, rows_of
):
    sales = [
        sale("T1"),
        sale("T2", status=None),
        sale("T3", status="?", sale_date="1-Jun-2024", net_amount="7"),
    ]
    june_filters = {
        "fiscal_year": "FY2025",
        "fiscal_quarter": "FQ1",
        "month_year": "Jun-24",
        "status": "Unknown",
    }
    assert rows_of("sales_trend", {"status": "Unknown"}, sales=sales) == [
        ("FY2025", 2, "FQ1", "May-24", 100, 1, 1),
        ("FY2025", 3, "FQ1", "Jun-24", 7, 1, 2),
    ]
    assert rows_of("sales_breakdown_sliced", june_filters, sales=sales) == [
        ("Patna", 7, 1, 1.0, 1)
    ]

    warehouse = Warehouse(spark, tmp_path / "out")
    rows_of(
        "dashboard_charts_by_slicer", {"warehouse_dir": warehouse.path}, sales=sales
    )
    assert read_chart(warehouse, "branch", Slicers(**june_filters)).collect() == [
        ("Patna", 7, 1, 1)
    ]
    assert read_chart(warehouse, "trend").collect() == [
        ("2024-05", 200, 2, 1),
        ("2024-06", 7, 1, 2),
    ]
    assert warehouse.read("dim_date").count() == 18
