"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from ledgerloom.catalog import JOBS
from ledgerloom.plans.layers import Layers
from ledgerloom.plans.silver import RecordRules
from tests.made_up import customer, sale, write_sheets
from tests.settings import setting

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def layers(spark, sample_dir):
    return Layers.open(spark, sample_dir)


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan):
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    required_cols = {
        "row_id",
        "transaction_id",
        "customer_id",
        "invoice_no",
        "sale_date",
        "net_amount",
    }
    assert (
        columns_read(plan_of(JOBS["sales_trend"](spark, sample_dir))) == required_cols
    )


def test_partial_deduplication_runs_before_single_shuffle(layers, plan_of):
    nodes = operators(plan_of(layers.valid_sales))
    assert nodes.count("Exchange") == 1
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_silver_sales_shuffles_once_and_prunes_remarks(layers, plan_of):
    plan = plan_of(layers.silver_sales)
    assert operators(plan).count("Exchange") == 1
    assert "remarks" not in columns_read(plan)


@pytest.mark.parametrize(
    ("table", "scans"), [("gold_compliance_exceptions", 2), ("gold_targets_long", 1)]
)
def test_table_needs_one_scan_per_sheet_and_no_shuffle(layers, plan_of, table, scans):
    nodes = operators(plan_of(getattr(layers, table)))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (scans, 0)


@pytest.mark.parametrize(
    "job",
    [
        "sales_breakdown",
        "kpis_by_slicer",
        "layer_reconciliation",
        "rep_commission",
        "tax_id_cross_check",
    ],
)
def test_job_has_no_python_udf_forced_broadcast_or_cross_join(
    spark, sample_dir, plan_of, job
):
    nodes = operators(plan_of(JOBS[job](spark, sample_dir)))
    assert "Exchange" in nodes
    assert not [
        node
        for node in nodes
        if re.search("Python|Pandas|Arrow|Broadcast|Cartesian", node)
    ]


def test_reconciliation_ranks_each_sheet_once(spark, sample_dir, plan_of, monkeypatch):
    ranked_keys, rank = [], RecordRules.rank
    monkeypatch.setattr(
        RecordRules,
        "rank",
        lambda rules, df: ranked_keys.append(rules.id_column) or rank(rules, df),
    )
    plan = plan_of(JOBS["layer_reconciliation"](spark, sample_dir))
    assert sorted(ranked_keys) == ["customer_id", "transaction_id"]
    assert not [node for node in operators(plan) if node.startswith("Window")]
    assert plan.count(
        "sales_transactions"
    ) == 1 and "transaction_id" not in columns_read(plan)


def test_actuals_scan_sales_once(layers, plan_of):
    assert plan_of(layers.gold_actuals_by_month).count("sales_transactions") == 1


def test_as_of_join_distributes_skewed_customer_day_without_aqe(spark, tmp_path):
    sales = [sale(f"T{i}", customer_id=f"C{i if i % 3 else 0}") for i in range(9000)]
    data_dir = write_sheets(
        tmp_path,
        sales=sales,
        customers=[customer("C0", loaded_at=datetime(2024, 1, 1))],
    )
    with setting(spark, "spark.sql.shuffle.partitions", 20), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        df = JOBS["sales_risk_as_of"](spark, data_dir).select(
            spark_partition_id().alias("task"), "version_no"
        )
        task_stats = (
            df.groupBy("task")
            .agg(count("*").alias("sales"), count("version_no").alias("known"))
            .collect()
        )
    assert sum(task.known for task in task_stats) == 3000
    assert max(task.sales for task in task_stats) < 900


def test_fact_join_splits_skewed_customer_partition(spark, tmp_path):
    sales = [sale(f"T{i}", customer_id=f"C{i if i % 3 else 0}") for i in range(18_000)]
    layers = Layers.open(
        spark, write_sheets(tmp_path, sales=sales, customers=[customer("C0")])
    )
    # Scale the AQE size thresholds down to match the small test dataset.
    with (
        setting(spark, "spark.sql.shuffle.partitions", 30),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k"),
    ):
        by_partition = layers.gold_fact_sales.groupBy(spark_partition_id())
        task_stats = by_partition.agg(
            count("customer_name").alias("sales"), F.max("transaction_id")
        ).collect()
    assert sum(task.sales for task in task_stats) == 6000
    assert max(task.sales for task in task_stats) < 2000
