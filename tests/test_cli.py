"""Tests for CLI commands, exit codes, and the end-to-end pipeline from CSV exports to dashboards."""

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from stallhouse.cli import main
from stallhouse.sources.schemas import ORDER_ITEMS, PAYMENTS
from tests.support import (
    make_arrow_table,
    make_item,
    payment,
    run_sql,
    make_small_marketplace,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that passes each name in ``dir_options`` as ``--<name> <tmp_path>/<name>``."""

    def run_command(command, dir_options, *extra_args):
        options = [
            arg
            for name in dir_options.split()
            for arg in (f"--{name}", str(tmp_path / name))
        ]
        return main([*command.split(), *options, *extra_args])

    return run_command


def write_exports(directory, tables):
    directory.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pyarrow.csv.write_csv(make_arrow_table(name, rows), directory / f"{name}.csv")


def read_csv(directory):
    return pd.concat(map(pd.read_csv, directory.glob("*.csv")))


def test_individual_commands_run_pipeline_end_to_end(run, tmp_path, capsys, caplog):
    write_exports(tmp_path / "exports", make_small_marketplace())
    assert run("backfill", "exports landing") == 0
    for source in ("orders", "order_items", "payments", "reviews", "snapshots"):
        assert run(f"load --strict --source {source}", "landing warehouse") == 0
    for command in ("verify", "build", "check", "seller-history"):
        assert run(command, "warehouse") == 0
    assert (
        run("preview", "landing warehouse") == run("refresh", "landing warehouse") == 0
    )
    assert len(pd.read_parquet(tmp_path / "warehouse" / "audit" / "preview")) == 4
    assert pd.read_parquet(
        tmp_path / "warehouse" / "audit" / "manifest_mismatches"
    ).empty
    assert run("export", "warehouse output") == 0
    assert read_csv(
        tmp_path / "output" / "partner_scorecard"
    ).partner_segment.tolist() == ["Strategic"]

    assert (
        run(
            "query segment_distribution --csv",
            "save",
            "--data",
            str(tmp_path / "warehouse"),
        )
        == 0
    )
    assert read_csv(
        tmp_path / "save" / "segment_distribution"
    ).item_revenue.tolist() == [250]

    capsys.readouterr()
    statement = """SELECT sum(item_revenue) FROM shop_analytics.partner_monthly_performance
                   JOIN stg_sellers USING (seller_id)"""
    assert run("sql --prefix shop_", "warehouse", statement) == 0
    assert "250.00" in capsys.readouterr().out

    # A synthetic monthly extract with one unparseable price fails the run and leaves the dashboards unchanged.
    published_files = sorted((tmp_path / "output").rglob("*.csv"))
    malformed_csv = (
        f"{ORDER_ITEMS.header}\no1,2,p1,s1,,9000.00,1.00\no1,3,p1,s1,,much,1.00\n"
    )
    (tmp_path / "landing" / "order_items_2018-02.csv").write_text(malformed_csv)
    assert run("run", "landing warehouse output") == 1
    assert pd.read_parquet(
        tmp_path / "warehouse" / "audit" / "stages"
    ).status.tolist() == ["failed", *["skipped"] * 4]
    assert sorted((tmp_path / "output").rglob("*.csv")) == published_files

    # Stale models fail the check, and a synthetic invalid payment loaded since the last build is still reported.
    assert run("check", "warehouse") == 1
    (tmp_path / "landing" / "payments_2018-02.csv").write_text(
        f"{PAYMENTS.header}\no1,2,voucher,1,-999.99\n"
    )
    assert run("load --source payments", "landing warehouse") == 0
    assert run("check", "warehouse") == 1
    report = pd.read_parquet(tmp_path / "warehouse" / "audit" / "check_report")
    assert report[report.status == "fail"].check_type.tolist() == ["non_negative"]
    caplog.clear()
    assert run("export", "warehouse output") == 0
    assert "out of date: partner_kpi_summary" in caplog.text


def test_invalid_data_fails_every_quality_gate_until_quarantined(run, tmp_path):
    # Inject an orphaned order item, a negative payment and a misnamed file.
    tables = make_small_marketplace()
    tables["order_items"].append(make_item("no_such_order"))
    tables["payments"].append(payment("o1", -5, payment_sequential=2))
    write_exports(tmp_path / "exports", tables)

    assert run("backfill", "exports landing") == 1
    (tmp_path / "landing" / "payments_latest.csv").write_text("")
    assert run("load --strict --source payments", "landing warehouse") == 1
    assert run("run", "landing warehouse output") == 1
    assert not (tmp_path / "output").exists()
    assert run("check", "warehouse violations") == 1
    assert len(pd.read_parquet(tmp_path / "warehouse" / "audit" / "check_report")) == 74
    violated_checks = [
        directory.name for directory in (tmp_path / "violations").iterdir()
    ]
    assert violated_checks == ["fact_payments.non_negative.payment_value"]

    assert run("clean-run", "exports quarantine landing warehouse output") == 0
    assert read_csv(
        tmp_path / "output" / "partner_kpi_summary"
    ).item_revenue.tolist() == [250]
    assert pd.read_parquet(
        tmp_path / "quarantine" / "payments" / "area=quarantine"
    ).outcome.tolist() == ["bad_value"]


@pytest.mark.parametrize("command", ["build", "check", "verify"])
def test_missing_warehouse_raises(run, command):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        run(command, "warehouse")


def test_query_accepts_only_supported_options(run, tmp_path, sample_dir):
    assert (
        run(
            "query partner_revenue_forecast --as-of 2018-03-01",
            "save",
            "--data",
            sample_dir,
        )
        == 0
    )
    months = pd.read_parquet(
        tmp_path / "save" / "partner_revenue_forecast"
    ).forecast_month
    assert {month.month for month in months} == {3, 4, 5}

    contact_log_sql = "SELECT mode(seller_id) AS seller_id, DATE '2018-03-07' AS contact_date FROM raw_order_items"
    pq.write_table(run_sql(sample_dir, contact_log_sql), tmp_path / "contact-log")
    assert (
        run(
            "query intervention_causal_effect", "contact-log save", "--data", sample_dir
        )
        == 0
    )
    assert (
        pd.read_parquet(
            tmp_path / "save" / "intervention_causal_effect"
        ).contacted_sellers.tolist()
        == [1] * 4
    )

    with pytest.raises(SystemExit, match="no use for as_of"):
        run("query stg_orders --as-of 2018-03-01", "data")


def test_stream_processes_available_data_and_stops(run, tmp_path):
    (tmp_path / "inbox" / "payments").mkdir(parents=True)
    pq.write_table(
        make_arrow_table("payments", [payment("o1", -5)]),
        tmp_path / "inbox" / "payments" / "1.parquet",
    )
    assert run("stream payment_alerts", "inbox output") == 0
    assert pd.read_parquet(tmp_path / "output" / "table").alert.tolist() == [
        "negative_value"
    ]
