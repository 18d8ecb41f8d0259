from tests.support import (
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
    write_inputs,
)
from tillhouse.cli import main
from tillhouse.sources.catalog import FACT_SALES, STG_SALES


def test_list_prints_plan_descriptions(capsys):
    main(["list"])
    assert "Report revenue and units sold per month." in capsys.readouterr().out


def test_run_writes_result_as_of_given_timestamp(spark, tmp_path):
    sales_rows = [sale(1, sale_date="2020-02-01"), sale(2, sale_date="2020-02-02")]
    data_dir = write_inputs(
        tmp_path / "in", stg_sales=sales_rows, dim_product=[{"product_id": 1}]
    )
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "daily_sales_summary",
            "--data",
            data_dir,
            "--as-of",
            "2020-02-02T12:00",
            "--output",
            output_dir,
        ]
    )
    assert collect_formatted_rows(spark.read.parquet(output_dir)) == [
        ("2020-02-02", 1, "2.50", 1)
    ]


def test_sql_returns_masked_emails(spark, tmp_path, capsys):
    # The customer is synthetic test data.
    data_dir = write_inputs(
        tmp_path, dim_customer=[(1, "Ann", "ann@shop.example", None)]
    )
    main(
        [
            "sql",
            "SELECT email FROM dim_customer",
            "--data",
            data_dir,
            "--warehouse",
            str(tmp_path / "none"),
        ]
    )
    assert "|aXXX@XXXX.com|" in capsys.readouterr().out


def test_stream_processes_available_files_and_stops(spark, warehouse, tmp_path):
    data_dir = write_inputs(tmp_path / "in", dim_product=[{"product_id": 1}])
    source_dir = str(tmp_path / "inbox")
    table(spark, STG_SALES, [sale(1), sale(2, product_id=9)]).write.parquet(source_dir)
    main(
        [
            "stream",
            "sales_fact",
            "--files",
            source_dir,
            "--data",
            data_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert collect_rows(warehouse.read(FACT_SALES), "transaction_id") == [(1,)]
