"""Test streams with three micro-batches, restarting between them and crashing once right after the second is written."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    crash_once,
    products,
    collect_rows,
    sale,
    table,
    collect_formatted_rows,
)
from tillhouse.sources import catalog
from tillhouse.streaming import batches, sales, stock, suppliers
from tillhouse.streaming.batches import read_file_stream, run_available_now

SALES = [
    [
        sale(1),
        sale(1),
        sale(2, sale_date="2025-12-31"),
        sale(3, product_id=9, quantity=0),
    ],
    [
        sale(4, sale_date="2024-01-01"),
        sale(1, load_date="2025-06-30 13:00:00"),
        sale(None),
    ],
    [
        sale(1, quantity=2),
        sale(4, sale_date="2024-01-01", load_date=None),
        sale(5, sale_date=None),
    ],
]


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream(job, source, sink, input_batches, *dimensions):
        def resume_stream():
            run_available_now(
                job(
                    warehouse.reopened(),
                    read_file_stream(spark, str(input_dir), source),
                    *dimensions,
                )
            )

        for batch_id, rows in enumerate(input_batches):
            pq.write_table(
                make_arrow_table(source, rows), input_dir / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                with crash_once(monkeypatch, after_writing=sink), pytest.raises(
                    StreamingQueryException
                ):
                    resume_stream()
            else:
                resume_stream()
        return warehouse.read(sink)

    return run_stream


def test_every_incoming_sale_is_loaded_exactly_once(spark, deliver):
    fact_df = deliver(
        sales.load_fact,
        catalog.STG_SALES,
        catalog.FACT_SALES,
        SALES,
        products(spark, 1),
    )
    assert [
        transaction_id for (transaction_id,) in collect_rows(fact_df, "transaction_id")
    ] == [None, 1, 1, 1, 1, 2, 4, 4, 5]
    assert fact_df.select("sales_key").distinct().count() == 9


def test_deduplication_drops_resent_sales_and_keeps_corrections(warehouse, deliver):
    deduplicated_df = deliver(
        sales.drop_resends, catalog.STG_SALES, catalog.DISTINCT_SALES, SALES
    )
    assert collect_rows(deduplicated_df, "transaction_id", "quantity") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert warehouse.read(catalog.QUARANTINED_SALES).count() == 1


def test_daily_totals_include_late_data_after_future_dated_sale(spark, deliver):
    totals_df = deliver(
        sales.keep_daily_totals,
        catalog.STG_SALES,
        catalog.DAILY_TOTALS,
        SALES,
        products(spark, 1),
    )
    assert collect_formatted_rows(totals_df, "date", "sales_rows", "total_sales") == [
        ("2024-01-01", 2, "5.00"),
        ("2025-06-30", 5, "15.00"),
        ("2025-12-31", 1, "2.50"),
    ]


def test_quality_monitor_aggregates_hourly_across_batches(spark, deliver):
    hourly_df = deliver(
        sales.monitor_quality,
        catalog.STG_SALES,
        catalog.QUALITY_MONITOR,
        SALES,
        products(spark, 1),
    )
    assert collect_formatted_rows(hourly_df) == [
        ("2025-06-30 12:00:00", 8, 1, 1, 2, "Failed"),
        ("2025-06-30 13:00:00", 1, 0, 0, 0, "Success"),
    ]


def test_older_inventory_count_does_not_overwrite_newer_count(spark, deliver):
    input_batches = [
        [(5, 1, 1, "2025-06-02", 9, None), (6, 2, 1, "2025-06-02", 0, None)],
        [(7, 1, 1, "2025-06-02", 3, None)],
        [(8, 1, 1, "2025-06-01", 50, None), (4, 1, 1, "2025-06-02", 60, None)],
    ]
    products_df = table(
        spark,
        catalog.DIM_PRODUCT,
        [{"product_id": 1, "is_current": True, "reorder_level": 3}],
    )
    stock_levels_df = deliver(
        stock.keep_stock_levels,
        catalog.STG_INVENTORY,
        catalog.STOCK_LEVELS,
        input_batches,
        products_df,
    )
    assert collect_rows(
        stock_levels_df,
        "product_id",
        "quantity_on_hand",
        "counts_seen",
        "needs_reorder",
    ) == [
        (1, 3, 4, True),
        (2, 0, 1, None),
    ]


def test_replayed_batch_does_not_duplicate_supplier_versions(spark, deliver):
    input_batches = [
        [
            {"supplier_id": 1, "supplier_name": name, "load_date": f"2025-06-0{day}"}
            for day, name in updates
        ]
        for updates in ([(1, "A")], [(2, "B"), (3, "C")], [(4, "c "), (5, "A")])
    ]
    initial_df = table(
        spark,
        catalog.DIM_SUPPLIER,
        [{"supplier_id": 1, "supplier_name": "Old", "is_current": True}],
    )
    history_df = deliver(
        suppliers.keep_supplier_history,
        catalog.STG_SUPPLIERS,
        catalog.DIM_SUPPLIER,
        input_batches,
        initial_df,
    )
    assert collect_formatted_rows(
        history_df, "effective_date", "expiration_date", "supplier_name"
    ) == [
        (None, "2025-06-01", "Old"),
        ("2025-06-01", "2025-06-02", "A"),
        ("2025-06-02", "2025-06-03", "B"),
        ("2025-06-03", "2025-06-05", "C"),
        ("2025-06-05", None, "A"),
    ]


def test_long_running_stream_compacts_and_still_deduplicates_old_sales(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "PIECES_BEFORE_COMPACTION", 3)
    input_dir = tmp_path / "inbox"
    sink_table = warehouse.table(catalog.DISTINCT_SALES)
    input_dir.mkdir()
    for i in range(10):
        duplicate_sale = sale(
            0, sale_date="2024-01-01", load_date=f"2024-{i + 1:02d}-02"
        )
        pq.write_table(
            make_arrow_table(catalog.STG_SALES, [sale(i + 1), duplicate_sale]),
            input_dir / f"{i}.parquet",
        )
    run_available_now(
        sales.drop_resends(
            warehouse,
            read_file_stream(
                spark, str(input_dir), catalog.STG_SALES, files_per_batch=1
            ),
        )
    )
    assert collect_rows(sink_table.read(), "transaction_id") == [
        (transaction_id,) for transaction_id in range(11)
    ]
    assert len(sink_table.manifest().folders) == 3
