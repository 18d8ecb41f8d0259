import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    table,
    collect_formatted_rows,
)
from tillhouse.sources.catalog import QUARANTINED_RECORDS, STG_PRODUCTS, STG_SALES
from tillhouse.sources.deliveries import CSV_OPTIONS, ingest_files
from tillhouse.sources.manifests import Batch

CSV_HEADER = ",".join(STG_SALES.columns)
VALID_LINES = [
    "1,2,2024-03-10 02:30:00.123456,-3,-0.05,4,,2024-03-10T03:00:00",
    "2,,,,,,,",
]
# These records are intentionally malformed test data.
MALFORMED_LINES = [
    "n/a,2,,1,1.00,4,,",
    "3,2,yesterday,1,1.00,4,,",
    "4,2,,1.5,1.00,4,,",
    "5,2,,1,100000000.00,4,,",
    "6,2",
]


def write_csv_batch(batch_dir, *lines):
    batch_dir.mkdir()
    (batch_dir / "sales.csv").write_text("\n".join(lines))
    return str(batch_dir)


def test_ingestion_quarantines_raw_malformed_records_and_is_idempotent(
    spark, warehouse, tmp_path
):
    batch_dir = write_csv_batch(
        tmp_path / "in", CSV_HEADER, *VALID_LINES, *MALFORMED_LINES
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        for _ in range(2):
            assert ingest_files(warehouse, batch_dir, STG_SALES, Batch("tills", 1)) == (
                2,
                5,
            )
    assert collect_formatted_rows(warehouse.read(STG_SALES)) == [
        (
            1,
            2,
            "2024-03-10 02:30:00.123456",
            -3,
            "-0.05",
            4,
            None,
            "2024-03-10 03:00:00",
        ),
        (2, *[None] * 7),
    ]
    quarantined_rows = collect_rows(
        warehouse.read(QUARANTINED_RECORDS), "raw_text", "file_path"
    )
    assert [text for text, _ in quarantined_rows] == sorted(MALFORMED_LINES)
    assert all(path.endswith("sales.csv") for _, path in quarantined_rows)


def test_out_of_order_batches_are_ingested_exactly_once(warehouse, tmp_path):
    batch_dirs = {
        n: write_csv_batch(tmp_path / str(n), CSV_HEADER, *VALID_LINES[:n])
        for n in (1, 2)
    }
    ingested_counts = [
        ingest_files(warehouse, batch_dirs[n], STG_SALES, Batch("tills", n)).landed
        for n in (2, 1, 2)
    ]
    assert ingested_counts == [2, 1, 2] and warehouse.read(STG_SALES).count() == 3


def test_ingestion_fails_on_wrong_column_order(warehouse, tmp_path):
    swapped_header = CSV_HEADER.replace(
        "transaction_id,product_id", "product_id,transaction_id"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest_files(
            warehouse,
            write_csv_batch(tmp_path / "in", swapped_header, *VALID_LINES),
            STG_SALES,
        )
    assert warehouse.table(STG_SALES).is_empty()


def test_csv_round_trip_preserves_strings(spark, warehouse, tmp_path):
    names = [
        '12" pan, red',
        "back\\slash",
        "two\nlines",
        " padded\t ",
        "軽量",
        "",
        None,
    ]
    products_df = table(
        spark,
        STG_PRODUCTS,
        [{"product_id": n, "product_name": name} for n, name in enumerate(names)],
    )
    products_df.write.options(**CSV_OPTIONS).csv(str(tmp_path / "in"))
    ingest_files(warehouse, str(tmp_path / "in"), STG_PRODUCTS)
    assert_same_rows(warehouse.read(STG_PRODUCTS), products_df)
