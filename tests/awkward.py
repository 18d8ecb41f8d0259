"""Input tables sampled from small sets of edge-case values, to cover combinations of ties, nulls and boundaries.

All names, addresses and phone numbers are synthetic.
"""

import random

from tillhouse.sources.catalog import INPUT_TABLES

TIMESTAMPS = [
    "2000-01-01 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    # DST transitions in New York: the first local time does not exist and the second is ambiguous.
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "2024-06-15 12:00:00",
    "2025-03-31 23:59:59.999999",
    "2025-04-01 00:00:00",
    "2025-05-20 08:00:00",
    "2025-06-01 00:00:00",
    "2025-06-27 05:00:00",
    "2025-06-27 06:00:00",
    "2025-06-27 06:00:00.000001",
    "2025-06-28 00:00:00",
    "2025-06-29 23:00:00",
    "2025-06-30 00:00:00",
    "2025-06-30 23:59:59.999999",
    "2025-07-01 00:00:00",
]
DATES = [
    "2024-01-01",
    "2024-03-10",
    "2024-11-03",
    "2025-04-01",
    "2025-06-01",
    "2025-06-29",
    "2025-06-30",
]
NAMES = [
    "Lamp",
    "LAMP  ",
    " Lamp",
    "Lamp\t",
    "Écran",
    "éCRAN ",
    "Ecran",
    "\U0002000bx",
    "～",
    "",
    " ",
    "x" * 101,
]
CATEGORIES = [
    "Furn",
    "furn ",
    " Furn",
    "KITCHENWARE",
    "Electronic",
    "Burlap",
    "Earphone ",
    "Phones",
    "Toys",
    "",
]

COLUMN_VALUES = {
    "transaction_id": range(1, 150),
    "product_id": range(1, 25),
    "supplier_id": range(1, 16),
    "store_id": range(1, 5),
    "customer_id": range(1, 70),
    "sale_date": TIMESTAMPS,
    "load_date": TIMESTAMPS,
    "inventory_date": TIMESTAMPS,
    "start_time": TIMESTAMPS[2:11],
    "end_time": TIMESTAMPS[2:12],
    "metric_date": [
        "2025-06-23 22:59:59.999999",
        "2025-06-23 23:00:00",
        *TIMESTAMPS[-4:],
    ],
    "effective_date": DATES,
    "change_date": [*DATES, "2023-05-05", "2024-07-07", "2025-05-05"],
    "expiration_date": [*DATES, None, None, None],
    "is_current": [True, False],
    "quantity": [-3, 0, 1, 1, 2, 7, 1000],
    "reorder_level": [0, 2, 7],
    "price": ["-4.99", "0.00", "0.01", "1.01", "4.99", "9999.99"],
    "list_price": ["-4.99", "0.00", "1.01", "4.99"],
    "product_name": NAMES,
    "supplier_name": NAMES[:3],
    "contact_person": NAMES[4:],
    "customer_name": NAMES,
    "store_name": NAMES,
    "location": NAMES[:3],
    "product_code": NAMES,
    "category": CATEGORIES,
    "phone": ["555-0100", "555-0100 ", "5" * 21],
    "email": [
        *[
            f"{letter}@shop.example"
            for letter in "abcdefghijklmnopqrstABCDÉé\U0002000b "
        ],
        "",
        " ",
    ],
    "postal_code": ["AB-1", "ab-1 ", "CD-2", "EF-3", ""],
    "code": ["AB-1", "cd-2 ", "Toys", "FURN", ""],
    "code_set": ["postal", "category", "Postal"],
    "job_name": ["Sales ETL", "Sales ETL", "SALES ETL ", " Sales ETL", "Other"],
    "status": ["Success", "success ", "Failed", "FAILED", "Warning"],
    "rows_affected": [0, 5],
    "metric_category": ["Validity", "validity ", "Accuracy", "Économie"],
    "metric_name": ["Weight", "weight"],
    "source_system": ["Dock", "Till"],
    "metric_value": ["0.0000", "98.9999", "99.0000", "100.0000"],
    "threshold_value": ["99.0000", "100.0000"],
    "table_name": ["cards"],
    "column_name": ["phone"],
    "check_description": ["A check"],
    "records_tested": [0, 1, 800, 30000],
    "invalid_records": [0, 1, 50],
}
# Table name -> (row count, sequential key column or None, non-nullable columns).
TABLE_CONFIGS = {
    "stg_sales": (600, None, ()),
    "stg_inventory": (
        500,
        "inventory_id",
        ("product_id", "store_id", "inventory_date", "quantity"),
    ),
    "stg_products": (70, None, ()),
    "stg_suppliers": (50, None, ()),
    "dim_product": (50, None, ("product_id",)),
    "dim_supplier": (20, None, ("supplier_id",)),
    "dim_customer": (50, "customer_id", ()),
    "dim_store": (3, "store_id", ()),
    "product_catalog": (30, None, ()),
    "master_codes": (12, None, ()),
    "etl_audit": (150, "audit_id", ()),
    "dq_metrics": (
        90,
        "metric_id",
        (
            "metric_date",
            "metric_category",
            "metric_name",
            "metric_value",
            "source_system",
        ),
    ),
    "stg_product_corrections": (200, "correction_id", ()),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for spec in INPUT_TABLES:
        num_rows, key_column, non_nullable = TABLE_CONFIGS[spec.name]
        choices = (
            {**COLUMN_VALUES, "load_date": DATES}
            if spec.name == "stg_inventory"
            else COLUMN_VALUES
        )
        columns = [name for name in spec.columns if name != key_column]
        rows = [
            {
                name: rng.choice(choices[name])
                for name in columns
                if name in non_nullable or rng.random() > 0.1
            }
            for _ in range(num_rows)
        ]
        if key_column:
            tables[spec.name] = [
                {**row, key_column: row_id} for row_id, row in enumerate(rows, start=1)
            ]
        else:
            tables[spec.name] = rows + rng.sample(rows, num_rows // 10)
    return tables
