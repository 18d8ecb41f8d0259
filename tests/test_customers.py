"""Tests for customer identity resolution and email masking. All customer data is synthetic."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import collect_rows, table
from tillhouse.jobs import customers
from tillhouse.jobs.sales import Sales
from tillhouse.operators.components import connected_components
from tillhouse.sources.catalog import (
    CUSTOMER_SPEND,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    STG_SALES,
)


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(60)),
        *pairwise(rng.sample(range(100, 200), 100)),
        *[(299, leaf) for leaf in range(200, 299)],
        *[(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)],
    ]
    edges_df = table(
        spark, "one bigint, other bigint", [*edges, *edges[:5], (900, None), (901, 901)]
    )
    assert collect_rows(
        connected_components(edges_df)
    ) == reference_connected_components(edges)


def test_identity_resolution_is_transitive_and_ignores_blank_keys(spark):
    customer_rows = [
        (5, "Ann", "a@shop.example", "X1"),
        (2, "Bea", "A@SHOP.EXAMPLE ", "Y2"),
        (9, "bea ", "b@shop.example", "y2"),
        (7, "Cat", "b@shop.example", None),
        (3, "Cat", " ", None),
        (4, "Bea", " ", "Z3"),
    ]
    identities_df = customers.resolve_customer_identities(
        table(spark, DIM_CUSTOMER, customer_rows)
    )
    assert collect_rows(identities_df) == [
        (2, 2, 4),
        (3, 3, 1),
        (4, 4, 1),
        (5, 2, 4),
        (7, 2, 4),
        (9, 2, 4),
    ]


def test_analyst_view_masks_emails_by_default(spark):
    customers_df = table(spark, DIM_CUSTOMER, [(1, "Ann", "ann@shop.example", None)])
    assert collect_rows(customers.build_analyst_view(customers_df), "email") == [
        ("aXXX@XXXX.com",)
    ]
    assert collect_rows(
        customers.build_analyst_view(customers_df, unmasked=True), "email"
    ) == [("ann@shop.example",)]


def test_customer_spend_files_contain_no_unmasked_emails(spark, warehouse):
    customers_df = table(spark, DIM_CUSTOMER, [(1, "Ann", "ann@shop.example", None)])
    sales = Sales.staged(table(spark, STG_SALES), table(spark, DIM_PRODUCT))
    warehouse.publish(
        CUSTOMER_SPEND, customers.summarize_customer_spend(sales, customers_df)
    )
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(warehouse.root).rglob("*.parquet")
        ]
    )
    assert "aXXX@XXXX.com" in file_contents and "shop.example" not in file_contents
