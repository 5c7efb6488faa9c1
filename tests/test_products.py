"""Product pages: flattening and brand averages against SQL and by hand."""

import json

import pytest

from farebox.plans import products as P
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["flatten_products", "brand_average_price"])
def test_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, data_dir), data_dir, getattr(P, name.upper() + "_SQL"))


def test_missing_null_and_exact_brands(spark, tmp_path):
    # made-up catalogue pages for the test
    pages = [
        (1, json.dumps({"products": [{"id": 1, "brand": "Okapi", "price": 1.0},
                                     {"id": 2, "price": 1.01},
                                     {"id": 3, "brand": None, "price": None},
                                     {"id": 4, "brand": "Okapi ", "price": 2.5}]})),
        (2, '{"products": [{"id": 1, "brand": "Okapi", "price": 1.01'),
        (3, json.dumps({"total": 0})),
    ]
    (spark.createDataFrame(pages, "fetch_id bigint, body string")
     .selectExpr("fetch_id", "current_timestamp() AS fetched_at", "body")
     .write.parquet(str(tmp_path / "product_feed.parquet")))
    rows = {(r.fetch_id, r.position): (r.brand, r.price)
            for r in P.flatten_products(spark, str(tmp_path)).collect()}
    assert rows == {(1, 0): ("Okapi", 1.0), (1, 1): ("N/A", 1.01), (1, 2): (None, None),
                    (1, 3): ("Okapi ", 2.5)}
    ranked = [(r.position, r.brand, r.avg_price)
              for r in P.brand_average_price(spark, str(tmp_path)).orderBy("position").collect()]
    assert ranked == [(1, "Okapi ", 2.5), (2, "N/A", 1.01), (3, "Okapi", 1.0), (4, None, None)]
