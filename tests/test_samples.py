import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cupel import TableSettings, deliver_samples
from cupel.sources.samples import (
    SAMPLE_GENERATORS,
    sample_orders,
    sample_products,
    sample_users,
)
from cupel.sources.vocabulary import load_vocabulary, list_locales
from tests.support import (
    assert_rows_equal,
    parse_timestamp_or_none,
    local_path,
    collect_rows,
)


@pytest.mark.parametrize(
    ("kind", "rows"), [("users", 2000), ("products", 1500), ("orders", 3000)]
)
def test_default_samples_have_sequential_ids_and_current_timestamps(spark, kind, rows):
    ids, timestamps = zip(
        *collect_rows(SAMPLE_GENERATORS[kind](spark).select("id", "timestamp"))
    )

    assert sorted(ids) == list(range(1, rows + 1))
    ages = [
        datetime.now(UTC) - parse_timestamp_or_none(text) for text in set(timestamps)
    ]
    assert all(timedelta(0) <= age < timedelta(minutes=5) for age in ages)


@pytest.mark.parametrize("kind", SAMPLE_GENERATORS)
def test_sample_values_depend_on_seed_but_not_partitioning(spark, monkeypatch, kind):
    def generate_sample(seed):
        return SAMPLE_GENERATORS[kind](spark, 300, seed=seed).drop("timestamp")

    baseline_rows = collect_rows(generate_sample(1))
    monkeypatch.setattr("cupel.sources.samples._ROWS_PER_TASK", 7)

    assert_rows_equal(generate_sample(1), baseline_rows)
    assert not set(baseline_rows) & set(collect_rows(generate_sample(2)))


def test_numeric_columns_are_uniform_and_uncorrelated(spark):
    products = sample_products(spark, 50_000).toPandas()

    for column in (products.stock, products.nonsense_column):
        assert set(column) == set(range(1001))
    assert products.price.between(10, 500).all()
    assert (products.price == products.price.round(2)).all()
    assert list(products.price.quantile([0.1, 0.5, 0.9])) == pytest.approx(
        [59, 255, 451], abs=5
    )
    assert abs(products.stock.corr(products.nonsense_column)) < 0.02


def test_orders_include_one_extra_product_id_unless_product_count_is_set(spark):
    def collect_product_ids(**kwargs):
        samples = (sample_orders(spark, 3, seed=seed, **kwargs) for seed in range(8))
        return {
            product
            for df in samples
            for (product,) in collect_rows(df.select("productid"))
        }

    assert collect_product_ids() == {1, 2, 3, 4}
    assert collect_product_ids(products=2) == {1, 2}


@pytest.mark.parametrize("locale", list_locales())
def test_each_locale_generates_well_formed_text_from_its_vocabulary(spark, locale):
    users = sample_users(spark, locale=locale).toPandas()
    products = sample_products(spark, locale=locale).toPandas()

    assert not users.isna().any(axis=None) and not products.isna().any(axis=None)
    assert set(users.Person_Name) == set(load_vocabulary(locale).given_names)
    assert users.personal_email.str.fullmatch(
        r"[a-z]+\.[a-z]+\d+@example\.[a-z]+"
    ).all()
    assert all(re.fullmatch(r"\w+", name) for name in products.product_name)
    assert products.description.str.fullmatch(r"[^.{}]+\.").all()


def test_unknown_locale_or_source_type_raises_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="'tlh'"):
        deliver_samples(warehouse, locale="tlh")
    with pytest.raises(ValueError, match="'invoices'"):
        deliver_samples(warehouse, ["fake_users", "fake_invoices"])

    assert not local_path(warehouse.root).exists()


def test_deliver_samples_creates_schemas_and_landing_folder(spark, warehouse):
    schemas = {
        f"{name}_schema": f"demo_{name}"
        for name in ("landing", "bronze", "silver", "gold")
    }

    deliver_samples(
        warehouse, [TableSettings("web_orders", **schemas)], rows={"web_orders": 5}
    )

    assert all(spark.catalog.databaseExists(schema) for schema in schemas.values())
    landed_df = spark.read.csv(warehouse.path("landing/web_orders"), header=True)
    assert landed_df.agg(F.count("productid")).first()[0] == 5
