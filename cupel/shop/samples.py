"""Synthetic data matching the size of the shop's feeds, for demos and load tests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.summary import union_with_label
from cupel.plans.sample_drops import deliver_samples
from cupel.plans.settings import TableSettings
from cupel.shop.feeds import FEEDS, ORDERS, PRODUCTS, USERS, read_table
from cupel.sources.drops import read_drops
from cupel.sources.samples import sample_orders, sample_products, sample_users
from cupel.storage.warehouse import Warehouse


def synth_users(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Generate one synthetic user for each row of the user feed."""
    return sample_users(spark, read_table(spark, data_dir, USERS).count(), locale)


def synth_products(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Generate one synthetic product for each row of the product feed."""
    return sample_products(spark, read_table(spark, data_dir, PRODUCTS).count(), locale)


def synth_orders(spark: SparkSession, data_dir: str, locale: str = "en") -> DataFrame:
    """Generate one synthetic order for each row of the order feed."""
    return sample_orders(spark, read_table(spark, data_dir, ORDERS).count(), locale)


def synth_localized(
    spark: SparkSession, data_dir: str, locale: str = "de"
) -> DataFrame:
    """Generate and union all three samples with localised names, addresses, companies and text.

    Each row includes ``source_name`` and ``locale``; columns specific to other sources are null.
    """
    generators = {USERS: synth_users, PRODUCTS: synth_products, ORDERS: synth_orders}
    sample_dfs = [
        generate(spark, data_dir, locale).select(
            F.lit(feed).alias("source_name"), F.lit(locale).alias("locale"), "*"
        )
        for feed, generate in generators.items()
    ]
    return reduce(
        lambda rows, df: rows.unionByName(df, allowMissingColumns=True), sample_dfs
    )


def source_drops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the schemas, write two sample drops per source and profile the landing folders.

    ``renewed_ids`` counts the ids that have a newer version in the second drop.
    """
    warehouse = Warehouse.scratch(spark)
    row_counts = {feed: read_table(spark, data_dir, feed).count() for feed in FEEDS}
    for seed in (1, 2):
        deliver_samples(warehouse, FEEDS, row_counts, seed=seed)
    folders = {
        feed: warehouse.path(TableSettings(feed).source_folder) for feed in FEEDS
    }
    profiles = {
        feed: _profile_drops(read_drops(spark, path)) for feed, path in folders.items()
    }
    return union_with_label(profiles, "source_name")


def _profile_drops(rows: DataFrame) -> DataFrame:
    event_time = F.col("timestamp").cast("timestamp")
    id_stats_df = rows.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.count("*").alias("versions"),
        (F.min(event_time) < F.max(event_time)).alias("renewed"),
    )
    return id_stats_df.agg(
        F.lit(",".join(rows.columns)).alias("header"),
        F.coalesce(F.sum("versions"), F.lit(0)).alias("table_rows"),
        F.count("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count_if("renewed").alias("renewed_ids"),
    )
