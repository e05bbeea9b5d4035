"""Silver jobs that clean, hash and deduplicate the feeds and measure re-identification risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.cleaning import DIGEST_LENGTHS, Cleaning, clean, sha2_digest
from cupel.operators.privacy import anonymity_set_sizes, find_linked_accounts
from cupel.plans.settings import CATALOG, SILVER_SCHEMA, TableSettings
from cupel.shop.feeds import ORDERS, USERS, read_table, stream_backlog
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse
from cupel.streaming.layers import load_silver
from cupel.streaming.redelivery import ROW_DIGEST, append_deduplicated

DISTINCT_ORDERS = TableName(CATALOG, SILVER_SCHEMA, "fake_orders_distinct")

# Stricter column lists for exports. They are shared with other tables, so some columns are absent here.
EXPORT_CLEANING = Cleaning(
    dropped_columns=("NONSENSE_COLUMN", "City", "fax"),
    sensitive_columns=(
        "id",
        "person_name",
        "person_surname",
        "personal_address",
        "personal_email",
        "Country",
        "phone",
    ),
)


def silver_users_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze users into silver: drop noise columns, lowercase column names and hash PII."""
    warehouse = Warehouse.scratch(spark)
    settings = TableSettings(USERS)
    bronze = warehouse.replace_table(
        settings.bronze_table, read_table(spark, data_dir, USERS)
    )
    return load_silver(warehouse, settings.silver_table, bronze.read_stream()).read()


def silver_custom_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the users table with ``EXPORT_CLEANING``.

    ``Country`` is not hashed, because sensitive columns must match the lowercased names exactly.
    """
    return clean(read_table(spark, data_dir, USERS), EXPORT_CLEANING)


def anonymize_digest_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each user row's email at every supported digest length, as partner requirements vary."""
    digests = [
        sha2_digest("personal_email", bits).alias(f"email_{bits}")
        for bits in DIGEST_LENGTHS
    ]
    return read_table(spark, data_dir, USERS).select("id", "drop_no", *digests)


def silver_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order versions across all drops, no matter how late they are redelivered."""
    warehouse = Warehouse.scratch(spark)
    orders_df = stream_backlog(warehouse, data_dir, ORDERS).drop("drop_no")
    return (
        append_deduplicated(warehouse, DISTINCT_ORDERS, orders_df)
        .read_unreconciled()
        .drop(ROW_DIGEST)
    )


def silver_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anonymity set sizes for the unhashed quasi-identifiers: given name, city and country."""
    silver_df = clean(read_table(spark, data_dir, USERS))
    return anonymity_set_sizes(silver_df, readable=("person_name", "city", "country"))


def linked_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that ever shared an email address, using only the email digests in silver."""
    email_digest = F.unhex(F.nullif(F.col("personal_email"), sha2_digest(F.lit(""))))
    silver_df = clean(read_table(spark, data_dir, USERS))
    return find_linked_accounts(
        silver_df.withColumn("mailbox", email_digest), shared="mailbox"
    )
