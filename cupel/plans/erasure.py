"""Erasure requests: delete an email address and its accounts from a source, and block re-ingestion.

An address's accounts are the non-null ids that have a bronze row with exactly that address at
erasure time. The ``<source>_barred`` table is a blocklist of those ids and the hashed addresses.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import column
from cupel.operators.cleaning import sha2_digest
from cupel.plans.settings import TableSettings
from cupel.storage.warehouse import Warehouse
from cupel.streaming.sinks import Transform, unfiltered


def apply_erasures(warehouse: Warehouse, source: TableSettings) -> None:
    """Apply the pending erasure requests in the source's ``erased_mailboxes``.

    Bronze is rewritten without the matching rows and keeps its checkpoint. Silver and gold are
    reset so that the next run rebuilds them from the remaining rows. A request is marked complete
    only after all these steps, so an interrupted erasure is retried.
    """
    if not source.erased_mailboxes or not (
        bronze := warehouse.find(source.bronze_table)
    ):
        return
    blocklist = warehouse.find(source.barred_table)
    done = blocklist.built_with["done"] if blocklist else []
    pending = sorted({*_hash_erased_mailboxes(source)} - {*done})
    if not pending:
        return

    email_hashes = warehouse.spark.tvf.explode(F.lit(pending)).toDF("mailbox")
    email_accounts = bronze.read().select(
        sha2_digest(source.mailbox_column), column(source.keys[0])
    )
    accounts = email_accounts.toDF("mailbox", "account").where(
        F.col("mailbox").isin(pending)
    )
    blocked_df = accounts.unionByName(email_hashes, allowMissingColumns=True)
    blocked_df = (
        blocked_df.unionByName(blocklist.read()) if blocklist else blocked_df
    ).distinct()
    blocklist = warehouse.replace_table(
        source.barred_table, blocked_df, built_with={"done": done}
    )

    warehouse.start_over(source.gold_table)
    warehouse.start_over(source.silver_table)
    warehouse.rewrite_table(
        bronze, build_erasure_filter(warehouse, source)(bronze.read())
    )
    warehouse.replace_table(
        blocklist.name, blocklist.read(), built_with={"done": [*done, *pending]}
    )


def build_erasure_filter(warehouse: Warehouse, source: TableSettings) -> Transform:
    """Return a transform that filters blocked email addresses and accounts from a bronze batch."""
    blocklist = warehouse.find(source.barred_table)
    requested_hashes = _hash_erased_mailboxes(source)
    if not (blocklist or requested_hashes):
        return unfiltered
    email_hashes = [
        *requested_hashes,
        *(blocklist.built_with["done"] if blocklist else []),
    ]

    def drop_blocked_rows(df: DataFrame) -> DataFrame:
        df = df.where(
            ~sha2_digest(source.mailbox_column).isin(email_hashes).eqNullSafe(True)
        )
        if not blocklist:
            return df
        blocked_accounts = blocklist.read().select(F.col("account").alias("_barred"))
        return df.join(
            blocked_accounts, column(source.keys[0]) == F.col("_barred"), "left_anti"
        )

    return drop_blocked_rows


def _hash_erased_mailboxes(source: TableSettings) -> list[str]:
    return [
        hashlib.sha256(email.encode()).hexdigest() for email in source.erased_mailboxes
    ]
