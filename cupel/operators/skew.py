"""Mitigate data skew by detecting and salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import columns

SALT_COLUMN = "_salt"
ROWS_PER_TASK = 100_000
MAX_TASKS_PER_KEY = 4096
MAX_BUSY_KEYS = 10_000


class HotKeys:
    """Detect keys with too many rows for one task, and split them across tasks by salting.

    The hot key list is broadcast and holds at most ``MAX_BUSY_KEYS`` entries of two numbers each.
    A key cut off by that limit has under 1/``MAX_BUSY_KEYS`` of the rows and is not split, so the
    list affects only how the work is distributed, never the result.

    If a key has many rows to replicate with ``copy``, include them in ``rows`` and flag them with
    ``to_copy``. The key's salt count is then capped so the copies do not outnumber its other rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        rows_per_task: int = ROWS_PER_TASK,
        to_copy: Column | None = None,
    ):
        self._key_hash = F.xxhash64(*columns(keys))
        num_copied = F.lit(0) if to_copy is None else F.count_if(to_copy)
        num_tasks = F.ceil(
            (F.count("*") - num_copied) / F.greatest(num_copied, F.lit(rows_per_task))
        )
        self._busiest = (
            rows.groupBy(self._key_hash.alias("_key_hash"))
            .agg(num_tasks.alias("_tasks"))
            .where(F.col("_tasks") > 1)
            .orderBy(F.desc("_tasks"), "_key_hash")
            .limit(MAX_BUSY_KEYS)
            .withColumn("_tasks", F.least("_tasks", F.lit(MAX_TASKS_PER_KEY)))
        )

    def as_filter(self) -> Column | None:
        """Eagerly collect the hot keys and return a filter for them, or None if there are none."""
        hashes = [row["_key_hash"] for row in self._busiest.collect()]
        return self._key_hash.isin(hashes) if hashes else None

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add ``SALT_COLUMN``, which assigns each row to one of its key's tasks.

        The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
        """
        salt = F.pmod(F.xxhash64(*columns(spread_by)), F.col("_tasks"))
        return self._with_tasks(rows).withColumn(SALT_COLUMN, salt).drop("_tasks")

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``SALT_COLUMN`` value of its key, to match ``deal``."""
        salts = F.explode(F.sequence(F.lit(0), F.col("_tasks") - 1))
        return self._with_tasks(rows).withColumn(SALT_COLUMN, salts).drop("_tasks")

    def _with_tasks(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_key_hash", self._key_hash)
            .join(F.broadcast(self._busiest), "_key_hash", "left")
            .withColumn("_tasks", F.coalesce("_tasks", F.lit(1)))
            .drop("_key_hash")
        )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows. The latter is None if no key is hot."""
    is_hot = HotKeys(rows, keys, rows_per_task).as_filter()
    return (rows, None) if is_hot is None else (rows.where(~is_hot), rows.where(is_hot))
