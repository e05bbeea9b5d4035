"""Silver-layer cleaning: drop unwanted columns, normalise column names and hash PII.

Every function is a projection, so it supports both batch and streaming and needs no shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.names import column, columns
from cupel.functions.parsing import parse_instant

# Default columns to drop and PII columns to hash, by lower-cased name.
DROPPED_COLUMNS = ("nonsense_column",)
SENSITIVE_COLUMNS = ("personal_email", "personal_address", "person_surname")

DIGEST_LENGTHS = (224, 256, 384, 512)
DIGEST_BITS = 256


def _check_digest_bits(bits: int) -> None:
    if bits not in DIGEST_LENGTHS:
        raise ValueError(
            f"unsupported digest length {bits!r}; choose one of {DIGEST_LENGTHS}"
        )


@dataclass(frozen=True)
class Cleaning:
    """Silver-layer config: the columns to drop, to hash and to parse as ISO-8601 timestamps."""

    dropped_columns: Sequence[str] = DROPPED_COLUMNS
    sensitive_columns: Sequence[str] = SENSITIVE_COLUMNS
    digest_bits: int = DIGEST_BITS
    instant_columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        column_lists = (
            self.dropped_columns,
            self.sensitive_columns,
            self.instant_columns,
        )
        if any(isinstance(names, str) for names in column_lists):
            raise TypeError("the column lists are sequences of names, not one name")
        _check_digest_bits(self.digest_bits)


def clean(rows: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Drop columns, lower-case column names, parse timestamps, then hash sensitive columns.

    Hashing runs last because it matches names exactly: a source's ``Personal_Address`` only
    matches after it is renamed to ``personal_address``.
    """
    return (
        rows.transform(drop_columns, config.dropped_columns)
        .transform(lower_column_names)
        .transform(parse_instants, config.instant_columns)
        .transform(hash_columns, config.sensitive_columns, config.digest_bits)
    )


def drop_columns(rows: DataFrame, names: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop the named columns, matching case-insensitively. Missing columns are ignored."""
    names_to_drop = {name.lower() for name in names}
    return rows.drop(*(name for name in rows.columns if name.lower() in names_to_drop))


def lower_column_names(rows: DataFrame) -> DataFrame:
    """Lower-case every column name, raising ``ValueError`` if any names would collide."""
    lower_names = [name.lower() for name in rows.columns]
    name_counts = Counter(lower_names)
    if collisions := [name for name in rows.columns if name_counts[name.lower()] > 1]:
        raise ValueError(f"column names collide once lower-cased: {collisions}")
    return rows.toDF(*lower_names)


def parse_instants(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named string columns as timestamps. Invalid values become null; rows are kept."""
    string_columns = [
        name for name, dtype in rows.dtypes if name in names and dtype == "string"
    ]
    return rows.withColumns(
        {name: parse_instant(column(name)) for name in string_columns}
    )


def hash_columns(
    rows: DataFrame, names: Sequence[str] = SENSITIVE_COLUMNS, bits: int = DIGEST_BITS
) -> DataFrame:
    """Hash the named columns, matching case-sensitively. Missing columns are ignored."""
    _check_digest_bits(bits)
    return rows.select(
        [
            sha2_digest(value, bits).alias(name) if name in names else value
            for name, value in zip(rows.columns, columns(rows.columns))
        ]
    )


def sha2_digest(value: Column | str, bits: int = DIGEST_BITS) -> Column:
    """Return the lower-case hex SHA-2 digest of a value cast to string. Nulls are preserved.

    The hash is unsalted so that it still works as a join or merge key. It therefore provides
    pseudonymisation only: guessable values can be recovered by brute force.
    """
    _check_digest_bits(bits)
    return F.sha2(
        (column(value) if isinstance(value, str) else value).cast("string"), bits
    )
