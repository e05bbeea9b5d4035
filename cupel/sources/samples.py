"""Generate synthetic users, products and orders at any scale.

Values are derived by hashing ``spark.range`` ids, so generation is parallel and deterministic for
a given seed, regardless of partitioning. Only ``timestamp``, the generation time, varies between runs.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.draws import RandomColumnGenerator
from cupel.functions.parsing import format_timestamp
from cupel.sources.vocabulary import (
    DEFAULT_LOCALE,
    load_vocabulary,
    to_email_local_part,
)

# Default row counts and the inclusive ranges of the numeric columns.
USER_ROWS = 2000
PRODUCT_ROWS = 1500
ORDER_ROWS = 3000
PRICE_RANGE = (10, 500)
STOCK_RANGE = (0, 1000)
NOISE_RANGE = (0, 1000)

# Use reserved example domains so that generated addresses cannot reach real recipients.
_MAIL_DOMAINS = ("example.com", "example.net", "example.org")
_ROWS_PER_TASK = 2_000_000


def sample_users(
    spark: SparkSession,
    rows: int = USER_ROWS,
    locale: str = DEFAULT_LOCALE,
    seed: int = 0,
) -> DataFrame:
    """Generate users with ids 1 to ``rows`` and mixed-case column names for silver to normalize."""
    vocab = load_vocabulary(locale)
    rng = RandomColumnGenerator(F.col("id"), f"users/{seed}")
    address = _format_columns(
        vocab.address_pattern,
        number=rng.integer("house", 1, 399),
        street=rng.choice("street", vocab.streets),
        kind=rng.choice("street kind", vocab.street_kinds),
    )
    email = _format_columns(
        "{given}.{surname}{number}@{domain}",
        given=rng.choice(
            "given", [to_email_local_part(name) for name in vocab.given_names]
        ),
        surname=rng.choice(
            "surname", [to_email_local_part(name) for name in vocab.surnames]
        ),
        number=F.col("id"),
        domain=rng.choice("domain", _MAIL_DOMAINS),
    )
    return _generate_sample(
        spark,
        rows,
        rng,
        Person_Name=rng.choice("given", vocab.given_names),
        person_surname=rng.choice("surname", vocab.surnames),
        Personal_Address=address,
        city=rng.choice("city", vocab.cities),
        Country=rng.choice("country", vocab.countries),
        personal_email=email,
    )


def sample_products(
    spark: SparkSession,
    rows: int = PRODUCT_ROWS,
    locale: str = DEFAULT_LOCALE,
    seed: int = 0,
) -> DataFrame:
    """Generate products with ids 1 to ``rows``."""
    vocab = load_vocabulary(locale)
    rng = RandomColumnGenerator(F.col("id"), f"products/{seed}")
    description = _format_columns(
        vocab.description_pattern,
        quality=rng.choice("quality", vocab.qualities),
        material=rng.choice("material", vocab.materials),
        use=rng.choice("use", vocab.uses),
    )
    company = _format_columns(
        vocab.company_pattern,
        founder=rng.choice("founder", vocab.surnames),
        trade=rng.choice("trade", vocab.trades),
        form=rng.choice("legal form", vocab.legal_forms),
    )
    return _generate_sample(
        spark,
        rows,
        rng,
        product_name=rng.choice("name", vocab.goods),
        price=rng.amount("price", *PRICE_RANGE),
        description=description,
        stock=rng.integer("stock", *STOCK_RANGE),
        company_name=company,
    )


def sample_orders(
    spark: SparkSession,
    rows: int = ORDER_ROWS,
    locale: str = DEFAULT_LOCALE,
    seed: int = 0,
    products: int | None = None,
) -> DataFrame:
    """Generate orders with ids 1 to ``rows``.

    ``productid`` ranges from 1 to ``products``, which defaults to ``rows + 1`` so that some
    orders reference a nonexistent product.
    """
    rng = RandomColumnGenerator(F.col("id"), f"orders/{seed}")
    return _generate_sample(
        spark,
        rows,
        rng,
        productid=rng.integer("product", 1, products or rows + 1),
        price=rng.amount("price", *PRICE_RANGE),
        product_name=rng.choice("name", load_vocabulary(locale).goods),
    )


SAMPLE_GENERATORS = {
    "users": sample_users,
    "products": sample_products,
    "orders": sample_orders,
}


def get_sample_generator(source_type: str) -> Callable[..., DataFrame]:
    """Return the sample data generator for ``source_type``."""
    if source_type not in SAMPLE_GENERATORS:
        raise ValueError(
            f"unknown source type {source_type!r}; choose from {list(SAMPLE_GENERATORS)}"
        )
    return SAMPLE_GENERATORS[source_type]


def _generate_sample(
    spark: SparkSession, rows: int, rng: RandomColumnGenerator, **columns: Column
) -> DataFrame:
    if rows < 0:
        raise ValueError(f"cannot make {rows} rows")
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)
    return spark.range(1, rows + 1, numPartitions=num_partitions).withColumns(
        {
            **columns,
            "timestamp": format_timestamp(F.current_timestamp()),
            "nonsense_column": rng.integer("noise", *NOISE_RANGE),
        }
    )


def _format_columns(template: str, **columns: Column) -> Column:
    """Substitute columns into a ``str.format``-style template."""
    parts = []
    for literal_text, field_name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(columns[field_name].cast("string"))
    return F.concat(*parts)
