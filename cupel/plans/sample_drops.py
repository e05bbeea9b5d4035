"""Setup job that creates the schemas and writes one batch of sample data per source."""

from collections.abc import Iterable, Mapping

from cupel.cluster.parallel import run_in_parallel
from cupel.plans.settings import TableSettings, resolve_sources
from cupel.sources.drops import append_drop
from cupel.sources.samples import get_sample_generator
from cupel.sources.vocabulary import DEFAULT_LOCALE
from cupel.storage.warehouse import Warehouse

SAMPLE_SOURCES = ("fake_orders", "fake_products", "fake_users")


def set_up_source(warehouse: Warehouse, source: TableSettings) -> None:
    """Create the source's folder and its landing, bronze, silver and gold schemas if missing."""
    warehouse.files.ensure_folder(warehouse.path(source.source_folder))
    schemas = (
        source.landing_schema,
        source.bronze_schema,
        source.silver_schema,
        source.gold_schema,
    )
    for schema in schemas:
        warehouse.create_schema(source.catalog, schema)


def deliver_samples(
    warehouse: Warehouse,
    sources: Iterable[TableSettings | str] = SAMPLE_SOURCES,
    rows: Mapping[str, int] | None = None,
    locale: str = DEFAULT_LOCALE,
    seed: int = 0,
) -> None:
    """Append synthetic rows to each source's landing folder.

    The suffix of a source's name selects the generator: users, products or orders. ``rows``
    overrides the default row count by source name. Ids always start at 1, so each run writes a
    newer version of every record; a different ``seed`` also changes the values.
    """
    resolved_sources = resolve_sources(sources)
    samples = {}
    for source in resolved_sources:
        generate = get_sample_generator(source.name.rpartition("_")[2])
        size_kwargs = (
            {"rows": rows[source.name]} if rows and source.name in rows else {}
        )
        samples[source.name] = generate(
            warehouse.spark, locale=locale, seed=seed, **size_kwargs
        )

    def write_sample(source: TableSettings) -> None:
        set_up_source(warehouse, source)
        append_drop(
            samples[source.name],
            warehouse.path(source.source_folder),
            source.drop_format,
        )

    run_in_parallel(warehouse.spark, write_sample, resolved_sources)
