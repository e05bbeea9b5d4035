"""Resolve the schema used to stream a source's files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.functions.names import quoted
from cupel.plans.settings import TableSettings
from cupel.sources.inference import (
    schema_to_columns_df,
    has_records,
    infer_drop_columns,
)
from cupel.storage.warehouse import Warehouse


class SchemaInferenceError(FileNotFoundError):
    """Raised when a source has no declared columns and no records to infer a schema from."""


def get_declared_schema(source: TableSettings) -> StructType | None:
    """Return the schema declared in the source's settings, or None if there is none."""
    return StructType.fromDDL(source.columns) if source.columns else None


def get_or_infer_columns(warehouse: Warehouse, source: TableSettings) -> DataFrame:
    """Return the source's saved columns, inferring them if none have been saved yet.

    Saved columns are reused because a stream needs the same schema on every restart, regardless of
    later drops. They are only saved once the files contain a record, since inferring from a header
    alone would permanently type every column as string.
    """
    if saved_table := warehouse.find(source.columns_table):
        return saved_table.read()
    spark = warehouse.spark
    folder = warehouse.path(source.source_folder)
    if warehouse.files.is_empty(folder):
        raise SchemaInferenceError(
            f"no files in {folder} to infer from; declare the columns instead"
        )
    columns_df = infer_drop_columns(
        spark, folder, source.drop_format, source.infer_types
    )
    if columns_df.isEmpty() or not has_records(spark, folder, source.drop_format):
        return columns_df
    return warehouse.replace_table(source.columns_table, columns_df).read()


def save_schema(
    warehouse: Warehouse, source: TableSettings, schema: StructType
) -> None:
    """Overwrite the source's saved schema after schema evolution has added columns."""
    warehouse.replace_table(
        source.columns_table, schema_to_columns_df(warehouse.spark, schema)
    )


def resolve_source_schema(warehouse: Warehouse, source: TableSettings) -> StructType:
    """Return the declared schema plus any evolved columns, falling back to the inferred schema."""
    declared = get_declared_schema(source)
    if not declared:
        get_or_infer_columns(warehouse, source)
        if inferred := _read_saved_schema(warehouse, source):
            return inferred
        raise SchemaInferenceError(
            f"{source.name} has no record yet; declare the columns instead"
        )
    evolved = (
        _read_saved_schema(warehouse, source)
        if source.ingest_mode == "new_columns"
        else []
    )
    return StructType(
        [*declared, *(field for field in evolved if field.name not in declared.names)]
    )


def _read_saved_schema(warehouse: Warehouse, source: TableSettings) -> StructType:
    """Build the read schema from the saved columns, or return an empty schema if there are none.

    An int inferred from text is widened to bigint because ids can grow over time. Configured
    timestamp columns are read as timestamps even if malformed values caused them to be inferred as
    strings. If a column already exists in bronze, its bronze type takes precedence.
    """
    saved_table, bronze_table = map(
        warehouse.find, (source.columns_table, source.bronze_table)
    )
    if not saved_table:
        return StructType()
    bronze_schema = (
        StructType.fromDDL(bronze_table.ddl) if bronze_table else StructType()
    )

    def resolve_type(name: str, inferred_type: str) -> str:
        if name in bronze_schema.names:
            return bronze_schema[name].dataType.simpleString()
        if not (source.infer_types and source.drop_format.can_misfit):
            return inferred_type
        if inferred_type == "string" and name.lower() in source.instant_columns:
            return "timestamp"
        return "bigint" if inferred_type == "int" else inferred_type

    rows = sorted(
        saved_table.read().select("column_no", "column_name", "inferred_type").collect()
    )
    return StructType.fromDDL(
        ", ".join(
            f"{quoted(name)} {resolve_type(name, dtype)}" for _, name, dtype in rows
        )
    )
