"""Job configuration for each source and for the summary table."""

import tomllib
import types
import typing
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from cupel.operators.cleaning import (
    DIGEST_BITS,
    DROPPED_COLUMNS,
    SENSITIVE_COLUMNS,
    Cleaning,
)
from cupel.operators.latest import MergeRule
from cupel.sources.drops import FILE_FORMATS, DropFormat
from cupel.storage.catalog import DEFAULT_CATALOG, TableName, validate_identifier

# Default catalog, schema and summary table names, and the table name suffix for each layer.
CATALOG = DEFAULT_CATALOG
LANDING_SCHEMA = "test_schema"
BRONZE_SCHEMA = "test_bronze_schema"
SILVER_SCHEMA = "test_silver_schema"
GOLD_SCHEMA = "test_gold_schema"
SUMMARY_TABLE = "summary_statistics_gold"
SIMPLE_SUFFIX = "_simple_table"
BRONZE_SUFFIX = "_raw"
SILVER_SUFFIX = "_staging"
GOLD_SUFFIX = "_clean"

# Bronze ingest modes and the file formats that each supports.
INGEST_MODES = {
    "typed": FILE_FORMATS,
    "new_columns": ("csv",),
    "rescue": ("csv",),
    "quarantine": ("csv", "json"),
    "any_layout": ("csv",),
}


@dataclass(frozen=True)
class TableSettings:
    """Pipeline settings for one source, from landing folder to gold. Validated on construction.

    ``source_root`` holds one folder per source; a relative path resolves against the warehouse
    root. ``columns`` declares the file schema as DDL. If empty, the schema is inferred on the first
    run and saved. The settings from ``sensitive_columns`` to ``delete_when`` use silver's
    lower-case column names; see ``Cleaning`` and ``MergeRule``. A string sequence column is
    rejected unless ``text_sequence`` is set. ``erased_mailboxes`` lists the email addresses in
    ``mailbox_column`` whose rows and accounts must be deleted; see ``cupel.plans.erasure``.
    ``files_per_batch`` splits a backlog into batches by file count instead of by bytes.
    ``gold_buckets`` is fixed at the first load, defaults to the session's parallelism, and should
    be about one per 128 MB of the gold table's expected size.

    ``ingest_mode`` controls how malformed files are handled. ``typed`` keeps values and records
    that do not match the schema in bronze as strings, and fails the load if a header changes.
    ``new_columns`` evolves the schema of every layer when headers gain columns. The other modes
    require one record per line and never fail on bad data: ``rescue`` also keeps files with a
    mismatched header as strings, ``quarantine`` quarantines each invalid line with the reason, and
    ``any_layout`` maps fields using each file's own header. The last two require ``columns``.
    """

    name: str
    source_root: str = "landing"
    file_format: str = "csv"
    header: bool = True
    format_options: Mapping[str, str] = field(default_factory=dict, hash=False)
    columns: str = ""
    infer_types: bool = True
    ingest_mode: str = "typed"
    catalog: str = CATALOG
    landing_schema: str = LANDING_SCHEMA
    bronze_schema: str = BRONZE_SCHEMA
    silver_schema: str = SILVER_SCHEMA
    gold_schema: str = GOLD_SCHEMA
    dropped_columns: tuple[str, ...] = DROPPED_COLUMNS
    sensitive_columns: tuple[str, ...] = SENSITIVE_COLUMNS
    digest_bits: int = DIGEST_BITS
    instant_columns: tuple[str, ...] = ("timestamp",)
    keys: tuple[str, ...] = ("id",)
    sequence_column: str = "timestamp"
    tie_breakers: tuple[str, ...] = ()
    delete_when: str = ""
    text_sequence: bool = False
    mailbox_column: str = "personal_email"
    erased_mailboxes: tuple[str, ...] = field(default=(), repr=False)
    files_per_batch: int = 0
    gold_buckets: int = 0

    drop_format: DropFormat = field(init=False, repr=False, compare=False)
    cleaning: Cleaning = field(init=False, repr=False, compare=False)
    merge_rule: MergeRule = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        _check_types_and_freeze(self)
        schemas = ("landing_schema", "bronze_schema", "silver_schema", "gold_schema")
        for setting in ("name", "catalog", *schemas):
            validate_identifier(setting, getattr(self, setting))
        if not self.source_root:
            raise ValueError("source_root must not be empty")
        for setting in ("files_per_batch", "gold_buckets"):
            if getattr(self, setting) < 0:
                raise ValueError(f"{setting} must not be negative")
        if invalid_names := [
            name for name in self.sensitive_columns if name != name.lower()
        ]:
            raise ValueError(
                f"sensitive_columns {invalid_names} must be lower-case, as in silver"
            )
        derived = {
            "drop_format": DropFormat(
                self.file_format, self.header, self.format_options
            ),
            "cleaning": Cleaning(
                self.dropped_columns,
                self.sensitive_columns,
                self.digest_bits,
                self.instant_columns,
            ),
            "merge_rule": MergeRule(
                self.keys,
                self.sequence_column,
                self.tie_breakers,
                delete_when=self.delete_when,
            ),
        }
        for name, value in derived.items():
            object.__setattr__(self, name, value)
        self._check_ingest_mode()

    @property
    def source_folder(self) -> str:
        return f"{self.source_root.rstrip('/')}/{self.name}"

    @property
    def simple_table(self) -> TableName:
        return self._table(self.bronze_schema, SIMPLE_SUFFIX)

    @property
    def columns_table(self) -> TableName:
        return self._table(self.landing_schema, "_columns")

    @property
    def barred_table(self) -> TableName:
        return self._table(self.landing_schema, "_barred")

    @property
    def lines_table(self) -> TableName:
        return self._table(self.landing_schema, "_lines")

    @property
    def bronze_table(self) -> TableName:
        return self._table(self.bronze_schema, BRONZE_SUFFIX)

    @property
    def quarantine_table(self) -> TableName:
        return self._table(self.bronze_schema, "_quarantine")

    @property
    def refused_files_table(self) -> TableName:
        return self._table(self.bronze_schema, "_refused_files")

    @property
    def silver_table(self) -> TableName:
        return self._table(self.silver_schema, SILVER_SUFFIX)

    @property
    def gold_table(self) -> TableName:
        return self._table(self.gold_schema, GOLD_SUFFIX)

    @property
    def row_tables(self) -> list[TableName]:
        """The source's data tables, ordered from downstream to upstream."""
        return [
            self.gold_table,
            self.silver_table,
            self.quarantine_table,
            self.bronze_table,
        ]

    def _table(self, schema: str, suffix: str) -> TableName:
        return TableName(self.catalog, schema, self.name + suffix)

    def _check_ingest_mode(self) -> None:
        mode = self.ingest_mode
        if mode not in INGEST_MODES:
            raise ValueError(
                f"unknown ingest_mode {mode!r}; choose from {list(INGEST_MODES)}"
            )
        if self.file_format not in INGEST_MODES[mode]:
            raise ValueError(
                f"ingest_mode {mode!r} cannot read {self.file_format} files"
            )
        if mode != "typed" and (not self.header or self.format_options):
            raise ValueError(
                f"ingest_mode {mode!r} needs a header and no format_options"
            )
        if mode in ("quarantine", "any_layout") and not self.columns:
            raise ValueError(f"ingest_mode {mode!r} needs declared columns")


@dataclass(frozen=True)
class SummarySettings:
    """Settings for summarising the ``<catalog>.<schema>.<source><ending>`` tables in ``target``."""

    sources: tuple[str, ...]
    catalog: str = CATALOG
    schema: str = GOLD_SCHEMA
    ending: str = GOLD_SUFFIX
    id_column: str = "id"
    target: str = SUMMARY_TABLE

    def __post_init__(self) -> None:
        _check_types_and_freeze(self)
        if not self.sources:
            raise ValueError("the list of sources is empty")
        if self.target_table in self.tables:
            raise ValueError(
                f"the summary would replace {self.target_table}, which it describes"
            )

    @property
    def tables(self) -> list[TableName]:
        return [
            TableName(self.catalog, self.schema, name + self.ending)
            for name in self.sources
        ]

    @property
    def target_table(self) -> TableName:
        return TableName(self.catalog, self.schema, self.target)


def resolve_sources(sources: Iterable[TableSettings | str]) -> list[TableSettings]:
    """Validate a job's sources and return their settings, using the defaults for plain names."""
    if isinstance(sources, str):
        raise TypeError("expected a list of sources, not one name")
    resolved = [
        TableSettings(source) if isinstance(source, str) else source
        for source in sources
    ]
    if not resolved:
        raise ValueError("the list of sources is empty")
    if len({source.name for source in resolved}) < len(resolved):
        raise ValueError("a source is listed twice")
    return resolved


def parse_settings(toml_text: str) -> list[TableSettings]:
    """Parse TOML with an optional ``[defaults]`` table and one ``[sources.<name>]`` per source."""
    config = tomllib.loads(toml_text)
    if unknown := config.keys() - {"defaults", "sources"}:
        raise ValueError(f"unknown sections {sorted(unknown)}")
    defaults = config.get("defaults", {})
    return resolve_sources(
        TableSettings(name, **(defaults | overrides))
        for name, overrides in config.get("sources", {}).items()
    )


def _check_types_and_freeze(settings: Any) -> None:
    """Validate each setting against its type annotation, and make lists and dicts immutable."""
    for setting in fields(settings):
        if not setting.init:
            continue
        value = getattr(settings, setting.name)
        origin = typing.get_origin(setting.type)
        if origin is tuple and isinstance(value, (list, tuple)) and _all_strings(value):
            object.__setattr__(settings, setting.name, tuple(value))
        elif (
            origin is Mapping
            and isinstance(value, Mapping)
            and _all_strings(value.values())
        ):
            object.__setattr__(
                settings, setting.name, types.MappingProxyType(dict(value))
            )
        elif type(value) is not setting.type:
            expected = setting.type if origin else setting.type.__name__
            raise TypeError(f"{setting.name} must be {expected}, got {value!r}")


def _all_strings(values: Iterable[Any]) -> bool:
    return all(isinstance(value, str) for value in values)
