"""Deduplicate a change feed to the latest version of each key.

The latest row is selected with an aggregate instead of a window. Partial aggregation reduces each
task to one row per key before the shuffle, so even a hot key with a third of the feed adds no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cupel.functions.names import column, columns, quoted, quote_identifiers


@dataclass(frozen=True)
class MergeRule:
    """The keys that identify a record and the ordering that selects its latest version.

    The latest version has the highest sequence value. Ties are resolved by the tie breakers, then
    by all other columns in table order, so the result is independent of arrival order. Nulls sort
    lowest, NaN sorts highest and strings compare by code point. Key comparison is null-safe.

    The columns in ``keep_least`` are excluded from this ordering: ``latest_per_key`` and merges set
    them to the minimum non-null value across all versions, e.g. for a first-contact date.

    ``delete_when`` is a SQL predicate that marks a version as a tombstone. It is ranked like any
    other version, and a stored table hides keys whose latest version is a tombstone.
    """

    keys: Sequence[str] = ("id",)
    sequence_column: str = "timestamp"
    tie_breakers: Sequence[str] = ()
    keep_least: Sequence[str] = ()
    delete_when: str = ""

    def __post_init__(self) -> None:
        for field_name in ("keys", "tie_breakers", "keep_least"):
            if isinstance(getattr(self, field_name), str):
                raise TypeError(
                    f"{field_name} is a sequence of column names, not one name"
                )
            object.__setattr__(self, field_name, tuple(getattr(self, field_name)))
        if not self.keys:
            raise ValueError("a merge needs at least one key column")
        if self.sequence_column in self.keys:
            raise ValueError(
                f"the sequence column {self.sequence_column!r} cannot also be a key"
            )

    @property
    def is_live_sql(self) -> str:
        """The SQL predicate for non-deleted versions, where ``delete_when`` is false or null."""
        return f"({self.delete_when or 'false'}) IS NOT TRUE"

    def check(self, column_names: Sequence[str]) -> None:
        """Raise ``ValueError`` if any column required by the rule is missing."""
        required = (
            *self.keys,
            self.sequence_column,
            *self.tie_breakers,
            *self.keep_least,
        )
        if missing := [name for name in required if name not in column_names]:
            raise ValueError(
                f"merge columns {missing} are not among {list(column_names)}"
            )

    def precedence(self, column_names: Sequence[str]) -> list[str]:
        """Return the columns used to rank versions, in order of precedence."""
        self.check(column_names)
        ordered = dict.fromkeys(
            [self.sequence_column, *self.tie_breakers, *column_names]
        )
        return [name for name in ordered if name not in (*self.keys, *self.keep_least)]


def latest_per_key(rows: DataFrame, rule: MergeRule, **aggregates: Column) -> DataFrame:
    """Return the latest full row for each key, followed by any extra per-key aggregates."""
    grouped = rows.groupBy(columns(rule.keys)).agg(
        *map(F.expr, _merge_aggregates_sql(rows.schema, rule)),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.selectExpr(
        *_unpack_latest_sql(rows.columns, rule), *map(quoted, aggregates)
    )


def latest_per_key_sql(query: str, schema: StructType, rule: MergeRule) -> str:
    """Build the SQL equivalent of ``latest_per_key`` over ``query``, for use in a view."""
    keys = quote_identifiers(rule.keys)
    aggregates = ", ".join(_merge_aggregates_sql(schema, rule))
    latest_query = f"SELECT {keys}, {aggregates} FROM ({query}) GROUP BY {keys}"
    return f"SELECT {', '.join(_unpack_latest_sql(schema.names, rule))} FROM ({latest_query})"


def latest_as_of(
    rows: DataFrame, rule: MergeRule, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the latest row per key with a sequence value strictly before each cutoff (``as_of``).

    All cutoffs share one scan and one shuffle.
    """
    if not cutoffs:
        raise ValueError("at least one cut-off is needed")
    sequence = column(rule.sequence_column)
    cutoff_by_flag = {
        f"_before_{index}": F.lit(cutoff) for index, cutoff in enumerate(set(cutoffs))
    }
    snapshots = [
        F.struct(
            as_of.alias("as_of"),
            latest_row_agg(rows.schema, rule, among=flag).alias("_winner"),
        )
        for flag, as_of in cutoff_by_flag.items()
    ]
    return (
        rows.withColumns(
            {flag: sequence < as_of for flag, as_of in cutoff_by_flag.items()}
        )
        .groupBy(columns(rule.keys))
        .agg(F.array(*snapshots).alias("_states"))
        .select(*columns(rule.keys), F.inline("_states"))
        .where(F.col("_winner").isNotNull())
        .selectExpr("as_of", *_unpack_latest_sql(rows.columns, rule))
    )


def latest_before_and_after_merge(
    rows: DataFrame, rule: MergeRule, stored_flag: str
) -> DataFrame:
    """Return the latest row before (``old``) and after (``new``) a merge for each incoming key.

    ``rows`` contains both stored and incoming rows, distinguished by the boolean column
    ``stored_flag``. ``old`` is null for a new key, and equals ``new`` if all incoming rows are stale.
    """
    schema = rows.drop(stored_flag).schema
    return (
        rows.groupBy(columns(rule.keys))
        .agg(
            latest_row_agg(schema, rule, among=stored_flag).alias("old"),
            latest_row_agg(schema, rule).alias("new"),
            F.bool_and(stored_flag).alias("_untouched"),
        )
        .where(~F.col("_untouched"))
        .drop("_untouched")
    )


def latest_row_agg(
    schema: StructType, rule: MergeRule, among: str | None = None
) -> Column:
    """Build an aggregate for a group's latest row, as a struct with fields in precedence order.

    If ``among`` names a boolean column, only rows where it is true are considered.
    """
    filter_clause = f" FILTER (WHERE {quoted(among)})" if among else ""
    return F.expr(_latest_row_sql(schema, rule) + filter_clause)


def _merge_aggregates_sql(schema: StructType, rule: MergeRule) -> list[str]:
    min_aggregates = [f"min({name}) AS {name}" for name in map(quoted, rule.keep_least)]
    return [f"{_latest_row_sql(schema, rule)} AS _winner", *min_aggregates]


def _latest_row_sql(schema: StructType, rule: MergeRule) -> str:
    column_names = rule.precedence(schema.names)
    unorderable = {
        name for name in column_names if not _is_orderable(schema[name].dataType)
    }
    if not unorderable:
        return f"max(struct({quote_identifiers(column_names)}))"
    sort_keys = [
        f"to_json({quoted(name)})" if name in unorderable else quoted(name)
        for name in column_names
    ]
    return f"max_by(struct({quote_identifiers(column_names)}), struct({', '.join(sort_keys)}))"


def _is_orderable(data_type: DataType) -> bool:
    return "MapType(" not in repr(data_type) and "VariantType(" not in repr(data_type)


def _unpack_latest_sql(column_names: Sequence[str], rule: MergeRule) -> list[str]:
    unranked = (*rule.keys, *rule.keep_least)
    return [
        quoted(name) if name in unranked else f"_winner.{quoted(name)}"
        for name in column_names
    ]
