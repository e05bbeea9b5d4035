"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "block",
        "component_id",
        "fingerprint",
        "group",
        "held_out",
        "ids",
        "item_id",
        "kept",
    ),
    *(
        "key",
        "_key",
        "length",
        "matches",
        "others",
        "score",
        "spans",
        "start",
        "toxic",
        "a.b",
    ),
)


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ré", "su", "Ta", "ne", "ño", "vi", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank, non-ASCII and long texts, duplicates and extreme IDs."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r "),
        (1003, "12 34 !? \x00"),
        (1004, "Ünï code  語言 🙂🙂 İß " * 9),
        (1005, generate_text("long", 30_000)),
        (1006, "a" * 3000),
        (1007, generate_text("twice", 60)),
        (1007, generate_text("twice", 60)),
        (1008, generate_text("one id", 40)),
        (1008, generate_text("two texts", 40)),
        (None, generate_text("no id", 50)),
        (None, None),
        (2**63 - 2, "one"),
        (-(2**63), "Two words"),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_input_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
