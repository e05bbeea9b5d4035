from dataclasses import FrozenInstanceError
from pathlib import Path

import pytest

from cupel import SummarySettings, TableSettings
from cupel.plans.sample_drops import SAMPLE_SOURCES
from cupel.plans.settings import parse_settings, resolve_sources


def test_source_folder_and_table_names_derive_from_source_name():
    source = TableSettings("fake_users", source_root="/drops/")

    assert source.source_folder == "/drops/fake_users"
    assert (
        str(source.simple_table)
        == "test_catalog.test_bronze_schema.fake_users_simple_table"
    )
    assert str(source.bronze_table) == "test_catalog.test_bronze_schema.fake_users_raw"
    assert (
        str(source.silver_table) == "test_catalog.test_silver_schema.fake_users_staging"
    )
    assert str(source.gold_table) == "test_catalog.test_gold_schema.fake_users_clean"


def test_settings_are_immutable():
    source = TableSettings("a", keys=["id"], format_options={"sep": ";"})

    assert source.keys == ("id",)
    with pytest.raises(FrozenInstanceError):
        source.name = "b"
    with pytest.raises(TypeError):
        source.format_options["sep"] = ","


@pytest.mark.parametrize(
    ("settings", "error"),
    [
        ({"name": None}, TypeError),
        ({"name": ""}, ValueError),
        ({"keys": "id"}, TypeError),
        ({"keys": (1,)}, TypeError),
        ({"keys": ()}, ValueError),
        ({"header": "yes"}, TypeError),
        ({"sensitive_columns": ("Email",)}, ValueError),
        ({"digest_bits": 128}, ValueError),
        ({"files_per_batch": True}, TypeError),
        ({"gold_buckets": -1}, ValueError),
        ({"gold_schema": "a.b"}, ValueError),
        ({"file_format": "xls"}, ValueError),
        ({"ingest_mode": "lenient"}, ValueError),
        ({"ingest_mode": "quarantine"}, ValueError),
        (
            {"ingest_mode": "any_layout", "file_format": "json", "columns": "id INT"},
            ValueError,
        ),
    ],
    ids=str,
)
def test_invalid_settings_are_rejected_on_construction(settings, error):
    with pytest.raises(error):
        TableSettings(**{"name": "a", **settings})


@pytest.mark.parametrize("sources", [[], ["a", TableSettings("a")]])
def test_resolve_sources_rejects_empty_list_and_duplicates(sources):
    with pytest.raises(ValueError):
        resolve_sources(sources)


def test_summary_target_cannot_overwrite_an_input_table():
    with pytest.raises(ValueError, match="would replace"):
        SummarySettings(("a",), target="a_clean")


def test_example_settings_are_valid():
    example = Path(__file__).parents[1] / "examples" / "sources.toml"

    assert {source.name for source in parse_settings(example.read_text())} == set(
        SAMPLE_SOURCES
    )


def test_source_settings_override_file_defaults():
    toml_text = """
        [defaults]
        catalog = "shop"
        keys = ["id", "region"]

        [sources.orders]

        [sources.users]
        keys = ["login"]
    """

    assert parse_settings(toml_text) == [
        TableSettings("orders", catalog="shop", keys=("id", "region")),
        TableSettings("users", catalog="shop", keys=("login",)),
    ]
    with pytest.raises(ValueError, match="tables"):
        parse_settings("[tables.orders]")
