import pytest

from cupel.cli import main
from cupel.shop import discover_jobs


@pytest.fixture
def cupel(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


def test_source_lifecycle_from_samples_to_refresh(spark, cupel, warehouse, tmp_path):
    settings_path = tmp_path / "sources.toml"
    settings_path.write_text('[sources.web_users]\ngold_schema = "cli_gold"\n')
    common_args = ("--root", warehouse.root, "--settings", settings_path)

    cupel("samples", *common_args, "--rows", 12, "--locale", "fr")
    assert "web_users_simple_table" in cupel("load", *common_args)
    summary = cupel("run", *common_args)
    assert "|12|12|test_catalog.cli_gold.web_users_clean|" in summary.replace(" ", "")

    settings_path.write_text(settings_path.read_text() + 'dropped_columns = ["city"]\n')
    with pytest.raises(
        SystemExit, match="(?s)purge.*web_users_clean/v1.*web_users_staging/v1"
    ):
        cupel("refresh", *common_args, "web_users")
    assert cupel("summary", *common_args) == summary * 2
    assert "city" not in spark.table("cli_gold.web_users_clean").columns
    assert "web_users_staging/v1\n" in cupel("unused", *common_args)
    assert "|gold|12|" in cupel("report", *common_args, "layers", "web_users").replace(
        " ", ""
    )


def test_refresh_from_files_requires_no_previous_run(cupel, warehouse, tmp_path):
    settings_path = tmp_path / "sources.toml"
    settings_path.write_text('[sources.web_orders]\nfile_format = "parquet"\n')
    common_args = ("--root", warehouse.root, "--settings", settings_path)
    cupel("samples", *common_args, "--rows", 5)

    summary = cupel("refresh", *common_args, "--from-files", "web_orders")

    assert "|5|5|" in summary.replace(" ", "")


def test_shop_job_writes_result_to_output_path(spark, cupel, small_data_dir, tmp_path):
    cupel("shop", "hot_merge_keys", small_data_dir, "--output", tmp_path / "busiest")

    assert spark.read.parquet(str(tmp_path / "busiest")).count() == 60


def test_help_lists_all_shop_jobs(cupel, capsys):
    with pytest.raises(SystemExit):
        cupel("shop", "--help")

    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "words",
    [
        ("shop", "no_such_job", "."),
        ("refresh", "--root", ".", "no_such_source"),
        ("run", "--root", ".", "--settings", "no_such_file"),
        ("--conf", "no_such_value", "run", "--root", "."),
    ],
)
def test_reports_invalid_argument_without_traceback(cupel, capsys, words):
    with pytest.raises(SystemExit):
        cupel(*words)

    assert "no_such" in capsys.readouterr().err
