"""Ingest file drops into bronze, silver and gold tables with plain Apache Spark."""

from cupel.cluster.session import build_session
from cupel.operators.cleaning import Cleaning, clean
from cupel.operators.latest import MergeRule, latest_per_key
from cupel.plans.medallion import full_refresh, reload_source, run_source, run_sources
from cupel.plans.sample_drops import deliver_samples
from cupel.plans.settings import SummarySettings, TableSettings
from cupel.plans.simple_load import load_simple_tables
from cupel.plans.summary import run_summary
from cupel.storage.catalog import TableName
from cupel.storage.warehouse import Warehouse

__all__ = [
    "Cleaning",
    "MergeRule",
    "SummarySettings",
    "TableName",
    "TableSettings",
    "Warehouse",
    "build_session",
    "clean",
    "deliver_samples",
    "full_refresh",
    "latest_per_key",
    "load_simple_tables",
    "reload_source",
    "run_source",
    "run_sources",
    "run_summary",
]
