"""Filling a test environment with copies of the warehouse tables that name nobody."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from slicewright.operators.masking import masked
from slicewright.session import new_run_folder
from slicewright.sources.catalog import CatalogTable
from slicewright.sources.folder import TableFolder

SECRET_CONF = "spark.slicewright.surrogate.secret"  # Spark leaves settings with "secret" in their name out of its logs
REVEALING = {"wh_claim_lines": ["line_note"], "wh_member_profiles": ["member_ref"]}  # text that may name a member


def refresh_test_environment(spark: SparkSession, tables: dict[str, DataFrame], emptied: dict[str, list[str]], environment: str,
                             folder: str, secret: str, identifier: str = "member_id") -> dict[str, CatalogTable]:
    """Copy tables to the schema ``environment``, with the same surrogates in all of them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{environment}` LOCATION '{folder}/{environment}'")
    copies = {}
    for name, rows in tables.items():
        copies[name] = CatalogTable(spark, f"{environment}.{name}", location=f"{folder}/{name}")
        copies[name].create(masked(rows, [identifier], emptied.get(name, []), secret))
    return copies


def refresh_test_environment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copied claim lines of a new test environment.

    Members keep their surrogates from one refresh to the next if the session names a
    secret in ``spark.slicewright.surrogate.secret``; otherwise each run draws its own.
    """
    t, folder = TableFolder(spark, tables_dir), new_run_folder(spark, "test_environment")
    secret = spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    copies = refresh_test_environment(spark, {name: t.read(name) for name in REVEALING}, REVEALING,
                                      "test_" + folder.rsplit("-", 1)[1], folder, secret)
    return copies["wh_claim_lines"].read()
