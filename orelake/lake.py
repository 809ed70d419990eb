"""Data lake layout: the storage location of each zone and its tables."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orelake.entities import Entity
from orelake.schemas import LINEAGE, SILVER_AUDIT, Columns, as_text
from orelake.scratch import scratch_folder
from orelake.session import is_local_mode
from orelake.sources.location import Location
from orelake.sources.serving import (
    ConnectionConfig,
    ServingStore,
    build_sql_server_url,
    temporary_store,
)
from orelake.sources.table import Table

logger = logging.getLogger(__name__)

ZONES = ("raw", "bronze", "silver", "gold", "quarantine", "control")
SCRATCH_DATABASE_SETTING = "spark.orelake.scratchDatabaseUrl"


@dataclass(frozen=True)
class Lake:
    """A data lake with one folder per zone and an optional serving database that mirrors gold."""

    spark: SparkSession
    folders: Mapping[str, str]
    serving: ServingStore | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, serving: ServingStore | None = None
    ) -> Lake:
        """Build a lake whose zones are all subfolders of `root`."""
        return cls(
            spark, {zone: f"{root.rstrip('/')}/{zone}" for zone in ZONES}, serving
        )

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Mapping) -> Lake:
        """Build a lake from a `root` and/or per-zone `folders`, and optionally `serving`."""
        defaults = (
            cls.under(spark, settings["root"]).folders if "root" in settings else {}
        )
        folders = {**defaults, **settings.get("folders", {})}
        if set(folders) != set(ZONES):
            raise ValueError(
                f"The settings must give a root, or folders for exactly {ZONES}"
            )
        db_settings = settings.get("serving")
        return cls(
            spark,
            folders,
            (
                ServingStore(spark, _build_connection(db_settings))
                if db_settings
                else None
            ),
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Lake:
        """Build a lake from a JSON settings file on any file system that Spark can access."""
        return cls.from_settings(spark, json.loads(Location(spark, path).read_text()))

    def path(self, zone: str, name: str) -> str:
        return f"{self.folders[zone].rstrip('/')}/{name}"

    def table(self, zone: str, name: str, columns: Columns, **table_options) -> Table:
        """Return the table `name` in `zone`; `table_options` are forwarded to `Table`."""
        return Table(self.spark, self.path(zone, name), columns, **table_options)

    def silver(self, entity: Entity) -> Table:
        """Return the entity's silver table."""
        columns = {**entity.fields, **SILVER_AUDIT}
        return self.table(
            "silver", entity.name, columns, partition_by=entity.partition_by
        )

    def quarantine(self, entity: Entity) -> Table:
        """Return the table of raw rows excluded from silver, with lineage and failure reason."""
        columns = {
            **as_text(entity.fields),
            **LINEAGE,
            "record_id": "string",
            "reason": "string",
        }
        return self.table("quarantine", entity.name, columns)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in shared scratch space, without a serving database."""
    return Lake.under(spark, scratch_folder(spark, "lake"))


@contextmanager
def served_scratch_lake(spark: SparkSession) -> Iterator[Lake]:
    """Yield an empty scratch lake with temporary serving tables scoped to the `with` block.

    The tables use the database set in SCRATCH_DATABASE_SETTING, falling back to an embedded one.
    Cluster executors cannot reach an embedded database, so serving is disabled in that case.
    """
    url = spark.conf.get(SCRATCH_DATABASE_SETTING, None)
    if url is None and not is_local_mode(spark):
        logger.warning(
            "%s is not set: gold will not be mirrored", SCRATCH_DATABASE_SETTING
        )
        yield create_scratch_lake(spark)
        return
    with temporary_store(spark, url) as store:
        yield Lake.under(spark, scratch_folder(spark, "lake"), store)


def _build_connection(settings: Mapping) -> ConnectionConfig:
    url = settings.get("url") or build_sql_server_url(
        settings["host"], settings["database"]
    )
    properties = dict(settings.get("properties", {}))
    if "user" in settings:
        properties["user"] = settings["user"]
    if "password_variable" in settings:
        properties["password"] = os.environ[settings["password_variable"]]
    optional_keys = ("table_prefix", "max_connections", "batch_rows")
    overrides = {name: settings[name] for name in optional_keys if name in settings}
    return ConnectionConfig(url, properties, **overrides)
