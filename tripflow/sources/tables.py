"""Named tables with safe full replacement.

A table's data lives in versioned folders; the public name is a view over the
current version. Replacing a table writes a new version first and only then
points the name at it, so a failed write leaves the old contents readable and
no reader ever finds the name missing or half written.

Each table also keeps a log of its versions beside its data. A store in another
process finds the current version there, so jobs can share tables through storage
alone. Replaced versions stay readable until :meth:`TableStore.clean_up` removes
those that were replaced long enough ago.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripflow import session
from tripflow.sources.files import Files

UTC = dt.timezone.utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _quote(path: str) -> str:
    return path.replace("`", "``")


@dataclass(frozen=True)
class Version:
    """One version of a table: where its data lies, and from when until when it was the current one."""

    number: int
    path: str
    since: dt.datetime
    until: dt.datetime | None = None
    removed: bool = False


class TableStore:
    """A namespace of tables kept under one root folder.

    ``store.write(df, "silver")`` replaces table ``silver`` in full; ``store.read``
    and ``spark.table(store.qualified("silver"))`` read the current version.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.database = database or session.unique_name("tripflow")
        self._current: dict[str, str] = {}
        self._empty: set[str] = set()
        self._own: set[str] = set()
        self.files = Files(spark, self.root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'"
        )

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str | None:
        """The folder of the table's current version, also if another store or process has written it."""
        if name not in self._current and not self._in_catalog(name) and (logged := self.versions(name)):
            self._point(name, logged[-1].path)
            self._current[name] = logged[-1].path
        if name not in self._current and self._in_catalog(name):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'View Text'").first()
            stored = re.search(r"FROM \w+\.`((?:[^`]|``)+)`", details["data_type"]) if details else None
            if stored:
                self._current[name] = stored[1].replace("``", "`")
        return self._current.get(name)

    def versions(self, name: str) -> list[Version]:
        """All versions of a table that any process has written, oldest first."""
        log = f"{self.root}/{name}/_versions"
        names = self.files.names(log)
        found = [json.loads(self.files.read(f"{log}/{n}")) for n in names if n.endswith(".json")]
        times = [dt.datetime.fromisoformat(v["since"]) for v in found]
        ends = [*times[1:], None]
        return [
            Version(i, v["path"], since, until, f"{i:08d}.removed" in names)
            for i, (v, since, until) in enumerate(zip(found, times, ends, strict=False), 1)
        ]

    def _log(self, name: str, path: str, at: dt.datetime | None) -> None:
        entry = json.dumps({"path": path, "since": (at or dt.datetime.now(UTC)).isoformat()})
        number = len([n for n in self.files.names(f"{self.root}/{name}/_versions") if n.endswith(".json")]) + 1
        while not self.files.write_new(f"{self.root}/{name}/_versions/{number:08d}.json", entry):
            number += 1  # another process has been faster

    def read_version(self, version: Version) -> DataFrame:
        """The rows of one version from its own storage."""
        return self.spark.read.format(self.fmt).load(version.path)

    def clean_up(self, name: str, retention: dt.timedelta, at: dt.datetime | None = None) -> list[Version]:
        """Delete the data of versions that were replaced more than ``retention`` before ``at``; return those versions.

        The current version always stays. Only data that this store has written itself is
        deleted. Versions of other runs stay listed by :meth:`versions`, so that whoever owns
        the storage can remove them.
        """
        oldest = (at or dt.datetime.now(UTC)) - retention
        expired = [v for v in self.versions(name) if v.until and v.until < oldest and not v.removed and v.path in self._own]
        for version in expired:
            # Told first, so a version that is partly deleted isn't taken for a whole one.
            self.files.write_new(f"{self.root}/{name}/_versions/{version.number:08d}.removed", "")
            self.files.remove(version.path)
        return expired

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, at: dt.datetime | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the new contents read back by name.

        ``at`` is the time from which the version counts, now by default.
        """
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        try:
            self._point(name, path)
        except AnalysisException:
            if not partition_by:
                raise
            # A partitioned write of no rows leaves no files to read a schema from;
            # the empty table is stored unpartitioned, which keeps its schema.
            path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
            df.limit(0).write.format(self.fmt).mode("errorifexists").save(path)
            self._point(name, path)
            self._empty.add(name)
        else:
            self._empty.discard(name)
        self._own.add(path)
        self._log(name, path, at)
        self._current[name] = path
        return self.read(name)

    def _point(self, name: str, path: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {self.fmt}.`{_quote(path)}`"
        )

    def register(self, name: str, path: str, schema=None) -> DataFrame:
        """Name existing data at ``path`` as a table without copying it.

        When ``path`` holds no data files yet and ``schema`` is given, the name
        reads as an empty table of that schema until the next registration.
        """
        try:
            self._point(name, path)
        except AnalysisException:
            if schema is None:
                raise
            return self.write(self.spark.createDataFrame([], schema), name)
        self._empty.discard(name)
        if self._current.get(name) != path:
            self._log(name, path, None)
        self._current[name] = path
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Add ``df``'s rows to the current version of table ``name`` in place."""
        path = self.location(name)
        if path is None:
            raise ValueError(f"table {name!r} has no current version in this store")
        if partition_by and name in self._empty:
            # The current version is the empty, unpartitioned stand-in: start the
            # partitioned layout with these rows instead.
            return self.write(df, name, partition_by=partition_by)
        writer = df.write.format(self.fmt).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        self.location(name)
        return self.spark.table(self.qualified(name))

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def exists(self, name: str) -> bool:
        return self._in_catalog(name) or bool(self.versions(name))

    def row_count(self, name: str) -> int:
        return self.read(name).count()
