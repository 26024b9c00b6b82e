"""Publishing sets of tables atomically as versioned Parquet folders.

Layout under a store root, per namespace::

    <root>/<namespace>/_runs/<run_id>/<table>/      Parquet data of one run
    <root>/<namespace>/_commits/<number>.json       what the tables consist of since that commit

A run writes every table of its set into new folders and then creates the next
numbered commit, which names the folders that make up each table. Readers use
the commit with the highest number, so an interrupted run is never visible and
the previous set stays readable until the new one is complete. Commits are
numbered without gaps and a number can be taken only once: of two runs that end
at the same time, one goes first and the other commits on top of it. No clock
is involved. A table can also be extended by adding one folder to its previous
folders (append without rewriting). Old runs are left in place; removing them is
a retention decision for the operator.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeledger.session import copy_path, short_lived_shuffles
from storeledger.sources.paths import create_file, hadoop_path, highest_number, matching_paths, read_text
from storeledger.sources.tables import COMPACT_PARQUET

#: How the tables of a format are written.
COMPACT = {"parquet": COMPACT_PARQUET, "text": {"compression": "gzip"}}


class ConflictError(RuntimeError):
    """Another run published after this one had read what it builds on; nothing was published."""


@dataclass(frozen=True)
class Commit:
    """A published state of a namespace: each table's folders and number of rows. Number 0 is the empty start."""

    number: int = 0
    run_id: str = ""
    tables: dict[str, tuple[list[str], int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Output:
    """A table to publish: its frame and, optionally, a stored sort order and another format than Parquet."""

    frame: DataFrame
    sort_keys: tuple[str, ...] = ()
    append: bool = False
    format: str = "parquet"


def new_run_id() -> str:
    return uuid.uuid4().hex


def _qualified(spark: SparkSession, path: str) -> str:
    found, fs = hadoop_path(spark, path)
    return fs.makeQualified(found).toString()


class TableStore:
    """Tables published under ``root``.

    With ``catalog``, each table is also a view ``<catalog><namespace>.<table>``
    of the session's catalog. Stores that share a session's catalog need
    prefixes of their own.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    def _commit_path(self, namespace: str, number: int) -> str:
        return f"{self.root}/{namespace}/_commits/{number:012}.json"

    def commit(self, namespace: str, number: int | None = None) -> Commit:
        """The latest commit, or the one with the given number."""
        if number is None:
            number = highest_number(self.spark, f"{self.root}/{namespace}/_commits", ".json")
        if number == 0:
            return Commit()
        held = json.loads(read_text(self.spark, self._commit_path(namespace, number)))
        return Commit(number, held["run_id"], {name: (paths, rows) for name, (paths, rows) in held["tables"].items()})

    def current(self, namespace: str) -> dict[str, tuple[list[str], int]]:
        """Table name -> (folders, rows) of the latest commit."""
        return self.commit(namespace).tables

    def staging_folder(self, namespace: str, name: str) -> str:
        """A new folder for intermediate data of one run; never part of a commit.

        A block of :func:`storeledger.session.passing_copies` removes it at its end.
        """
        return copy_path(f"{self.root}/{namespace}/_staging/{new_run_id()}/{name}")

    def read(self, namespace: str, table: str, format: str = "parquet") -> DataFrame:
        tables = self.current(namespace)
        if table not in tables:
            raise KeyError(f"{namespace}.{table} is not published under {self.root}")
        return self.spark.read.format(format).load(tables[table][0])

    def publish_set(self, namespace: str, outputs: dict[str, Output], based_on: int | None = None) -> Commit:
        """Write every output, then commit them together on top of what is published by then.

        Row counts are observed while writing, so no second pass is needed.
        An ``append`` output adds its rows as one more folder of the table
        instead of replacing it, so appends that overlap in time all stay. A
        run whose rows depend on what it has read gives the number of that
        commit as ``based_on``; it raises :class:`ConflictError` if another
        commit came in between.
        """
        run_id = new_run_id()
        written = {}
        for name, out in outputs.items():
            folder = f"{self.root}/{namespace}/_runs/{run_id}/{name}"
            observed = Observation(f"rows_{name}_{run_id}")
            frame = out.frame
            if out.sort_keys:
                frame = frame.repartitionByRange(*out.sort_keys).sortWithinPartitions(*out.sort_keys)
            frame = frame.observe(observed, F.count(F.lit(1)).alias("rows"))
            with short_lived_shuffles(self.spark):
                frame.write.format(out.format).options(**COMPACT.get(out.format, {})).save(folder)
            written[name] = folder, int(observed.get["rows"])
        while True:
            latest = self.commit(namespace)
            if based_on is not None and latest.number != based_on:
                raise ConflictError(f"{namespace} is at commit {latest.number}; this run has read commit {based_on}")
            tables = dict(latest.tables)
            for name, (folder, rows) in written.items():
                before, n = tables.get(name, ([], 0)) if outputs[name].append else ([], 0)
                tables[name] = [*before, folder], n + rows
            commit = Commit(latest.number + 1, run_id, tables)
            text = json.dumps({"run_id": run_id, "tables": tables})
            if create_file(self.spark, self._commit_path(namespace, commit.number), text):
                return commit

    def publish(self, namespace: str, outputs: dict[str, Output], based_on: int | None = None) -> DataFrame:
        """:meth:`publish_set`, with views if the store has a catalog; returns (table_name, row_count) rows."""
        if self.catalog is not None:
            self._own_database(namespace)
        commit = self.publish_set(namespace, outputs, based_on)
        if self.catalog is not None:
            self.register(namespace)
        rows = [(name, commit.tables[name][1]) for name in outputs]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def _own_database(self, namespace: str) -> str:
        """Create the catalog database if missing; one that belongs to another store is an error."""
        name = f"{self.catalog or ''}{namespace}"
        path, fs = hadoop_path(self.spark, f"{self.root}/{namespace}/_catalog")
        location = fs.makeQualified(path).toString()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
        held, fs = hadoop_path(self.spark, self.spark.catalog.getDatabase(name).locationUri)
        if fs.makeQualified(held).toString() != location:
            raise ValueError(f"database {name} belongs to {held}; give the store at {self.root} a catalog prefix of its own")
        return name

    def register(self, namespace: str) -> None:
        """Point a view per table at its current folders."""
        database = self._own_database(namespace)
        for name, (paths, _) in self.current(namespace).items():
            body = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {body}")

    def unused_folders(self) -> list[str]:
        """Folders of earlier runs and intermediate data that no current table reads."""
        used = set()
        for path in matching_paths(self.spark, f"{self.root}/*/_commits"):
            namespace = path.rsplit("/", 2)[1]
            used |= {_qualified(self.spark, p) for paths, _ in self.current(namespace).values() for p in paths}
        return [
            path
            for kind in ("_runs", "_staging")
            for path in matching_paths(self.spark, f"{self.root}/*/{kind}/*/*")
            if path not in used
        ]

    def list_tables(self, namespace: str) -> list[str]:
        return sorted(self.current(namespace))
