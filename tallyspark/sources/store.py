"""Versioned ledger tables in a shared folder.

Plain Parquet tables cannot be updated in place, and overwriting a path that
the same plan reads destroys the data it is reading. So every write goes to
a new folder, and an append-only version log (JSON lines written through
Spark, so it works on any Hadoop file system) records which folder holds
each table at each version. One ``publish`` call writes all of its tables
first and then appends their log rows in a single commit, so readers see
either none or all of them. Tables never written fall back to a base folder
of ``<table>.parquet`` files, which is only ever read. Rows added to a table
go to a folder of their own; the new version lists it beside the old folders,
which stay as they are.

The store assumes one writer at a time per root.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schema as S

LOG_SCHEMA = "version long, table string, path string, part string, max_id long, batch string"
#: A table in more folders than this is rewritten as one when rows are added.
MOST_FOLDERS = 64


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def _rows(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path).collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def has_version(self, name: str) -> bool:
        """Whether the log records a version of the table."""
        return any(r.table == name for r in self._rows())

    def has_batch(self, batch: str) -> bool:
        """Whether a version with this batch name was published."""
        return any(r.batch == batch for r in self._rows())

    def max_id(self, name: str) -> int | None:
        """The largest key recorded for a table's latest version, when the writer recorded one."""
        rows = [r for r in self._rows() if r.table == name]
        if not rows:
            return None
        latest = max(r.version for r in rows)
        ids = [r.max_id for r in rows if r.version == latest and r.max_id is not None]
        return max(ids) if ids else None

    def largest_id(self, name: str) -> int:
        """The largest key of a table, 0 if it has no rows; only read from the rows if no writer recorded it."""
        known = self.max_id(name)
        return known if known is not None else self.read(name).agg(F.max(S.table(name).key)).first()[0] or 0

    def version(self) -> int:
        return max((r.version for r in self._rows()), default=0)

    def layout(self) -> dict[str, dict[str | None, list[str]]]:
        """Table name -> {part: folders} of its latest version (part None for an unpartitioned table)."""
        log = self._rows()
        latest: dict[str, int] = {}
        for r in log:
            latest[r.table] = max(r.version, latest.get(r.table, 0))
        out: dict[str, dict[str | None, list[str]]] = {}
        for r in log:
            if r.version == latest[r.table]:
                out.setdefault(r.table, {}).setdefault(r.part, []).append(r.path)
        return out

    def current(self) -> dict[str, list[str]]:
        """Table name -> folders holding its latest version."""
        return {t: [f for folders in parts.values() for f in folders] for t, parts in self.layout().items()}

    def has(self, name: str) -> bool:
        return name in self.current()

    def is_partitioned(self, name: str) -> bool:
        parts = self.layout().get(name, {})
        return bool(parts) and None not in parts

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The latest version of a table, or only some of its parts."""
        layout = self.layout().get(name)
        declared = S.TABLES.get(name)
        if layout is None:
            if self.base is None or declared is None:
                raise KeyError(f"store has no table {name!r}")
            paths = [f"{self.base}/{name}.parquet"]
        elif parts is not None and None not in layout:
            paths = [f for p in parts for f in layout.get(p, [])]
        else:
            paths = [f for folders in layout.values() for f in folders]
        if not paths:
            if declared is None:
                raise KeyError(f"store has no rows for {name!r} in parts {parts}")
            return self.spark.createDataFrame([], declared.struct)
        if layout is None:
            # Base tables are read with their declared schema; versions this
            # store wrote are read as written (schema evolution may add columns).
            return self.spark.read.schema(declared.struct).parquet(*paths).select(*declared.column_names)
        if self.base and any(p.startswith(f"{self.base}/") for p in paths):
            return self.spark.read.schema(declared.struct).parquet(*paths)
        return self.spark.read.parquet(*paths)

    def publish(self, tables: dict[str, DataFrame], partitioned: dict | None = None,
                appended: dict[str, DataFrame] | None = None, batch: str | None = None) -> int:
        """Write tables to new folders, then publish them together as one version.

        ``partitioned`` maps a table name to (rows, part column, replaced
        parts[, key column]): ``rows`` are the complete new rows of the replaced
        parts, keyed by the text ``part column``; every other part of the
        table's current version is carried into the new version by reference,
        unwritten. With a key column, the table's largest key is recorded in the
        log, so the next writer need not scan the carried parts for it.

        ``appended`` maps a table name to rows to add to it. Only they are
        written; the table's folders so far are carried into the new version.
        A table kept in parts takes rows with its part column (``_month``).

        ``batch`` names what is published, such as a stream's batch. A name
        that was published before publishes nothing again.
        """
        if batch is not None and self.has_batch(batch):
            return self.version()
        version = self.version() + 1
        token = uuid.uuid4().hex[:12]
        rows = []
        tables, partitioned = dict(tables), dict(partitioned or {})
        for name, df in (appended or {}).items():
            before = self.layout().get(name, {None: [f"{self.base}/{name}.parquet"]} if self.base and name in S.TABLES else {})
            if len(before.get(None, [])) >= MOST_FOLDERS:
                tables[name] = self.read(name).unionByName(df)
                continue
            path, writer = f"{self.root}/{name}/v{version:06d}-{token}", df.write.mode("errorifexists")
            if before and None not in before:
                part_col = next(iter(before.values()))[0].rsplit("/", 1)[1].split("=")[0]
                writer.partitionBy(part_col).parquet(path)
                new = {p: f"{path}/{part_col}={p}" for p in sorted(self._written_parts(path, part_col))}
            else:
                writer.parquet(path)
                new = {None: path}
            top = None
            if name in S.TABLES:
                added = self.spark.read.schema(df.schema).parquet(path).agg(F.max(S.table(name).key)).first()[0]
                top = max(self.largest_id(name) if before else 0, added or 0)
            rows.extend((version, name, f, p, top) for p, f in new.items())
            rows.extend((version, name, f, p, top) for p, folders in before.items() for f in folders)
        for name, df in tables.items():
            path = f"{self.root}/{name}/v{version:06d}-{token}"
            df.write.mode("errorifexists").parquet(path)
            rows.append((version, name, path, None, None))
        for name, spec in partitioned.items():
            df, part_col, replaced = spec[:3]
            id_col = spec[3] if len(spec) > 3 else None
            path = f"{self.root}/{name}/v{version:06d}-{token}"
            df.write.mode("errorifexists").partitionBy(part_col).parquet(path)
            written = self._written_parts(path, part_col)
            keep = {p: folders for p, folders in self.layout().get(name, {}).items()
                    if p is not None and p not in set(replaced)}
            top = None
            if id_col is not None:
                # The largest key so far: the previous record and what this write added.
                new_max = self.spark.read.parquet(path).agg(F.max(id_col)).first()[0] if written else None
                known = [x for x in (self.max_id(name), new_max) if x is not None]
                top = max(known) if known else None
            for part in sorted(written):
                rows.append((version, name, f"{path}/{part_col}={part}", part, top))
            rows.extend((version, name, f, p, top) for p, folders in sorted(keep.items()) if p not in written for f in folders)
        if not rows:
            return version - 1
        log = self.spark.createDataFrame([(*row, batch) for row in rows], LOG_SCHEMA).coalesce(1)
        log.write.mode("append").json(self.log_path)
        return version

    def _written_parts(self, path: str, part_col: str) -> set[str]:
        """The part values a partitioned write produced, from its file listing (no job runs)."""
        try:
            files = self.spark.read.parquet(path).inputFiles()
        except AnalysisException:
            return set()
        marker = f"/{part_col}="
        return {unquote(f.split(marker, 1)[1].split("/", 1)[0]) for f in files if marker in f}

    def versions(self) -> DataFrame:
        """The version log as a DataFrame."""
        return self.spark.createDataFrame(self._rows(), LOG_SCHEMA).orderBy("version", "table", "part")

