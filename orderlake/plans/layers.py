"""Versioned storage of an environment's three layers in the session catalog.

Each write goes to a new table ``<namespace>.<layer>__v<n>``; readers use the
view ``<namespace>.<layer>``, which is repointed to the new table only after
the write has committed.  A failed write therefore leaves readers on the last
complete version, a rerun replaces rather than appends, and a restore is a
repoint to the version before.  The version history is kept in the view's
table properties, so it lives wherever the catalog lives.

Several layers are published together by first noting their new histories in
the catalog: a stop halfway is finished by the next write.  Versions that no
layer lists any more are removed by :meth:`LayerStore.purge`, except those
that a reader still holds and those that an earlier run made, which are named
for whoever looks after the warehouse.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.model import GOLD, LAYER_SCHEMAS, LAYERS, MONEY_SUM, SILVER

HISTORY_PROPERTY = "orderlake.history"
PENDING_PROPERTY = "orderlake.pending"
RUN_PROPERTY = "orderlake.run"
SILVER_PROPERTY = "orderlake.silver"
# A reader that has not come back for this long has stopped without saying so.
LONGEST_READ_HOURS = 24


class UnknownEnvironment(ValueError):
    """The environment name is not in the environments table."""


def resolve_namespace(environments: DataFrame, environment: str | None = None) -> str:
    """Namespace of an environment, matched exactly; the default environment when none is named."""
    if environment is None:
        match = environments.where(F.col("is_default"))
    else:
        match = environments.where(F.col("environment") == F.lit(environment))
    found = match.select("namespace").take(2)
    if len(found) != 1:
        raise UnknownEnvironment(f"unknown environment: {environment!r}")
    return found[0]["namespace"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns, in order, with their declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class LayerStore:
    """The three layers of one namespace, stored below ``root``.

    ``schema_prefix`` keeps sandboxed runs (tests, replays) apart from the
    production namespaces within one catalog.
    """

    spark: SparkSession
    root: str
    namespace: str
    schema_prefix: str = ""
    _made: set[str] = field(default_factory=set, repr=False)

    @property
    def schema(self) -> str:
        return f"{self.schema_prefix}{self.namespace}"

    def view_name(self, layer: str) -> str:
        return f"{self.schema}.{layer}"

    def _version_table(self, layer: str, version: int) -> str:
        return f"{self.schema}.{layer}__v{version:06d}"

    # -- catalog state ------------------------------------------------------

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def _property(self, name: str, key: str) -> str:
        """A property of a table or view; empty if either is missing."""
        if not self._exists(name):
            return ""
        found = {row["key"]: row["value"] for row in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        return found.get(key, "")

    def history(self, layer: str) -> list[int]:
        """Versions a layer can be restored to, oldest first; the last is current.

        The empty table that stands in until the first write is no version.
        """
        return [int(v) for v in self._property(self.view_name(layer), HISTORY_PROPERTY).split(",") if v]

    def _version_tables(self, layer: str) -> list[str]:
        tables = [t.name for t in self.spark.catalog.listTables(self.schema)]
        return [f"{self.schema}.{name}" for name in tables if name.startswith(f"{layer}__v")]

    def _next_version(self, layer: str) -> int:
        return max((int(name.rpartition("__v")[2]) for name in self._version_tables(layer)), default=0) + 1

    def _point(self, layer: str, history: list[int], stand_in: int | None = None) -> None:
        target = self._version_table(layer, stand_in or history[-1])
        joined = ",".join(str(v) for v in history)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.view_name(layer)} "
            f"TBLPROPERTIES ('{HISTORY_PROPERTY}' = '{joined}') AS SELECT * FROM {target}"
        )

    def _note_publication(self, histories: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.schema}.layer_publication "
            f"TBLPROPERTIES ('{PENDING_PROPERTY}' = '{histories}') AS SELECT 'histories being published' AS note"
        )

    def publish(self, histories: dict[str, list[int]]) -> None:
        """Make the last of each layer's versions current, for all the layers or, after a stop, at the next write."""
        self._note_publication(";".join(f"{layer}={','.join(map(str, history))}" for layer, history in histories.items()))
        self._finish_publication()

    def _finish_publication(self) -> None:
        pending = self._property(f"{self.schema}.layer_publication", PENDING_PROPERTY)
        if pending:
            for layer, _, history in (entry.partition("=") for entry in pending.split(";")):
                self._point(layer, [int(v) for v in history.split(",")])
            self._note_publication("")

    # -- operations ---------------------------------------------------------

    def _open(self) -> None:
        """Make sure that the namespace exists and that no publication is left half done."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{self.root}/{self.schema}.db'")
        self._finish_publication()

    def ensure(self) -> None:
        """Create the namespace and any missing layer, empty and typed; existing layers are untouched."""
        self._open()
        for layer in LAYERS:
            if not self._exists(self.view_name(layer)):
                version = self._next_version(layer)
                columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAYER_SCHEMAS[layer].fields)
                self.spark.sql(f"CREATE TABLE {self._version_table(layer, version)} ({columns}) USING parquet")
                self._made.add(self._version_table(layer, version))
                self._point(layer, [], stand_in=version)

    def add_version(self, layer: str, df: DataFrame, run_ts: str = "", silver: int | None = None) -> int:
        """Store ``df`` as a new version that readers don't see yet; return its number.

        ``run_ts`` is the run that the version belongs to.  A gold version also
        remembers the ``silver`` version that it sums up, the current one if not given.
        """
        version = self._next_version(layer)
        table = self._version_table(layer, version)
        self._made.add(table)
        try:
            conform(df, LAYER_SCHEMAS[layer]).write.format("parquet").mode("errorifexists").saveAsTable(table)
        except Exception:
            # Only the table this call was creating is dropped; readers stay on the last version.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            raise
        if layer == GOLD and silver is None:
            silver = next(reversed(self.history(SILVER)), None)
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{RUN_PROPERTY}' = '{run_ts}', '{SILVER_PROPERTY}' = '{silver or ''}')")
        return version

    def write(self, layer: str, df: DataFrame, run_ts: str = "") -> int:
        """Replace a layer's contents with ``df``; return the rows written."""
        if layer not in LAYER_SCHEMAS:
            raise ValueError(f"unknown layer: {layer!r}")
        self._open()
        version = self.add_version(layer, df, run_ts)
        # Counting the committed version reads no columns, only the files' row groups.
        written = self.read(layer, version).count()
        self._point(layer, self.history(layer) + [version])
        return written

    def read(self, layer: str, version: int | None = None) -> DataFrame:
        """The layer's current contents, or those of one version."""
        return self.spark.table(self.view_name(layer) if version is None else self._version_table(layer, version))

    def run_of(self, layer: str, version: int) -> str:
        """The run instant that a version was written for; empty if none was given."""
        return self._property(self._version_table(layer, version), RUN_PROPERTY)

    def silver_of(self, gold_version: int) -> int | None:
        """The silver version that a gold version sums up."""
        silver = self._property(self._version_table(GOLD, gold_version), SILVER_PROPERTY)
        return int(silver) if silver else None

    # -- versions that are no longer needed ------------------------------------

    def _file(self, path: str):
        file = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return file, file.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @contextmanager
    def reading(self, layer: str) -> Iterator[DataFrame]:
        """The layer's current contents, which stay stored until the block ends, whatever is retired meanwhile.

        The version is marked first and looked up again after that, while
        :meth:`purge` looks for marks only after a version has left the
        history, so one of the two always notices the other.
        """
        while True:
            versions = self.history(layer)
            name = self._version_table(layer, versions[-1]).rpartition(".")[2] if versions else layer
            mark, files = self._file(f"{self.root}/{self.schema}-readers/{name}-{uuid.uuid4().hex}")
            files.create(mark).close()
            if not versions or versions[-1] in self.history(layer):
                break
            files.delete(mark, False)
        try:
            yield self.read(layer, versions[-1] if versions else None)
        finally:
            files.delete(mark, False)

    def _is_read(self, table: str) -> bool:
        marks, files = self._file(f"{self.root}/{self.schema}-readers/{table.rpartition('.')[2]}-*")
        oldest = (time.time() - LONGEST_READ_HOURS * 3600) * 1000
        return any(mark.getModificationTime() > oldest for mark in files.globStatus(marks) or [])

    def purge(self) -> list[str]:
        """Remove the stored data of versions that no layer lists; return the names of those that had to stay.

        Versions that a reader holds stay until a later purge.  So do versions
        that another run made: this one can't know who else relies on them.
        """
        left = []
        for layer in LAYERS:
            listed = {self._version_table(layer, v) for v in self.history(layer)}
            for table in self._version_tables(layer) if listed else []:
                if table not in listed:
                    if table in self._made and not self._is_read(table):
                        self.spark.sql(f"DROP TABLE {table}")
                        self._made.remove(table)
                    else:
                        left.append(table)
        return left

    def retire(self, keep: int = 2) -> list[str]:
        """Keep the newest ``keep`` versions of each layer, the current one included; purge the others."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        self._finish_publication()
        for layer in LAYERS:
            history = self.history(layer)
            if len(history) > keep:
                self._point(layer, history[-keep:])
        return self.purge()

    def stored_versions(self) -> DataFrame:
        """Every version of every layer: how far back it is, its run, rows and summed amount."""
        parts = []
        for layer in LAYERS:
            amount = F.sum("total_amount" if layer == GOLD else "amount")
            for back, version in enumerate(reversed(self.history(layer))):
                parts.append(
                    self.read(layer, version)
                    .agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(amount, F.lit(0)).cast(MONEY_SUM).alias("amount"))
                    .select(
                        F.lit(layer).alias("table_name"),
                        F.lit(back).alias("versions_back"),
                        F.lit(self.run_of(layer, version) or None).cast("timestamp").alias("run_ts"),
                        "row_count",
                        "amount",
                    )
                )
        nothing = self.spark.createDataFrame([], "table_name string, versions_back int, run_ts timestamp, row_count long, amount decimal(20,2)")
        return reduce(DataFrame.unionByName, parts, nothing)

    @property
    def _reports_path(self) -> str:
        return f"{self.root}/{self.schema}-quality-reports"

    def save_report(self, report: DataFrame, run_ts: str) -> None:
        """Add a run's quality report to the environment's history; a rerun replaces its own."""
        stamped = report.withColumn("run_ts", F.lit(run_ts))
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_ts").parquet(
            self._reports_path
        )

    def reports(self) -> DataFrame:
        """The quality reports of all runs, told apart by ``run_ts``."""
        return self.spark.read.parquet(self._reports_path).withColumn("run_ts", F.col("run_ts").cast("timestamp"))

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Keep rows that a run could not use beside the layers, replacing those of the run before."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{self.schema}-{name}")

    def restore_previous(self, layer: str) -> int:
        """Point readers back at the version before the current one; return that version."""
        history = self.history(layer)
        if len(history) < 2:
            raise ValueError(f"{self.view_name(layer)} has no previous version")
        self._point(layer, history[:-1])
        return history[-2]

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the three stored layers."""
        from orderlake.operators.quality import layer_row_counts

        return layer_row_counts({layer: self.read(layer) for layer in LAYERS})

    def schema_check(self) -> DataFrame:
        """Each declared or stored column of each layer: position, both types and whether they agree."""
        rows = []
        for layer in LAYERS:
            declared = LAYER_SCHEMAS[layer].fieldNames()
            stored = {f.name: (i, f.dataType) for i, f in enumerate(self.read(layer).schema.fields, start=1)}
            for pos, f in enumerate(LAYER_SCHEMAS[layer].fields, start=1):
                actual = stored.get(f.name)
                actual_type = actual[1].simpleString() if actual else None
                ok = actual is not None and actual[0] == pos and actual[1] == f.dataType
                rows.append((layer, f.name, pos, f.dataType.simpleString(), actual_type, ok))
            extra = [(name, at) for name, at in stored.items() if name not in declared]
            rows += [(layer, name, pos, None, kind.simpleString(), False) for name, (pos, kind) in extra]
        schema = "table_name string, column_name string, position int, expected_type string, actual_type string, ok boolean"
        return self.spark.createDataFrame(rows, schema)
