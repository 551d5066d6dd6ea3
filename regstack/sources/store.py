"""One shared state for the model registry and deleted runs.

The tables themselves are never rewritten.  Every change is a commit in a store:
first its rows are written, then an entry with the next number is put into the
log, which only one writer can do.  Whoever comes second reads the new state and
tries again, so no two writers can take the same version of a model.

A session names its store in the setting ``regstack.store.dir``.  While that is
set, every query reads the tables as the commits have left them.  Without it,
a change goes to a new store of its own, and other queries do not see it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstack.session import work_dir

SETTING = "regstack.store.dir"
# ``kind``: version (a new one), stage (a version's new stage), model (a new name) or deleted (a run).
CHANGE = "kind STRING, name STRING, version INT, stage STRING, run_id STRING, at TIMESTAMP"


def change(rows: DataFrame, kind: str, **values) -> DataFrame:
    """Rows of a commit; columns not named in ``values`` are null."""
    given = values | {"kind": F.lit(kind), "at": F.current_timestamp()}
    fields = [f.split() for f in CHANGE.split(", ")]
    return rows.select(*[given.get(name, F.lit(None)).cast(kind_).alias(name) for name, kind_ in fields])


class Store:
    """A folder of commits, read as of its newest entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            entries = self.spark.read.text(f"{self.folder}/log", wholetext=True)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return entries.select(F.col("_metadata.file_name").cast("int").alias("number"), F.col("value").alias("commit"))

    def head(self) -> int:
        """The number of the newest commit; 0 without any."""
        log = self._log()
        return 0 if log is None else log.agg(F.max("number")).first()[0]

    def changes(self) -> DataFrame | None:
        """All committed rows with the ``number`` of their commit."""
        log = self._log()
        if log is None:
            return None
        rows = self.spark.read.schema(f"{CHANGE}, commit STRING").parquet(f"{self.folder}/changes")
        return rows.join(log, "commit").drop("commit")

    def _publish(self, number: int, commit: str) -> bool:
        """Put an entry into the log, complete and in one step; False if the number is taken."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path
        waiting, entry = path(f"{self.folder}/pending/{commit}"), path(f"{self.folder}/log/{number:012d}")
        conf = self.spark._jsc.hadoopConfiguration()
        fs = waiting.getFileSystem(conf)
        fs.mkdirs(entry.getParent())
        out = fs.create(waiting, False)
        out.write(bytearray(commit.encode()))
        out.close()
        try:
            if fs.getUri().getScheme() == "file":  # a local rename would replace the other writer's entry
                local = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (entry, waiting)]
                jvm.java.nio.file.Files.createLink(*local)
            else:
                never = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
                jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(waiting, entry, never)
        except Py4JJavaError as exc:
            if "FileAlreadyExists" not in exc.java_exception.getClass().getName():
                raise
            return False
        return True

    def commit(self, make: Callable[[], tuple[list[DataFrame], DataFrame]]) -> DataFrame:
        """Write the rows that ``make`` derives from the current state, and return its result.

        ``make`` runs again whenever another writer was faster.  Its result must
        not read the store any more, or it would change with the commit.
        """
        while True:
            number, name = self.head() + 1, f"c-{uuid.uuid4().hex}"
            rows, result = make()
            for part in rows:
                part.write.mode("append").parquet(f"{self.folder}/changes/commit={name}")
            if self._publish(number, name):
                return result


def current_store(spark: SparkSession) -> Store:
    """The session's store, or a new one of its own."""
    return Store(spark, spark.conf.get(SETTING, None) or work_dir(spark, "store"))


def as_committed(table: DataFrame, name: str) -> DataFrame:
    """A table as the commits of the session's store have left it."""
    folder = table.sparkSession.conf.get(SETTING, None)
    changes = Store(table.sparkSession, folder).changes() if folder and name in VIEWS else None
    return table if changes is None else VIEWS[name](table, changes)


def _versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    new = changes.where("kind = 'version'").select("name", "version", F.col("stage").alias("current_stage"), "run_id", F.col("at").alias("creation_time"))
    moved = changes.where("kind = 'stage'").groupBy("name", "version").agg(F.max_by("stage", "number").alias("_stage"))
    out = table.unionByName(new, allowMissingColumns=True).join(moved, ["name", "version"], "left")
    return out.withColumn("current_stage", F.coalesce("_stage", "current_stage")).select(*table.columns)


def _models(table: DataFrame, changes: DataFrame) -> DataFrame:
    new = changes.where("kind = 'model'").select("name", F.col("at").alias("creation_time"))
    return table.unionByName(new, allowMissingColumns=True)


def _runs(table: DataFrame, changes: DataFrame) -> DataFrame:
    return table.join(changes.where("kind = 'deleted'").select("run_id"), "run_id", "left_anti").select(*table.columns)


VIEWS = {"model_versions": _versions, "registered_models": _models, "runs": _runs}
