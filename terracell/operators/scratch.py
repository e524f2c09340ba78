"""Intermediate tables of one job run, kept in the shared work folder.

Writing a result that is read more than once cuts its lineage, so a lost executor costs a re-read instead of
a recomputation. Each run gets a folder of its own, and only tables saved by the same run can be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terracell.session import work_path


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate that is read twice to the session's checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the written files instead of recomputing upstream
    stages) and stops the plan from recomputing the scan and shuffle for each reader.
    """
    spark = df.sparkSession
    path = work_path(spark, "intermediate", fresh=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Saves DataFrames as Parquet under a fresh folder and removes them when no longer needed."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_path(spark, "scratch", job, fresh=True)
        self._saved: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back; a name can be used once per run."""
        if name in self._saved:
            raise ValueError(f"{name} is already saved")
        path = f"{self.root}/{name}"
        df.write.mode("error").parquet(path)
        self._saved[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables this run saved and no longer reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._saved.pop(name))
            path.getFileSystem(conf).delete(path, True)

    def keep_only(self, *prefixes: str) -> None:
        """Remove every saved table except those whose names start with one of ``prefixes``."""
        self.drop(*[name for name in self._saved if not name.startswith(prefixes)])
