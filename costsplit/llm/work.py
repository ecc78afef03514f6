"""Work tables of one run, written to the cluster's shared folder and dropped when no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costsplit.session import new_work_dir


class WorkFolder:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run.

    Writing a table computes it once, cuts its lineage and survives the loss of
    executors. ``drop`` deletes only tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self._made: dict[str, int] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        count = self._made.get(name, 0)
        self._made[name] = count + 1
        path = f"{self.root}/{name}-{count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str, keep_last: bool = False) -> None:
        """Delete the versions of a table that this object wrote, or all but the newest."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for i in range(self._made.get(name, 0) - keep_last):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}-{i}")
            path.getFileSystem(conf).delete(path, True)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished writes, which it does once the driver's JVM has collected their plans."""
        self.spark.sparkContext._jvm.System.gc()
