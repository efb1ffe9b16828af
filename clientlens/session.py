"""Where jobs keep their working files.

Jobs that must survive a lost executor cut long lineage with a reliable
``checkpoint()`` or a written table, both under the folder the session names
in ``spark.checkpoint.dir``. That folder must be shared storage on a cluster.
Only a local-mode session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only for a local session without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage "
                "so that checkpoints and working tables survive a lost executor"
            )
        root = tempfile.mkdtemp(prefix="clientlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/clientlens/{name}/{uuid.uuid4().hex}"


class Scratch:
    """Named tables of one run of a job, in a new folder of their own.

    Written tables cut lineage, survive a lost executor and give Spark real sizes
    to plan with. They are packed tightly, as they lie beside the shuffles of the job
    that reads them. ``remove`` deletes a table that this object wrote. What a
    returned DataFrame still reads stays until the shared folder's owner expires it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.written = spark, work_dir(spark, name), set()

    def write(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.root}/{table}"
        df.write.parquet(path, compression="zstd")
        self.written.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, table: str) -> None:
        if table in self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.written.discard(table)
