"""Where jobs keep the tables they write.

Tables are Parquet directories under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``, or the folder set with ``setCheckpointDir``), never
a machine-local temporary folder.  When the session names no such folder, one
in its warehouse is registered as the session's checkpoint folder.  Every job run
writes under a fresh sub-folder, so runs never collide and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
#: Has Spark remove the files of a query's shuffles as soon as the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up here only if the session names none."""
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        # The warehouse is shared by the whole cluster too.
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tablewash-checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tablewash/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files behind.

    Otherwise these stay until the garbage collector of Spark's driver finds
    the query, so the disk of a job with many steps would hold all of them at once.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh run folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once and stores it columnar, so later scans prune columns.  What the plan
    shuffled is removed once the table is written.
    """
    path = f"{run_dir(df.sparkSession, 'materialized')}/{label}"
    with shuffles_freed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
