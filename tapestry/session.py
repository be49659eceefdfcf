"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Largest generated Java method (bytes of bytecode) kept in whole-stage code.
# The parse and decode projections of the report lines generate large methods,
# and the JVM does not JIT-compile a method over 8000 bytes: such a method runs
# in the bytecode interpreter, several times slower.  With this limit Spark
# falls back to per-operator generated code for an oversized stage instead,
# which the JVM compiles.  Spark's own default is 65535.
HUGE_METHOD_KEY = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_LIMIT = "8000"
SPARK_DEFAULT_HUGE_METHOD_LIMIT = "65535"


def tune(spark: SparkSession) -> None:
    """Apply the code-size limit above unless the session already sets its own."""
    if spark.conf.get(HUGE_METHOD_KEY, SPARK_DEFAULT_HUGE_METHOD_LIMIT) == SPARK_DEFAULT_HUGE_METHOD_LIMIT:
        spark.conf.set(HUGE_METHOD_KEY, HUGE_METHOD_LIMIT)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; jobs that cut lineage or stage tables write below
    it.  Raises when it is not set, because a machine-local folder would not be
    visible to other executors.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder (e.g. on HDFS or object storage) before running this job"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/tapestry-{purpose}-{uuid.uuid4().hex[:12]}"
