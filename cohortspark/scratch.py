"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine falls back to a temporary folder. A cluster without the
    setting is an error, because its executors could not see each other's files.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortspark-")
    if current_dir is None or urlparse(checkpoint_dir).path not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output: str | None, table: str) -> str:
    """Return the path for ``table`` under ``output`` if given, or else a new scratch path."""
    return f"{output.rstrip('/')}/{table}" if output else new_scratch_dir(spark, table)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that downstream steps reuse it without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write ``frame`` to Parquet and read it back.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    A Parquet table reports its actual size, so the optimiser picks join strategies from accurate
    statistics. Shuffle cleanup is enabled for the write, as its shuffle files are never reused.
    """
    spark = frame.sparkSession
    path = new_scratch_dir(spark, "step")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)
