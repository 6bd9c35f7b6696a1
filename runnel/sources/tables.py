"""Loading the input tables and finding the shared work folder.

Tables are Parquet files named `<name>.parquet` under a folder given by the caller. Timestamps are
read as Spark `TIMESTAMP` (UTC instants), which is what watermarks and windows need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` under `tables_dir`, with every timestamp as a UTC instant.

    Columns stored without a time zone (TIMESTAMP_NTZ) are read as UTC wall times and turned into
    instants, since watermarks and event-time windows accept only instants.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    return df.select(*[
        # A cast reads the wall time in the session's zone, so first move it from UTC to that zone.
        F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(f.name)).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields])


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's outputs, checkpoints and staged inputs.

    It lies under the shared folder the cluster names in `spark.checkpoint.dir`, so every executor
    sees it and it survives the loss of any one machine. Only a session without that setting (a
    local test) gets a folder of its own, which is then set as the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = tempfile.mkdtemp(prefix="runnel-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/runnel/{purpose}-{uuid.uuid4().hex[:12]}"


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose micro-batch is being processed, which lasts as long as its checkpoint.

    Outside a stream it is "none".
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job finished writing the folder."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system it names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
