"""Reading tick files with Spark's CSV reader: declared text schema, no header, quoting off.

This is the plain reader for a folder of tick files when line numbers and a quarantine are not
needed; `runnel.operators.ticks` parses whole files instead and keeps both. Every field is text,
quotes are data, nothing is trimmed, and an empty field reads as ''. Blank lines are skipped.

Field counts: in "FAILFAST" mode a line with fewer or more fields than declared fails the read; in
"PERMISSIVE" mode short lines are padded with '' and long lines cut. Spark stops checking the field
count when only some columns are selected, unless CSV column pruning is off, so FAILFAST turns it
off for this reader. Unlike the line parser, a line of only spaces or tabs is a one-field record
here, so FAILFAST rejects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from runnel.operators.ticks import TICK_FIELDS


def read_tick_csv(spark: SparkSession, path: str, columns: Sequence[str] = TICK_FIELDS,
                  mode: str = "FAILFAST") -> DataFrame:
    """One row per tick line under `path`, with the declared text columns in the given order."""
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError("mode must be FAILFAST or PERMISSIVE")
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", "false").option("quote", "").option("escape", "")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("columnPruning", mode != "FAILFAST").option("mode", mode).option("recursiveFileLookup", "true")
          .csv(path))
    return df.fillna("", subset=list(columns))
