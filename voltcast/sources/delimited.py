"""Delimited-text sink and source.

Forecast submissions and reports are exchanged as delimited text with a header row, ``NA`` for a
missing value and ISO-8601 timestamps. Text is written and read verbatim (no trimming), so a
window name with a trailing space survives the round trip. Spark writes a folder of part files, one per task, so
the write is parallel; a single file is opt-in (``single_file=True``) and funnels the rows through
one task, which only suits small outputs such as a submission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_TEXT = "NA"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def write_delimited(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    single_file: bool = False,
    timestamp_format: str = ISO_TIMESTAMP,
) -> str:
    """Write ``df`` under ``path`` as comma-separated text with a header; returns ``path``."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
    return path


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, timestamp_format: str = ISO_TIMESTAMP
) -> DataFrame:
    """Read text written by :func:`write_delimited` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scored_name(prefix: str, score: float | None, digits: int = 4, suffix: str = ".csv") -> str:
    """Output name carrying a validation score rounded to ``digits`` places, e.g. ``gbt_0.1234.csv``."""
    text = "NA" if score is None else repr(round(float(score), digits))
    return f"{prefix}{text}{suffix}"
