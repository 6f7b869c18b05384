"""CSV with a header: read every column as a string, write one part file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_csv_header(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Columns named by the header line, all strings (no type inference), names may hold spaces."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_csv_single(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """Write ``df`` as one comma-separated part file with a header; by default fail if ``path`` exists.

    Only the write is a single task; what comes before it keeps its own partitions.
    Meant for small reports (results of an aggregate), not for raw tables.  Surrounding spaces in values
    are kept.
    """
    (
        df.repartition(1)
        .write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
