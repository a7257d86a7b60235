"""Writers for share-safe copies."""

from __future__ import annotations

from pyspark.sql import DataFrame

# By default JSON cuts timestamps to milliseconds.
EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier copy; return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines, one object per row with NULL fields kept.

    Returns the written lines as a one-column (``value``) DataFrame.
    """
    df.write.mode("overwrite").options(ignoreNullFields="false", **EXACT_TIMES).json(path)
    return df.sparkSession.read.text(path)
