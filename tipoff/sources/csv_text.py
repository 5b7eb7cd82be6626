"""Header CSV as an exchange format between stages.

Columns are matched by header name, never by position, because the set and
order of columns may vary between extracts. Every field is read as text and
then cast to its declared type, so ids keep their leading zeros and nothing is
inferred. Writing keeps leading and trailing spaces, doubles embedded quotes and
prints timestamps with microseconds, so a written table reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FORMAT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Write header CSV part files into ``out_dir``, replacing its contents."""
    out = df
    for name, dtype in df.dtypes:
        if dtype.startswith("timestamp"):
            out = out.withColumn(name, F.date_format(F.col(name), _TIMESTAMP_TEXT))
        elif dtype == "date":
            out = out.withColumn(name, F.date_format(F.col(name), "yyyy-MM-dd"))
    (out.write.mode("overwrite").options(**_FORMAT_OPTIONS).option("quoteAll", "false").csv(out_dir))


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Files of a folder, grouped by their first line. Only names and first lines reach the driver, one of each file."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
    heads = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [sorted(r.files) for r in heads.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns of header CSV files as text, named by each file's own header.

    A column that a file lacks is null in its rows.
    """
    reader = spark.read.options(**_FORMAT_OPTIONS | {"emptyValue": "", "inferSchema": "false", "mode": "FAILFAST"})
    groups = _files_by_header(spark, path)
    if len(groups) < 2:
        return reader.csv(path)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (reader.csv([unquote(f) for f in files]) for files in groups))


def cast_by_name(raw: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to their declared types, in declared order; absent columns are skipped.

    NaN in a double column becomes null.
    """
    present = set(raw.columns)
    cols = []
    for name, dtype in types.items():
        if name not in present:
            continue
        c = F.col(f"`{name}`")
        if dtype == "double":
            d = c.cast("double")
            c = F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
        elif dtype == "date":
            c = F.to_date(c, "yyyy-MM-dd")
        elif dtype.startswith("timestamp"):
            c = c.cast("timestamp_ntz") if dtype == "timestamp_ntz" else c.cast("timestamp")
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return raw.select(*cols)


def read_csv_by_name(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read header CSV and type its columns by name."""
    return cast_by_name(read_csv_text(spark, path), types)
