"""Writers for stage outputs, exports and reports, and a completeness check.

Stage outputs are Parquet, written whole with overwrite, so a rerun replaces
them. Spark's committer writes ``_SUCCESS`` last; a folder without it is an
interrupted write and is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never an input path)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (``_SUCCESS`` present)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_signature(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of a file or of all files below a folder, as text."""
    fs, p = _fs(spark, path)
    parts = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def data_files(spark: SparkSession, path: str) -> set[str]:
    """Path, length and modification time of each file that a read of ``path``
    takes; names that start with ``_`` or ``.`` are left out, as Spark does."""
    fs, p = _fs(spark, path)
    root, found = fs.getFileStatus(p).getPath().toString(), set()
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()
        below = name[len(root) :].split("/")
        if not any(part.startswith(".") or part.startswith("_") and "=" not in part for part in below):
            found.add(f"{name}:{st.getLen()}:{st.getModificationTime()}")
    return found


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files below a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_without_rows(df: DataFrame, path: str, partition: str) -> None:
    """A table without rows that will be partitioned by a whole number: one empty
    file tells readers its columns."""
    df.limit(0).drop(partition).coalesce(1).write.parquet(f"{path}/{partition}=-1")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)


# How texts are written in CSV tables, so that no field spans lines and a null
# stays apart from any text: each pair is what a text holds and what is written.
CSV_NULL = "\\N"
CSV_ESCAPES = [("\\", "\\-"), ("\n", "\\n"), ("\r", "\\r")]
CSV_FORMAT = {
    "header": True, "escape": '"', "nullValue": CSV_NULL, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """A table as CSV files that ``read_csv_table`` reads back value for value."""

    def escaped(name: str) -> Column:
        text = F.col(name)
        for held, written in CSV_ESCAPES:
            text = F.replace(text, F.lit(held), F.lit(written))
        return text.alias(name)

    columns = [escaped(name) if kind == "string" else F.col(name) for name, kind in df.dtypes]
    df.select(*columns).write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def write_json_lines(df: DataFrame, path: str, column: str) -> None:
    """One JSON document per line from a string column holding JSON text."""
    df.select(column).write.mode("overwrite").text(path)
