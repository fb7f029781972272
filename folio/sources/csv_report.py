"""Write a report as one CSV file with a header line.

Fields are quoted only when they contain a comma, a double quote, CR or LF, with
inner quotes doubled; NULL is an empty field; other text is written as is, spaces
kept. The lines are built with column expressions, tagged with an increasing key
right after the report's own ordering, and written by one task that sorts them by
that key (merging partitions alone does not keep their order). That suits reports,
which are cut to a few rows; the file then replaces any earlier file of that name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.sources import fs
from folio.sources.dump_files import scan_text_lines


def _field(col: Column) -> Column:
    text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame) -> DataFrame:
    """The header and the rows of ``df`` as CSV text lines, with ``key`` giving their order."""
    spark = df.sparkSession
    header = spark.createDataFrame([(-1, ",".join(df.columns))], "key long, value string")
    body = df.select(F.monotonically_increasing_id().alias("key"),
                     F.concat_ws(",", *[_field(F.col(c)) for c in df.columns]).alias("value"))
    return header.union(body)


def export_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` to ``folder/file_name`` as one CSV file; returns its path."""
    spark = df.sparkSession
    folder = folder.rstrip("/")
    work = f"{folder}/_{file_name}.{uuid.uuid4().hex[:12]}"
    (csv_lines(df).coalesce(1).sortWithinPartitions("key").select("value")
     .write.option("lineSep", "\n").text(work))
    part = fs.files_matching(spark, work, "part-")[0]
    target = f"{folder}/{file_name}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(part)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf),
                                           dst, False, True, conf)
    fs.delete_own(spark, work)
    return target


def read_csv_lines(spark, path: str) -> DataFrame:
    """A written CSV file as ``(line_no, text)``, the header being line 1."""
    return scan_text_lines(spark, path).select("line_no", "text")
