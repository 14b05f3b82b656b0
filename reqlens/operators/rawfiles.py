"""Raw batch files of the raw zone, as object versions.

A raw batch file lives at ``.../raw/logs_<batch_id>.json``; other objects
(the folder marker, stray files) are ignored. A batch written again leaves two
versions of one path; the current one has the latest ``last_modified``, ties
going to the greater ``version_id``.

A file is readable when it is wholly one JSON array of objects or JSON Lines
(every non-empty line one object). ``[]`` is readable and yields no record.
Any other file, such as one cut short, is undecodable: it yields nothing and
goes to a quarantine. Records decode field by field as messages do.

Validation and splitting are row-local expressions over the file text
(``from_json``, ``split``, ``forall``, ``explode``), so reading the raw
zone needs no shuffle beyond picking current versions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions import json_variant
from reqlens.functions.records import allow_repeated_keys, json_array, record_struct, struct_columns
from reqlens.operators.binding import with_bound
from reqlens.schema import LOG_FIELDS

# A raw batch path and the batch name inside it.
RAW_PATH_PATTERN = r"/raw/logs_([^/]+)\.json$"


def batch_id_of_path(path="path") -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, RAW_PATH_PATTERN, 1)


def batch_files(files: DataFrame) -> DataFrame:
    """Only raw batch files, with ``batch_id`` taken from the path."""
    return files.filter(F.col("path").rlike(RAW_PATH_PATTERN)).withColumn(
        "batch_id", batch_id_of_path()
    )


def current_raw_versions(files: DataFrame) -> DataFrame:
    """One row per raw batch path: its current version and how many versions it has."""
    latest = F.max(F.struct("last_modified", "version_id", "length")).alias("latest")
    per_path = (
        batch_files(files.select("path", "version_id", "last_modified", "length"))
        .groupBy("path", "batch_id")
        .agg(latest, F.count(F.lit(1)).alias("version_count"))
    )
    return per_path.select(
        "path",
        "batch_id",
        F.col("latest.version_id").alias("version_id"),
        F.col("latest.last_modified").alias("last_modified"),
        F.col("latest.length").alias("length"),
        "version_count",
    )


def current_files(files: DataFrame) -> DataFrame:
    """The current version of every raw batch file, content included.

    The version choice runs on metadata only. The superseded versions, which are
    few, are then left out by an anti join, so the file texts need no shuffle
    unless very many files were written again.
    """
    versions = batch_files(files.select("path", "version_id", "last_modified", "length"))
    latest = current_raw_versions(files).filter("version_count > 1").select("path", F.col("version_id").alias("current"))
    superseded = versions.join(latest, "path").filter("version_id <> current").select("path", "version_id")
    return batch_files(files).join(superseded, ["path", "version_id"], "left_anti")


def _lines(content: Column) -> Column:
    return F.filter(F.split(content, "\r?\n"), lambda line: F.trim(line) != F.lit(""))


def with_file_records(files: DataFrame) -> DataFrame:
    """Add ``readable`` and ``records`` (an array of record structs) to each file.

    A whole-text JSON array whose elements are all objects is read as such;
    otherwise every non-empty line must be one JSON object.
    """
    allow_repeated_keys(files.sparkSession)
    as_array = F.transform(json_array("content"), lambda e: record_struct(e))
    as_lines = F.transform(_lines(F.col("content")), lambda line: record_struct(json_variant(line)))
    staged = with_bound(files, "_array", as_array)
    staged = with_bound(staged, "_lines", F.when(F.col("_array").isNull(), as_lines))
    array_ok = F.col("_array").isNotNull() & F.forall("_array", lambda r: r.isNotNull())
    lines_ok = (
        F.col("content").isNotNull()
        & F.col("_lines").isNotNull()
        & F.forall("_lines", lambda r: r.isNotNull())
    )
    return (
        staged.withColumn("readable", F.coalesce(array_ok | lines_ok, F.lit(False)))
        .withColumn("records", F.when(array_ok, F.col("_array")).when(lines_ok, F.col("_lines")))
        .drop("_array", "_lines")
    )


def file_records(files: DataFrame, keep: tuple = ("batch_id",)) -> DataFrame:
    """One row per record of every readable file, with the ``keep`` columns."""
    parsed = files if "records" in files.columns else with_file_records(files)
    exploded = parsed.filter("readable").select(
        *keep, F.explode("records").alias("_record")
    )
    return exploded.select(*keep, *struct_columns("_record"))


def read_raw_files(files: DataFrame) -> DataFrame:
    """Records of the current raw batch files: ``batch_id`` and the seven fields."""
    return file_records(current_files(files)).select("batch_id", *LOG_FIELDS)


def raw_file_quarantine(files: DataFrame) -> DataFrame:
    """Current raw batch files that cannot be read as JSON records."""
    return (
        with_file_records(current_files(files))
        .filter(~F.col("readable"))
        .select("path", "batch_id", "version_id", "length")
    )
