"""Lakes in the flat layout: one file for each batch, named after it.

``raw/logs_<batch id>.json`` holds a batch's records and ``processed/results_<batch id>.json``
its endpoint summaries, as one JSON array. Spark's own writers name their files
themselves, so the ``batch_files`` data source writes rows (``name``, ``content``) as
files of those names. Importing a flat lake stores it in the partitioned zones that
:mod:`reqlens.sources.zones` reads.
"""

import posixpath
import sys
import uuid
from dataclasses import dataclass

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from reqlens.functions import is_error
from reqlens.functions.records import allow_repeated_keys, integer_value, json_array
from reqlens.operators.rawfiles import file_records, with_file_records
from reqlens.schema import BINARY_FILE, RAW_LOG, SUMMARY
from reqlens.sources.zones import write_partitioned_json, write_summaries, zone

# Tasks receive the writer with its code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "batch_files"


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    # Hadoop's names for a local folder and an object store, as pyarrow spells them.
    uri = path.replace("s3a://", "s3://", 1)
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = uri.replace("file:", "file://", 1)
    return pyarrow.fs.FileSystem.from_uri(uri)


@dataclass
class Written(WriterCommitMessage):
    """Names of the files that a task wrote."""

    names: list[str]


class BatchFileWriter(DataSourceWriter):
    """Writes each row to a file of its own, first under a hidden name.

    The commit gives the files their names, and only the files of tasks that
    succeeded. So a failed job leaves the lake as it was, and a task that ran
    twice writes no file twice.
    """

    def __init__(self, path: str):
        self.path = path
        self.job = uuid.uuid4().hex

    def _hidden(self, folder: str, name: str) -> str:
        return posixpath.join(folder, f".{self.job}.{name}")

    def write(self, iterator) -> Written:
        files, folder = open_folder(self.path)
        files.create_dir(folder)
        names = []
        for name, content in iterator:
            if not name or "/" in name or name.startswith("."):
                raise ValueError(f"not a file name: {name!r}")
            with files.open_output_stream(self._hidden(folder, name)) as out:
                out.write((content or "").encode())
            names.append(name)
        return Written(names)

    def commit(self, messages) -> None:
        files, folder = open_folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.move(self._hidden(folder, name), posixpath.join(folder, name))

    def abort(self, messages) -> None:
        files, folder = open_folder(self.path)
        for name in (name for message in messages if message for name in message.names):
            files.delete_file(self._hidden(folder, name))


class BatchFiles(DataSource):
    """The ``batch_files`` format."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "name string, content string"

    def writer(self, schema, overwrite: bool) -> BatchFileWriter:
        return BatchFileWriter(self.options["path"])


def write_batch_files(files: DataFrame, path: str) -> None:
    """Write each row (``name``, ``content``) as the file ``path/name``, replacing a file of that name.

    Names must be unique. Other files of the folder stay.
    """
    files.sparkSession.dataSource.register(BatchFiles)
    files.select("name", "content").write.format(FORMAT).mode("append").save(path)


def write_flat_summaries(summaries: DataFrame, batches: DataFrame, root: str) -> None:
    """Write the summaries of each of ``batches`` as one JSON array; a batch without any gets ``[]``."""
    rows = F.collect_list(F.when(F.col("total_requests").isNotNull(), F.struct(*SUMMARY.fieldNames())))
    listed = batches.filter("batch_id is not null").select("batch_id").distinct().join(summaries, "batch_id", "left")
    arrays = listed.groupBy("batch_id").agg(F.to_json(rows, {"ignoreNullFields": "false"}).alias("content"))
    name = F.concat(F.lit("results_"), "batch_id", F.lit(".json")).alias("name")
    write_batch_files(arrays.select(name, "content"), zone(root, "processed"))


def _flat_files(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Path, batch id and text of the flat files of a zone; text that is not UTF-8 is null."""
    files = spark.read.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", f"{prefix}_*.json").load(path)
    # Spark's file sources leave out files of no length, so those are listed here.
    system, folder = open_folder(path)
    empty = [(f.path, "") for f in system.get_file_info(pyarrow.fs.FileSelector(folder)) if f.is_file and not f.size]
    empty = spark.createDataFrame(empty, "path string, content string").filter(F.col("path").rlike(rf"/{prefix}_[^/]+\.json$"))
    text = F.col("content").cast("string")
    return files.select("path", "content").union(empty.select("path", F.col("content").cast("binary"))).select(
        "path",
        F.regexp_extract("path", rf"/{prefix}_([^/]+)\.json$", 1).alias("batch_id"),
        F.when(F.is_valid_utf8(text), text).alias("content"),
    )


def import_flat_lake(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Take over a lake in the flat layout: store its records and summaries by batch id under ``root``.

    Raw files that are neither one JSON array of objects nor JSON Lines go whole
    to ``quarantine/``. Every batch of a summary file is recorded, those without rows
    too. A second import stores the same batches again and so changes nothing.

    Returns a row for each file: ``zone`` (``raw`` or ``processed``), ``batch_id``, ``row_count``,
    ``total_requests`` and ``error_count``. Equal rows of a summary file count once. The counts are
    zero for an empty file and null for one that cannot be read.
    """
    allow_repeated_keys(spark)
    raw = with_file_records(_flat_files(spark, zone(source, "raw"), "logs")).persist()
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in SUMMARY)
    stored = _flat_files(spark, zone(source, "processed"), "results")
    objects = F.transform(json_array("content"), lambda e: F.try_variant_get(e, "$", f"struct<{fields}>"))
    objects = F.when(F.trim("content") == "", F.array().cast(f"array<struct<{fields}>>")).otherwise(objects)
    stored = stored.withColumn("rows", F.array_distinct(objects)).persist()
    stored_rows = F.when(F.forall("rows", lambda r: r.isNotNull()), F.col("rows"))
    try:
        write_partitioned_json(
            file_records(raw).select("batch_id", *RAW_LOG.fieldNames()), zone(root, "raw")
        )
        bad = raw.filter(~F.col("readable")).select("path", "batch_id", "content")
        bad.write.mode("overwrite").parquet(zone(root, "quarantine"))
        summaries = stored.select("batch_id", F.inline(stored_rows))
        write_summaries(summaries, root, batches=stored)

        requests = F.when(F.col("readable"), F.size("records")).cast("long")
        errors = F.size(F.filter("records", lambda r: is_error(integer_value(r["status_code"]))))
        total = lambda name: F.aggregate(stored_rows, F.lit(0).cast("long"), lambda s, r: s + F.coalesce(r[name], F.lit(0)))
        counts = raw.select(
            F.lit("raw").alias("zone"),
            "batch_id",
            requests.alias("row_count"),
            requests.alias("total_requests"),
            F.when(F.col("readable"), errors).cast("long").alias("error_count"),
        ).unionByName(
            stored.select(
                F.lit("processed").alias("zone"),
                "batch_id",
                F.when(stored_rows.isNotNull(), F.size("rows")).cast("long").alias("row_count"),
                total("total_requests").alias("total_requests"),
                total("error_count").alias("error_count"),
            )
        )
        counts.write.mode("overwrite").parquet(zone(root, "imported"))
    finally:
        raw.unpersist()
        stored.unpersist()
    return spark.read.schema(counts.schema).parquet(zone(root, "imported"))
