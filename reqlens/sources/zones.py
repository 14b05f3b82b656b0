"""The raw, processed and analytics zones under one storage root.

* ``raw/``       landed request records as JSON Lines, one folder per batch id;
* ``processed/`` endpoint summaries as JSON, one folder per batch id, and
  ``processed/_batches/`` with the id of every stored batch. A batch without
  requests is stored as one row without values;
* ``analytics/`` Parquet reports, one folder per report.

Writes partitioned by batch id use dynamic partition overwrite: writing a
batch again replaces exactly that batch's folder and leaves the others. Rows are
first rebalanced on the partition column (the ``rebalance`` hint): adaptive
execution hashes rows by batch, so each batch is written by few tasks as few
files, and it splits a batch that holds a large share of the rows over several
tasks instead of one. JSON Lines (not one array per file) keeps plain files
splittable; compressed ones are read whole, and the split of heavy batches bounds them.

Both zones also read files that lie flat in their folder, one JSON array per
batch: ``raw/logs_<batch id>.json`` and ``processed/results_<batch id>.json``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.operators.messages import with_text_time
from reqlens.schema import BINARY_FILE, RAW_LOG, SUMMARY


def zone(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _found(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame | None:
    """Files under ``path`` with ``schema``; None when nothing was stored there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Files under ``path`` with ``schema``; no rows when nothing was stored there yet."""
    found = _found(spark, path, schema, fmt)
    return spark.createDataFrame([], schema) if found is None else found


def _flat_batch(name: Column, prefix: str) -> Column:
    """Batch id in the name of a flat file; null for other names."""
    return F.nullif(F.regexp_extract(name, rf"(?:^|/){prefix}_([^/]+)\.json$", 1), F.lit(""))


def _is_batch(column: Column, batch_id) -> Column:
    if isinstance(batch_id, (str, Column)):
        return column == batch_id
    return column.isin(list(batch_id))


def _read_batches_of(spark: SparkSession, path: str, fields: T.StructType, prefix: str, batch_id) -> DataFrame:
    """Rows of a zone with their batch id, which the folder or else the file name gives."""
    schema = T.StructType([T.StructField("batch_id", T.StringType())] + fields.fields)
    df = _found(spark, path, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    folder = F.col("batch_id")
    if batch_id is not None:
        # A filter on the folder's id alone, so that other batches' folders are not read.
        df = df.filter(_is_batch(folder, batch_id) | folder.isNull())
    df = df.withColumn("batch_id", F.coalesce(folder, _flat_batch(F.col("_metadata.file_name"), prefix)))
    if batch_id is not None:
        df = df.filter(_is_batch(F.col("batch_id"), batch_id))
    return df.select("batch_id", *fields.fieldNames())


def _with_batch(df: DataFrame, batch_id) -> DataFrame:
    if batch_id is None:
        if "batch_id" not in df.columns:
            raise ValueError("give batch_id or a batch_id column")
        return df
    return df.withColumn("batch_id", F.lit(batch_id))


def write_partitioned_json(
    df: DataFrame, path: str, by: str = "batch_id", rebalance: bool = True, compression: str = "none"
) -> None:
    """Write JSON Lines partitioned by ``by``, replacing only the partitions written.

    Rows are rebalanced, which splits a heavy key over several tasks.
    ``rebalance=False`` skips the shuffle, for input already clustered by ``by``.
    """
    out = df.hint("rebalance", by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", compression)
        .option("zlib.compress.level", "BEST_SPEED")
        .partitionBy(by)
        .json(path)
    )


def write_raw_logs(logs: DataFrame, root: str, batch_id: str | None = None, compression: str = "none") -> None:
    """Land records, raw or parsed, as JSON under ``raw/``, one folder per batch id.

    With ``compression="gzip"`` the files take about a seventh of the space; every reader here takes both.
    """
    df = _with_batch(with_text_time(logs), batch_id).select("batch_id", *RAW_LOG.fieldNames())
    write_partitioned_json(df, zone(root, "raw"), compression=compression)


def read_raw_logs(spark: SparkSession, root: str, batch_id=None) -> DataFrame:
    """Records landed under ``raw/`` with their batch id (from the folder or file name).

    JSON arrays and JSON Lines both read: Spark's JSON reader flattens a
    one-line array into its elements. ``batch_id`` (one id or several) keeps
    only those batches; the filter is on the partition column, so only their
    folders are read.
    """
    return _read_batches_of(spark, zone(root, "raw"), RAW_LOG, "logs", batch_id)


def write_summaries(
    summaries: DataFrame, root: str, batch_id: str | None = None, batches: DataFrame | None = None
) -> None:
    """Store endpoint summaries under ``processed/`` by batch id, then record the ids.

    ``batches`` names all batches that were summarised, by default those of the
    summaries. One that has no summary rows any more loses those stored before.
    The ids are written after the data, so a listed id always has its summary stored.
    """
    df = _with_batch(summaries, batch_id).select("batch_id", *SUMMARY.fieldNames())
    if batches is not None:
        df = batches.select("batch_id").distinct().join(df, "batch_id", "left")
    write_partitioned_json(df, zone(root, "processed"))
    record_batches(df if batches is None else batches, root)


def record_batches(batch_ids: DataFrame, root: str) -> None:
    """Append stored batch ids to ``processed/_batches/``, those that are not there yet."""
    marked = batch_ids.select("batch_id").distinct().withColumn("stored", F.lit(True))
    marked = marked.join(_recorded_batches(batch_ids.sparkSession, root), "batch_id", "left_anti")
    marked.write.mode("append").json(zone(root, "processed/_batches"))


def _recorded_batches(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("stored", T.BooleanType()), T.StructField("batch_id", T.StringType())])
    return _read(spark, zone(root, "processed/_batches"), schema).select("batch_id")


def read_summaries(spark: SparkSession, root: str, batch_id=None) -> DataFrame:
    """Summaries stored under ``processed/``, with their batch id; of one or several batches if given."""
    # Spark skips folders whose name starts with "_", so _batches is not read here.
    df = _read_batches_of(spark, zone(root, "processed"), SUMMARY, "results", batch_id)
    return df.filter("total_requests is not null")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the stored batches, those without summary rows included."""
    flat = _read(spark, zone(root, "processed/results_*.json"), BINARY_FILE, "binaryFile")
    return _recorded_batches(spark, root).union(flat.select(_flat_batch(F.col("path"), "results"))).distinct()


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a Parquet report at any Hadoop filesystem URI.

    Output is written in parallel; ``single_file`` repartitions to one task
    first, which suits small reports only.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def write_analytics(reports: dict, root: str) -> dict:
    """Overwrite each report under ``analytics/<name>``; returns the paths."""
    paths = {}
    for name, df in reports.items():
        paths[name] = zone(root, f"analytics/{name}")
        write_report(df, paths[name])
    return paths
