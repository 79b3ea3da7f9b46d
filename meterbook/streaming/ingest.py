"""Continuous import of export files as they land.

Landed files are read with Spark's file stream (``binaryFile`` source), which
records in its checkpoint which files it has taken: no file is imported
twice, and after a stop the stream resumes where it left off. Files are taken
in modification-time order, in micro-batches of any size; each micro-batch is
one ``import_exports`` run (parse, validate, merge the touched months, write
both ledgers) plus a per-file report written under the batch id.

Partial downloads (``.crdownload``, ``.tmp``, ``.part``, any case) are never
taken; producers finish a file under a new name. Corrections have no age
limit: there is no watermark, and a late file replaces rows of any month by
arrival order. Because the store remembers each row's arrival, merges do not
depend on how files are cut into micro-batches, and a replayed micro-batch
(after a stop in the middle of one) leaves the ledgers unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterbook.plans.importer import REPORT_COLUMNS, import_exports, session_conf
from meterbook.sources.landing import is_partial_download, utc_time
from meterbook.sources.store import ensure_ledgers
from meterbook.sources.tables import remove_work_dir

# Files of any age are taken: corrections have no age limit. Age counts back from
# the newest file, so this is longer than any two timestamps can lie apart.
MAX_FILE_AGE = "4000000d"

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landed_files_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming landing listing: path, modification_time, length, content."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = reader.load(landing_dir)
    return files.select(
        "path",
        utc_time("modificationTime").alias("modification_time"),
        "length",
        "content",
    ).where(~is_partial_download("path"))


def start_import_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    *,
    since=None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    report_dir: str | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start importing files landing under ``landing_dir`` into ``warehouse``.

    ``since`` (a timestamp) skips files that landed more than 2 seconds
    before it, as a watcher restarted at that time would. With
    ``available_now`` the stream takes what has landed and stops; otherwise
    it polls every ``processing_time``. A micro-batch takes files up to
    ``max_files_per_trigger`` or up to ``max_bytes_per_trigger``, not both. Each
    merges into the stored ledgers, so a backlog of many small files is
    imported sooner in batches limited by bytes. Work files of a micro-batch lie under
    the checkpoint folder until it is imported, and are removed then.
    """
    ensure_ledgers(spark, warehouse)
    files = landed_files_stream(spark, landing_dir, max_files_per_trigger, max_bytes_per_trigger)
    if since is not None:
        start = F.lit(since).cast("timestamp_ntz") - F.expr("INTERVAL 2 SECONDS")
        files = files.where(F.col("modification_time") >= start)
    base = checkpoint.rstrip("/")

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        work = f"{base}/work/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        report = import_exports(batch.sparkSession, batch, warehouse, work=work)
        if report_dir:
            (
                report.select(*REPORT_COLUMNS, "reason")
                .write.mode("overwrite")
                .parquet(f"{report_dir.rstrip('/')}/batch_id={batch_id}")
            )
        remove_work_dir(batch.sparkSession, work)

    writer = files.writeStream.foreachBatch(import_batch).option(
        "checkpointLocation", f"{base}/stream"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def run_import_stream(spark: SparkSession, landing_dir: str, warehouse: str, checkpoint: str, **options):
    """Import everything landed so far and wait until it is done.

    Landed folders are listed by as many tasks as run at once, not by one each.
    """
    tasks = str(spark.sparkContext.defaultParallelism)
    with session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": tasks}):
        query = start_import_stream(
            spark, landing_dir, warehouse, checkpoint, available_now=True, **options
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
