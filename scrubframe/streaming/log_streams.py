"""Structured Streaming jobs over tables that grow by files.

Each job reads new files of a table as they arrive (a file stream with the
declared schema), keeps its progress in a checkpoint folder and writes to a
sink that survives restarts:

* redacted rows and verdicts are written as one folder for each batch; a batch that is
  replayed writes the same folder again, so every row appears exactly once. The columns of a
  batch's files are checked first: one that is not declared stops the stream before
  anything of that batch is written. After it has been declared, the stream goes on there;
* running label totals keep their counts in the checkpointed state store and
  rewrite a small totals table after each batch (replaying a batch rewrites
  the same totals);
* secret-leak alerts drop repeated deliveries with a de-duplication keyed by
  ``log_id``. Only leaking records reach that state, so it grows with the
  number of alerts, not with the log.

``run`` functions block until all files present at start are processed
(``availableNow``) and return the sink's content; ``start`` functions return
the running query for continuous use.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scrubframe.functions.rules import SECRET_LABELS
from scrubframe.functions.text import placeholder_labels
from scrubframe.operators.redact import redact_text_columns, scrub_text_columns
from scrubframe.operators.reports import label_counts
from scrubframe.operators.screening import screen_statements
from scrubframe.sources.namespace import DECLARED_SCHEMAS, table_path
from scrubframe.sources.storage import output_dir

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its progress and writes its output."""

    checkpoint: str
    sink: str


def stream_paths(spark: SparkSession, job: str, source_key: str, target: str | None = None) -> StreamPaths:
    """Default checkpoint and sink folders of ``job`` for one source."""
    digest = hashlib.sha1(source_key.encode("utf-8")).hexdigest()[:12]
    base = output_dir(spark, f"streams/{job}/{digest}", target)
    return StreamPaths(f"{base}/checkpoint", f"{base}/sink")


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """New files of table ``name`` under ``folder`` as a stream, with ``schema`` or else the declared one.

    A table stored as one file among other tables' files is watched through a
    file-name filter on the folder; a table stored as a folder is watched whole.
    """
    path, schema = table_path(folder, name), schema or DECLARED_SCHEMAS[name]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    # Without this, files older than a week that arrive after a restart would be skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def refuse_other_columns(spark: SparkSession, files: list[str], declared: StructType) -> None:
    """An error that names the columns of Parquet files that are not declared, or have another type."""
    expected = {f.name: f.dataType.simpleString() for f in declared}
    stored = spark.read.option("mergeSchema", "true").parquet(*files).schema
    if other := [f"{f.name} {f.dataType.simpleString()}" for f in stored if expected.get(f.name) != f.dataType.simpleString()]:
        raise ValueError(f"new files have columns that are not declared: {', '.join(other)}")


def _append_checked(rows: DataFrame, change: Callable[[DataFrame], DataFrame], paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Write ``change(batch)`` for every batch of a file stream whose files have the declared columns.

    The names of a batch's files come from a first pass over it, before any rule runs.
    """
    declared, source = rows.schema, "__source_file"

    def publish(batch: DataFrame, number: int) -> None:
        files = [r[0] for r in batch.select(source).distinct().collect()]
        if files:
            refuse_other_columns(batch.sparkSession, files, declared)
            change(batch.drop(source)).write.mode("overwrite").parquet(f"{paths.sink}/batch={number}")

    stream = rows.select("*", F.col("_metadata.file_path").alias(source)).writeStream
    writer = stream.option("checkpointLocation", paths.checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- redacted log copy


def redacted_log_stream(logs: DataFrame) -> DataFrame:
    """Every string column of a log stream after the text rules; other columns as they are."""
    return redact_text_columns(logs)


def start_log_redaction(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    schema: str | None = None,
) -> StreamingQuery:
    """Start the redacted copy; ``schema`` declares the columns of the log if there are more than usual."""
    logs = read_table_stream(spark, folder, "app_logs", max_files_per_trigger, schema)
    return _append_checked(logs, redacted_log_stream, paths, available_now)


def redacted_log(spark: SparkSession, paths: StreamPaths, schema: str = DECLARED_SCHEMAS["app_logs"]) -> DataFrame:
    """The redacted copy as written so far; columns that were declared later are NULL before."""
    return spark.read.schema(schema).parquet(f"{paths.sink}/batch=*")


def run_log_redaction(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Redact all log files present now into the durable copy; return the copy."""
    paths = stream_paths(spark, "redact_log_stream", data_dir, target)
    start_log_redaction(spark, data_dir, paths).awaitTermination()
    return redacted_log(spark, paths)


# ---------------------------------------------------------------- statement verdicts


def verdict_stream(statements: DataFrame) -> DataFrame:
    return screen_statements(statements).select(
        "stmt_id", "allowed", "reason", "lead_keyword", "forbidden_keywords"
    )


def start_statement_screening(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    statements = read_table_stream(spark, folder, "query_log", max_files_per_trigger)
    return _append_checked(statements, verdict_stream, paths, available_now)


def run_statement_screening(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Screen all statement files present now into the durable verdict table; return it."""
    paths = stream_paths(spark, "screen_query_stream", data_dir, target)
    start_statement_screening(spark, data_dir, paths).awaitTermination()
    return spark.read.parquet(f"{paths.sink}/batch=*")


# ---------------------------------------------------------------- running label totals


def label_totals_stream(logs: DataFrame) -> DataFrame:
    """Running per-label totals over a log stream: ``label, rows, occurrences``."""
    redacted = scrub_text_columns(logs.select("message"), ["message"])
    return label_counts(redacted, "message")


def start_label_totals(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    logs = read_table_stream(spark, folder, "app_logs", max_files_per_trigger)
    totals = label_totals_stream(logs)
    sink = paths.sink

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over all totals each batch; a replayed batch writes the same.
        batch.coalesce(1).write.mode("overwrite").parquet(sink)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_label_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Update the running label totals with all log files present now; return the totals."""
    paths = stream_paths(spark, "stream_redaction_report", data_dir, target)
    start_label_totals(spark, data_dir, paths).awaitTermination()
    return spark.read.parquet(paths.sink)


# ---------------------------------------------------------------- secret leak alerts


def secret_alert_stream(logs: DataFrame) -> DataFrame:
    """One alert per log record whose redacted message holds a credential placeholder.

    Every alerting ``log_id`` stays in the de-duplication state, so a repeated
    delivery raises no second alert, however late it arrives.
    """
    secret = F.array(*[F.lit(x) for x in SECRET_LABELS])
    kept = ["log_id", "ts", "service", "host", "member_id"]
    scrubbed = scrub_text_columns(logs.select(*kept, "message"), ["message"])
    labels = F.array_sort(F.array_intersect(placeholder_labels(F.col("message")), secret))
    # A one-element explode evaluates the rule chain once: a filter on a plain
    # projection would be pushed below it and run the chain a second time.
    found = scrubbed.select(*kept, F.explode(F.array(labels)).alias("labels"))
    return found.where(F.size("labels") > 0).dropDuplicates(["log_id"])


def _append_to_parquet(df: DataFrame, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Append to a file sink, whose commit log makes every batch appear exactly once."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint).option("path", paths.sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB rather than in executor memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def start_secret_alerts(
    spark: SparkSession,
    folder: str,
    paths: StreamPaths,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    logs = read_table_stream(spark, folder, "app_logs", max_files_per_trigger)
    with _state_on_disk(spark):
        return _append_to_parquet(secret_alert_stream(logs), paths, available_now)


def run_secret_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Raise alerts for all log files present now; return every alert raised so far."""
    paths = stream_paths(spark, "secret_leak_alerts_stream", data_dir, target)
    start_secret_alerts(spark, data_dir, paths).awaitTermination()
    return spark.read.parquet(paths.sink)
