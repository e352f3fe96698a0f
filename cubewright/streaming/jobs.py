"""Structured Streaming jobs: cuboids and parsed documents kept up to date as data arrives.

Sources are folders that receive Parquet files (one table schema each); every
query keeps its progress and state in a checkpoint folder, so a restart after
a stop resumes from the last committed batch without losing or repeating rows.
Cells that later batches may change are written by ``foreachBatch``: each batch
leaves the cells it changed in a ``batch_id`` partition of its own, which a
replayed batch rewrites, and readers take the newest row of each cell.  From
time to time a batch also writes all cells, so that readers open few batches.
Append-only results use the file sink, whose metadata log is exactly-once.

``trigger`` defaults to ``availableNow``: consume what has arrived, then stop.
Pass ``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from cubewright.functions.dates import micros_since_day_start, sale_day
from cubewright.operators.cuboid import grand_total
from cubewright.sources.cell_text import parse_cell_lines
from cubewright.sources.documents import parse_shape_bodies
from cubewright.sources.tables import SCHEMAS
from cubewright.sources.versions import committed_partitions

LATE_AFTER_MICROS = 30 * 86_400_000_000
MICROS_PER_DAY = 86_400_000_000
#: After so many batches of changes, all cells are written together.
COMPACT_EVERY = 20


def read_arrivals(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files arriving in ``source_dir``, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return write


def _changes_writer(path: str, keys: list[str], schema: str) -> Callable[[DataFrame, int], None]:
    changes, whole = _batch_writer(f"{path}/changes"), _batch_writer(f"{path}/whole")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            whole(current_cells(batch.sparkSession, path, keys, schema, batch_id), batch_id)
    return write


def current_cells(spark: SparkSession, path: str, keys: list[str], schema: str, replacing: int | None = None) -> DataFrame:
    """The newest row of each cell: all cells as last written together, and the changes since.

    ``replacing`` names a batch whose cells are about to be written together;
    what an earlier try of that batch wrote is left out.
    """
    whole = [n for n in committed_partitions(spark, f"{path}/whole", "batch_id") if replacing is None or n < replacing]
    since = whole[-1] if whole else -1
    changes = [n for n in committed_partitions(spark, f"{path}/changes", "batch_id") if n > since]
    rows = spark.createDataFrame([], f"{schema}, batch_id long")
    for folder, batches in (("whole", whole[-1:]), ("changes", changes)):
        if batches:
            files = [f"{path}/{folder}/batch_id={n}" for n in batches]
            reader = spark.read.schema(rows.schema).option("basePath", f"{path}/{folder}")
            rows = rows.unionByName(reader.parquet(*files))
    columns = [c for c in rows.columns if c != "batch_id"]
    newest = F.max_by(F.struct(*[c for c in columns if c not in keys]), "batch_id").alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*[c if c in keys else f"_newest.{c}" for c in columns])


def drop_redeliveries(stream: DataFrame, key: str, arrival: str, within: str | None) -> DataFrame:
    """Drop rows whose ``key`` was seen before.

    With ``within=None`` every key seen is kept in state (exact, state grows
    with the keys).  With a delay such as ``"7 days"`` the state is bounded by
    a watermark on the ``arrival`` column: exact as long as copies arrive
    within that delay of the first one.
    """
    if within is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(arrival, within).dropDuplicatesWithinWatermark([key])


class LateRows(StreamingQueryListener):
    """Counts the rows that a query's stateful operators drop as too late, over all its batches.

    A query object remembers its last hundred batches only.
    """

    def __init__(self):
        self.dropped: dict[str, int] = {}
        self._over: set[str] = set()
        self._told = threading.Condition()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        rows = sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)
        run = str(event.progress.runId)
        self.dropped[run] = self.dropped.get(run, 0) + rows

    def onQueryTerminated(self, event):
        with self._told:
            self._over.add(str(event.runId))
            self._told.notify_all()

    def of(self, run: str, seconds: float = 60) -> int:
        """Rows dropped by a run that has ended; its last events may take a moment to arrive."""
        with self._told:
            self._told.wait_for(lambda: run in self._over, seconds)
        return self.dropped.get(run, 0)


def _run(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    return query


CITY_TYPE_CELLS = "city string, type string, fact_value double, sales bigint"


def stream_city_type_cuboid(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                            files_per_batch: int | None = 1, trigger: dict | None = None,
                            dedupe_within: str | None = None) -> DataFrame:
    """Maintain the city-type price cuboid; a sale repeated in a later batch counts once.

    Repeats are dropped with keyed state on ``sale_id`` (kept in the
    checkpoint; see :func:`drop_redeliveries`), then cells are summed with
    streaming aggregation state.
    """
    sales = drop_redeliveries(read_arrivals(spark, source_dir, "home_sales", files_per_batch)
                              .select("sale_id", "city", "type", "price", "ingested_at"),
                              "sale_id", "ingested_at", dedupe_within)
    cells = sales.groupBy("city", "type").agg(
        F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0))).cast("double").alias("fact_value"),
        F.count(F.lit(1)).cast("long").alias("sales"))
    keys = ["city", "type"]
    writer = cells.writeStream.outputMode("update").foreachBatch(_changes_writer(output, keys, CITY_TYPE_CELLS))
    _run(writer, checkpoint, trigger)
    return current_cells(spark, output, keys, CITY_TYPE_CELLS)


LAST_VALUE_CELLS = "type string, city string, sale_id bigint, price int"


def stream_last_value_cells(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                            files_per_batch: int | None = 1, trigger: dict | None = None) -> DataFrame:
    """Latest price per type-city cell: the priced sale with the greatest ``sale_id``, whatever the arrival order."""
    sales = read_arrivals(spark, source_dir, "home_sales", files_per_batch).where(F.col("price").isNotNull())
    last = F.max_by(F.struct("sale_id", "price"), "sale_id")
    cells = sales.groupBy("type", "city").agg(last.alias("l")).select("type", "city", "l.sale_id", "l.price")
    keys = ["type", "city"]
    writer = cells.writeStream.outputMode("update").foreachBatch(_changes_writer(output, keys, LAST_VALUE_CELLS))
    _run(writer, checkpoint, trigger)
    return current_cells(spark, output, keys, LAST_VALUE_CELLS)


LATE_ALERTS = "sale_id bigint, city string, sale_day date, ingested_at timestamp, lag_days int"


def stream_late_row_alerts(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                           files_per_batch: int | None = 1, trigger: dict | None = None,
                           dedupe_within: str | None = None) -> DataFrame:
    """One alert per sale reaching the store more than 30 days after its sale day; repeats raise none."""
    sales = read_arrivals(spark, source_dir, "home_sales", files_per_batch) \
        .select("sale_id", "city", sale_day(F.col("sale_date")).alias("sale_day"), "ingested_at") \
        .where(F.col("sale_day").isNotNull())
    lag = micros_since_day_start(F.col("ingested_at"), F.col("sale_day"))
    alerts = drop_redeliveries(sales.where(lag > LATE_AFTER_MICROS), "sale_id", "ingested_at", dedupe_within) \
        .withColumn("lag_days", F.floor(lag / F.lit(MICROS_PER_DAY)).cast("int"))
    _run(alerts.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, trigger)
    return spark.read.schema(LATE_ALERTS).parquet(output)


WEEKLY_WINDOWS = ("week_start timestamp, week_end timestamp, sales bigint, fact_value double")


def stream_event_time_windows(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                              files_per_batch: int | None = 1, trigger: dict | None = None,
                              delay: str = "30 days") -> DataFrame:
    """Sales and price sums in weekly sale-date windows (weeks start Monday 00:00 UTC).

    A window is emitted once the watermark (latest sale day seen minus
    ``delay``) passes its end; rows arriving later than that are dropped, and
    each run appends how many it dropped to ``<output>_late_rows``.  Repeated
    deliveries within the delay count once.
    """
    sales = read_arrivals(spark, source_dir, "home_sales", files_per_batch) \
        .withColumn("day", sale_day(F.col("sale_date"))).where(F.col("day").isNotNull()) \
        .withColumn("event_time", F.timestamp_seconds(F.unix_date("day").cast("long") * 86400))
    windows = sales.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["sale_id"]) \
        .groupBy(F.window("event_time", "7 days", startTime="4 days").alias("w")) \
        .agg(F.count(F.lit(1)).cast("long").alias("sales"),
             F.sum(F.coalesce(F.col("price").cast("long"), F.lit(0))).cast("double").alias("fact_value")) \
        .select(F.col("w.start").alias("week_start"), F.col("w.end").alias("week_end"), "sales", "fact_value")
    late = LateRows()
    spark.streams.addListener(late)
    query = _run(windows.writeStream.outputMode("append").format("parquet").option("path", output),
                 checkpoint, trigger)

    def report() -> None:
        with suppress(StreamingQueryException):  # the query itself tells its error
            query.awaitTermination()
        dropped = late.of(str(query.runId))
        spark.streams.removeListener(late)
        row = spark.createDataFrame([(query.id, query.runId, dropped)], "query_id string, run_id string, rows_dropped_late bigint")
        row.coalesce(1).write.mode("append").json(f"{output}_late_rows")

    if trigger is None or trigger.get("availableNow"):
        report()
    else:  # the query goes on; its late rows are reported when it is stopped
        threading.Thread(target=report, daemon=True).start()
    return spark.read.schema(WEEKLY_WINDOWS).parquet(output)


TYPED_DOCS = "doc_id bigint, received_at timestamp, area int, color string, h int, y double"
REJECTED_DOCS = "doc_id bigint, reason string"


def stream_raw_docs_ingest(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                           files_per_batch: int | None = 1, trigger: dict | None = None,
                           dedupe_within: str | None = None) -> DataFrame:
    """Parse received bodies into typed rows; a redelivered doc_id adds nothing; bad bodies quarantined.

    ``output/documents`` and ``output/rejected`` are partitioned by batch;
    a replayed batch replaces its own partitions only.
    """
    parsed = drop_redeliveries(parse_shape_bodies(read_arrivals(spark, source_dir, "raw_docs", files_per_batch)),
                               "doc_id", "received_at", dedupe_within)
    docs_writer, rejected_writer = _batch_writer(f"{output}/documents"), _batch_writer(f"{output}/rejected")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            docs_writer(batch.where("ok").select("doc_id", "received_at", "area", "color", "h", "y"), batch_id)
            rejected_writer(batch.where("not ok").select("doc_id", "reason"), batch_id)
        finally:
            batch.unpersist()

    _run(parsed.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
    return spark.read.schema(TYPED_DOCS + ", batch_id long").parquet(f"{output}/documents").drop("batch_id")


FILE_STATE = "file_name string, lines bigint, bad bigint, first_bad int, total bigint"


def stream_staged_files_total(spark: SparkSession, source_dir: str, checkpoint: str, output: str,
                              manifest: DataFrame, files_per_batch: int | None = 1,
                              trigger: dict | None = None) -> DataFrame:
    """Total staged files once all their lines have arrived; a file with any malformed line is rejected whole.

    ``manifest`` announces the ``line_count`` of each ``file_name``; a file with
    fewer or more lines, or without an announcement, is not complete and does
    not count.  Per-file state (lines, malformed lines, first bad line, sum of
    values) is streaming aggregation state, so a file whose lines span several
    batches is judged on all of them and counted once.
    """
    lines = parse_cell_lines(read_arrivals(spark, source_dir, "cell_lines", files_per_batch))
    ok = F.col("ok")
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(~ok).cast("long").alias("bad"),
        F.min(F.when(~ok, F.col("line_no"))).alias("first_bad"),
        F.coalesce(F.sum(F.when(ok, F.col("value").cast("long"))), F.lit(0)).cast("long").alias("total"))
    writer = files.writeStream.outputMode("update").foreachBatch(_changes_writer(output, ["file_name"], FILE_STATE))
    _run(writer, checkpoint, trigger)
    good = current_cells(spark, output, ["file_name"], FILE_STATE).where(F.col("bad") == 0)
    announced = manifest.select("file_name", F.col("line_count").cast("long").alias("lines"))
    return grand_total(good.join(announced, ["file_name", "lines"], "left_semi"), "total")


def rejected_staged_files(spark: SparkSession, output: str) -> DataFrame:
    """Files rejected so far by :func:`stream_staged_files_total`, with their first bad line."""
    return current_cells(spark, output, ["file_name"], FILE_STATE).where(F.col("bad") > 0).select("file_name", "first_bad")
