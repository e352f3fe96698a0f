"""Streaming jobs fed in slices, restarting from their checkpoint after each slice."""

import os
import threading
import time

from pyspark.sql import functions as F

from cubewright.plans import reference_sql as sql, sales_reports
from cubewright.sources import tables
from cubewright.streaming import jobs
from frames import compare, duck, duck_records, spark_records


def feed(spark, df, order_col, folder, slices, run):
    """Append ``df`` to ``folder`` in ``slices`` by ``order_col`` and call ``run`` after each."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = [F.lit(b) for b in bounds]
    position = (F.col(order_col).cast("double") - lo.cast("double")) / ((hi.cast("double") - lo.cast("double")) + 1)
    sliced = df.withColumn("__s", F.floor(position * slices))
    result = None
    for i in range(slices):
        sliced.where(F.col("__s") == i).drop("__s").write.mode("append").parquet(folder)
        result = run()
    return result


def rows(df, cols):
    return sorted((tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in cols) for r in df.collect()),
                  key=repr)


def test_stream_cuboid_equals_batch(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    result = feed(spark, sales, "sale_id", src, 3,
                  lambda: jobs.stream_city_type_cuboid(spark, src, ck, out, files_per_batch=None))
    batch = sales_reports.city_type_cells(spark, odd)
    cols = ["city", "type", "fact_value", "sales"]
    assert rows(result, cols) == rows(batch, cols)


def test_stream_last_value_equals_batch(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    result = feed(spark, sales, "sale_id", src, 3,
                  lambda: jobs.stream_last_value_cells(spark, src, ck, out, files_per_batch=None))
    batch = sales.where("price is not null").groupBy("type", "city").agg(
        F.max("sale_id").alias("sale_id"), F.max_by("price", "sale_id").alias("price"))
    cols = ["type", "city", "sale_id", "price"]
    assert rows(result, cols) == rows(batch, cols)


def test_stream_staged_total_counts_complete_files(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    lines = tables.cell_lines(spark, odd)
    result = feed(spark, lines, "line_id", src, 4,
                  lambda: jobs.stream_staged_files_total(spark, src, ck, out, tables.cell_files(spark, odd),
                                                         files_per_batch=None))
    expected = duck_records(duck(odd), sql.TOTAL_OF_COMPLETE_STAGED_FILES)
    assert expected and compare(spark_records(result), expected, ["label", "fact_value"]) is None


def test_stream_late_alerts_one_per_sale(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    result = feed(spark, sales, "sale_id", src, 3,
                  lambda: jobs.stream_late_row_alerts(spark, src, ck, out, files_per_batch=None))
    assert result.count() == result.select("sale_id").distinct().count()
    assert result.where(F.col("lag_days") < 30).count() == 0
    assert result.count() > 0


def test_weekly_windows_are_mondays(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    result = feed(spark, sales, "sale_id", src, 2,
                  lambda: jobs.stream_event_time_windows(spark, src, ck, out, files_per_batch=None))
    assert result.count() > 0
    assert result.where(F.dayofweek("week_start") != 2).count() == 0
    assert result.where(F.col("sales") <= 0).count() == 0


def test_bounded_dedupe_state_gives_same_cuboid(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    result = feed(spark, sales, "sale_id", src, 2,
                  lambda: jobs.stream_city_type_cuboid(spark, src, ck, out, files_per_batch=None,
                                                       dedupe_within="3650 days"))
    batch = sales_reports.city_type_cells(spark, odd)
    cols = ["city", "type", "fact_value", "sales"]
    assert rows(result, cols) == rows(batch, cols)


def test_late_rows_dropped_are_reported(spark, odd, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    sales = tables.home_sales(spark, odd)
    feed(spark, sales, "ingested_at", src, 2,
         lambda: jobs.stream_event_time_windows(spark, src, ck, out, files_per_batch=None, delay="1 day"))
    report = spark.read.json(f"{out}_late_rows")
    assert report.count() == 2
    assert report.agg(F.sum("rows_dropped_late")).first()[0] > 0


SALE = {"street": "1 A ST", "city": "X", "zip": 1, "state": "QX", "beds": 1, "baths": 1, "sq__ft": 1, "type": "Cabin",
        "latitude": 0.0, "longitude": 0.0}


def put_sales(spark, folder, sales, **cell):
    """Append made-up sales ``(sale_id, sale_date, price)`` as one file."""
    columns = {**{k: F.lit(v) for k, v in {**SALE, **cell}.items()}, "ingested_at": F.timestamp_seconds(F.col("sale_id"))}
    rows = spark.createDataFrame(sales, "sale_id bigint, sale_date string, price int").withColumns(columns)
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_weekly_windows_add_up_and_late_rows_of_all_batches_count(spark, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    put_sales(spark, src, [(1, "2024-01-02", 10), (2, "2024-01-07", 20), (2, "2024-01-07", 20), (3, "2024-01-08", 5)])
    put_sales(spark, src, [(4, "2024-03-01", 7)])
    put_sales(spark, src, [(5, "2024-01-03", 100)])
    put_sales(spark, src, [(6, "2024-01-04", 100)])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 1)  # the query itself forgets earlier batches
    try:
        result = jobs.stream_event_time_windows(spark, src, ck, out, files_per_batch=1, delay="1 day")
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    weeks = result.select(F.date_format("week_start", "yyyy-MM-dd"), "sales", "fact_value").collect()
    assert sorted(map(tuple, weeks)) == [("2024-01-01", 2, 30.0), ("2024-01-08", 1, 5.0)]
    assert [r.rows_dropped_late for r in spark.read.json(f"{out}_late_rows").collect()] == [2]


def test_a_query_that_goes_on_reports_late_rows_when_stopped(spark, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    put_sales(spark, src, [(4, "2024-03-01", 7)])
    jobs.stream_event_time_windows(spark, src, ck, out, delay="1 day")
    put_sales(spark, src, [(5, "2024-01-03", 100)])
    jobs.stream_event_time_windows(spark, src, ck, out, trigger={"processingTime": "1 second"}, delay="1 day")
    for query in spark.streams.active:
        query.processAllAvailable()
        query.stop()
    reported = lambda: sorted(r.rows_dropped_late for r in spark.read.json(f"{out}_late_rows").collect())
    until = time.time() + 30
    while len(reported()) < 2 and time.time() < until:
        time.sleep(0.5)
    assert reported() == [0, 1]


def test_batches_write_changed_cells_and_readers_open_few(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    cities = ["X", "Y", "X", None, "X"]
    for i, city in enumerate(cities):
        put_sales(spark, src, [(i, "2024-01-02", 10)], city=F.lit(city).cast("string"))
        result = jobs.stream_city_type_cuboid(spark, src, ck, out, files_per_batch=1)
    cells = lambda: sorted((str(r.city), r.sales, r.fact_value) for r in
                           jobs.current_cells(spark, out, ["city", "type"], jobs.CITY_TYPE_CELLS).collect())
    assert cells() == [("None", 1, 10.0), ("X", 3, 30.0), ("Y", 1, 10.0)]
    opened = {"/".join(f.split("/")[-3:-1]) for f in result.inputFiles()}
    assert opened == {"whole/batch_id=2", "changes/batch_id=3", "changes/batch_id=4"}
    assert [spark.read.parquet(f"{out}/changes/batch_id={n}").count() for n in range(5)] == [1] * 5
    # the third batch again, as after a stop, and one that was not finished
    keys = ["city", "type"]
    again = spark.read.schema(jobs.CITY_TYPE_CELLS).parquet(f"{out}/changes/batch_id=2").collect()
    jobs._changes_writer(out, keys, jobs.CITY_TYPE_CELLS)(spark.createDataFrame(again, jobs.CITY_TYPE_CELLS), 2)
    os.makedirs(f"{out}/changes/batch_id=5/_temporary")
    assert cells() == [("None", 1, 10.0), ("X", 3, 30.0), ("Y", 1, 10.0)]


def test_rejected_staged_files_are_listed(spark, scratch):
    src, ck, out = (os.path.join(scratch, p) for p in ("src", "ck", "out"))
    lines = [(1, "good", 1, "a,1"), (2, "bad", 1, "a,1"), (3, "bad", 2, "a,x"), (4, "bad", 3, "a")]
    spark.createDataFrame(lines, tables.SCHEMAS["cell_lines"]).write.parquet(src)
    announced = [(1, "good", 1), (2, "bad", 3), (3, "late", 2)]
    manifest = spark.createDataFrame(announced, tables.SCHEMAS["cell_files"])
    run = lambda: jobs.stream_staged_files_total(spark, src, ck, out, manifest).first()["fact_value"]
    put = lambda *line: spark.createDataFrame([line], tables.SCHEMAS["cell_lines"]).write.mode("append").parquet(src)
    assert run() == 1
    put(5, "late", 1, "b,10")
    assert run() == 1  # one of two announced lines
    put(6, "late", 2, "b,10")
    assert run() == 21
    put(7, "good", 2, "a,1")
    assert run() == 20  # more lines than announced
    assert [tuple(r) for r in jobs.rejected_staged_files(spark, out).collect()] == [("bad", 2)]


def test_late_rows_of_one_run_only():
    """The end of another query does not end the wait for this one's last events."""
    from types import SimpleNamespace as Event

    late = jobs.LateRows()
    progress = lambda run, n: Event(progress=Event(runId=run, stateOperators=[Event(numRowsDroppedByWatermark=n)]))
    late.onQueryProgress(progress("a", 2))
    late.onQueryTerminated(Event(runId="b"))
    assert "a" not in late._over
    threading.Timer(0.3, lambda: (late.onQueryProgress(progress("a", 3)), late.onQueryTerminated(Event(runId="a")))).start()
    assert late.of("a", 30) == 5
