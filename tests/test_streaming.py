"""Streams over files: several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.operators import feeds as feed_ops
from tickframe.operators.trades import clean_trades
from tickframe.session import new_work_dir
from tickframe.sources.tables import read_table
from tickframe.streaming.landing import read_message_stream, start_landing


def _write_parts(df, folder, n):
    """Split ``df`` into ``n`` files in ``folder`` by ingest order."""
    parts = df.withColumn("_part", F.ntile(n).over(Window.orderBy("ingest_ts", "payload")))
    for i in range(1, n + 1):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_landing_stream_restarts_without_loss_or_duplicates(spark, tables_dir):
    messages = read_table(spark, tables_dir, "feed_messages")
    work = new_work_dir(spark, "landing-test")
    source = f"{work}/source"
    first = messages.filter(F.col("message_id") % 2 == 0)
    _write_parts_by_id(first, source)
    for q in start_landing(read_message_stream(spark, source, 1), f"{work}/out", f"{work}/ck"):
        q.awaitTermination()
    _write_parts_by_id(messages.exceptAll(first), source)
    for q in start_landing(read_message_stream(spark, source, 1), f"{work}/out", f"{work}/ck"):
        q.awaitTermination()
    decoded = feed_ops.decode_messages(messages)
    for table in feed_ops.RAW_TABLES:
        got = spark.read.parquet(f"{work}/out/{table}")
        want = feed_ops.to_raw(decoded, table)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    got = spark.read.parquet(f"{work}/out/rejected")
    assert got.count() == feed_ops.rejected_messages(decoded).count()


def _write_parts_by_id(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_topic_fanout_stream_keeps_every_message(spark, tables_dir):
    from tickframe.sources.raw import read_topics
    from tickframe.sources.tables import stream_path
    from tickframe.streaming.landing import start_topic_fanout

    work = new_work_dir(spark, "fanout")
    stream = read_message_stream(spark, stream_path(tables_dir, "feed_messages"))
    start_topic_fanout(stream, f"{work}/topics", f"{work}/ck").awaitTermination()
    got = read_topics(spark, f"{work}/topics")
    want = feed_ops.topic_messages(read_table(spark, tables_dir, "feed_messages"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
