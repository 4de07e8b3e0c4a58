"""Replay stored messages through a streaming job in micro-batches of bounded size."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import estimated_size_bytes
from ledgerloom.schema import POSITION
from ledgerloom.session import cores, replay_batch_bytes
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.topics import ParquetTopic
from ledgerloom.streaming.job import StreamJob


def replay(job: StreamJob, tables: Tables) -> DataFrame:
    """Stream all stored messages through `job`, and return its result.

    Stored files can overlap in time, so a job that needs arrival order reads a sorted copy. Other jobs read the
    files in place.
    """
    spark = job.folder.spark
    if job.needs_arrival_order:
        feed_in_order(job, tables.messages)
    else:
        job.run(ParquetTopic(tables.folder("txn_messages"), replay_batch_bytes(spark)))
    return job.result()


def feed_in_order(job: StreamJob, messages: DataFrame, runs: int = 1) -> ParquetTopic:
    """Publish `messages` to a dedicated topic, run `job` over them in arrival order, and return the topic.

    The messages are written once, and one query consumes them batch by batch. With several `runs` the job stops after
    each chunk and restarts from its checkpoint. Messages published by an earlier call are not sent again.
    """
    spark = job.folder.spark
    topic = ParquetTopic(job.folder / "topic")
    batches_per_run = math.ceil(
        estimated_size_bytes(messages) / replay_batch_bytes(spark) / runs
    )
    if topic.folder.exists():
        messages = _unsent(topic, messages)
    for chunk in _split_by_arrival_time(messages, runs):
        if batches_per_run > 1:
            topic.send_in_order(chunk, files=batches_per_run * cores(spark))
            job.run(replace(topic, files_per_trigger=cores(spark)))
        else:
            topic.send(_repartition_across_cores(chunk))
            job.run(topic)
    return topic


def _unsent(topic: ParquetTopic, messages: DataFrame) -> DataFrame:
    """Return the messages newer than the topic's latest, plus any others missed by an interrupted write."""
    sent = topic.read()
    arrival_micros = F.unix_micros("arrived_at")
    in_sent_range = (
        arrival_micros <= sent.agg(F.max(arrival_micros)).first()[0]
    ).eqNullSafe(True)
    if messages.filter(in_sent_range).isEmpty():
        return messages
    return messages.filter(~in_sent_range).unionByName(
        messages.filter(in_sent_range).join(sent, POSITION, "left_anti")
    )


def _split_by_arrival_time(messages: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split `messages` into up to `num_chunks` consecutive arrival time ranges with roughly equal row counts."""
    if num_chunks < 2:
        return [messages]
    seconds = F.unix_seconds("arrived_at")
    quantiles = messages.agg(
        F.percentile_approx(seconds, [i / num_chunks for i in range(1, num_chunks)])
    ).first()[0]
    boundaries = sorted(set(quantiles or [0]))
    chunk_index = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < seconds)
    )
    return [messages.filter(chunk_index == i) for i in range(len(boundaries) + 1)]


def _repartition_across_cores(messages: DataFrame) -> DataFrame:
    """Repartition when there are fewer input files than cores, since parsing costs far more than the shuffle."""
    num_cores = cores(messages.sparkSession)
    return (
        messages.repartition(num_cores, *POSITION)
        if len(messages.inputFiles()) < num_cores
        else messages
    )
