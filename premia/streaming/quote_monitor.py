"""Daily figures of incoming quote requests, kept current while they arrive.

Requests are read as a stream and priced like any other.  Each quote id counts
once, on the day it was requested, however late it or a copy of it arrives: ids are
kept on disk, in RocksDB.  A batch adds counts and the sum of its prices per day
and channel; these merge in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators.trees import Scope
from premia.plans import training as tr
from premia.plans.pricing import priced_rows
from premia.plans.quote_features import quote_features
from premia.session import run_dir
from premia.sources.quotes import FLAT_COLUMNS, flatten_quotes
from premia.streaming.files import arriving_rows, state_on_disk
from premia.streaming.summaries import SummaryTable

DAY = ["requested_day", "channel_code"]
COUNTS = ["n_quotes", "n_blank", "n_errors", "premiums"]
SUMMARY = "requested_day date, channel_code string, n_quotes bigint, n_blank bigint, n_errors bigint, premiums double"


def daily_summaries(scopes: list[Scope], requests: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """One row per day and channel of requests that are each given once."""
    flat = flatten_quotes(requests)
    about = flat.select("quote_id", F.to_date("requested_at").alias("requested_day"), "channel_code",
                        F.coalesce(*[F.col(c) for c in FLAT_COLUMNS]).isNull().alias("blank"))
    priced = priced_rows(scopes, quote_features(flat, as_of), ["quote_id"])
    return about.join(priced, "quote_id").groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_if("blank").alias("n_blank"),
        F.count_if(F.col("premium").isNull()).alias("n_errors"), F.sum("premium").alias("premiums"))


def merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in COUNTS])


def read_daily_quotes(spark: SparkSession, table: str) -> DataFrame:
    """Per day and channel: quotes, blank forms, quotes without a price, and the mean price of the others."""
    return SummaryTable(table, SUMMARY, merged).read(spark).select(
        *DAY, "n_quotes", "n_blank", "n_errors",
        F.try_divide("premiums", F.col("n_quotes") - F.col("n_errors")).alias("mean_premium"))


def start_quote_monitor(spark: SparkSession, source: str, scopes: list[Scope], table: str, checkpoint: str,
                        as_of: dt.date | str | None = None, files_per_trigger: int | None = None):
    """Start the stream that adds the requests in ``source`` to the daily table and ends when it has caught up."""
    requests = arriving_rows(spark, source, files_per_trigger).dropDuplicates(["quote_id"])
    summaries = SummaryTable(table, SUMMARY, merged)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        # Each segment's model reads the batch; without this each would de-duplicate again.
        held = batch.persist()
        summaries.add(daily_summaries(scopes, held, as_of), batch_id)
        held.unpersist()

    with state_on_disk(spark):
        return requests.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()


def monitor_quote_stream(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                         rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Run the monitor over the quote requests until caught up; return the daily table."""
    base = run_dir(spark, "quote_monitor")
    start_quote_monitor(spark, f"{data_dir}/quote_requests.parquet", tr.segment_price_models(spark, data_dir, rounds),
                        f"{base}/daily", f"{base}/checkpoint", as_of).awaitTermination()
    return read_daily_quotes(spark, f"{base}/daily")
