"""Price quote requests continuously as they arrive.

The request files are read as a stream.  Re-sent copies are dropped with a
streaming de-duplication on ``quote_id``.  A copy can come at any time, and so can
a late first request, so no id is ever forgotten; the ids are kept in RocksDB,
on disk, where their number is not bounded by memory.  Each micro-batch
is priced by the batch pricing code and written to its own ``batch_id=<n>``
folder with overwrite, so a batch replayed after a restart replaces its own
output instead of adding rows: with the checkpoint this gives exactly-once
output.  Models are loaded once, before the stream starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from premia.plans import training as tr
from premia.plans.pricing import PRICED_COLUMNS, price_features
from premia.plans.quote_features import quote_features
from premia.session import run_dir
from premia.sources.quotes import flatten_quotes
from premia.streaming.files import arriving_rows, state_on_disk


def start_quote_pricing(spark: SparkSession, source: str, scopes, out: str, checkpoint: str,
                        as_of: dt.date | str | None = None,
                        files_per_trigger: int | None = None, available_now: bool = True):
    """Start the pricing stream from ``source`` (a folder or file of request Parquet) into ``out``."""
    requests = arriving_rows(spark, source, files_per_trigger).dropDuplicates(["quote_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each segment's model reads the batch; without this each would de-duplicate again.
        held = batch.persist()
        priced = price_features(scopes, quote_features(flatten_quotes(held), as_of))
        priced.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        held.unpersist()

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def read_priced(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*PRICED_COLUMNS)


def price_quote_stream(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None,
                       rounds: int = tr.JOB_ROUNDS) -> DataFrame:
    """Run the pricing stream over the quote requests until caught up; return the priced table."""
    scopes = tr.segment_price_models(spark, data_dir, rounds)
    base = run_dir(spark, "price_quote_stream")
    query = start_quote_pricing(spark, f"{data_dir}/quote_requests.parquet", scopes, f"{base}/priced",
                                f"{base}/checkpoint", as_of)
    query.awaitTermination()
    return read_priced(spark, f"{base}/priced")
