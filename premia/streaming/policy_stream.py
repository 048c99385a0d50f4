"""Keep the table of policies current as renewal deliveries arrive.

Deliveries are read as a stream.  A line delivered again is dropped however late
it comes: the keys of all lines are kept on disk, in RocksDB.  Each micro-batch adds one
summary per policy that it touches, in a folder of its own: the latest renewal, and
the sum and number of premiums.  Summaries merge in any order, so late renewals need no
earlier delivery read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.dates import parse_date_dmy
from premia.plans.policy_features import renewals_path
from premia.session import run_dir
from premia.sources.renewals import DELIVERY_KEY, renewal_date_ok
from premia.streaming.files import arriving_rows, state_on_disk
from premia.streaming.summaries import FANOUT, SummaryTable

SUMMARY = """ID bigint, latest struct<year: int, date: date, source_file: string, line_no: int, text: string, Type_risk: int>,
    premiums double, n_premiums bigint, n_renewals bigint"""


def renewal_summaries(renewals: DataFrame) -> DataFrame:
    """One mergeable summary per policy of renewals with a valid date, each given once."""
    date = parse_date_dmy(F.col("Date_last_renewal"))
    latest = F.struct(F.year(date).alias("year"), date.alias("date"), "source_file",
                      F.col("line_no").cast("int").alias("line_no"), F.col("Date_last_renewal").alias("text"), "Type_risk")
    return renewals.groupBy("ID").agg(
        F.max(latest).alias("latest"), F.sum("Premium").alias("premiums"), F.count("Premium").alias("n_premiums"),
        F.count(F.lit(1)).alias("n_renewals"))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary per policy from several."""
    return summaries.groupBy("ID").agg(
        F.max("latest").alias("latest"), *[F.sum(c).alias(c) for c in ("premiums", "n_premiums", "n_renewals")])


def policy_summaries(table: str, fanout: int = FANOUT) -> SummaryTable:
    return SummaryTable(table, SUMMARY, merged, fanout)


def read_policy_table(spark: SparkSession, table: str) -> DataFrame:
    """The current table: per policy its latest renewal, mean premium and number of renewals."""
    return policy_summaries(table).read(spark).select(
        "ID", F.col("latest.text").alias("Date_last_renewal"), F.try_divide("premiums", "n_premiums").alias("Premium"),
        "latest.Type_risk", "latest.source_file", "latest.line_no", "n_renewals")


def start_policy_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                       files_per_trigger: int | None = None, fanout: int = FANOUT):
    """Start the stream that adds what arrives in ``source`` to the policy table and ends when it has caught up."""
    renewals = arriving_rows(spark, source, files_per_trigger).where(renewal_date_ok()).select(
        *DELIVERY_KEY, "ID", "Date_last_renewal", "Type_risk", "Premium").dropDuplicates(DELIVERY_KEY)

    summaries = policy_summaries(table, fanout)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        summaries.add(renewal_summaries(batch), batch_id)

    with state_on_disk(spark):
        return renewals.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()


def maintain_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the policy table's stream over the renewal deliveries until caught up; return the table."""
    base = run_dir(spark, "policy_table")
    start_policy_table(spark, renewals_path(data_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return read_policy_table(spark, f"{base}/table")
