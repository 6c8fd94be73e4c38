"""Flight streams: a deduplicated store, a live origin summary and daily figures.

All three read arriving Parquet files of flights with the declared schema
and drop re-sent copies with Spark's streaming deduplication on
``flight_id``, whose state is kept in the query's checkpoint; a restart
therefore neither forgets a flight nor counts it twice. The key state grows
with the number of distinct flights; on a cluster configure the RocksDB
state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions.columns import clip
from tally.plans import flights
from tally.schemas import FLIGHTS
from tally.streaming.tables import BatchRows, DeltaTable, UpsertTable, file_stream, run_until_caught_up

COLUMNS = FLIGHTS.fieldNames()
LATE_AFTER_DAYS = 3
# Writer tasks per flight date in one micro-batch of the ingest store.
STORE_SPREAD = 4

ORIGIN_STATE = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("flights", T.LongType()),
    T.StructField("delayed", T.LongType()),
    T.StructField("delay_sum", T.DoubleType()),
    T.StructField("delay_n", T.LongType()),
])

DAILY_STATE = T.StructType([
    T.StructField("flight_date", T.DateType()),
    T.StructField("flights", T.LongType()),
    T.StructField("delayed", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])


def _arrivals(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return file_stream(spark, source, FLIGHTS, files_per_batch).dropDuplicates(["flight_id"])


def _kept_route() -> F.Column:
    same = F.col("origin").isNotNull() & F.col("dest").isNotNull() & (F.col("origin") == F.col("dest"))
    return ~same


# Ingest -------------------------------------------------------------------

def run_flights_ingest(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Append each distinct flight once to a store partitioned by ``flight_date``.

    Each batch is hash-partitioned on the flight date and a hash of the
    flight id before the file sink, so a date is written by at most
    ``STORE_SPREAD`` tasks: a batch adds a few files per date instead of one
    per (task, date), and a date holding much of the batch is still written
    by several tasks.
    """
    spread = F.pmod(F.xxhash64("flight_id"), F.lit(STORE_SPREAD))
    run_until_caught_up(
        _arrivals(spark, source, files_per_batch).repartition(F.col("flight_date"), spread),
        checkpoint=f"{out}/_checkpoint",
        path=f"{out}/store",
        partition_by=["flight_date"],
    )


def flights_store(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FLIGHTS).parquet(f"{out}/store").select(*COLUMNS)


# Origin summary -----------------------------------------------------------

def run_origin_summary(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Keep per-origin flights, delays and capped delay minutes current.

    Each batch is cleaned like the batch report; the streaming aggregation
    keeps exact running sums per origin and emits the origins a batch
    changed, which are upserted into the summary table.
    """
    rows = _arrivals(spark, source, files_per_batch).where(_kept_route() & F.col("origin").isNotNull())
    capped = clip("dep_delay_minutes", *flights.DELAY_CAP)
    agg = rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.col("delayed_15min").cast("long")).alias("delayed"),
        F.sum(capped).alias("delay_sum"),
        F.count(capped).alias("delay_n"),
    )
    table = UpsertTable(f"{out}/origin_summary", ["origin"], ORIGIN_STATE)
    run_until_caught_up(agg, f"{out}/_checkpoint", table.upsert, output_mode="update")


def origin_summary_table(spark: SparkSession, out: str) -> DataFrame:
    state = UpsertTable(f"{out}/origin_summary", ["origin"], ORIGIN_STATE).read(spark)
    return state.select(
        "origin",
        "flights",
        (F.col("delayed") / F.col("flights")).alias("delay_rate"),
        F.try_divide(F.col("delay_sum"), F.col("delay_n")).alias("avg_dep_delay"),
    )


# Daily figures with a lateness limit --------------------------------------

def _on_time() -> F.Column:
    limit = F.date_add("flight_date", LATE_AFTER_DAYS).cast("timestamp_ntz")
    return F.col("ingested_at") < limit


class DailyDelays:
    """Per-batch step of the daily delay stream.

    Batches arrive already deduplicated, so each one's per-day counts are
    additive contributions: they go to a ``DeltaTable`` and late rows to
    ``late_rows``, both written per batch so a replayed batch replaces its
    own output.
    """

    def __init__(self, out: str):
        self.daily = DeltaTable(f"{out}/daily", ["flight_date"], DAILY_STATE)
        self.late = BatchRows(f"{out}/late_rows", FLIGHTS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        on_time = _on_time()
        counted = on_time & _kept_route()
        per_day = rows.groupBy("flight_date").agg(
            F.count_if(counted).alias("flights"),
            F.sum(F.when(counted, F.col("delayed_15min").cast("long"))).alias("delayed"),
            F.count_if(~on_time).alias("late_rows"),
        )
        self.daily.add(per_day, batch_id)
        self.late.append(rows.where(~on_time), batch_id)
        rows.unpersist()


def run_daily_delays(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Per-day delay figures from on-time rows; later rows go to a late-rows table.

    A row is on time when it is ingested before 00:00 on the third day after
    its flight date. One query reads the source once, drops re-sent copies
    and hands each batch to :class:`DailyDelays`.
    """
    run_until_caught_up(
        _arrivals(spark, source, files_per_batch), f"{out}/_checkpoint", DailyDelays(out)
    )


def daily_delay_table(spark: SparkSession, out: str) -> DataFrame:
    state = DeltaTable(f"{out}/daily", ["flight_date"], DAILY_STATE).read(spark)
    return state.where(F.col("flights") > 0).select(
        "flight_date", "flights", (F.col("delayed") / F.col("flights")).alias("delay_rate"), "late_rows"
    )


def late_rows_table(spark: SparkSession, out: str) -> DataFrame:
    return BatchRows(f"{out}/late_rows", FLIGHTS).read(spark)
