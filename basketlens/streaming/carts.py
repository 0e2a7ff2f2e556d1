"""Cart adds that no purchase followed, reported while the log streams in.

State is kept for each (user, item): the days with cart adds or purchases that a row still
to come could change. Many of them share one state entry, because each entry costs several
calls between Spark and Python, whatever it holds. Time is the latest arrival of a cart add or purchase so far. Once the last row that could
count for a day must have arrived, a timer settles the day: its add is reported if it was
abandoned, and the day is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from basketlens import schemas
from basketlens.functions.columns import season_epoch_day, utc_epoch_day
from basketlens.sources.batches import read_batches, write_batch

#: Days in which a purchase may follow an add, and days that a row may arrive late.
WAIT, MAX_DELAY = 7, 16

#: Entries that the state is divided into, by a hash of user and item.
PARTS = 4096

_DAY_MS = 86_400_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_REPORT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("time_stamp", T.IntegerType()),
        T.StructField("adds", T.LongType()),
    ]
)


class _OpenDays(StatefulProcessor):
    """Cart adds and purchases of one part of the carts, by user, item and day since 1970."""

    def __init__(self, wait: int, max_delay: int) -> None:
        self._wait = wait
        # A purchase on the last day that counts for an add may itself be late.
        self._settled_after = wait + max_delay + 1

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        columns = "user_id array<long>, item_id array<long>, day array<int>, adds array<long>, buys array<long>"
        self._state = handle.getValueState("days", columns)

    def _load(self) -> dict[tuple[int, int, int], list[int]]:
        if not self._state.exists():
            return {}
        return {(user, item, day): [adds, buys] for user, item, day, adds, buys in zip(*self._state.get())}

    def _store(self, days: dict[tuple[int, int, int], list[int]]) -> None:
        if not days:
            self._state.clear()
            return
        users, items, dates = map(list, zip(*days))
        adds, buys = map(list, zip(*days.values()))
        self._state.update((users, items, dates, adds, buys))
        self._handle.registerTimer((min(dates) + self._settled_after) * _DAY_MS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        days = self._load()
        for _, user, item, action, day, _ in rows:
            days.setdefault((user, item, day), [0, 0])[action == schemas.BUY] += 1
        self._store(days)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        days, now = self._load(), timerValues.getCurrentWatermarkInMs()
        last_settled = now // _DAY_MS - self._settled_after
        open_days = {at: counts for at, counts in days.items() if at[2] > last_settled}
        abandoned = [
            Row(user_id=user, item_id=item, day=day, adds=adds)
            for (user, item, day), (adds, _) in days.items()
            if adds
            and day <= last_settled
            and not any(days.get((user, item, later), (0, 0))[1] for later in range(day, day + self._wait + 1))
        ]
        if len(open_days) < len(days):
            self._store(open_days)
        return iter(abandoned)

    def close(self) -> None:
        pass


def _counted(log: DataFrame, max_delay: int) -> DataFrame:
    """Adds and purchases on real days that arrived in time: part, user_id, item_id, action_type, day, arrived_at."""
    day = season_epoch_day(F.col("time_stamp"))
    in_time = utc_epoch_day(F.col("arrived_at")) - day <= max_delay
    wanted = log.where(F.col("action_type").isin(schemas.ADD, schemas.BUY) & in_time)
    part = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(PARTS)).alias("part")
    return wanted.select(part, "user_id", "item_id", "action_type", day.cast("int").alias("day"), "arrived_at")


def start_abandoned_carts(
    log_stream: DataFrame, checkpoint: str, out_root: str, wait: int = WAIT, max_delay: int = MAX_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Report each abandoned add into ``out_root`` once no row that counts can still change it.

    The log must arrive in the order of ``arrived_at``, in batches of any size. An add is
    abandoned if its user did not buy the item from its day to ``wait`` days later. Rows
    that arrive over ``max_delay`` days after their day don't count.
    """
    spark = log_stream.sparkSession
    # Rows of one moment may lie in two batches, so time stays a second behind.
    counted = _counted(log_stream.withWatermark("arrived_at", "1 second"), max_delay)
    settled = counted.groupBy("part").transformWithState(
        _OpenDays(wait, max_delay), "user_id long, item_id long, day int, adds long", "Append", "EventTime"
    )
    date = F.date_from_unix_date("day")
    report = settled.select("user_id", "item_id", (F.month(date) * 100 + F.day(date)).alias("time_stamp"), "adds")

    writer = report.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out_root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # Timers need this state store; the query keeps the setting it starts with.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def end_of_log(spark: SparkSession, last_arrival: F.Column, wait: int = WAIT, max_delay: int = MAX_DELAY) -> DataFrame:
    """One log row that arrives when every add up to ``last_arrival`` is settled, and doesn't count itself.

    Sent as the last row of a log that has ended, it settles all open adds.
    """
    # Days may lie ahead of their arrival, by a season at most.
    later = F.timestamp_seconds(F.unix_seconds(last_arrival) + (wait + max_delay + 366) * _DAY_MS // 1000)
    # Far too late for its day. It is a cart add because Spark drops other rows before it looks at their time.
    values = {"arrived_at": later, "time_stamp": F.lit(101), "action_type": F.lit(schemas.ADD)}
    return spark.range(1).select([values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.USER_LOG.fields])


def abandoned_carts(spark: SparkSession, out_root: str) -> DataFrame:
    """All adds reported so far: user_id, item_id, time_stamp, adds."""
    return read_batches(spark, out_root, _REPORT).drop("batch_id")


# Reference SQL (DuckDB).

ABANDONED_CARTS_SQL = """
WITH dated AS (
  SELECT *, CAST(try_strptime(printf('2026%04d', time_stamp), '%Y%m%d') AS DATE) AS day,
         CAST(timezone('UTC', CAST(arrived_at AS TIMESTAMPTZ)) AS DATE) AS arrived
  FROM user_log WHERE time_stamp BETWEEN 101 AND 1231),
counted AS (SELECT * FROM dated WHERE day IS NOT NULL AND arrived - day <= 16)
SELECT a.user_id, a.item_id, a.time_stamp, count(*) AS adds
FROM counted a
WHERE a.action_type = 1 AND NOT EXISTS (
  SELECT 1 FROM counted b
  WHERE b.action_type = 2 AND b.user_id = a.user_id AND b.item_id = a.item_id AND b.day BETWEEN a.day AND a.day + 7)
GROUP BY 1, 2, 3
"""
