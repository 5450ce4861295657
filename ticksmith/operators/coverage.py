"""How complete the feeds are: minutes without trades and entries missing from the dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.timefmt import trading_day
from ticksmith.operators.bars import MINUTE_MS, with_bar_day
from ticksmith.operators.contracts import UNKNOWN, decode_changes, record_outcomes
from ticksmith.operators.enrich import enrich_bars_asof
from ticksmith.session import materialize

MINUTES_PER_DAY = 1440


def trading_intervals(calendar: DataFrame) -> DataFrame:
    """Per session, its longest runs of minutes ``[first, last)``, counted from the epoch.

    A minute belongs to the session when it starts within a calendar row; rows that meet or
    overlap make one run.
    """
    def minute(at: str):
        return F.ceil(F.unix_micros(at) / F.lit(MINUTE_MS * 1000)).cast("bigint")

    rows = calendar.select("session", minute("opens_at").alias("first"), minute("closes_at").alias("last"))
    by_time = Window.partitionBy("session").orderBy("first", "last")
    reached = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.filter("first < last")
            .withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True)))
            .withColumn("run", F.count_if("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("session", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("run"))


def bar_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per contract and session, the stretches of trading minutes without a bar.

    A bar fills its minute whatever its session label.  Gaps are read off the distance between
    successive filled minutes, so no row is made per empty minute.
    """
    minutes = materialize(bars.select("contract_id", (F.col("win_start") / MINUTE_MS).cast("bigint").alias("minute"))
                          .distinct())
    hours = trading_intervals(calendar)
    day_of_hours = F.explode(F.sequence(F.floor(F.col("first") / MINUTES_PER_DAY),
                                        F.floor((F.col("last") - 1) / MINUTES_PER_DAY))).alias("day")
    filled = (minutes.withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY))
              .join(hours.select("*", day_of_hours), "day")
              .filter("minute >= first AND minute < last")
              .select("contract_id", "session", "first", "last", "minute"))
    # The calendar as one row: a few intervals per trading day, whatever the size of the feed.
    # Each contract meets each interval, as an untraded interval is a gap.
    whole = hours.agg(F.collect_list(F.struct("session", "first", "last")).alias("hours")).withColumn("_k", F.lit(1))
    opening = (minutes.select("contract_id").distinct().withColumn("_k", F.lit(1)).join(F.broadcast(whole), "_k")
               .select("contract_id", F.inline("hours"))
               .withColumn("minute", F.col("first") - 1))
    following = F.lead("minute").over(Window.partitionBy("contract_id", "session", "first").orderBy("minute"))
    return (filled.unionByName(opening)
            .withColumn("next", F.coalesce(following, F.col("last")))
            .filter(F.col("next") - F.col("minute") > 1)
            .select("contract_id", "session",
                    ((F.col("minute") + 1) * MINUTE_MS).alias("gap_start"),
                    (F.col("next") * MINUTE_MS).alias("gap_end"),
                    (F.col("next") - F.col("minute") - 1).alias("minutes")))


def exchange_day_quality(bars: DataFrame, contract_feed: DataFrame) -> DataFrame:
    """Per exchange and Warsaw day: the share of bars without a dictionary entry at their time,
    and the share of dictionary records rejected.

    Such bars and records name no reliable exchange, so each takes the one of its contract's
    last upsert, even if written later; ``UNKNOWN`` without any.
    """
    changes = materialize(decode_changes(contract_feed))
    exchanges = (changes.filter("kind = 'upsert'").groupBy("contract_id")
                 .agg(F.max_by("exchange", F.struct("offset", "partition")).alias("exchange")))
    per_bar = with_bar_day(enrich_bars_asof(bars, changes)).groupBy("contract_id", "day").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if(~F.col("dict_ok")).alias("quarantined_bars"))
    per_record = (record_outcomes(contract_feed)
                  .groupBy(F.col("key").alias("contract_id"), trading_day(F.col("timestamp")).alias("day"))
                  .agg(F.count(F.lit(1)).alias("records"), F.count_if("rejected").alias("rejected_records")))
    counts = ["bars", "quarantined_bars", "records", "rejected_records"]
    return (per_bar.unionByName(per_record, allowMissingColumns=True)
            .join(exchanges, "contract_id", "left")
            .groupBy(F.coalesce("exchange", F.lit(UNKNOWN)).alias("exchange"), "day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .select("exchange", "day", "bars", "quarantined_bars",
                    F.try_divide("quarantined_bars", "bars").alias("quarantined_share"),
                    "records", "rejected_records",
                    F.try_divide("rejected_records", "records").alias("rejected_share")))
