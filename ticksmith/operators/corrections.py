"""What the streaming jobs got wrong, found afterwards from the whole feed.

The bar stream publishes a bar once and ignores ticks that arrive after its window
closed; the report stream enriches a bar with the dictionary of that moment.  These
operators compare what was published with what the complete data gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.operators.bars import BAR_COLUMNS, minute_bars, with_bar_day
from ticksmith.operators.contracts import current_contracts
from ticksmith.operators.enrich import enrich_bars, enrich_bars_asof
from ticksmith.operators.feed import with_lateness
from ticksmith.session import materialize


def bars_with_published_part(ticks_with_broker_time: DataFrame) -> DataFrame:
    """Complete minute bars, each with the ticks and lots that were in time for the stream."""
    in_time = ~F.col("late")
    return minute_bars(with_lateness(ticks_with_broker_time), also={
        "published_ticks": F.count_if(in_time),
        "published_lots": F.coalesce(F.sum(F.when(in_time, F.col("volume_lots"))), F.lit(0))})


def bar_corrections(ticks_with_broker_time: DataFrame) -> DataFrame:
    """The complete bar for each one that late ticks would have changed or created.

    ``status`` is ``new`` for a bar that was never published, else ``changed``.  Putting
    these rows over the published bars by key gives all minute bars.
    """
    return (bars_with_published_part(ticks_with_broker_time)
            .filter(F.col("published_ticks") < F.col("tick_cnt"))
            .select(*BAR_COLUMNS,
                    F.when(F.col("published_ticks") == 0, "new").otherwise("changed").alias("status"),
                    (F.col("tick_cnt") - F.col("published_ticks")).alias("late_ticks")))


def report_restatement(ticks_with_broker_time: DataFrame, changes: DataFrame) -> DataFrame:
    """Tonnes per report key as streamed and as they should be.

    ``late_t`` is what late ticks add under the dictionary of each bar's time;
    ``dictionary_t`` is what the current dictionary then changes.  A bar whose contract
    changed exchange leaves one key and joins another.
    """
    bars = materialize(bars_with_published_part(ticks_with_broker_time))
    key = ["exchange", "session", "day"]
    lots_t, published_t = (F.col(c) * F.col("lot_size_t") for c in ("sum_lots", "published_lots"))
    of_its_time = with_bar_day(enrich_bars_asof(bars, changes)).select(
        *key, published_t.alias("streamed_t"), lots_t.alias("complete_t"), F.lit(0.0).alias("restated_t"),
        (F.col("published_ticks") > 0).cast("bigint").alias("streamed_minutes"),
        F.lit(0).cast("bigint").alias("restated_minutes"))
    current = with_bar_day(enrich_bars(bars, current_contracts(changes))).select(
        *key, F.lit(0.0).alias("streamed_t"), F.lit(0.0).alias("complete_t"), lots_t.alias("restated_t"),
        F.lit(0).cast("bigint").alias("streamed_minutes"), F.lit(1).cast("bigint").alias("restated_minutes"))
    values = ["streamed_t", "complete_t", "restated_t", "streamed_minutes", "restated_minutes"]
    totals = of_its_time.unionByName(current).groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])
    return totals.select(
        "exchange", F.col("session").alias("session_f"), "day", "streamed_t",
        (F.col("complete_t") - F.col("streamed_t")).alias("late_t"),
        (F.col("restated_t") - F.col("complete_t")).alias("dictionary_t"),
        "restated_t", "streamed_minutes", "restated_minutes")
