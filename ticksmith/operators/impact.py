"""What flash-crash alerts meant for the price: level before, depth and time to recover.

Ticks are met hour by hour.  Most alerts find their answers within their own hour; the
others look in one row per contract and hour for the hour that holds them, so nothing
searches a contract's whole history of ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.session import materialize

HOUR_MS = 3_600_000
ALERT = ["partition", "offset", "contract_id", "window_start_ms", "window_end_ms"]


def _hour(ms: str) -> Column:
    return F.floor(F.col(ms) / HOUR_MS).cast("bigint")


def _first_recovery(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """The earliest tick of the alert's ``hour`` after its window that is back at the old price."""
    return (alerts.join(ticks.select("contract_id", "hour", "ts_ms", "price"), ["contract_id", "hour"])
            .filter("ts_ms > window_end_ms AND price >= price_before")
            .groupBy("partition", "offset").agg(F.min("ts_ms").alias("recovered_ms")))


def flash_alert_impact(alerts: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per alert: the last price before the burst (of a tick without the flash flag), the lowest
    price in its window, the fall as a share, and the time until a tick is back at the old price.

    Ticks may lie any time before or after.  Without an earlier price, or if the price never
    recovers, the values that depend on it are NULL.
    """
    alerts = alerts.select(*ALERT)
    ticks = materialize(ticks.join(alerts.select("contract_id").distinct(), "contract_id", "left_semi").select(
        "contract_id", "ts_ms", "price", "flash_crash", _hour("ts_ms").alias("hour"),
        F.struct("ts_ms", F.col("partition").alias("p"), F.col("offset").alias("o"), "price").alias("at")))
    calm = F.when(~F.col("flash_crash"), F.col("at"))
    hours = ticks.groupBy("contract_id", "hour").agg(F.max(calm).alias("calm"), F.max("price").alias("high"))
    earlier = Window.partitionBy("contract_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = materialize(hours.withColumn("calm_before", F.max("calm").over(earlier)))

    touched = F.explode(F.sequence(_hour("window_start_ms"), _hour("window_end_ms"))).alias("hour")
    near = (alerts.select("*", touched).join(ticks, ["contract_id", "hour"])
            .groupBy(*ALERT).agg(
                F.max(F.when(F.col("ts_ms") < F.col("window_start_ms"), calm)).alias("calm"),
                F.min(F.when(F.col("ts_ms").between(F.col("window_start_ms"), F.col("window_end_ms")),
                             F.col("price"))).alias("price_low")))
    judged = materialize(
        near.withColumn("hour", _hour("window_start_ms"))
        .join(hours.select("contract_id", "hour", "calm_before"), ["contract_id", "hour"])
        .select(*ALERT, F.coalesce("calm", "calm_before")["price"].alias("price_before"), "price_low"))

    same_hour = materialize(_first_recovery(judged.withColumn("hour", _hour("window_end_ms")), ticks))
    waiting = judged.join(same_hour, ["partition", "offset"], "left_anti").alias("a")
    later = (waiting.join(hours.alias("h"), (F.col("a.contract_id") == F.col("h.contract_id"))
                          & (F.col("h.hour") > _hour("window_end_ms")) & (F.col("high") >= F.col("price_before")))
             .groupBy(*[F.col(f"a.{c}") for c in judged.columns]).agg(F.min("h.hour").alias("hour")))
    recovered = same_hour.unionByName(_first_recovery(later, ticks))
    return judged.join(recovered, ["partition", "offset"], "left").select(
        *ALERT, "price_before", "price_low",
        F.try_divide(F.col("price_before") - F.col("price_low"), F.col("price_before")).alias("drop_share"),
        (F.col("recovered_ms") - F.col("window_end_ms")).alias("recovery_ms"))
