"""Decoding of the tick topic.

A record becomes a tick when its value is a JSON object holding all ten tick
keys with usable values (see ``ticksmith.functions.json_values``); anything
else is quarantined unchanged.  Decoding projects the raw record down to a
dozen narrow columns before any shuffle, so the large free-text parts of a
payload never travel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions import json_values as J
from ticksmith.functions.timefmt import iso_to_millis, trading_day

# The keys of a tick with the types that their values usually have.
TICK_TYPES = {"contractId": "string", "timestamp": "string", "price": "double", "spread": "double",
              "volumeLots": "bigint", "priceChangePct": "double", "flashCrash": "boolean", "limitUp": "boolean",
              "limitDown": "boolean", "session": "string"}
TICK_KEYS = list(TICK_TYPES)

TICK_COLUMNS = ["partition", "offset", "contract_id", "ts", "ts_ms", "price", "spread",
                "volume_lots", "price_change_pct", "flash_crash", "limit_up", "limit_down",
                "session"]

_REQUIRED = ["contract_id", "ts_ms", "price", "spread", "volume_lots", "price_change_pct",
             "flash_crash", "limit_up", "limit_down", "session"]


def decode_columns(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with its decoded tick columns (NULL where unusable) and a
    ``valid`` flag; keeps ``partition``, ``offset``, ``timestamp`` and the
    columns named in ``keep``."""
    kept = ["partition", "offset", "timestamp"] + (keep or [])
    plain = J.read_plain(feed.withColumn("_text", F.col("value")), "_text", TICK_TYPES, kept)
    fields = J.extract_fields(plain, "_text", TICK_KEYS, [*kept, "_plain"])

    def read(key: str, rule: Callable[[J.Field], Column]) -> Column:
        return F.coalesce(F.col("_plain")[key], rule(J.Field(key)))

    def number(key: str) -> Column:
        return read(key, J.double_value) + F.lit(0.0)  # no negative zero

    decoded = fields.select(
        *kept,
        read("contractId", J.text_value).alias("contract_id"),
        read("timestamp", J.text_value).alias("ts_ms"),
        number("price").alias("price"),
        number("spread").alias("spread"),
        read("volumeLots", J.long_value).alias("volume_lots"),
        number("priceChangePct").alias("price_change_pct"),
        read("flashCrash", J.flag_value).alias("flash_crash"),
        read("limitUp", J.flag_value).alias("limit_up"),
        read("limitDown", J.flag_value).alias("limit_down"),
        read("session", J.label_value).alias("session"),
    ).withColumn("ts_ms", iso_to_millis(F.col("ts_ms")))
    valid = F.lit(True)
    for name in _REQUIRED:
        valid = valid & F.col(name).isNotNull()
    return decoded.withColumn("valid", valid).withColumn("ts", F.timestamp_millis("ts_ms"))


def _route(decoded: DataFrame, keep_valid: bool, cols: list[str]) -> DataFrame:
    """Keep the valid (or the invalid) records, behind a one-row generator.

    A plain ``filter`` would be pushed below the decoding projections and
    would repeat the whole decode inside the predicate; a generator is a
    barrier Catalyst does not push through, so each record is decoded once.
    """
    rows = decoded.select(F.inline(F.array(F.struct(*cols, F.col("valid").alias("_valid")))))
    return rows.filter(F.col("_valid") if keep_valid else ~F.col("_valid")).drop("_valid")


def decode_ticks(feed: DataFrame, keep_broker_time: bool = False, distinct: bool = True,
                 where: Column | None = None) -> DataFrame:
    """Valid ticks, one row per distinct ``(partition, offset)``.

    ``where`` keeps only some ticks and applies before duplicates are dropped, so
    that the shuffle moves just those.

    Copies of a record share ``(partition, offset)`` and decode identically, so
    duplicates are dropped after decoding, on narrow rows.  A stream whose
    copies were already dropped upstream passes ``distinct=False``.
    """
    cols = TICK_COLUMNS + (["timestamp"] if keep_broker_time else [])
    ticks = _route(decode_columns(feed), True, cols)
    if where is not None:
        ticks = ticks.filter(where)
    return ticks.dropDuplicates(["partition", "offset"]) if distinct else ticks


def quarantine(feed: DataFrame) -> DataFrame:
    """Records that decode to no tick, unchanged, one per ``(partition, offset)``."""
    checked = decode_columns(feed, keep=["key", "value"])
    bad = _route(checked, False, ["partition", "offset", "key", "value", "timestamp"])
    return bad.dropDuplicates(["partition", "offset"])


def split_records(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct records with decoded columns and ``valid``, for jobs that route every record to
    exactly one of two outputs.  Only records that decode to no tick keep their raw text.

    ``partitions`` sets how many parts the distinct records have.
    """
    decoded = decode_columns(feed, keep=["key", "value"])
    bad = ~F.col("valid")
    decoded = decoded.withColumns({"key": F.when(bad, F.col("key")), "value": F.when(bad, F.col("value"))})
    if partitions is not None:
        decoded = decoded.repartition(partitions, "partition", "offset")
    return decoded.dropDuplicates(["partition", "offset"])


def with_trading_day(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("day", trading_day(F.col("ts")))
