"""The contract dictionary, kept as a changelog topic.

A usable record is a JSON object with a string ``contractId``; unless it is a
delete, its ``lotSizeT`` must be absent, a finite number or numeric text.  A
record replaces the whole earlier entry of its contract, a truthy ``deleted``
removes it, a later upsert restores it.  Per contract, offsets order the
records, and the contract's records stay in one topic partition.

The changelog grows with the number of contracts, not with ticks, but it is
still handled as a distributed table: the current entry is an aggregate, and
joins against it are left to adaptive execution, which broadcasts it only when
its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions import json_values as J

CHANGE_KEYS = ["contractId", "commodity", "exchange", "currency", "lotSizeT", "deleted"]
CHANGE_COLUMNS = ["partition", "offset", "contract_id", "kind", "commodity", "exchange",
                  "currency", "lot_size_t", "broker_time"]
ENTRY_COLUMNS = ["contract_id", "commodity", "exchange", "currency", "lot_size_t"]
UNKNOWN = "UNKNOWN"


def _classified(feed: DataFrame) -> DataFrame:
    records = feed.dropDuplicates(["partition", "offset"])
    fields = J.extract_fields(records, "value", CHANGE_KEYS,
                              ["partition", "offset", "key", "value", "timestamp"])
    f = {k: J.Field(k) for k in CHANGE_KEYS}
    lot = f["lotSizeT"]
    is_delete = F.coalesce(J.flag_value(f["deleted"]), F.lit(False))
    # A lot size is a finite number or numeric text; unlike tick prices, a
    # boolean is not accepted.
    lot_value = F.when(lot.t != "BOOLEAN", J.double_value(lot))
    lot_ok = lot.v.isNull() | lot_value.isNotNull()
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("_doc_type").isNull(), "bad_json")
              .when(~J.is_object(F.col("_doc_type")), "not_object")
              .when(J.text_value(f["contractId"]).isNull(), "no_contract_id")
              .when(~is_delete & ~lot_ok, "bad_lot_size"))

    def text_or_default(field: J.Field) -> Column:
        return F.when(field.v.isNull(), F.lit(UNKNOWN)).otherwise(J.label_value(field))

    upsert = ~is_delete
    return fields.select(
        "partition", "offset", "key", "value", "timestamp",
        reason.alias("reason"),
        J.text_value(f["contractId"]).alias("contract_id"),
        F.when(is_delete, "delete").otherwise("upsert").alias("kind"),
        F.when(upsert, text_or_default(f["commodity"])).alias("commodity"),
        F.when(upsert, text_or_default(f["exchange"])).alias("exchange"),
        F.when(upsert, text_or_default(f["currency"])).alias("currency"),
        F.when(upsert, F.when(lot.v.isNull(), F.lit(0.0)).otherwise(lot_value)).alias("lot_size_t"),
        F.col("timestamp").alias("broker_time"),
    )


def decode_changes(feed: DataFrame) -> DataFrame:
    """Usable changelog records as typed upserts and deletes (one per record).

    Upserts carry text fields as given (``None`` for JSON null, ``UNKNOWN``
    when absent) and the lot size (0.0 when absent); deletes carry NULLs.
    """
    c = _classified(feed)
    rows = c.select(F.inline(F.array(F.struct(*CHANGE_COLUMNS, "reason"))))
    return rows.filter(F.col("reason").isNull()).drop("reason")


def change_rejects(feed: DataFrame) -> DataFrame:
    """Unusable changelog records, unchanged, with the first failing reason."""
    c = _classified(feed)
    rows = c.select(F.inline(F.array(F.struct("partition", "offset", "key", "value", "timestamp", "reason"))))
    return rows.filter(F.col("reason").isNotNull())


def record_outcomes(feed: DataFrame) -> DataFrame:
    """Every changelog record once: its key, broker time and whether it was ``rejected``."""
    return _classified(feed).select("key", "timestamp", F.col("reason").isNotNull().alias("rejected"))


def _latest(changes: DataFrame) -> DataFrame:
    order = F.struct(F.col("offset"), F.col("partition"))
    latest = (changes.groupBy("contract_id")
              .agg(F.max_by(F.struct(*[c for c in CHANGE_COLUMNS if c != "contract_id"]), order).alias("e")))
    return latest.select("contract_id", "e.*")


def current_contracts(changes: DataFrame) -> DataFrame:
    """The entry in force per contract: the record with the greatest offset
    decides; a delete leaves no row."""
    return _latest(changes).filter(F.col("kind") == "upsert").select(*ENTRY_COLUMNS)


def contracts_at(changes: DataFrame, cutoff) -> DataFrame:
    """The dictionary as of a broker time: only records written at or before
    ``cutoff`` count."""
    cut = F.lit(cutoff).cast("timestamp") if not isinstance(cutoff, Column) else cutoff
    return current_contracts(changes.filter(F.col("broker_time") <= cut))


def contract_versions(changes: DataFrame) -> DataFrame:
    """One row per usable record with the broker-time interval it was in force."""
    w = Window.partitionBy("contract_id").orderBy("offset", "partition")
    return changes.select(
        "contract_id",
        F.row_number().over(w).cast("int").alias("version"),
        "kind", "commodity", "exchange", "currency", "lot_size_t",
        F.col("broker_time").alias("valid_from"),
        F.lead("broker_time").over(w).alias("valid_to"))


def lot_size_changes(changes: DataFrame) -> DataFrame:
    """Upserts whose lot size differs from the contract's previous upsert."""
    w = Window.partitionBy("contract_id").orderBy("offset", "partition")
    ups = changes.filter(F.col("kind") == "upsert").withColumn("old_lot", F.lag("lot_size_t").over(w))
    return (ups.filter(F.col("old_lot").isNotNull() & (F.col("old_lot") != F.col("lot_size_t")))
            .select("contract_id", "offset", "old_lot", F.col("lot_size_t").alias("new_lot"),
                    F.col("broker_time").alias("changed_at")))


def in_force_intervals(changes: DataFrame) -> DataFrame:
    """For each record, the broker-time interval ``[valid_from, valid_to)``
    during which it is the record with the greatest offset among those
    written so far.

    ``valid_to`` is the earliest broker time of any later-offset record of the
    same contract (NULL if none), so the intervals stay exact even when broker
    times are not monotone in offset; an empty interval never matches.
    """
    later = (Window.partitionBy("contract_id").orderBy("offset", "partition")
             .rowsBetween(1, Window.unboundedFollowing))
    return changes.select(*CHANGE_COLUMNS, F.min("broker_time").over(later).alias("valid_to"))


# Reference SQL (DuckDB dialect) over the changelog dump, used by the tests as
# an independent statement of the decoding and snapshot rules.

CONTRACT_CHANGES_DECODED_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", value, "timestamp"
  FROM contract_feed),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS doc FROM r),
f AS (
  SELECT "partition", "offset", "timestamp", doc,
         json_type(doc) AS doc_type,
         json_type(doc, '$.contractId') AS id_type,
         json_type(doc, '$.lotSizeT') AS lot_type,
         json_extract_string(doc, '$.lotSizeT') AS lot_text,
         json_type(doc, '$.deleted') AS del_type,
         json_extract_string(doc, '$.deleted') AS del_text
  FROM j),
g AS (
  SELECT *,
    CASE WHEN del_type IS NULL OR del_type = 'NULL' THEN false
         WHEN del_type = 'BOOLEAN' THEN del_text = 'true'
         WHEN del_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN del_text::DOUBLE <> 0
         WHEN del_type = 'VARCHAR' THEN length(del_text) > 0
         WHEN del_type = 'ARRAY' THEN json_array_length(doc, '$.deleted') > 0
         WHEN del_type = 'OBJECT' THEN len(json_keys(doc, '$.deleted')) > 0
         ELSE true END AS is_delete,
    CASE WHEN lot_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lot_text::DOUBLE
         WHEN lot_type = 'VARCHAR'
              AND regexp_full_match(lot_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN trim(lot_text)::DOUBLE END AS lot
  FROM f
  WHERE doc_type = 'OBJECT' AND id_type = 'VARCHAR'),
h AS (
  SELECT * FROM g
  WHERE is_delete OR lot_type IS NULL OR (lot IS NOT NULL AND isfinite(lot)))
SELECT "partition", "offset", json_extract_string(doc, '$.contractId') AS contract_id,
       CASE WHEN is_delete THEN 'delete' ELSE 'upsert' END AS kind,
       CASE WHEN NOT is_delete THEN coalesce(json_extract_string(doc, '$.commodity'),
            CASE WHEN json_type(doc, '$.commodity') = 'NULL' THEN 'None' ELSE 'UNKNOWN' END) END AS commodity,
       CASE WHEN NOT is_delete THEN coalesce(json_extract_string(doc, '$.exchange'),
            CASE WHEN json_type(doc, '$.exchange') = 'NULL' THEN 'None' ELSE 'UNKNOWN' END) END AS exchange,
       CASE WHEN NOT is_delete THEN coalesce(json_extract_string(doc, '$.currency'),
            CASE WHEN json_type(doc, '$.currency') = 'NULL' THEN 'None' ELSE 'UNKNOWN' END) END AS currency,
       CASE WHEN NOT is_delete THEN coalesce(lot, 0.0) END AS lot_size_t,
       "timestamp" AS broker_time
FROM h
"""

CONTRACTS_CURRENT_SQL = r"""
WITH c AS (""" + CONTRACT_CHANGES_DECODED_SQL + r"""),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM c)
SELECT contract_id, commodity, exchange, currency, lot_size_t FROM latest WHERE rn = 1 AND kind = 'upsert'
"""
