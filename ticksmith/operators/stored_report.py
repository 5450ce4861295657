"""Work on the stored report table: sketch parsing and merging, roll-ups,
upserts, drift and validation.

Sketch merging adds counts per bucket.  It is done as a grouped sum over
exploded ``(bucket, count)`` rows, so the work per group is its number of
distinct buckets; the zero count is summed once per stored row (an all-zero
sketch has an empty bucket map and would vanish from a plain explode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions import sketch as S
from ticksmith.functions.json_values import extract_fields, Field
from ticksmith.operators.report import REPORT_COLUMNS
from ticksmith.session import materialize

STORE_KEY = ["exchange", "session_f", "day"]


def parsed_digests(store: DataFrame) -> DataFrame:
    """Each stored row with its sketch as ``alpha``, ``zero_count``, ``buckets``."""
    sk = S.from_json_text(F.col("digest_state"))
    return store.withColumn("_sk", sk).select(
        "*", F.col("_sk.alpha").alias("alpha"), F.col("_sk.zero_count").alias("zero_count"),
        F.col("_sk.buckets").alias("buckets")).drop("_sk")


def digest_buckets(store: DataFrame) -> DataFrame:
    """One row per stored row and bucket; an empty sketch gives one row with
    bucket and count NULL."""
    p = parsed_digests(store)
    return p.select(*STORE_KEY, "alpha", "zero_count",
                    F.explode_outer("buckets").alias("bucket", "count"))


def sketch_json_roundtrip(store: DataFrame) -> DataFrame:
    """Re-encode each stored sketch canonically and read it back."""
    p = parsed_digests(store)
    text = S.to_json_text(F.col("alpha"), F.col("zero_count"), F.col("buckets"))
    back = S.from_json_text(text)
    same = ((back["alpha"] == F.col("alpha")) & (back["zero_count"] == F.col("zero_count"))
            & (F.map_entries(F.map_from_entries(S.sorted_entries(back["buckets"])))
               == S.sorted_entries(F.col("buckets"))))
    return p.select(*STORE_KEY, text.alias("json"),
                    S.quantile(back["zero_count"], back["buckets"], 0.5, back["alpha"]).alias("median"),
                    F.coalesce(same, F.lit(False)).alias("same"))


def merge_sketches(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Merged sketch per group: ``alpha``, ``zero_count``, ``buckets`` and
    ``n``.  Groups whose rows differ in ``alpha`` make the job fail."""
    zeros = (parsed.groupBy(*keys)
             .agg(F.sum("zero_count").alias("zero_count"),
                  F.min("alpha").alias("alpha"), F.max("alpha").alias("_alpha_hi")))
    # The check is part of the count, which every use of a merged sketch reads.
    zeros = zeros.withColumn("zero_count", F.when(
        F.col("alpha") == F.col("_alpha_hi"), F.col("zero_count")).otherwise(
        F.raise_error(F.concat(F.lit("cannot merge sketches of different alpha in group "),
                               F.to_json(F.struct(*keys)))).cast("bigint"))).drop("_alpha_hi")
    per_bucket = (parsed.select(*keys, F.explode("buckets").alias("bucket", "count"))
                  .groupBy(*keys, "bucket").agg(F.sum("count").alias("count")))
    merged = (per_bucket.groupBy(*keys)
              .agg(S.buckets_from_entries(F.collect_list(
                  F.struct(F.col("bucket").alias("key"), F.col("count").alias("value")))).alias("buckets")))
    out = zeros.join(merged, keys, "left").withColumn(
        "buckets", F.coalesce(F.col("buckets"), F.create_map().cast(S.BUCKETS_TYPE)))
    return out.withColumn("n", S.total_count(F.col("zero_count"), F.col("buckets")))


def sketch_merge_groups(store: DataFrame) -> DataFrame:
    """Stored sketches merged per ``(exchange, session_f)`` across days: one
    row per bucket, plus one with bucket NULL carrying the zero count."""
    m = merge_sketches(parsed_digests(store), ["exchange", "session_f"])
    return (m.select("exchange", "session_f", F.explode("buckets").alias("bucket", "count"))
            .unionByName(m.select("exchange", "session_f", F.lit(None).cast("int").alias("bucket"),
                                  F.col("zero_count").alias("count"))))


def multi_day_median(store: DataFrame) -> DataFrame:
    m = merge_sketches(parsed_digests(store), ["exchange", "session_f"])
    return m.select("exchange", "session_f", "n", F.col("zero_count").alias("zeros"),
                    S.quantile(F.col("zero_count"), F.col("buckets"), 0.5, F.col("alpha")).alias("median"),
                    S.quantile(F.col("zero_count"), F.col("buckets"), 0.9, F.col("alpha")).alias("p90"))


def cross_day_rollup(store: DataFrame) -> DataFrame:
    """Per exchange and session across days; the share is a ratio of sums."""
    return (store.groupBy("exchange", "session_f")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("total_volume_t").alias("total_volume_t"),
                 F.sum("minutes_cnt").alias("minutes_cnt"),
                 F.sum("flash_minutes_cnt").alias("flash_minutes_cnt"))
            .withColumn("flash_share", F.try_divide(F.col("flash_minutes_cnt"), F.col("minutes_cnt"))))


def week_rollup(table: DataFrame) -> DataFrame:
    """Weekly report (weeks start on Monday) with merged daily sketches."""
    wk = materialize(table.withColumn("week", F.date_trunc("week", F.col("day")).cast("date")))
    keys = ["exchange", "session_f", "week"]
    sums = (wk.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("days"), F.sum("total_volume_t").alias("total_volume_t"),
                 F.sum("minutes_cnt").alias("minutes_cnt"),
                 F.sum("flash_minutes_cnt").alias("flash_minutes_cnt")))
    m = merge_sketches(parsed_digests(wk), keys)
    return sums.join(m, keys).select(
        *keys, "days", "total_volume_t", "minutes_cnt", "flash_minutes_cnt",
        F.try_divide(F.col("flash_minutes_cnt"), F.col("minutes_cnt")).alias("flash_share"),
        S.quantile(F.col("zero_count"), F.col("buckets"), 0.5, F.col("alpha")).alias("median_range"),
        S.to_json_text(F.col("alpha"), F.col("zero_count"), F.col("buckets")).alias("digest_state"))


def upsert(store: DataFrame, fresh: DataFrame, written_at: Column | None = None) -> DataFrame:
    """The table after merging ``fresh`` rows into ``store`` by the
    three-column key: fresh rows replace stored ones whole, the rest stay.

    An anti-join plus a union, both partitioned on the key; running it again
    with the same fresh rows gives the same table.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    fresh = materialize(fresh)
    new_rows = fresh.select(*[c for c in REPORT_COLUMNS if c != "updated_at"], stamp.alias("updated_at"))
    kept = store.join(fresh.select(*STORE_KEY), STORE_KEY, "left_anti").select(*REPORT_COLUMNS)
    return kept.unionByName(new_rows.select(*REPORT_COLUMNS))


def _rel_diff(a: Column, b: Column) -> Column:
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.when(scale == 0, F.lit(0.0)).otherwise(F.abs(a - b) / scale)


def drift(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Keys where recomputed rows and stored rows disagree, or exist on one
    side only."""
    o = parsed_digests(store).select(*STORE_KEY, *[F.col(c).alias("o_" + c) for c in (
        "total_volume_t", "minutes_cnt", "flash_minutes_cnt", "flash_share", "median_range",
        "alpha", "zero_count", "buckets")], F.lit(True).alias("o_here"))
    n = parsed_digests(fresh).select(*STORE_KEY, *[F.col(c).alias("n_" + c) for c in (
        "total_volume_t", "minutes_cnt", "flash_minutes_cnt", "flash_share", "median_range",
        "alpha", "zero_count", "buckets")], F.lit(True).alias("n_here"))
    j = o.join(n, STORE_KEY, "full_outer")
    digest_differs = ~(F.coalesce(F.col("o_alpha") == F.col("n_alpha"), F.lit(False))
                       & F.coalesce(F.col("o_zero_count") == F.col("n_zero_count"), F.lit(False))
                       & F.coalesce(S.sorted_entries(F.col("o_buckets")) == S.sorted_entries(F.col("n_buckets")),
                                    F.lit(False)))
    changed = ((F.col("o_minutes_cnt") != F.col("n_minutes_cnt"))
               | (F.col("o_flash_minutes_cnt") != F.col("n_flash_minutes_cnt"))
               | (_rel_diff(F.col("o_total_volume_t"), F.col("n_total_volume_t")) > 1e-9)
               | (_rel_diff(F.col("o_flash_share"), F.col("n_flash_share")) > 1e-9)
               | ~F.col("o_median_range").eqNullSafe(F.col("n_median_range"))
               | digest_differs)
    status = (F.when(F.col("n_here").isNull(), "only_old")
              .when(F.col("o_here").isNull(), "only_new")
              .when(changed, "changed"))
    return (j.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*STORE_KEY, "status", F.col("o_minutes_cnt").alias("old_minutes"),
                    F.col("n_minutes_cnt").alias("new_minutes"),
                    (F.col("n_total_volume_t") - F.col("o_total_volume_t")).alias("volume_delta")))


_DIGEST_KEYS = ["alpha", "zero_count", "buckets"]


def table_check(store: DataFrame, max_key_len: int = 16) -> DataFrame:
    """One row per stored row and broken rule; a clean table gives none."""
    dup = F.count(F.lit(1)).over(Window.partitionBy(*STORE_KEY)) > 1
    required = [c for c in REPORT_COLUMNS if c != "median_range"]
    null_req = F.lit(False)
    for c in required:
        null_req = null_req | F.col(c).isNull()
    fields = extract_fields(store.withColumn("_dup", dup).withColumn("_null", null_req),
                            "digest_state", _DIGEST_KEYS,
                            REPORT_COLUMNS + ["_dup", "_null"])
    a, z, b = Field("alpha"), Field("zero_count"), Field("buckets")
    numeric = a.t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | a.t.startswith("DECIMAL")
    is_int = z.t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    # Bucket map: an object whose keys are integer text and values integers.
    bucket_entries = F.from_json(b.s, "map<string,string>")
    keys_ok = F.forall(F.map_keys(bucket_entries), lambda k: k.rlike(r"^-?[0-9]+$"))
    vals_ok = F.forall(F.map_values(bucket_entries), lambda v: v.rlike(r"^-?[0-9]+$"))
    # Keys are integer text, so only a value can put a quote after a colon.
    vals_ok = vals_ok & ~b.s.rlike(r':\s*"')
    good = (F.col("_doc_type").startswith("OBJECT") & numeric & is_int & b.t.startswith("OBJECT")
            & F.coalesce(keys_ok & vals_ok, F.lit(False)))
    checked = fields.withColumn("_good", F.coalesce(good, F.lit(False)))
    sk = S.from_json_text(F.when(F.col("_good"), F.col("digest_state")))
    total = S.total_count(sk["zero_count"], sk["buckets"])
    med = S.quantile(sk["zero_count"], sk["buckets"], 0.5, sk["alpha"])
    rules = F.array(
        F.when(F.col("_dup"), F.lit("duplicate_key")),
        F.when(F.col("_null"), F.lit("null_required")),
        F.when((F.length("exchange") > max_key_len) | (F.length("session_f") > max_key_len), F.lit("key_too_long")),
        F.when(F.col("flash_minutes_cnt") > F.col("minutes_cnt"), F.lit("flash_gt_minutes")),
        F.when(F.col("minutes_cnt").isNotNull() & F.col("flash_minutes_cnt").isNotNull()
               & F.col("flash_share").isNotNull()
               & F.coalesce(_rel_diff(F.col("flash_share"),
                                 F.try_divide(F.col("flash_minutes_cnt"), F.col("minutes_cnt"))) > 1e-9,
                         F.lit(True)),
               F.lit("share_mismatch")),
        F.when(~F.col("_good"), F.lit("bad_digest")),
        F.when(F.col("_good"), F.when(total != F.col("minutes_cnt"), F.lit("digest_count_mismatch"))),
        F.when(F.col("_good") & F.col("median_range").isNotNull(),
               F.when(_rel_diff(F.col("median_range"), med) > 1e-9, F.lit("median_mismatch"))),
    )
    return (checked.select(*STORE_KEY, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")))


# Reference SQL (DuckDB dialect) over the stored report table, used by the
# tests as an independent statement of what the queries return.

CROSS_DAY_ROLLUP_SQL = """
SELECT exchange, session_f, count(*)::BIGINT AS days, sum(total_volume_t) AS total_volume_t,
       sum(minutes_cnt)::BIGINT AS minutes_cnt, sum(flash_minutes_cnt)::BIGINT AS flash_minutes_cnt,
       sum(flash_minutes_cnt)::DOUBLE / sum(minutes_cnt) AS flash_share
FROM report_store GROUP BY exchange, session_f
"""

DIGEST_BUCKETS_SQL = """
WITH d AS (
  SELECT exchange, session_f, day, (digest_state->>'alpha')::DOUBLE AS alpha,
         (digest_state->>'zero_count')::BIGINT AS zero_count, digest_state->'buckets' AS b
  FROM report_store)
SELECT exchange, session_f, day, alpha, zero_count, k::INTEGER AS bucket, (b->>k)::BIGINT AS count
FROM d, unnest(json_keys(b)) AS t(k)
UNION ALL
SELECT exchange, session_f, day, alpha, zero_count, NULL::INTEGER, NULL::BIGINT
FROM d WHERE len(json_keys(b)) = 0
"""

SKETCH_MERGE_GROUPS_SQL = """
WITH d AS (
  SELECT exchange, session_f, (digest_state->>'zero_count')::BIGINT AS zero_count, digest_state->'buckets' AS b
  FROM report_store)
SELECT exchange, session_f, k::INTEGER AS bucket, sum((b->>k)::BIGINT)::BIGINT AS count
FROM d, unnest(json_keys(b)) AS t(k) GROUP BY exchange, session_f, k::INTEGER
UNION ALL
SELECT exchange, session_f, NULL::INTEGER, sum(zero_count)::BIGINT FROM d GROUP BY exchange, session_f
"""

MULTI_DAY_MEDIAN_SQL = """
WITH d AS (
  SELECT exchange, session_f, (digest_state->>'alpha')::DOUBLE AS alpha,
         (digest_state->>'zero_count')::BIGINT AS zero_count, digest_state->'buckets' AS b
  FROM report_store),
z AS (SELECT exchange, session_f, max(alpha) AS alpha, sum(zero_count)::BIGINT AS zeros FROM d GROUP BY ALL),
bk AS (SELECT exchange, session_f, k::INTEGER AS i, sum((b->>k)::BIGINT)::BIGINT AS c
       FROM d, unnest(json_keys(b)) AS t(k) GROUP BY ALL),
n AS (SELECT z.exchange, z.session_f, z.alpha, z.zeros, z.zeros + coalesce(sum(bk.c), 0) AS n
      FROM z LEFT JOIN bk ON z.exchange = bk.exchange AND z.session_f = bk.session_f
      GROUP BY z.exchange, z.session_f, z.alpha, z.zeros),
cum AS (SELECT bk.*, n.zeros + sum(c) OVER (PARTITION BY exchange, session_f ORDER BY i) AS cum
        FROM bk JOIN n USING (exchange, session_f)),
q AS (SELECT * FROM (VALUES (0.5), (0.9)) AS v(q)),
pick AS (
  SELECT n.exchange, n.session_f, q.q, n.alpha, n.zeros, n.n,
         (SELECT min(i) FROM cum WHERE cum.exchange = n.exchange AND cum.session_f = n.session_f
                                   AND cum.cum > q.q * (n.n - 1)) AS i
  FROM n, q),
val AS (
  SELECT *, CASE WHEN n = 0 OR q * (n - 1) < zeros THEN 0.0
                 ELSE 2 * pow((1 + alpha) / (1 - alpha), i) / ((1 + alpha) / (1 - alpha) + 1) END AS v
  FROM pick)
SELECT exchange, session_f, any_value(n)::BIGINT AS n, any_value(zeros)::BIGINT AS zeros,
       max(v) FILTER (WHERE q = 0.5) AS median, max(v) FILTER (WHERE q = 0.9) AS p90
FROM val GROUP BY exchange, session_f
"""
