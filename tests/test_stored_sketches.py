"""Stored sketches that must not be merged or accepted."""

import json
from datetime import date, datetime

import pytest

from ticksmith.functions.timefmt import iso_to_millis
from ticksmith.operators import stored_report
from ticksmith.sources.feeds import read_feed_stream
from ticksmith.streaming import runner


def store(spark, digests):
    rows = [("EX", "OPEN", date(2024, 1, 1 + i), 1.0, 1, 0, 0.0, None, d, datetime(2024, 1, 9))
            for i, d in enumerate(digests)]
    return spark.createDataFrame(rows, "exchange string, session_f string, day date, total_volume_t double, "
                                 "minutes_cnt long, flash_minutes_cnt long, flash_share double, median_range double, "
                                 "digest_state string, updated_at timestamp")


def test_sketches_of_different_accuracy_are_not_merged(spark):
    digests = [json.dumps({"alpha": a, "zero_count": 0, "buckets": {"1": 1}}) for a in (0.01, 0.02)]
    assert stored_report.sketch_merge_groups(store(spark, digests[:1] * 2)).count() == 2
    with pytest.raises(Exception, match="different alpha"):
        stored_report.sketch_merge_groups(store(spark, digests)).collect()


def test_text_instead_of_a_count_is_a_bad_digest(spark):
    digests = ['{"alpha": 0.01, "zero_count": 0, "buckets": {"1": %s}}' % v for v in ("1", '"1"')]
    found = stored_report.table_check(store(spark, digests)).collect()
    assert [r["day"] for r in found] == [date(2024, 1, 2)]


def test_long_fractions_are_cut(spark):
    text = spark.createDataFrame([("2024-01-01T00:00:00.123456789123Z",), ("2024-01-01T00:00:00.123Z",)], "t string")
    assert len({r[0] for r in text.select(iso_to_millis(text["t"])).collect()} - {None}) == 1


def test_a_lagging_topic_partition_loses_no_record(spark, tmp_path):
    feed = str(tmp_path / "feed")
    for rows in ([(1, 0, datetime(2024, 1, 1, 12)), (2, 0, datetime(2024, 1, 1, 13))],
                 [(1, 1, datetime(2024, 1, 1, 6)), (2, 1, datetime(2024, 1, 1, 7)), (2, 0, datetime(2024, 1, 1, 13))]):
        (spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp")
         .selectExpr("offset", "partition", "'k' key", "'v' value", "timestamp").coalesce(1).write.mode("append").parquet(feed))
    seen = []
    runner.run_to_end(read_feed_stream(spark, feed), lambda batch, _: seen.extend(batch.collect()), str(tmp_path / "state"))
    assert sorted((r["partition"], r["offset"]) for r in seen) == [(0, 1), (0, 2), (1, 1), (1, 2)]
