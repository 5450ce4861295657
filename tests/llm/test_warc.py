import random

from ticksmith.llm import warc


def test_pages_come_back_whole(spark, tmp_path):
    rng = random.Random(6)
    big = "".join(rng.choice("abé \r\n\x00𝒳") for _ in range(90_000))
    html = [big, "same", None, "", "\r\n\r\nWARC/1.1\r\n\r\n", big, "same", "0\r\n\r\n", "same"]
    pages = spark.createDataFrame([(i, "http://x/\r\nä b" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write(pages, str(tmp_path / "a"), segment_bytes=20_000)
    found = {int(r["page_id"]): r for r in warc.read(spark, str(tmp_path / "a")).collect()}
    first = {h or "": i for i, h in reversed(list(enumerate(html)))}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        data, row = (h or "").encode(), found[i]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == warc.payload_digest(data)
        if first[h or ""] == i:
            assert row["record_type"] == "response" and bytes(row["payload"]) == data
        else:
            assert row["record_type"] == "revisit" and int(row["refers_to"]) == first[h or ""]


def test_repeated_rows_and_missing_keys_keep_their_number(spark, tmp_path):
    big = "long page " * 3000
    rows = [(1, big), (1, big), (1, "x"), (2, big), (2, big), (None, big), (None, "y"), (None, "y"), (3, None), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "null url", "1 key", "'a' digest")
    warc.write(pages, str(tmp_path / "a"), segment_bytes=5000)
    found = [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.read(spark, str(tmp_path / "a")).collect()]
    n = len(big)
    assert sorted(found, key=str) == sorted([
        ("1", n, "response", None), ("1", n, "response", None), ("1", 1, "response", None), ("2", n, "revisit", "1"), ("2", n, "revisit", "1"),
        (None, n, "revisit", "1"), (None, 1, "response", None), (None, 1, "response", None), ("3", 0, "response", None),
        (None, 0, "revisit", "3")], key=str)


def test_empty_table(spark, tmp_path):
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read(spark, str(tmp_path / "a")).count() == 0
