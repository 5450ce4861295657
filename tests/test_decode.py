import json

import pyarrow.parquet as pq
import pytest

from ticksmith.functions import json_values as J
from ticksmith.operators.decode import TICK_TYPES, decode_ticks, quarantine
from ticksmith.sources import FEED_SCHEMA, read_tick_feed
from tests import model

# A well-formed tick; each case below changes one thing.  Made up for the test.
BASE = {"contractId": "C0", "timestamp": "2024-01-15T10:00:00.250Z", "price": 210.25, "spread": 0.5,
        "volumeLots": 12, "priceChangePct": -1.5, "flashCrash": False, "limitUp": False,
        "limitDown": False, "session": "OPEN"}


def _variant(**changes):
    d = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    ("base", _variant()),
    ("numeric text price", _variant(price="210.25")),
    ("spaced exponent text", _variant(spread=" 5e-1 ")),
    ("boolean price", _variant(price=True)),
    ("null price", _variant(price=None)),
    ("text price", _variant(price="n/a")),
    ("fractional lots", _variant(volumeLots=3.9)),
    ("fractional lot text", _variant(volumeLots="3.9")),
    ("integer lot text", _variant(volumeLots=" 12 ")),
    ("boolean lots", _variant(volumeLots=True)),
    ("null flag", _variant(flashCrash=None)),
    ("zero flag", _variant(flashCrash=0)),
    ("one flag", _variant(limitUp=1)),
    ("empty text flag", _variant(limitDown="")),
    ("false text flag", _variant(flashCrash="false")),
    ("no text flag", _variant(flashCrash="no")),
    ("empty array flag", _variant(flashCrash=[])),
    ("empty object flag", _variant(flashCrash={})),
    ("list flag", _variant(flashCrash=[0])),
    ("null session", _variant(session=None)),
    ("spaced session", _variant(session=" main")),
    ("offset time", _variant(timestamp="2024-01-15T11:00:00.250+01:00")),
    ("micro time", _variant(timestamp="2024-01-15T10:00:00.250999Z")),
    ("no zone time", _variant(timestamp="2024-01-15T10:00:00.250")),
    ("whole second", _variant(timestamp="2024-01-15T10:00:00Z")),
    ("bad time", _variant(timestamp="n/a")),
    ("numeric time", _variant(timestamp=1705312800250)),
    ("numeric id", _variant(contractId=7)),
    ("missing price", _variant(price=KeyError)),
    ("missing session", _variant(session=KeyError)),
    ("extra keys", _variant(src="gw-0", comment="żółć " * 50)),
    ("repeated extra key", _variant(src="gw-0").replace('"src"', '"src": "gw-1", "src"')),
    ("repeated price", _variant().replace('"price"', '"price": "n/a", "price"')),
    ("truncated", _variant()[:40]),
    ("array", "[1, 2]"),
    ("string", '"tick"'),
    ("heartbeat", '{"type": "heartbeat"}'),
    ("null value", None),
    ("nan token", _variant().replace("210.25", "NaN")),
    ("infinite lots", _variant().replace('"volumeLots": 12', '"volumeLots": 1e999')),
]


@pytest.fixture(scope="module")
def case_frame(spark):
    rows = [(i, 0, f"k{i}", v, None) for i, (_, v) in enumerate(CASES)]
    rows.append((0, 0, "k0", CASES[0][1], None))  # a re-delivered copy of record 0
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_cases_follow_rules(case_frame):
    got = {r["offset"]: r.asDict() for r in decode_ticks(case_frame).collect()}
    for i, (name, value) in enumerate(CASES):
        want = model.decode_tick(value)
        if want is None:
            assert i not in got, name
        else:
            g = got[i]
            for k, v in want.items():
                assert g[k] == v, (name, k, g[k], v)


def test_expected_values(case_frame):
    got = {r["offset"]: r for r in decode_ticks(case_frame).collect()}
    names = {name: i for i, (name, _) in enumerate(CASES)}
    assert got[names["offset time"]]["ts_ms"] == 1705312800250
    assert got[names["micro time"]]["ts_ms"] == 1705312800250
    assert got[names["fractional lots"]]["volume_lots"] == 3
    assert names["fractional lot text"] not in got
    assert got[names["false text flag"]]["flash_crash"] is True
    assert got[names["null flag"]]["flash_crash"] is False
    assert got[names["null session"]]["session"] == "None"
    assert names["numeric time"] not in got
    assert got[names["repeated extra key"]]["price"] == got[names["repeated price"]]["price"] == 210.25


def test_quarantine_complements_ticks(case_frame):
    good = {r["offset"] for r in decode_ticks(case_frame).collect()}
    bad = [r["offset"] for r in quarantine(case_frame).collect()]
    assert len(bad) == len(set(bad))
    assert good.isdisjoint(bad)
    assert good | set(bad) == set(range(len(CASES)))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_whole_feed_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    table = pq.read_table(f"{data_dir}/tick_feed.parquet", columns=["partition", "offset", "value"])
    want = {}
    for p, o, v in zip(*(table.column(c).to_pylist() for c in ("partition", "offset", "value"))):
        t = model.decode_tick(v)
        if t is not None:
            want[(p, o)] = t
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in decode_ticks(read_tick_feed(spark, data_dir)).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for k, v in w.items():
            assert g[k] == v, (key, k, g[k], v)


def test_json_fields_keep_their_exact_value(spark):
    """The texts and numbers are made up for this test."""
    texts = ["a", "", 'q"x', "a\\b", "tab\there", "żółć 😀", " "]
    numbers = ["1676.50", "1e3", "0.12345678901234567", "9223372036854775807", "-0.0", "4.9e-324"]
    docs = [json.dumps({"x": t}) for t in texts] + [f'{{"x":{n}}}' for n in numbers]
    rows = spark.createDataFrame([(d,) for d in docs], "value string")
    x = J.Field("x")
    got = {r[0]: r[1:] for r in J.extract_fields(rows, "value", ["x"], ["value"]).select(
        "value", J.text_value(x), J.double_value(x), J.long_value(x)).collect()}
    assert [got[d][0] for d in docs[:len(texts)]] == texts
    assert [got[d][1] for d in docs[len(texts):]] == [float(n) for n in numbers]
    assert got[docs[len(texts) + 3]][2] == 9223372036854775807


def test_usual_ticks_are_read_in_one_pass_and_others_by_the_rules(spark):
    usual = _variant(contractId='C"0')
    # Made up for the test: a key given twice, text where a number should be, a label that is none.
    others = [_variant()[:-1] + ', "price": "n/a"}', _variant(spread="0.5"), _variant(session=5), _variant()[:-1]]
    rows = spark.createDataFrame(list(enumerate([usual, *others])), "i int, value string")
    read = J.read_plain(rows, "value", TICK_TYPES, ["i"]).orderBy("i").collect()
    assert read[0]["_plain"]["contractId"] == 'C"0' and read[0]["value"] is None
    assert [(r["_plain"], r["value"]) for r in read[1:]] == [(None, text) for text in others]
    feed = rows.selectExpr("bigint(i) offset", "0 partition", "'k' key", "value", "timestamp_seconds(0) timestamp")
    assert {r["offset"]: r["session"] for r in decode_ticks(feed).collect()} == {0: "OPEN", 2: "OPEN", 3: "5"}
