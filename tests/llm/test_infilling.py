import hashlib
import random
import re

import pyarrow as pa
import pytest

from ticksmith.llm import infilling


def plain(key, text, rate=100, spm_rate=50):
    """Form, output and part sizes of one text by the definition."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    draw = random.Random(4)
    made = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é𝒳\nß\n\n<", "<P\n>\n<S", "has <M> in it\nx", "<<\nP>\r\n", "\0\n\0"]
    return made + ["".join(draw.choice(["é", "𝒳", "<", "P>", "x", "\n"]) for _ in range(draw.randrange(1, 60))) for _ in range(300)]


@pytest.mark.parametrize("rate", [100, 60])
def test_outputs_equal_a_plain_cut_and_restore_the_text(spark, rate):
    rows = list(enumerate(texts())) + [(None, "no\nkey"), (3, "\n\n\n")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, restored string").drop("restored")
    made = infilling.transform(docs, rate=rate)
    found = infilling.restore(made, "infilling.output", "infilling.form").collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r["infilling"]) == plain(r["doc_id"], r["text"], rate) and r["restored"] == (r["text"] or "")
    assert {r["infilling"]["form"] for r in found} == {"plain", "psm", "spm"}


def test_long_texts_and_batches_move_slice_by_slice(monkeypatch):
    monkeypatch.setattr(infilling, "PIECE_BYTES", 7)
    batch = pa.array(texts())[3:]
    digests = [hashlib.sha256(f"7:{k}".encode()).hexdigest() for k in range(len(batch))]
    draws = [infilling.np.array([int(d[i:i + 8], 16) for d in digests]) for i in (0, 8, 16, 24)]
    made = infilling.arrange(batch, draws, 100, 50)
    assert [tuple(r.values()) for r in made.to_pylist()] == [plain(k, t) for k, t in enumerate(batch.to_pylist())]
    assert infilling.rebuild(made.field("output"), made.field("form")).to_pylist() == [t or "" for t in batch.to_pylist()]


def test_empty_table(spark):
    assert infilling.transform(spark.createDataFrame([], "doc_id long, text string")).collect() == []
