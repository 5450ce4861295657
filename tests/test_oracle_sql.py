import math
from datetime import timezone

import duckdb
import pytest

from ticksmith.operators import contracts as C
from ticksmith.operators import stored_report as SR
from ticksmith.plans import batch

CASES = [
    ("cross_day_rollup", SR.CROSS_DAY_ROLLUP_SQL, batch.cross_day_rollup_job),
    ("digest_buckets", SR.DIGEST_BUCKETS_SQL, batch.digest_buckets_job),
    ("sketch_merge_groups", SR.SKETCH_MERGE_GROUPS_SQL, batch.sketch_merge_groups_job),
    ("multi_day_median", SR.MULTI_DAY_MEDIAN_SQL, batch.multi_day_median_job),
    ("contract_changes_decoded", C.CONTRACT_CHANGES_DECODED_SQL, batch.contract_changes_decoded_job),
    ("contracts_current", C.CONTRACTS_CURRENT_SQL, batch.contracts_current_job),
]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            v = round(v, 9)
        elif hasattr(v, "tzinfo") and v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, job):
    data_dir = request.getfixturevalue(which)
    con = duckdb.connect()
    for table in ("report_store", "contract_feed"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    want = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(tuple(r)) for r in job(spark, data_dir).collect()), key=repr)
    assert got == want
