"""The SQL that writes the report table to a database, checked as text (no database runs in the tests)."""

import pytest

from ticksmith.operators.report import REPORT_COLUMNS
from ticksmith.sinks.report_table import STAGING_TYPES, ParquetReportTable, create_table_sql, upsert_sql


@pytest.mark.parametrize("dialect,q,update", [
    ("mysql", "`", "ON DUPLICATE KEY UPDATE `total_volume_t` = VALUES(`total_volume_t`)"),
    ("postgresql", '"', 'ON CONFLICT ("exchange", "session_f", "day") DO UPDATE SET '
                        '"total_volume_t" = EXCLUDED."total_volume_t"')])
def test_upsert_replaces_all_values_by_key(dialect, q, update):
    sql = upsert_sql(dialect, "report", "report_stage")
    names = ", ".join(f"{q}{c}{q}" for c in REPORT_COLUMNS[:-1])
    assert sql.startswith(f"INSERT INTO report ({names}) SELECT {names} FROM report_stage")
    assert update in sql and sql.endswith(f"{q}updated_at{q} = CURRENT_TIMESTAMP")
    changed = sql.split(update.split(" ")[0] + " " + update.split(" ")[1])[1]
    assert f"{q}day{q} = " not in changed and f"{q}digest_state{q} = " in changed


@pytest.mark.parametrize("dialect,text_type", [("mysql", "`digest_state` MEDIUMTEXT"),
                                               ("postgresql", '"digest_state" TEXT')])
def test_table_has_every_column_and_the_key(dialect, text_type):
    ddl = create_table_sql(dialect, "report")
    assert text_type in ddl and all(c in ddl for c in REPORT_COLUMNS)
    assert "PRIMARY KEY" in ddl


def test_staging_types_are_ones_that_spark_reads(spark):
    parsed = spark.sparkContext._jvm.org.apache.spark.sql.types.StructType.fromDDL(STAGING_TYPES)
    assert list(parsed.fieldNames()) == ["exchange", "session_f"]


def test_broken_first_write_does_not_count_as_a_table(spark, tmp_path):
    from ticksmith.sources import REPORT_SCHEMA
    table = ParquetReportTable(spark, str(tmp_path))
    (tmp_path / "table").mkdir()
    assert not table.exists()
    table.create_from(spark.createDataFrame([], REPORT_SCHEMA))
    assert table.exists()


def test_table_of_many_days_has_a_folder_for_each_year(spark, tmp_path):
    from datetime import date, datetime, timedelta

    from ticksmith.sources import REPORT_SCHEMA

    def rows(days, tonnes):
        return spark.createDataFrame(
            [("ODRA", "MAIN", day, tonnes, 1, 0, 0.0, 0.5, "{}", datetime(2024, 1, 1)) for day in days], REPORT_SCHEMA)

    days = [date(2022, 12, 1) + timedelta(days=i) for i in range(60)]
    table = ParquetReportTable(spark, str(tmp_path))
    table.create_from(rows(days, 1.0))
    new = [date(2022, 12, 31), date(2023, 1, 1), date(2025, 7, 1)]
    for batch in (0, 0, 1):  # a repeated write changes nothing
        table.upsert(rows(new, 2.0), batch)
    got = sorted((r["day"], r["total_volume_t"]) for r in table.read().collect())
    assert got == sorted([(day, 1.0) for day in days if day not in new] + [(day, 2.0) for day in new])
    assert len([p for p in (tmp_path / "table").iterdir() if p.is_dir()]) == 3
    empty = ParquetReportTable(spark, str(tmp_path / "other"))
    empty.create_from(rows([], 1.0))
    empty.upsert(rows(new, 2.0), 0)
    assert empty.read().count() == 3
