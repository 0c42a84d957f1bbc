"""Repair and compaction of the KPI table: right rows, untouched readers, nothing left to do the second time."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from queuelens import jobs
from queuelens import schema as S
from queuelens.plans import table_care
from queuelens.plans.loads import run_load
from queuelens.plans.table_care import RowsDiffer, compact_kpi_table, repair_kpi_table
from queuelens.sources.kpi_versions import TableChanged, current_table, files_by_month
from queuelens.sources.tables import Dataset
from queuelens.sql import reference_sql_without_load_time
from queuelens.util import fresh_dir
from tests.compare import diff_results, duckdb_rows, spark_rows


def _rounded(kpis):
    return tuple(round(v, 2) if isinstance(v, float) else v for v in kpis)


def _nulls_first(row):
    return [(v is not None, v) for v in row]


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_repair_equals_plain_model(spark, odd, sf01, name):
    folder = odd if name == "odd" else sf01
    _, recomputed = duckdb_rows(folder, reference_sql_without_load_time()["backfill_from_epoch"])
    fresh = {r[:3]: r[3:] for r in recomputed}
    stored = defaultdict(list)
    for r in duckdb_rows(folder, "SELECT * FROM agent_hour_kpis")[1]:
        stored[r[:3]].append((r[-1], *r[3:-1]))
    expected = []
    for key in fresh.keys() | stored.keys():
        old = sorted(stored.get(key, []), key=_nulls_first)
        same = all(_rounded(r[1:]) == _rounded(fresh.get(key, ())) for r in old)
        action = "added" if not old else "no_source" if key not in fresh else "kept" if same else "corrected"
        expected.append((*key, *(fresh[key] if key in fresh else old[0][1:]), len(old), action))
    assert {r[-1] for r in expected} | {"kept"} == {"added", "no_source", "kept", "corrected"}
    _, got = spark_rows(jobs.repair_kpi_table(spark, folder), [*S.KPI_ROW_COLUMNS, "stored_rows", "action"])
    problem = diff_results(got, expected)
    assert problem is None, problem


def test_second_repair_changes_nothing_and_readers_keep_their_version(spark, odd):
    ds, root = Dataset(spark, odd), fresh_dir(spark, "test-versions")
    recomputed = jobs._backfill_rows(ds, jobs.settings(spark))
    opened = current_table(spark, root, (ds.kpi_table_path(),)).read(spark)
    before = opened.count()
    first = repair_kpi_table(spark, root, recomputed, (ds.kpi_table_path(),))
    table = current_table(spark, root)
    assert opened.count() == before and table.read(spark).count() == first.count()
    marks = {(r.queue, r.hwm_local) for r in table.stored_marks(spark).collect()}
    assert marks == {tuple(r) for r in table.read(spark).groupBy("queue").agg(F.max("hour_local")).collect()}
    again = repair_kpi_table(spark, root, recomputed)
    assert {r.action for r in again.select("action").distinct().collect()} <= {"kept", "no_source"}
    assert again.select(*S.KPI_TABLE_COLUMNS).exceptAll(first.select(*S.KPI_TABLE_COLUMNS)).count() == 0


def test_compaction_merges_only_months_that_grew(spark, odd):
    ds, root, st = Dataset(spark, odd), fresh_dir(spark, "test-versions"), jobs.settings(spark)

    def load(now):
        run_load(spark, ds.interval_stats(), current_table(spark, root), ds.queues(), st.with_now(now))

    def rows():
        return sorted(map(str, current_table(spark, root).read(spark).select(*S.KPI_TABLE_COLUMNS).collect()))

    for day in (20, 21, 22):
        load(datetime(2025, 9, day))
    loaded = rows()
    merged = compact_kpi_table(spark, root).collect()
    assert rows() == loaded and max(r.files_before for r in merged) == 3 and {r.files_after for r in merged} == {1}

    august = {r.folder for r in files_by_month(spark, current_table(spark, root)).where("month(month_local) = 8").collect()}
    load(datetime(2025, 9, 23))
    loaded = rows()
    assert {r.files_after for r in compact_kpi_table(spark, root).collect()} == {1} and rows() == loaded
    assert august <= {r.folder for r in files_by_month(spark, current_table(spark, root)).collect()}
    published = current_table(spark, root)
    compact_kpi_table(spark, root)
    assert current_table(spark, root) == published and rows() == loaded


def test_version_with_missing_rows_is_not_published(spark, odd, monkeypatch):
    ds, root = Dataset(spark, odd), fresh_dir(spark, "test-versions")
    seeds = (ds.kpi_table_path(),)
    write = table_care.write_rows
    table = current_table(spark, root, seeds)
    monkeypatch.setattr(table_care, "write_rows", lambda rows, folder: write(rows.where("received > 3"), folder))
    with pytest.raises(RowsDiffer):
        compact_kpi_table(spark, root, seeds)

    def write_during_a_load(rows, folder):
        write(rows, folder)
        st = jobs.settings(spark)
        run_load(spark, ds.interval_stats(), table, ds.queues(), st.with_now(st.now - timedelta(days=9)))

    monkeypatch.setattr(table_care, "write_rows", write_during_a_load)
    with pytest.raises(TableChanged):
        compact_kpi_table(spark, root, seeds)
    assert current_table(spark, root, seeds) == table


def test_no_table_has_nothing_to_compact(spark):
    assert compact_kpi_table(spark, fresh_dir(spark, "test-versions")).count() == 0
