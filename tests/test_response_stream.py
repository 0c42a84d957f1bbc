"""Responses loaded as they arrive: each once, with the same rows as one load of all."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from queuelens import schema as S
from queuelens.plans.responses_load import plan_response_load
from queuelens.sources.kpi_table import KpiTable
from queuelens.sources.tables import Dataset
from queuelens.streaming import response_load
from queuelens.streaming.response_load import handled_responses, loaded_rows, start_response_load
from queuelens.util import fresh_dir
from tests.compare import diff_results, spark_rows


def test_arriving_responses_load_once(spark, odd, tmp_path, monkeypatch):
    ds, state, src = Dataset(spark, odd), str(tmp_path / "state"), tmp_path / "arrivals"
    src.mkdir()
    table = KpiTable(str(tmp_path / "kpis"), (ds.kpi_table_path(),))
    columns = [*S.KPI_ROW_COLUMNS, "response_id"]
    expected, status = plan_response_load(ds.query_responses(), KpiTable(fresh_dir(spark, "test-kpis"), table.seed_paths), ds.queues(), "America/Lima")

    def run():
        query = start_response_load(spark, str(src), ds.queues(), table, "America/Lima", state)
        query.awaitTermination()

    ordered = f"SELECT *, ntile(3) OVER (ORDER BY received_at, response_id) AS part FROM read_parquet('{odd}/query_responses.parquet')"
    for part in (1, 2, 3):
        duckdb.sql(f"COPY (SELECT * EXCLUDE part FROM ({ordered}) WHERE part = {part}) TO '{src}/{part}.parquet'")
        if part == 2:  # stopped when the rows are stored and the responses are not on record
            with monkeypatch.context() as m:
                m.setattr(response_load, "append_per_queue", _stop_after(response_load.append_per_queue))
                with pytest.raises(Exception, match="stopped for the test"):
                    run()
        run()
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{odd}/query_responses.parquet')) TO '{src}/again.parquet'")
    decoded = []
    monkeypatch.setattr(response_load, "plan_response_load", lambda *a: decoded.append(a))
    run()  # every response comes a second time
    assert not decoded

    _, got = spark_rows(loaded_rows(spark, state), columns)
    problem = diff_results(got, spark_rows(expected, columns)[1])
    assert problem is None and got, problem
    appended = table.read_appended(spark)
    assert appended.count() == len(got) and appended.where(F.col("loaded_at").isNull()).count() == 0
    fields = ["response_id", "status", "reason", "rows_read", "inserted", "skipped"]
    problem = diff_results(spark_rows(handled_responses(spark, state), fields)[1], spark_rows(status, fields)[1])
    assert problem is None, problem


def _stop_after(work):
    def run(*arguments):
        work(*arguments)
        raise RuntimeError("stopped for the test")

    return run
