"""Physical plans: the properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadlens.operators.rules import enrich
from roadlens.plans import container_jobs, passage_jobs
from roadlens.sources.tables import read_passages
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_rules_are_one_shuffle_free_stage(spark, small):
    text = plan_text(enrich(read_passages(spark, small)))
    assert "Exchange" not in text and "Sort" not in text


def test_summary_scan_is_pruned_and_filtered(spark, small):
    text = plan_text(passage_jobs.traffic_summary_from_passages(spark, small))
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "weight_tons" not in read_schema and "anomaly_detected" not in read_schema
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "LessThan(speed_kmh,300.0)" in pushed and "IsNotNull(timestamp)" in pushed
    # Partial aggregation before each of the two shuffles of the exact distinct count.
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 2 and tree.count("HashAggregate") == 4


def test_newest_files_are_a_partial_top_k(spark, small):
    text = plan_text(container_jobs.recent_files(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text
    scan = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "content" not in scan


def test_snapshot_scan_is_filtered_by_the_chosen_paths(spark, small):
    text = plan_text(container_jobs.violation_snapshot_load(spark, small))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "In(path" in pushed and "Join" not in text


def test_reports_decode_only_their_fields(spark, small):
    text = plan_text(container_jobs.ticket_breakdown(spark, small))
    assert "ticket_type" in text and "seatbelt_worn" not in text


def test_spread_follows_its_argument_or_setting(spark):
    from roadlens.sources.tables import SPREAD_SETTING, spread

    table = spark.range(100).coalesce(1)
    assert spread(table) is table
    assert spread(table, 5).rdd.getNumPartitions() == 5
    spark.conf.set(SPREAD_SETTING, "3")
    try:
        assert spread(table).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(SPREAD_SETTING)

def test_every_job_is_listed_with_a_description():
    from roadlens.__main__ import available_jobs

    jobs = available_jobs()
    assert len(jobs) >= 55 and "backfill_paths" not in jobs
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_command_line_lists_runs_and_writes(spark, small, tmp_path, capsys):
    import json as _json

    from roadlens.__main__ import main
    from roadlens.session import SESSION_DEFAULTS

    # The command line applies the engine's session defaults to the running session; put
    # the test session's own values back afterwards.
    saved = {key: spark.conf.get(key, None) for key in SESSION_DEFAULTS if not key.startswith("spark.ui")}
    try:
        assert main(["--list"]) == 0
        assert "traffic_summary_from_passages" in capsys.readouterr().out
        assert main(["latest_kpis", small, "--show", "1"]) == 0
        assert "window_end" in capsys.readouterr().out
        assert main(["recent_files", small, "--out", str(tmp_path / "rf"), "--format", "json"]) == 0
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    lines = [line for p in (tmp_path / "rf").glob("*.json") for line in p.read_text().splitlines()]
    assert sorted(_json.loads(line)["rank"] for line in lines) == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_sorted_reports_keep_parsed_rows(spark, small):
    text = plan_text(container_jobs.newest_violations(spark, small))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: ") and "partitioning(" in line.lower()]
    assert len(exchanges) == 2 and "rangepartitioning" in exchanges[1] and "REBALANCE" in exchanges[0]
