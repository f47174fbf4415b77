"""End-to-end CLI tests on synthetic data, from CSV ingestion to reports."""

import pytest

from termlens.catalog import named_queries
from termlens.cli import main
from termlens.sources.stored import StoredTable
from tests.support import make_log_record, rows_of, write_csv_folder, write_tables

SAMPLE_KEY = {"courseid": 10, "userid": 1, "num_week": 6}
SAMPLE_RECORD = make_log_record(
    **SAMPLE_KEY, s_all=4, s_all_avg='"1,5"', depart="07", namer_level=5
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str, exit_code: int = 0) -> str:
        assert main(command.split()) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_csv_to_reports_end_to_end(spark, run, tmp_path):
    files = {
        "a.csv": [SAMPLE_RECORD, SAMPLE_RECORD, make_log_record(s_all_avg="NaN")],
        "b.csv": ["1;2"],
    }
    logs_dir = write_csv_folder(tmp_path / "logs", files)
    snapshots_dir = write_csv_folder(tmp_path / "list", {"1.csv": ["7,Physics"]})
    portal_dir = tmp_path / "portal"
    load_args = f"--logs {logs_dir} --departments {snapshots_dir} --target {portal_dir}"

    assert "not finished" in run(f"resume {load_args} --files-per-step 1 --max-steps 1")
    assert "Physics" in run(f"init {load_args}")
    assert "already holds" in run(f"init {load_args}", exit_code=1)
    assert "malformed" in run(f"rejects --logs {logs_dir} --output {tmp_path}/rejects")
    write_csv_folder(tmp_path / "logs", {"c.csv": [SAMPLE_RECORD]})
    assert "c.csv" in run(f"load-logs --logs {logs_dir} --target {portal_dir}")

    run(f"backfill --target {portal_dir} --strict")
    assert "no numbers" in run(f"normalize --target {portal_dir} --strict", exit_code=1)
    assert "1.5" in run(f"normalize --target {portal_dir}")
    run(f"compact --target {portal_dir}")
    change = SAMPLE_KEY | {
        "change_id": 1,
        "change_kind": "upsert",
        "num_week": 7,
        "s_all_avg": "2,5",
    }
    feed_dir = write_tables(tmp_path / "feed", log_corrections=[change])
    run(f"merge --feed {feed_dir}/log_corrections.parquet --target {portal_dir}")
    write_csv_folder(tmp_path / "logs", {"d.csv": [make_log_record(s_all_avg='"3,5"')]})
    run(f"load-logs --logs {logs_dir} --target {portal_dir}")
    write_csv_folder(tmp_path / "list", {"2.csv": ["7,Astronomy"]})
    run(f"reload-departments --departments {snapshots_dir} --target {portal_dir}")

    assert "Astronomy" in run(f"query top_department_excellent --data {portal_dir}")
    run(f"semester --data {portal_dir} --output {tmp_path}/reports")
    assert rows_of(
        StoredTable(spark, f"{tmp_path}/reports/average_activity").read()
    ) == [(2.5,)]
    (tmp_path / "rows.sql").write_text(
        "SELECT count(*) * 1111 FROM enriched_user_logs;"
    )
    assert "3333" in run(f"sql {tmp_path}/rows.sql --data {portal_dir}")
    run(f"sql {tmp_path}/rows.sql --data {portal_dir} --output {tmp_path}/saved")
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/saved/run-000001/statement-000001")
    ) == [(3333,)]
    assert "Astronomy" in run(
        f"publish --data {portal_dir} --target {tmp_path}/published"
    )
    restate_args = f"--logs {logs_dir} --departments {snapshots_dir} --feed {feed_dir}/log_corrections.parquet"
    assert "most_active_student" in run(
        f"restate --data {portal_dir} {restate_args} --output {tmp_path}/anew"
    )
    assert "A feed is" in run(
        f"stream department-activity --data {portal_dir} --target x", exit_code=1
    )
    assert "user_logs/000001-added-step1" in run(f"obsolete --target {portal_dir}")


def test_event_jobs_produce_output(spark, run, tmp_path, odd_data):
    run(f"export --data {odd_data} --output {tmp_path}/export --weeks 10 12")
    assert list((tmp_path / "export").glob("*.csv"))
    feed_path = f"{odd_data}/portal_events.parquet"
    assert "students" in run(
        f"summarise --feed {feed_path} --target {tmp_path}/summary --batch all"
    )
    assert "alert_at" in run(
        f"stream alerts --data {odd_data} --target {tmp_path}/alerts"
    )
    output = run(
        f"stream department-activity --data {odd_data} --target {tmp_path}/activity"
    )
    assert "avg_events" in output
    run(f"query weekly_rollup --data {odd_data} --output {tmp_path}/rollup")
    assert not spark.read.parquet(f"{tmp_path}/rollup").isEmpty()


@pytest.mark.parametrize("kind", ["grade", "risk", "activity"])
def test_model_trained_on_one_term_scores_another(
    spark, run, tmp_path, data_root, odd_data, kind
):
    run(f"train {kind} --data {odd_data} --model {tmp_path}/model")
    run(f"train {kind} --data {data_root}/sf0.001 --model {tmp_path}/model")
    run(
        f"score {kind} --data {odd_data} --model {tmp_path}/model --output {tmp_path}/scores"
    )
    scores = [row[-1] for row in spark.read.parquet(f"{tmp_path}/scores").collect()]
    assert scores and all(score >= 0 for score in scores)


def test_saved_model_scores_current_term(run, tmp_path, odd_data):
    score_command = (
        f"score-live --data {odd_data} --model {tmp_path}/model --target {tmp_path}"
    )
    assert "no model" in run(score_command, exit_code=1)
    run(f"train risk --data {odd_data} --model {tmp_path}/model")
    assert "early_events" in run(score_command)


def test_week_range_queries_use_stored_sketches(run, tmp_path):
    rows = [(1, 6), (1, 7), (2, 7), (3, 8)]
    logs = [
        {"userid": user, "num_week": week, "s_all": 1, "depart": "7"}
        for user, week in rows
    ]
    data_dir = write_tables(tmp_path / "data", user_logs=logs, departments=[{"id": 7}])
    assert "|7  |3 " in run(f"active-students --data {data_dir} --target {tmp_path}")
    assert "|7  |2 " in run(f"active-students --target {tmp_path} --weeks 6 7")


def test_errors_print_message_and_exit_nonzero(run, tmp_path, odd_data):
    assert "has no table user_logs" in run(
        f"query department_count --data {tmp_path}", exit_code=1
    )
    assert "absent.sql" in run(f"sql absent.sql --data {odd_data}", exit_code=1)
    command = f"import-table user_logs --url jdbc:unknown:x --target {tmp_path}"
    assert "cannot read table user_logs" in run(command, exit_code=1)


def test_lists_every_query_with_description(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == list(named_queries())
