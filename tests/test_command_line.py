"""End-to-end tests for the CLI entry points, from CSV ingestion to reports and scores."""

import json
from pathlib import Path

import pytest

from offblock.cli import COMMANDS, build_parser, main
from offblock.cli.catalog import REPORTS
from offblock.errors import MissingColumnError
from offblock.model import scoring, training, versions
from offblock.plans import queries, rebuild
from offblock.sources.feeds import WEATHER, write_csv
from offblock.sources.tables import Store
from offblock.staging import expected_sql as staged
from offblock.staging.schema import STG_WEATHER
from offblock.streaming.schema import LIVE_WEATHER
from offblock.warehouse import expected_sql as warehouse
from offblock.warehouse.marts import HISTORY_DELAY_MART
from offblock.warehouse.schema import FACT_FLIGHTS
from tests.support import assert_same_table, data_dir, make_raw_feed_df, run_sql, values

FLIGHT_HEADER = (
    "FlightDate,Airline,Tail_Number,Dep_Airport,Arr_Airport,DepTime_label,Dep_Delay\n"
)
# A fictional airline whose flights are delayed whenever it rains.
FLIGHT_LINES = [
    f"2023-03-0{1 + n % 2},Test Air,T{n},AAA,BBB,Night,{n % 2 * 30}\n"
    for n in range(60)
]
FEED_FILES = {
    "flights": FLIGHT_HEADER + "".join(FLIGHT_LINES),
    "cancellations": "FlightDate,Airline,Dep_Airport,Tail_Number,Cancelled\n"
    "2023-03-01,Test Air,AAA,T0,1\n",
    "weather": "time,tavg,prcp,wspd,airport_id\n2023-03-01,5,0,9,AAA\n2023-03-02,5,30,9,AAA\n",
    "airports": "IATA_CODE,AIRPORT\nAAA,Aton\nBBB,Beton\n",
}


def write_feeds(folder: Path) -> dict[str, str]:
    for name, content in FEED_FILES.items():
        (folder / f"{name}.csv").write_text(content)
    return {name: str(folder / f"{name}.csv") for name in FEED_FILES}


@pytest.fixture(scope="module")
def run(spark):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([command, *flags], spark)

    return run_command


@pytest.fixture(scope="module")
def built(run, tmp_path_factory):
    root = tmp_path_factory.mktemp("built")
    assert run("rebuild", **write_feeds(root), output=root) == 0
    return root


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"usage: offblock {command}" in capsys.readouterr().out


def test_rebuild_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted_error(*_):
        raise InterruptedError

    sources = write_feeds(tmp_path)
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "enrich_flights", raise_interrupted_error)
        rebuild.Rebuild(spark, sources, output_dir).run()
    resumed_job = rebuild.Rebuild(spark, sources, output_dir)
    assert resumed_job.run() == ["enrich", "warehouse", "marts", "quality"]
    assert resumed_job.run() == []
    assert resumed_job.warehouse.read(FACT_FLIGHTS).count() == 60

    Path(sources["weather"]).write_text("station,dt\nAAA,2023-03-01\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rebuild, "ingest_cancellations", raise_interrupted_error)
        rebuild.Rebuild(spark, sources, output_dir).run()
    assert resumed_job.staging.read(STG_WEATHER).count() == 1


def test_rebuild_validates_all_inputs_before_writing(spark, tmp_path):
    sources = write_feeds(tmp_path)
    Path(sources["airports"]).write_text("name\nAton\n")
    with pytest.raises(MissingColumnError, match="airport_id"):
        rebuild.Rebuild(spark, sources, tmp_path / "out").run()
    assert not (tmp_path / "out").exists()


def test_missing_input_reports_error_without_traceback(run, tmp_path, capsys):
    assert run("enrich", staging=tmp_path) == 2
    assert "stg_flights_flagged has not been written" in capsys.readouterr().err


@pytest.mark.parametrize("report", REPORTS)
def test_every_report_runs_on_loaded_warehouse(run, built, report):
    assert run("show", report=report, warehouse=built / "warehouse") == 0


def test_filtered_report_can_be_saved(run, built, tmp_path):
    options = {
        "report": "delay-overview",
        "warehouse": built / "warehouse",
        "start": "2023-03-02",
    }
    assert (
        run("show", **options, airport="AAA", save=tmp_path / "out", save_format="json")
        == 0
    )
    [report_file] = (tmp_path / "out").glob("*.json")
    assert json.loads(report_file.read_text())["avg_dep_delay"] == 30
    assert run("show", **options, sort_by="cxl_rate") == 2


def test_quality_checks_set_exit_code(run, built, capsys):
    assert run("audit-warehouse", warehouse=built / "warehouse") == 0
    assert run("check-staging", staging=built / "staging") == 1
    assert "delay_carrier" in capsys.readouterr().out


def test_standalone_jobs_write_expected_tables(run, built, tmp_path):
    staging_dir = built / "staging"
    warehouse_dir = built / "warehouse"
    assert run("ingest-airports", source=built / "airports.csv", staging=tmp_path) == 0
    assert run("build-marts", staging=staging_dir, marts=tmp_path) == 0
    assert run("list-rejects", staging=staging_dir, output=tmp_path) == 0
    assert run("sample-flights", warehouse=warehouse_dir, marts=tmp_path) == 0
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "fact_cancellations_daily",
        "fact_delays_daily",
        "flight_sample",
        "rejected_flights",
        "stg_airports",
    ]


def test_single_stage_runs_with_ingest_options(spark, run, tmp_path):
    options = {
        **write_feeds(tmp_path),
        "headers": tmp_path / "names",
        "date_format": "M/d/yyyy",
    }
    (tmp_path / "names").write_text(json.dumps({"weather": {"weather_date": ["when"]}}))
    Path(options["weather"]).write_text("station,when\nAAA,3/1/2023\n")
    assert run("rebuild", **options, output=tmp_path, stage="weather") == 0
    assert Store(spark, tmp_path / "staging").read(STG_WEATHER).count() == 1
    assert [table.name for table in (tmp_path / "staging").iterdir()] == ["stg_weather"]


def test_anomalous_days_are_counted(run, built, capsys):
    assert (
        run(
            "detect-anomalies", warehouse=built / "warehouse", min_days=2, threshold=0.5
        )
        == 0
    )
    assert "1 anomalous days" in capsys.readouterr().out


def test_trained_model_scores_staged_flights(spark, run, built, tmp_path, capsys):
    assert (
        run("train-model", warehouse=built / "warehouse", model=tmp_path, limit=50) == 0
    )
    assert (
        run("score-flights", staging=built / "staging", model=tmp_path, output=tmp_path)
        == 0
    )
    store = Store(spark, tmp_path)
    summary_df = versions.get_active_version(store).read(training.VALIDATION_SUMMARY)
    assert values(summary_df, "n_train", "n_validation", "roc_auc") == [(40, 10, 1)]
    assert (
        store.read(scoring.FLIGHT_SCORES).filter("round(probability) = label").count()
        == 60
    )

    request = {
        "model": tmp_path,
        "airline": "Test Air",
        "slot": "Night",
        "tavg": 5,
        "wspd": 9,
    }
    assert run("predict", **request, airport="aaa", prcp=30) == 0
    assert float(capsys.readouterr().out.split()[-1].rstrip("%")) > 80
    assert run("predict", **request, airport=" ", prcp="nan") == 2
    assert "Missing inputs: airport_id, prcp" in capsys.readouterr().err


def test_incremental_load_preserves_warehouse_integrity(spark, run, built, tmp_path):
    incremental_files = {
        "flights": FLIGHT_HEADER + "2023-03-05,New Air,T1,BBB,AAA,Night,3\n",
        "weather": "station,when,tavg\nBBB,2023-03-05,1\nBBB,2023-03-09,1\n",
        "notices": "FlightDate,Airline,Dep_Airport,Tail_Number\n2023-03-01,Test Air,AAA,T0\n",
        "headers": json.dumps({"weather": {"weather_date": ["when"]}}),
    }
    for name, content in incremental_files.items():
        (tmp_path / name).write_text(content)
    flights_path, weather_path, notices_path, headers_path = (
        tmp_path / name for name in incremental_files
    )
    tables_dir = tmp_path / "tables"
    assert run("load-warehouse", staging=built / "staging", warehouse=tables_dir) == 0
    assert run("build-history-marts", warehouse=tables_dir, marts=tables_dir) == 0
    assert run("ingest-flights", source=flights_path, staging=tables_dir) == 0
    assert run("ingest-cancellations", source=notices_path, staging=tables_dir) == 0
    assert (
        run(
            "ingest-weather",
            source=weather_path,
            staging=tables_dir,
            headers=headers_path,
        )
        == 0
    )
    assert (
        run("merge-flights", staging=tables_dir, warehouse=tables_dir, marts=tables_dir)
        == 0
    )
    assert run("upsert-weather", staging=tables_dir, warehouse=tables_dir) == 0
    assert run("relink-weather", warehouse=tables_dir) == 0
    assert run("apply-notices", source=notices_path, warehouse=tables_dir) == 0

    assert run("audit-warehouse", warehouse=tables_dir) == 0
    store = Store(spark, tables_dir)
    totals_df = store.read(FACT_FLIGHTS).selectExpr(
        "count(weather_id)", "count_if(cancelled)"
    )
    assert totals_df.first() == (61, 0)
    assert values(store.read(HISTORY_DELAY_MART).filter("is_restated"), "date_id") == [
        (20230305,)
    ]


def test_csv_files_can_be_streamed(spark, run, tmp_path):
    options = {"table": "weather", "source": tmp_path / "landing", "output": tmp_path}
    assert run("stream", **options) == 2
    write_csv(
        make_raw_feed_df(spark, WEATHER, [{"prcp": "1.5\n"}] * 2),
        str(tmp_path / "landing"),
    )
    assert run("stream", **options, file_format="csv") == 0
    assert values(Store(spark, tmp_path).read(LIVE_WEATHER), "prcp") == [(3,)]
    (tmp_path / "landing/raw.csv").write_text(
        "time,tavg,rain,airport_id\n2023-03-01,5,4,aaa\n"
    )
    assert run("stream", **options, file_format="csv") == 0
    assert values(Store(spark, tmp_path).read(LIVE_WEATHER), "tavg", "prcp") == [(5, 7)]


@pytest.mark.dataset
def test_builtin_queries_can_be_listed_and_run(run, capsys):
    assert run("list-queries") == 0
    assert "reports.delay_overview: Mean departure delay" in capsys.readouterr().out
    assert run("query", name="reports.delay_overview", data=data_dir("sf0.001")) == 0
    assert "avg_dep_delay" in capsys.readouterr().out


@pytest.mark.dataset
def test_rebuild_from_csv_matches_reference_sql(spark):
    folder = data_dir("sf0.001")
    rebuild_job = queries.rebuild_from_csv(spark, folder)
    tables = {
        "stg_flights": (rebuild_job.staging, staged.STAGED_FLIGHTS),
        "stg_flights_flagged": (rebuild_job.staging, staged.FLAGGED_FLIGHTS),
        "stg_airports": (rebuild_job.staging, staged.STAGED_AIRPORTS),
        "stg_weather": (rebuild_job.staging, staged.STAGED_WEATHER),
        "stg_flights_enriched": (rebuild_job.staging, staged.ENRICHED_FLIGHTS),
        "fact_delays_daily": (rebuild_job.marts, warehouse.DAILY_DELAY_MART),
        "fact_cancellations_daily": (
            rebuild_job.marts,
            warehouse.DAILY_CANCELLATION_MART,
        ),
        "dim_date": (rebuild_job.warehouse, warehouse.DATE_DIMENSION),
        "dim_airport": (rebuild_job.warehouse, warehouse.AIRPORT_DIMENSION),
        "dim_airline": (rebuild_job.warehouse, warehouse.AIRLINE_DIMENSION),
        "dim_weather": (rebuild_job.warehouse, warehouse.WEATHER_DIMENSION),
        "fact_flights": (rebuild_job.warehouse, warehouse.FLIGHT_FACTS),
    }
    row_counts = dict(rebuild_job.row_counts().collect())
    assert row_counts.keys() == tables.keys()
    for name, (store, sql) in tables.items():
        expected = run_sql(sql, folder)
        actual_df = spark.read.parquet((store.root / name).path).select(
            expected.column_names
        )
        assert_same_table(actual_df.toArrow(), expected)
        assert row_counts[name] == len(expected)
