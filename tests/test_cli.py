import pytest

from markledger import model
from markledger.cli import main
from markledger.jobs import discover_jobs
from tests.builders import table


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(discover_jobs())


def test_run_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--input", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_csv_batch_load_and_streaming_end_to_end(spark, tmp_path, capsys):
    # The course and its learners are synthetic test data.
    csv_rows_by_feed = {
        model.STAGED_MODULES: "WLD,Welding,Metal,",
        model.STAGED_LEARNERS: 'L1,"Oak, Ann",\nL2,Bo Elm,',
        model.STAGED_ASSESSMENTS: "WLD,Seams,2025-01-31,100,50,",
        model.STAGED_RESULTS: "Seams,L1,72.5,",
    }
    for feed, rows in csv_rows_by_feed.items():
        batch_dir = tmp_path / "input" / f"{feed.name}.csv" / "batch_no=1"
        batch_dir.mkdir(parents=True)
        (batch_dir / "rows.csv").write_text(
            f"{','.join(feed.field_names)},entered_at\n{rows}\n"
        )

    def run_cli(command: str) -> str:
        main([arg.format(tmp_path) for arg in command.split()])
        return capsys.readouterr().out

    load_command = (
        "load --input {}/input --namespace welders --location {}/db --output {}/reports"
    )
    assert "72.500000" in run_cli(load_command) and "72.500000" in run_cli(
        f"{load_command} --rerun"
    )
    assert len(list(tmp_path.glob("reports/*/*/_SUCCESS"))) == 4

    late_results_df = table(spark, model.STAGED_RESULTS, [("Seams", "L2", "41", 2)])
    late_results_df.write.parquet(
        str(tmp_path / "inbox" / "staged_results" / "february")
    )
    assert "41.00" in run_cli(
        "watch load_results --input {}/db --inbox {}/inbox --state {}/stream"
    )
    assert "Bo Elm" in run_cli("run learner_kpis --input {}/db")

    assert "files_before=2, files_after=1" in run_cli("upkeep compact --input {}/db")
    assert (
        run_cli("superseded --input {}/db --reports {}/reports").count(
            "edition-00000000"
        )
        == 4
    )

    with pytest.raises(FileNotFoundError, match="not the folder of a database"):
        run_cli("watch load_results --input {}/input --inbox {}/inbox --state {}/other")
