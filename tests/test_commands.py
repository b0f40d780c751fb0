"""End-to-end CLI tests using CSV files on disk. All customer data is synthetic."""

import random
from pathlib import Path

import pytest

from staycast import cli
from staycast.models import experiments
from staycast.plans import ingestion_sql, inputs_sql, study
from staycast.sources.intake import Intake
from staycast.sources.store import Versions, read_published
from tests import tables
from tests.compare import compute_pairwise_auc, run_sql


def _write_csv(path: Path, ids: range, *extra_lines: str) -> str:
    rng = random.Random(ids.start)
    records = [tables.to_csv_record(tables.make_random_customer(rng, n)) for n in ids]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([tables.HEADER, *records, *extra_lines]))
    return str(path)


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def folders(tmp_path):
    _write_csv(tmp_path / "train" / "a.csv", range(400), "1,cut short")
    _write_csv(tmp_path / "train" / "b.csv", range(400, 600))
    _write_csv(tmp_path / "test" / "a.csv", range(600, 750))
    return ["--train", f"{tmp_path}/train", "--test", f"{tmp_path}/test"]


@pytest.mark.slow
def test_interrupted_study_resumes_without_rerunning_stages(spark, folders, tmp_path):
    results = tmp_path / "results"
    command = ["study", *folders, "--results", str(results)]

    def fail_stage(*args):
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(experiments, "forest_baseline", fail_stage)
        cli.main(command)
    assert Versions(spark, f"{results}/summary").latest() is None

    cli.main(command)
    cli.main(command)
    stages = {stage.name: list(stage.glob("version=*")) for stage in results.iterdir()}
    assert (
        stages.pop("models") == []
        and len(list(results.glob("models/*/version=*"))) == 3
    )
    assert all(len(versions) == 1 for versions in stages.values())
    reports = {"confusion_matrix", "metrics"}
    assert {
        name: {t.name for t in v.iterdir() if t.is_dir()}
        for name, (v,) in stages.items()
    } == {
        "load": {"customers"},
        "prepare": {"train", "test"},
        "profile": {"columns", "points", "densities", "correlations"},
        "tree": reports | {"rules"},
        "forest": reports | {"class_counts"},
        "training": reports,
        "all": reports | {"comparison"},
        "balanced": reports | {"comparison", "holdout_roc", "holdout_accuracy"},
        "summary": {"outcomes"},
        "scores": {"scores"},
    }

    summary = read_published(spark, f"{results}/summary", "outcomes").collect()
    assert [(row.train_rows, row.test_rows) for row in summary] == [(600, 150)] * 12
    (bad_row,) = (
        Intake(read_published(spark, f"{results}/load", "customers"))
        .quarantine()
        .collect()
    )
    assert bad_row.file_id.endswith("train/a.csv")
    assert (bad_row.line_no, bad_row.reason, bad_row.line_text) == (
        402,
        "field_count",
        "1,cut short",
    )

    _write_csv(tmp_path / "train" / "c.csv", range(800, 810))
    with pytest.raises(ValueError, match="other files"):
        cli.main(command)


def test_resume_fails_if_input_file_is_overwritten(folders, tmp_path, monkeypatch):
    command = ["study", *folders, "--results", f"{tmp_path}/results"]
    _write_csv(tmp_path / "train" / "sent again.csv", range(800, 850))
    monkeypatch.setattr(study.Study, "_prepare", lambda *args: 1 / 0)
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            cli.main(command)
    _write_csv(tmp_path / "train" / "sent again.csv", range(800, 810))
    with pytest.raises(ValueError, match="files that have changed"):
        cli.main(command)


@pytest.mark.slow
def test_study_and_score_files_without_customer_ids(spark, folders, tmp_path):
    for path in tmp_path.glob("*/*.csv"):
        path.write_text(
            "\n".join(line.partition(",")[2] for line in path.read_text().split("\n"))
        )
    results = f"{tmp_path}/results"
    output = f"{tmp_path}/out"
    cli.main(["study", *folders, "--results", results, "--no-id"])
    summary = read_published(spark, f"{results}/summary", "outcomes").collect()
    assert [(row.train_rows, row.test_rows) for row in summary] == [(600, 150)] * 12

    model_args = ["--model", f"{results}/models/GBT"]
    cli.main(
        [
            "score",
            *model_args,
            "--files",
            f"{tmp_path}/test",
            "--output",
            output,
            "--no-id",
        ]
    )
    scored = read_published(spark, output, "scores")
    expected = read_published(spark, f"{results}/scores", "scores")
    assert expected.count() == 3 * 750
    expected = expected.where("model_name = 'GBT' and split_name = 'test'").select(
        *scored.columns
    )
    assert sorted(scored.collect()) == sorted(expected.collect())


@pytest.mark.parametrize(
    ("command", "train", "test"),
    [
        ("load", ["train"], ["train/a.csv"]),
        ("load", ["*/a.csv"], ["test"]),
        ("load", ["train", "train/b.csv"], ["test"]),
        ("watch", ["train"], ["test/../train"]),
    ],
)
def test_rejects_overlapping_input_paths(folders, tmp_path, command, train, test):
    train, test = ([f"{tmp_path}/{path}" for path in paths] for paths in (train, test))
    with pytest.raises(ValueError, match="named more than once"):
        cli.main(
            [command, "--train", *train, "--test", *test, "--output", f"{tmp_path}/out"]
        )


@pytest.mark.slow
def test_study_identifies_churners(spark, telecom_dir):
    summary = {
        (r.stage, r.model_name): r
        for r in study.churn_study(spark, telecom_dir).collect()
    }
    query = inputs_sql.build_examples_query(
        f"({ingestion_sql.ACCEPTED_RECORDS})", "split_name"
    )
    pdf = run_sql(f"FROM {query}", telecom_dir).to_pandas()
    train, test = (pdf[pdf.split_name == split] for split in ("train", "test"))

    test_set_keys = {
        (s, m) for s in ("all", "balanced", "holdout") for m in ("NB", "RF", "GBT")
    }
    assert set(summary) == test_set_keys | {
        ("tree", "DT"),
        ("forest", "RF"),
        ("training", "NB"),
    }
    assert {(r.train_rows, r.test_rows) for r in summary.values()} == {
        (len(train), len(test))
    }
    for row in map(summary.get, test_set_keys):
        assert (row.tp + row.fn, row.tn + row.fp) == (
            test.label.sum(),
            (1 - test.label).sum(),
        )
        assert row.accuracy == (row.tp + row.tn) / len(test)
        assert row.model_name == "NB" or (
            row.accuracy > 0.8 and row.tp > test.label.sum() / 4
        )


@pytest.mark.slow
def test_study_without_ids_scores_more_records_and_exceeds_min_auc(spark, telecom_dir):
    scores = study.study_without_ids(spark, telecom_dir).toPandas()
    with_id = inputs_sql.build_examples_query(
        f"({ingestion_sql.ACCEPTED_RECORDS})", "file_id, line_no"
    )
    with_id = run_sql(f"FROM {with_id}", telecom_dir).to_pandas()
    for name, min_auc in {"NB": 0.55, "RF": 0.8, "GBT": 0.8}.items():
        model_pdf = scores[scores.model_name == name]
        assert (
            len(model_pdf)
            > len(model_pdf.merge(with_id, validate="one_to_one"))
            == len(with_id)
        )
        test_pdf = model_pdf[model_pdf.split_name == "test"]
        assert compute_pairwise_auc(test_pdf.label, test_pdf.score) > min_auc


def test_study_raises_without_valid_training_records(folders, tmp_path):
    bad_csv = _write_csv(tmp_path / "broken.csv", range(0), "not a record")
    with pytest.raises(ValueError, match="no training record was accepted"):
        cli.main(
            [
                "study",
                "--train",
                bad_csv,
                *folders[2:],
                "--results",
                f"{tmp_path}/results",
            ]
        )


def test_load_prints_accepted_and_quarantined_counts(folders, tmp_path, capsys):
    cli.main(["load", *folders, "--output", f"{tmp_path}/out"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|train|accepted|NULL|600|" in stdout
    assert "|train|quarantine|field_count|1|" in stdout


def test_watch_loads_only_new_files(folders, tmp_path, capsys):
    command = ["watch", *folders, "--output", f"{tmp_path}/out"]
    cli.main(command)
    _write_csv(tmp_path / "test" / "b.csv", range(800, 825))
    capsys.readouterr()
    cli.main(command)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|train|accepted|NULL|600|" in stdout
    assert "|train|quarantine|field_count|1|" in stdout
    assert "|test|accepted|NULL|175|" in stdout


@pytest.mark.parametrize("options", [[], ["--balanced"]])
def test_train_then_score_twice(spark, tiny_dir, tmp_path, options):
    model = f"{tmp_path}/model"
    output = f"{tmp_path}/out"
    cli.main(
        ["train", "--data", tiny_dir, "--classifier", "RF", "--model", model, *options]
    )
    input_csv = _write_csv(tmp_path / "new.csv", range(40))
    for _ in range(2):
        cli.main(["score", "--model", model, "--files", input_csv, "--output", output])
    scores = read_published(spark, output, "scores").collect()
    assert sorted(row.customer_id for row in scores) == list(range(40))


def test_run_publishes_report(spark, tiny_dir, tmp_path):
    cli.main(
        ["run", "class_distribution", "--data", tiny_dir, "--output", str(tmp_path)]
    )
    assert read_published(spark, str(tmp_path), "class_distribution").count() == 4


def test_jobs_are_listed_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"churn_study", "roc_points", "stream_daily_metrics"} < set(descriptions)
    assert "load_lines" not in descriptions
