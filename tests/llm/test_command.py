import subprocess
import sys

import pytest
from pyspark import cloudpickle

from staycast.llm import __main__ as command
from staycast.llm.near_duplicates import SimilarityConfig
from staycast.llm.secret_ledger import read_ledger
from staycast.sources.store import read_published
from tests.llm.corpus import write_documents


def test_job_publishes_result_and_persists_ledger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    # The password is a dummy test value.
    data_dir = write_documents(
        spark, tmp_path, [(1, "password=madeup"), (2, "nothing")]
    )
    args = [
        "--data",
        data_dir,
        "--output",
        f"{tmp_path}/out",
        "--ledger",
        f"{tmp_path}/ledger",
    ]
    command.main(["secret_scan", *args])
    result_df = read_published(spark, f"{tmp_path}/out", "secret_scan").select(
        "doc_id", "spans"
    )
    assert sorted(result_df.collect()) == [(1, "assign:0:15"), (2, "")]
    assert read_ledger(spark, f"{tmp_path}/ledger").count() == 2


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        command.main(["--help"])
    assert "near_dedup" in capsys.readouterr().out


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['staycast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(SimilarityConfig()),
        check=True,
    )
