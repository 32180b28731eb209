import os

from hoopcast.__main__ import JOBS, main


def test_list_and_run(spark, sf001, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "create_training_data" in listed and len(listed) == len(JOBS)
    out = os.path.join(scratch, "days")
    assert main(["game_days", sf001, out, "--param", "gender=W"]) == 0
    assert spark.read.parquet(out).count() > 0
