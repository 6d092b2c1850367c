import runpy
import sys

import pytest


def test_cli_runs_corpus_job_with_options(spark, sample_dir, folder, monkeypatch):
    options = ["--shards", "3", "--output-dir", folder, "--save", f"{folder}/layout"]
    monkeypatch.setattr(
        sys, "argv", ["wayledger.llm", "shard_layout", sample_dir, *options]
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("wayledger.llm", run_name="__main__")
    assert (
        spark.read.parquet(f"{folder}/layout").select("shard").distinct().count() == 3
    )
    assert spark.read.parquet(f"{folder}/slot_maps/version=1").count() == 4096
