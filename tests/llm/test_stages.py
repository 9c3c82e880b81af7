"""Test resuming a multi-stage run after a crash."""

import pytest
from pyspark.sql import functions as F

from kickcast.llm.stages import run_stages
from tests.llm.texts import table
from tests.support import SimulatedCrash, column, crash_before_commit


def test_resume_reruns_only_uncommitted_stages(spark, tmp_path):
    data_dir = str(tmp_path / "corpus")
    work_dir = str(tmp_path / "work")
    started_stages = []
    table(spark, [(1, "x"), (2, "y")]).write.parquet(f"{data_dir}/documents.parquet")

    def make_suffix_stage(suffix):
        def append_suffix(session, docs, input_dir):
            started_stages.append(suffix)
            return docs.withColumn("text", F.concat("text", F.lit(suffix)))

        return suffix, append_suffix

    stages = [make_suffix_stage(suffix) for suffix in "abc"]
    with crash_before_commit(after=1), pytest.raises(SimulatedCrash):
        run_stages(spark, stages, data_dir, work_dir)
    for _ in range(2):
        assert column(run_stages(spark, stages, data_dir, work_dir), "text") == [
            "xabc",
            "yabc",
        ]
    assert started_stages == ["a", "b", "b", "c"]
    with pytest.raises(ValueError, match="stage 2"):
        run_stages(spark, stages[::2], data_dir, work_dir)
