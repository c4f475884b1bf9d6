"""The corpus pipeline's runs: stages in turn, and going on after a stop."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geotone.session import new_run_dir


def test_a_stopped_run_goes_on_after_its_last_whole_stage(spark, data_root, monkeypatch):
    ran, broken = [], [True]

    def stage(number):
        def work(spark, docs, tables):
            ran.append(number)
            if number == 2 and broken:
                raise RuntimeError("stopped")
            return docs.withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit(str(number))))
        return str(number), work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n) for n in range(4)])
    folder = new_run_dir(spark, "test-pipeline")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, f"{data_root}/sf0.001", folder)
    broken.clear()
    docs = corpus_pipeline.run(spark, f"{data_root}/sf0.001", folder)
    assert ran == [0, 1, 2, 2, 3] and docs.where("text not like '%0123'").isEmpty() and not docs.isEmpty()
