"""Checkpointed execution of corpus job stages, so an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from kickcast.llm.corpus import read_table, write_and_reload
from kickcast.sources import filesystem

# A stage name and a transform that takes the session, the current documents and the corpus table directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply ``stages`` to ``documents`` in order, checkpointing each result as Parquet in ``work_dir``.

    Each attempt writes a new table, which is committed only when a marker references it, so nothing is overwritten.
    Stages with a marker are skipped. Raises ``ValueError`` if ``work_dir`` was used for another corpus or other stages.
    """
    docs = read_table(spark, data_dir, "documents")
    for stage_number, (name, transform) in enumerate(stages, 1):
        marker_path = f"{work_dir}/stage-{stage_number}.done"
        job_id = f"{name} of {filesystem.qualify_path(spark, data_dir)}"
        if filesystem.exists(spark, marker_path):
            table, _, completed_job_id = filesystem.read_marker(
                spark, marker_path
            ).partition("\n")
            if completed_job_id != job_id:
                raise ValueError(
                    f"stage {stage_number} in {work_dir} was {completed_job_id}, not {job_id}"
                )
            docs = spark.read.parquet(f"{work_dir}/{table}")
        else:
            table = f"{name}-{uuid4().hex}"
            docs = write_and_reload(
                transform(spark, docs, data_dir), f"{work_dir}/{table}"
            )
            filesystem.create_marker(spark, marker_path, f"{table}\n{job_id}")
    return docs
