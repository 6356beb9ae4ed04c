"""Scoring requests as a stream, switching models when the champion changes.

Each micro-batch of requests is validated and every accepted request gets the model that was
champion when it arrived. Fitted models stay loaded in the process between micro-batches and a
new champion's model is loaded the first time a request needs it, so a promotion takes effect
without restarting the stream. Results are written per micro-batch id, so a replay after a restart
replaces its own rows and no request is scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloop.operators.operations import validate_request_bodies
from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import table_path
from ledgerloop.streaming.runner import read_stream, read_written, run, write_micro_batch

RESULT_COLUMNS = ["request_id", "accepted", "error", "fraud_score", "prediction", "model_version"]


def stream_scoring(spark: SparkSession, tables_dir: str, root: str | None = None,
                   threshold: float = 0.5) -> DataFrame:
    """Every scoring request validated and scored by the model active at its arrival."""
    from ledgerloop.plans.models import score_checked_requests

    root = root or new_run_dir(spark, "stream-scoring")
    path = f"{root}/scored"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate_request_bodies(batch)
        write_micro_batch(score_checked_requests(spark, tables_dir, checked, threshold), path, batch_id)

    run(read_stream(spark, table_path(tables_dir, "predict_requests")), f"{root}/checkpoints/scoring", handle)
    out = read_written(spark, path)
    if out is None:
        return spark.createDataFrame([], "request_id long, accepted boolean, error string, fraud_score double, "
                                         "prediction int, model_version string")
    return out.select(*RESULT_COLUMNS)
