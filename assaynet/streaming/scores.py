"""Score a stream of incoming measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaynet.model import Classifier
from assaynet.operators.scoring import predict
from assaynet.streaming.launch import start

_SCORES_SCHEMA = "message_id bigint, sample_id bigint, score double, prediction int"


def score_arrivals(
    messages: DataFrame,
    model: Classifier,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per message to ``scores``. The job is stateless and needs no shuffle."""
    scored_df = predict(messages, model).select(
        "message_id", "sample_id", "score", "prediction"
    )
    writer = scored_df.writeStream.format("parquet").option(
        "path", f"{output_path}/scores"
    )
    return start(writer, output_path, interval)


def read_scores(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all scores written so far. Messages that are not valid model input have null scores."""
    return spark.read.schema(_SCORES_SCHEMA).parquet(f"{output_path}/scores")
