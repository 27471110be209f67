"""Continuous scoring of JSON scoring instances with a saved classifier.

The model is loaded once when the query starts; each micro-batch decodes its
instances, appends scores for the valid ones and quarantines the rest with a
reason. Writes are idempotent per batch id, so a restart neither loses nor
repeats a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fennec.ml.model import PropensityModel
from fennec.operators import bank as B
from fennec.streaming.sinks import write_batch


def start_scoring(instances: DataFrame, model: PropensityModel, scores_table: str, rejects_table: str,
                  checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = B.parse_instances(batch).persist()
        try:
            scored = model.score(B.decoded_instances(parsed), ["instance_id", "received_at"])
            write_batch(scored.select("instance_id", "received_at", "predicted_class", "probability"),
                        scores_table, batch_id)
            write_batch(B.instance_rejects(parsed), rejects_table, batch_id)
        finally:
            parsed.unpersist()

    writer = instances.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
