"""Survey exports landing in a folder, ingested as a Structured Streaming job.

Each micro-batch holds the rows of newly arrived CSV exports. It is resolved
against a fixed crosswalk (the batch ingest's ``crosswalk`` table) and
reshaped by :func:`crossfolio.plans.ingest.build_holdings`; the result goes to
``<out_dir>/batch=<id>``, overwriting that folder, so a batch replayed after a
failure replaces its own output instead of adding to it. The stream's
progress lives in ``checkpoint_dir`` and must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfolio.functions.names import clean_names
from crossfolio.plans.ingest import build_holdings
from crossfolio.sources.survey import text_schema


def ingest_survey_stream(
    spark: SparkSession,
    source_dir: str,
    header: list[str],
    crosswalk: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Starts the stream and returns its ``StreamingQuery``.

    ``header`` is the exports' raw column list (the stream needs its schema up
    front), and an export with another header stops it. With ``available_now`` the query processes the files present and
    stops, which suits scheduled runs; otherwise it keeps watching the folder.
    """
    rows = (
        spark.readStream.schema(text_schema(header))
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("nullValue", "NA")
        .csv(source_dir)
        .toDF(*clean_names(header))
    )
    crosswalk_rows = crosswalk.count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        holdings = build_holdings(batch, crosswalk, crosswalk_rows=crosswalk_rows)
        holdings.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
