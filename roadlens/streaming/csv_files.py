"""CSV export files loaded as they land in a folder, each accepted or rejected whole.

A micro-batch always holds complete files, each read in as many splits as its size asks
for, so the per-file accept/reject rule of the strict CSV load applies unchanged. The stream's checkpoint records which files were processed, so a restart
loads every file exactly once; writes are keyed by micro-batch id, so a replayed
batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import ACCIDENTS_SCHEMA
from roadlens.sources.csv_lines import accept_files, export_file_records
from roadlens.streaming.feed import run_to_end


def run_csv_file_ingest(spark: SparkSession, landing: str, table_path: str, rejected_path: str, checkpoint: str) -> None:
    stream = export_file_records(spark.readStream, landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = accept_files(batch)
        accepted.write.mode("overwrite").parquet(f"{table_path}/batch={int(batch_id)}")
        rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch={int(batch_id)}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(apply)
        .start()
    )
    run_to_end(query)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        [F.col(f.name).cast(f.dataType) for f in ACCIDENTS_SCHEMA.fields]
    )
