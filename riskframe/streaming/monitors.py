"""Streaming intake monitors with exactly-once deduplication.

Both jobs read a table folder as a file stream and deduplicate on the
table key with Spark's streaming state, so a copy that arrives in a later
micro-batch is still dropped. Progress and state live in a checkpoint
folder: restarting with the same folder resumes where the last committed
micro-batch ended, so no row is lost or counted twice.

A micro-batch takes files up to a size, not a number of files, so a table of
many small files doesn't pay for a batch each. The keys seen so far lie in
RocksDB on the executors' disks, unless the session names a state store of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.functions.text import normalise_code
from riskframe.functions.timeparts import utc_date, utc_trunc
from riskframe.sinks import output_folder
from riskframe.sources.tables import table_path

#: Input of a micro-batch; a single larger file makes one of its own.
BATCH_BYTES = 1 << 30
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, base_dir: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``base_dir`` with the table's own schema.

    The table is one file or a folder of part files; files that are added to
    the folder later are picked up by the next run.
    """
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", bytes_per_batch)
    folder, file_name = path.rsplit("/", 1)
    if any(f.endswith(f"/{file_name}") for f in table.inputFiles()):
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def run_to_end(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Process all files that are there now, with the keys seen so far kept on disk."""
    chosen = spark.conf.get(STATE_STORE, None)
    own = chosen is None or chosen.endswith("HDFSBackedStateStoreProvider")
    if own:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        # A query copies the session's settings when it starts.
        query = writer.trigger(availableNow=True).start()
    finally:
        if own:
            spark.conf.unset(STATE_STORE) if chosen is None else spark.conf.set(STATE_STORE, chosen)
    query.awaitTermination()
    return query


def monthly_branch_counts(apps: DataFrame) -> DataFrame:
    """Distinct applications and bad outcomes per normalised branch and UTC month of application."""
    spark = apps.sparkSession
    distinct = apps.select("app_id", "branch_code", "applied_at", "serious_dlq_2y").dropDuplicates(["app_id"])
    return distinct.groupBy(
        normalise_code("branch_code").alias("branch_code"),
        utc_trunc(spark, "month", "applied_at").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n_apps"),
        F.count_if(F.col("serious_dlq_2y") == 1).alias("n_bad"),
    )


def application_intake_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly distinct applications and bad outcomes per branch, kept by a streaming query.

    The aggregate (one row per branch and month) is rewritten whole after
    each micro-batch, which is idempotent, so replaying a batch after a
    restart leaves the same table.
    """
    folder = output_folder(spark, "application_intake_stream", out_dir)
    result_path = f"{folder}/counts"

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    counts = monthly_branch_counts(table_stream(spark, base_dir, "credit_applications"))
    run_to_end(spark, counts.writeStream.outputMode("complete").option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write_counts))
    return spark.read.parquet(result_path)


def request_volume_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct requests and applicants per branch and UTC day.

    The stream deduplicates requests on request_id and appends each new
    request once to a Parquet table; the file sink's commit log makes the
    append exactly-once across restarts. Distinct applicants are then
    counted over that clean table, since a streaming aggregation cannot
    count distinct values.
    """
    folder = output_folder(spark, "request_volume_stream", out_dir)
    clean_path = f"{folder}/requests"
    # Only what is counted goes into the exchange by request.
    reqs = table_stream(spark, base_dir, "score_requests").select(
        "request_id", "customer_ref", normalise_code("branch_code").alias("branch_code"), utc_date(spark, "requested_at").alias("day")
    ).dropDuplicates(["request_id"])
    sink = reqs.writeStream.format("parquet").option("path", clean_path).outputMode("append")
    run_to_end(spark, sink.option("checkpointLocation", f"{folder}/checkpoint"))
    clean = spark.read.parquet(clean_path)
    return clean.groupBy("branch_code", "day").agg(
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("customer_ref").alias("n_customers"),
    )
