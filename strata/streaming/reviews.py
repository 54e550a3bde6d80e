"""Review feed as a stream.

Loads land as files in a folder; the file source delivers them oldest first. Progress lives
in a checkpoint folder, so a stopped query restarts where it stopped. Sinks are
exactly-once: the file sink commits through its own metadata log, and ``foreachBatch``
writers overwrite one partition per batch id, so a replayed batch replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import lenient_int, read_plain_double

REVIEW_SCHEMA = "id string, nome string, nota string, comentario string, ingestion_datetime timestamp"
REVIEW_KEY = ["id", "nome", "nota", "comentario"]
STAMP = "ingestion_datetime"


def read_landed_stream(spark: SparkSession, folder: str, schema: str = REVIEW_SCHEMA,
                       batch_bytes: int = 512 << 20) -> DataFrame:
    """Stream Parquet files landed in ``folder``, oldest first, about ``batch_bytes`` per micro-batch.

    Every micro-batch has a fixed cost, so their number follows the amount of data, not the number of files.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", False).parquet(folder))


def _review_digest() -> Column:
    """A short stand-in for the exact review, so that the state need not hold its text; NULL differs from ''."""
    parts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in REVIEW_KEY]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def ingest_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                  schema: str = REVIEW_SCHEMA) -> StreamingQuery:
    """Copy every landed row once into the raw sink (values and stamps unchanged) and stop
    when the currently landed files are done. Rerun after new loads land to continue."""
    query = (read_landed_stream(spark, landing, schema).writeStream.format("parquet")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def new_reviews_per_load(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         schema: str = REVIEW_SCHEMA) -> DataFrame:
    """Per load: rows that arrived and reviews never seen in an earlier load.

    The streaming state has one entry per distinct review: its first load, and the time of the
    micro-batch that brought it. A review is counted in that micro-batch only, for the earliest load
    there, so a micro-batch may hold several loads, or part of one; loads must arrive oldest first.
    """
    stream = read_landed_stream(spark, landing, schema)
    batch_time = F.current_timestamp()  # the same in all rows of a micro-batch
    seen = stream.select(_review_digest().alias("review"), STAMP, batch_time.alias("arrived")).groupBy("review").agg(
        F.min(STAMP).alias(STAMP), F.min("arrived").alias("arrived"))
    started = [df.writeStream.outputMode(mode).foreachBatch(_load_counter(f"{out}/{name}", name))
               .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
               for name, mode, df in (("rows", "append", stream.select(STAMP)),
                                      ("new_reviews", "update", seen.filter(F.col("arrived") == batch_time)))]
    for query in started:
        query.awaitTermination()
    return per_load_totals(spark, out)


def _load_counter(path: str, measure: str):
    write = _batch_writer(path)

    def count(batch: DataFrame, batch_id: int) -> None:
        # One row per load and task is left to add up.
        write(batch.groupBy(STAMP).agg(F.count(F.lit(1)).alias(measure)).coalesce(1), batch_id)
    return count


def per_load_totals(spark: SparkSession, out: str) -> DataFrame:
    """Add up what each micro-batch counted per load."""
    rows, new = (spark.read.parquet(f"{out}/{name}").groupBy(STAMP).agg(F.sum(name).alias(name)) for name in ("rows", "new_reviews"))
    return rows.join(new, STAMP, "left").select(STAMP, "rows", F.coalesce("new_reviews", F.lit(0)).cast("bigint").alias("new_reviews"))


def review_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  schema: str = REVIEW_SCHEMA) -> DataFrame:
    """Per movie: distinct reviews and mean rating, kept current as loads stream in.

    Repeated appends are dropped by streaming deduplication; the per-movie count, rating sum
    and rating count are running aggregates in the state store. Each micro-batch writes the
    movies it changed; the current value of a movie is its last emitted row.
    """
    stream = read_landed_stream(spark, landing, schema).select("id", "nota", _review_digest().alias("review")).dropDuplicates(["review"])
    rating = read_plain_double("nota")
    cleaned = stream.select(lenient_int("id").alias("id_filme"),
                            F.when(rating.between(0, 10), rating).alias("nota_usuario"))
    totals = cleaned.groupBy("id_filme").agg(F.count(F.lit(1)).alias("reviews"),
                                             F.sum("nota_usuario").alias("rating_sum"),
                                             F.count("nota_usuario").alias("rating_count"))
    q = (totals.writeStream.outputMode("update").foreachBatch(_batch_writer(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return current_review_totals(spark, out)


def current_review_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = spark.read.parquet(out).groupBy("id_filme").agg(
        F.max_by(F.struct("reviews", "rating_sum", "rating_count"), "batch_id").alias("t"))
    return latest.select(
        "id_filme", F.col("t.reviews").cast("bigint").alias("reviews"),
        F.round(F.col("t.rating_sum") / F.col("t.rating_count"), 2).alias("avg_rating"))
