"""Daily rate series maintained from the quote feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.contracts import enforce_schema
from strata.operators.timeseries import gap_filled_series
from strata.plans.schemas import SILVER
from strata.sources.quotes import quote_day
from strata.streaming.reviews import read_landed_stream

QUOTE_SCHEMA = "cotacaoCompra double, dataHoraCotacao string, ingestion_datetime timestamp"
STAMP = "ingestion_datetime"


def kept_quote_stream(stream: DataFrame) -> DataFrame:
    """Per quote day, the kept quote: greatest time text, then newest load, then greater rate.

    ``max`` over that ordered struct is an associative running aggregate, so late quotes for
    old days simply update the day's state.
    """
    dated = stream.withColumn("data_cotacao", quote_day("dataHoraCotacao")).filter(F.col("data_cotacao").isNotNull())
    return dated.groupBy("data_cotacao").agg(
        F.max(F.struct("dataHoraCotacao", STAMP, "cotacaoCompra")).alias("kept"))


def daily_rate_stream(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Stream landed quote loads into a per-day table, then return the gap-filled series.

    The table is partitioned by day. A batch replaces the days it brought a better quote for and leaves
    all others alone; written again after a failure, it replaces the same days.
    """
    stream = read_landed_stream(spark, landing, QUOTE_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("data_cotacao").parquet(out)

    q = (kept_quote_stream(stream).writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return series_from_kept(spark.read.parquet(out))


def series_from_kept(kept: DataFrame) -> DataFrame:
    days = kept.select("data_cotacao",
                       F.col("kept.cotacaoCompra").try_cast("decimal(18,4)").alias("cotacao_compra"),
                       F.col(f"kept.{STAMP}").alias(STAMP))
    return enforce_schema(gap_filled_series(days, "data_cotacao", ["cotacao_compra", STAMP]), SILVER["silver_fx_daily"])
