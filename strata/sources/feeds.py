"""Access to the raw (append-only) feed tables of the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feed tables and the columns each one carries (all text, plus the load stamp).
FEED_COLUMNS = {
    "movies_info": ["id", "tconst", "title", "original_title", "release_date", "runtime",
                    "original_language", "status", "overview", "tagline"],
    "movies_financials": ["id", "budget", "revenue"],
    "movies_metrics": ["id", "popularity", "vote_average", "vote_count", "averageRating", "numVotes"],
    "credits_tags": ["id", "genres", "cast", "directors", "writers", "production_companies"],
    "movie_reviews": ["id", "nome", "nota", "comentario"],
    "usd_quotes": ["cotacaoCompra", "dataHoraCotacao"],
}

STAMP = "ingestion_datetime"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawFeeds:
    """The raw layer as DataFrames read lazily from a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def movies_info(self) -> DataFrame:
        return self.table("movies_info")

    @property
    def movies_financials(self) -> DataFrame:
        return self.table("movies_financials")

    @property
    def movies_metrics(self) -> DataFrame:
        return self.table("movies_metrics")

    @property
    def credits_tags(self) -> DataFrame:
        return self.table("credits_tags")

    @property
    def movie_reviews(self) -> DataFrame:
        return self.table("movie_reviews")

    @property
    def usd_quotes(self) -> DataFrame:
        return self.table("usd_quotes")

    @property
    def quote_payloads(self) -> DataFrame:
        return self.table("quote_payloads")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")
