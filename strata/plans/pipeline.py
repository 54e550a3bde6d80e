"""The movie pipeline as one object: raw feeds in, silver and gold DataFrames out.

A table is built when it is first asked for, stored in the pipeline's lakehouse (replacing what
was there), and read back from it. So work that several tables build on is done once, and a
question reads only the columns that it needs. ``checked`` also runs the table's quality checks
and appends their results to the log of its layer.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.suites import table_checks
from strata.plans.vocabulary import GOLD_TABLES, QUALITY_LOG_TABLE, SILVER_TABLES
from strata.sources.feeds import RawFeeds
from strata.sources.lakehouse import Lakehouse

# Fixed clock for reproducible trailing windows in checks and benchmarks.
CHECK_DATE = date(2026, 12, 31)


class MoviePipeline:
    def __init__(self, raw: RawFeeds, as_of: date | None = None, lake: Lakehouse | None = None):
        self.raw = raw
        self.as_of = as_of
        self.lake = lake or Lakehouse.scratch(raw.spark, "pipeline")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: date | None = None) -> MoviePipeline:
        return cls(RawFeeds(spark, folder), as_of)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        layer, table = ("silver", SILVER_TABLES[name]) if name in SILVER_TABLES else ("gold", GOLD_TABLES[name])
        self.lake.overwrite(df, layer, table)
        return self.lake.read(layer, table)

    def checked(self, name: str, checked_at: datetime | None = None) -> DataFrame:
        """The stored table ``name``, after its quality checks were run and logged."""
        table = getattr(self, name)
        results = table_checks(name, table, checked_at)
        if results is not None:
            self.lake.append(results, "silver" if name in SILVER_TABLES else "gold", QUALITY_LOG_TABLE)
        return table

    # ------------------------------------------------------------ silver
    @cached_property
    def silver_fx_daily(self) -> DataFrame:
        return self._stored("silver_fx_daily", silver.build_fx_daily(self.raw.usd_quotes))

    @cached_property
    def silver_movies(self) -> DataFrame:
        return self._stored("silver_movies", silver.build_movies(self.raw.movies_info))

    @cached_property
    def silver_financials(self) -> DataFrame:
        return self._stored("silver_financials", silver.build_financials(self.raw.movies_financials, silver.latest_rate(self.silver_fx_daily)))

    @cached_property
    def silver_engagement(self) -> DataFrame:
        return self._stored("silver_engagement", silver.build_engagement(self.raw.movies_metrics))

    @cached_property
    def silver_reviews(self) -> DataFrame:
        return self._stored("silver_reviews", silver.build_reviews(self.raw.movie_reviews))

    @cached_property
    def silver_genres(self) -> DataFrame:
        return self._stored("silver_genres", silver.build_genres(self.raw.credits_tags))

    @cached_property
    def silver_entities(self) -> DataFrame:
        return self._stored("silver_entities", silver.build_entities(self.raw.credits_tags))

    # ------------------------------------------------------------ gold
    @cached_property
    def dim_movies(self) -> DataFrame:
        return self._stored("dim_movies", gold.build_dim_movies(self.silver_movies))

    @cached_property
    def dim_genres(self) -> DataFrame:
        return self._stored("dim_genres", gold.build_dim_genres(self.silver_genres))

    @cached_property
    def dim_people(self) -> DataFrame:
        return self._stored("dim_people", gold.build_dim_people(self.silver_entities))

    @cached_property
    def dim_companies(self) -> DataFrame:
        return self._stored("dim_companies", gold.build_dim_companies(self.silver_entities))

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return self._stored("dim_reviews", gold.build_dim_reviews(self.silver_reviews, self.dim_movies))

    @cached_property
    def bridge_movie_genre(self) -> DataFrame:
        return self._stored("bridge_movie_genre", gold.build_bridge_movie_genre(self.silver_genres, self.dim_movies, self.dim_genres))

    @cached_property
    def bridge_movie_person(self) -> DataFrame:
        return self._stored("bridge_movie_person", gold.build_bridge_movie_person(self.silver_entities, self.dim_movies, self.dim_people))

    @cached_property
    def bridge_movie_company(self) -> DataFrame:
        return self._stored("bridge_movie_company", gold.build_bridge_movie_company(self.silver_entities, self.dim_movies, self.dim_companies))

    @cached_property
    def fact_performance(self) -> DataFrame:
        return self._stored("fact_performance", gold.build_fact(self.dim_movies, self.silver_financials, self.silver_engagement))

    @cached_property
    def context_documents(self) -> DataFrame:
        return self._stored("context_documents", gold.build_context_documents(self.dim_movies, self.fact_performance, self.bridge_movie_person, self.dim_people))
