"""The daily jobs: landing -> raw, raw -> silver, silver -> gold, and the run that chains them.

Each job reads whole tables of the previous layer, replaces its own tables in full
(so reruns never add rows), audits what it stored, and appends check results to its
layer's quality log. Stage completion is recorded in an append-only run log, so a run
stopped mid-way resumes at the first unfinished stage.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.plans import gold, questions, reports, silver
from strata.plans.erasure import REVIEW_TABLE, without_erased
from strata.plans.suites import gold_quality_suite, silver_quality_suite
from strata.plans.vocabulary import GOLD_TABLES, QUALITY_LOG_TABLE, SILVER_TABLES
from strata.sources.csv_ingest import read_csv_feed, stamp_load
from strata.sources.feeds import FEED_COLUMNS
from strata.sources.lakehouse import Lakehouse
from strata.sources.landing import landing_manifest_audit, list_landing, qualified
from strata.sources.quotes import land_quote_payloads, request_window

log = logging.getLogger(__name__)

RAW, SILVER, GOLD = "raw", "silver", "gold"
PREVIOUS_SILVER = "silver_previous"
CHANGE_TABLE = "tb_changes_since_last_run"
STAMP = "ingestion_datetime"

# Landing file of each raw feed table.
LANDING_FILES = {
    "movies_info": "movie_info.csv",
    "movies_financials": "movie_financials.csv",
    "movies_metrics": "movie_metrics.csv",
    "credits_tags": "movie_credits.csv",
    "movie_reviews": "movie_reviews.csv",
}
QUOTE_TABLE = "usd_quotes"
QUARANTINE_TABLE = "quote_quarantine"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _counts(frames: Mapping[str, DataFrame], column: str = "row_count") -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)
        out = part if out is None else out.unionByName(part)
    return out


def append_quality_log(lake: Lakehouse, layer: str, results: DataFrame | None) -> None:
    """Append check results to the layer's log; no results append nothing."""
    if results is not None:
        lake.append(results, layer, QUALITY_LOG_TABLE)


def read_quality_log(lake: Lakehouse, layer: str) -> DataFrame:
    """The layer's whole check history, newest run first."""
    return lake.read(layer, QUALITY_LOG_TABLE).orderBy(F.col("checked_at").desc(), "table_name", "check_name")


# ---------------------------------------------------------------- landing -> raw
def landing_to_bronze(lake: Lakehouse, landing_folder: str, quote_payloads: DataFrame,
                      loaded_at: datetime | None = None, quote_window: tuple[date, date] | None = None) -> DataFrame:
    """Audit the landing folder (warn only), append each feed CSV as text with one load stamp,
    and append the accepted quote rows (invalid responses go to a quarantine table), all or those
    of the days in ``quote_window``.

    Reviews of people who had theirs erased are left out. Called again with the same ``loaded_at``,
    it replaces what an interrupted call left of the load."""
    spark = lake.spark
    loaded_at = loaded_at or _now()
    lake.namespace(RAW)
    landing_manifest_audit(list_landing(spark, landing_folder), warn=True, folders=[qualified(spark, landing_folder)])
    appended: dict[str, DataFrame] = {}
    for table, file_name in LANDING_FILES.items():
        rows = read_csv_feed(spark, f"{landing_folder.rstrip('/')}/{file_name}", columns=FEED_COLUMNS[table])
        if table == REVIEW_TABLE:
            rows = without_erased(lake, rows)
        lake.write_load(stamp_load(rows, loaded_at), RAW, table, STAMP)
        appended[table] = lake.read(RAW, table).filter(F.col(STAMP) == F.lit(loaded_at).cast("timestamp"))
    land_quote_payloads(lake, quote_payloads, loaded_at, RAW, QUOTE_TABLE, QUARANTINE_TABLE, window=quote_window)
    appended[QUOTE_TABLE] = lake.read(RAW, QUOTE_TABLE).filter(F.col(STAMP) == F.lit(loaded_at).cast("timestamp"))
    return _counts(appended, "rows_appended")


# ---------------------------------------------------------------- raw -> silver
def build_silver_tables(raw: Mapping[str, DataFrame], fx_daily: DataFrame | None = None) -> dict[str, DataFrame]:
    fx = fx_daily if fx_daily is not None else silver.build_fx_daily(raw["usd_quotes"])
    return {
        "silver_fx_daily": fx,
        "silver_movies": silver.build_movies(raw["movies_info"]),
        "silver_financials": silver.build_financials(raw["movies_financials"], silver.latest_rate(fx)),
        "silver_engagement": silver.build_engagement(raw["movies_metrics"]),
        "silver_reviews": silver.build_reviews(raw["movie_reviews"]),
        "silver_genres": silver.build_genres(raw["credits_tags"]),
        "silver_entities": silver.build_entities(raw["credits_tags"]),
    }


def read_layer(lake: Lakehouse, layer: str, names: Mapping[str, str]) -> dict[str, DataFrame]:
    return {key: lake.read(layer, table) for key, table in names.items()}


def bronze_to_silver(lake: Lakehouse, raw: Mapping[str, DataFrame], checked_at: datetime | None = None) -> DataFrame:
    """Rebuild the seven silver tables from the whole raw history, audit and log them.

    The daily rate series is stored first; the financials read the stored series for their
    latest rate.
    """
    lake.namespace(SILVER)
    fx = silver.build_fx_daily(raw["usd_quotes"])
    lake.overwrite(fx, SILVER, SILVER_TABLES["silver_fx_daily"])
    stored_fx = lake.read(SILVER, SILVER_TABLES["silver_fx_daily"])
    for key, df in build_silver_tables(raw, stored_fx).items():
        if key != "silver_fx_daily":
            lake.overwrite(df, SILVER, SILVER_TABLES[key])
    stored = read_layer(lake, SILVER, SILVER_TABLES)
    append_quality_log(lake, SILVER, silver_quality_suite(stored, checked_at))
    return _counts(stored)


def keep_silver_snapshot(lake: Lakehouse) -> None:
    """Copy the stored silver tables aside, to compare the next run's tables with them."""
    for table in SILVER_TABLES.values():
        lake.overwrite(lake.read(SILVER, table), PREVIOUS_SILVER, table)


# ---------------------------------------------------------------- silver -> gold
ANSWERS = ("total_revenue", "top_popularity", "movies_per_genre", "revenue_ranking", "top_actors_recent",
           "top_companies_profit")


# Gold tables that share the movie key are bucketed on it, so the questions' joins between
# them (fact x bridges x movie dimension) read co-located buckets instead of shuffling.
MOVIE_KEYED = ("dim_movies", "dim_reviews", "bridge_movie_genre", "bridge_movie_person", "bridge_movie_company",
               "fact_performance")


def silver_to_gold(lake: Lakehouse, as_of: date | None = None, checked_at: datetime | None = None,
                   movie_buckets: int | None = None) -> DataFrame:
    """Rebuild all gold tables together (so surrogate keys agree), answer the six questions,
    store the answers, and audit the gold tables.

    ``movie_buckets`` (default: the session's shuffle partition count) sets the number of
    buckets of the tables keyed by movie."""
    lake.namespace(GOLD)
    s = read_layer(lake, SILVER, SILVER_TABLES)
    buckets = movie_buckets or int(lake.spark.conf.get("spark.sql.shuffle.partitions"))

    def store(key: str, df: DataFrame) -> DataFrame:
        bucket_by = (buckets, "sk_movie_id") if key in MOVIE_KEYED else None
        lake.overwrite(df, GOLD, GOLD_TABLES[key], bucket_by=bucket_by)
        return lake.read(GOLD, GOLD_TABLES[key])

    dim_movies = store("dim_movies", gold.build_dim_movies(s["silver_movies"]))
    dim_genres = store("dim_genres", gold.build_dim_genres(s["silver_genres"]))
    dim_people = store("dim_people", gold.build_dim_people(s["silver_entities"]))
    dim_companies = store("dim_companies", gold.build_dim_companies(s["silver_entities"]))
    dim_reviews = store("dim_reviews", gold.build_dim_reviews(s["silver_reviews"], dim_movies))
    bridge_genre = store("bridge_movie_genre", gold.build_bridge_movie_genre(s["silver_genres"], dim_movies, dim_genres))
    bridge_person = store("bridge_movie_person",
                          gold.build_bridge_movie_person(s["silver_entities"], dim_movies, dim_people))
    bridge_company = store("bridge_movie_company",
                           gold.build_bridge_movie_company(s["silver_entities"], dim_movies, dim_companies))
    fact = store("fact_performance", gold.build_fact(dim_movies, s["silver_financials"], s["silver_engagement"]))
    store("context_documents", gold.build_context_documents(dim_movies, fact, bridge_person, dim_people))

    answers = {
        "total_revenue": questions.total_revenue(fact),
        "top_popularity": questions.top_popularity(fact, dim_movies),
        "movies_per_genre": questions.movies_per_genre(bridge_genre, dim_genres),
        "revenue_ranking": questions.revenue_ranking(fact, dim_movies),
        "top_actors_recent": questions.top_actors_recent(dim_movies, bridge_person, dim_people, as_of),
        "top_companies_profit": questions.top_companies_profit(dim_movies, fact, bridge_company, dim_companies, as_of),
    }
    for name, df in answers.items():
        lake.overwrite(df, GOLD, f"answer_{name}")

    stored = read_layer(lake, GOLD, GOLD_TABLES)
    append_quality_log(lake, GOLD, gold_quality_suite(stored, checked_at))
    return _counts(stored)


# ---------------------------------------------------------------- the daily run
RUN_LOG = "tb_run_log"


def _stage_log(lake: Lakehouse) -> DataFrame | None:
    return lake.read(RAW, RUN_LOG) if lake.exists(RAW, RUN_LOG) else None


def _record(lake: Lakehouse, run_date: date, run_id: str, stage: str, status: str) -> None:
    row = lake.spark.createDataFrame(
        [(run_date, run_id, stage, status, _now())],
        "run_date date, run_id string, stage string, status string, recorded_at timestamp")
    lake.append(row, RAW, RUN_LOG)


def finished_stages(lake: Lakehouse, run_date: date) -> set[str]:
    history = _stage_log(lake)
    if history is None:
        return set()
    rows = history.filter((F.col("run_date") == F.lit(run_date)) & (F.col("status") == "succeeded")) \
        .select("stage").distinct().collect()
    return {r.stage for r in rows}


def load_time(lake: Lakehouse, run_date: date, stage: str = "landing_to_bronze") -> datetime:
    """When ``stage`` was first started for ``run_date``: the one load time of all its attempts."""
    history = _stage_log(lake)
    started = None if history is None else history.filter(
        (F.col("run_date") == F.lit(run_date)) & (F.col("stage") == stage)).agg(F.unix_micros(F.min("recorded_at"))).first()[0]
    return _now() if started is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=started)


def run_stages(lake: Lakehouse, run_date: date, stages: Mapping[str, Callable[[], DataFrame]], stop_after: str | None = None) -> DataFrame:
    """Run ``stages`` in order, each only after the previous one succeeded.

    Stages already recorded as succeeded for ``run_date`` are skipped, so a run that is started again
    after a failure goes on where it stopped. Retries, and that only one run at a time works in a
    lakehouse, are settings of the job scheduler. ``stop_after`` ends the run after the named stage.
    Returns the union of the stages' (table_name, count) outputs, the counts read as ``row_count``.
    """
    run_id = uuid.uuid4().hex
    done = finished_stages(lake, run_date)
    result = None
    for stage, action in stages.items():
        if stage in done:
            log.info("stage %s already finished for %s; skipping", stage, run_date)
        else:
            _record(lake, run_date, run_id, stage, "started")
            lake.overwrite(action(), RAW, f"stage_output_{stage}")
            _record(lake, run_date, run_id, stage, "succeeded")
        output = lake.read(RAW, f"stage_output_{stage}")
        counts = output.select("table_name", F.col(output.columns[1]).alias("row_count"))
        result = counts if result is None else result.unionByName(counts)
        if stage == stop_after:
            break
    return result


def daily_medallion_run(lake: Lakehouse, landing_folder: str, quote_payloads: DataFrame, run_date: date,
                        as_of: date | None = None, loaded_at: datetime | None = None,
                        checked_at: datetime | None = None, stop_after: str | None = None,
                        quote_window: tuple[date, date] | None = None) -> DataFrame:
    """Landing, cleansing and modelling in order for one run date.

    All attempts of a run share one load time, so a retried or resumed landing adds no row twice.
    With a ``quote_window`` (first and last day), only quotes of those days are landed. What changed in
    silver since the last finished run is reported in ``CHANGE_TABLE`` before gold is rebuilt."""
    raw_tables = list(LANDING_FILES) + [QUOTE_TABLE]

    def cleanse() -> DataFrame:
        counts = bronze_to_silver(lake, {t: lake.read(RAW, t) for t in raw_tables}, checked_at)
        if all(lake.exists(PREVIOUS_SILVER, table) for table in SILVER_TABLES.values()):
            changes = reports.change_report(read_layer(lake, PREVIOUS_SILVER, SILVER_TABLES), read_layer(lake, SILVER, SILVER_TABLES))
            lake.overwrite(changes, SILVER, CHANGE_TABLE)
        return counts

    def model() -> DataFrame:
        counts = silver_to_gold(lake, as_of, checked_at)
        keep_silver_snapshot(lake)
        return counts

    stages = {
        "landing_to_bronze": lambda: landing_to_bronze(lake, landing_folder, quote_payloads, loaded_at or load_time(lake, run_date),
                                                       quote_window),
        "bronze_to_silver": cleanse,
        "silver_to_gold": model,
    }
    return run_stages(lake, run_date, stages, stop_after=stop_after)


def daily_run_for_window(lake: Lakehouse, landing_folder: str, quote_payloads: DataFrame, run_date: date,
                         start: str | None = None, end: str | None = None, as_of: date | None = None,
                         loaded_at: datetime | None = None) -> DataFrame:
    """The daily run with the quotes of a requested period, and the rate and revenue it led to (one row).

    ``start`` and ``end`` are ``MM-dd-yyyy`` texts; blank ones mean the last seven days in the quote
    service's time zone. All money is converted at the last rate of the lakehouse, so a past period
    is valued at its own rate in a lakehouse of its own. A finished ``run_date`` is not run again.
    """
    first, last = request_window(start, end, loaded_at)
    counts = daily_medallion_run(lake, landing_folder, quote_payloads, run_date, as_of, loaded_at, quote_window=(first, last))

    def rows_of(table: str) -> Column:
        return F.max(F.when(F.col("table_name") == table, F.col("row_count")))

    sizes = counts.agg(rows_of(QUOTE_TABLE).alias("quote_rows"), rows_of("silver_fx_daily").alias("rate_days"))
    return sizes.select(F.lit(first).alias("start_date"), F.lit(last).alias("end_date"), "quote_rows", "rate_days",
                        silver.latest_rate(lake.read(SILVER, SILVER_TABLES["silver_fx_daily"])).alias("latest_rate"),
                        lake.read(GOLD, "answer_total_revenue").scalar().alias("receita_total_brl"))
