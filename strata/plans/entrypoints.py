"""Runnable outputs of the movie pipeline: each function takes a session and the folder of
raw Parquet tables and returns a DataFrame over the whole tables.

The tables are stored in a fresh lakehouse, checked, and read back. Trailing windows end at
``as_of``: by default the fixed ``CHECK_DATE``, so that results can be reproduced; the command
line passes today's date.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import timeseries
from strata.operators.reshape import unpivot_tagged
from strata.plans import audits, gold, movement, network, people, questions, refresh, registry, reports, retrieval, rules, silver, suggestions
from strata.operators.quality import check_predicate as _check_predicate
from strata.operators.quality import check_unique as _check_unique
from strata.plans.jobs import PREVIOUS_SILVER, append_quality_log, keep_silver_snapshot, read_layer, read_quality_log
from strata.plans.jobs import bronze_to_silver as run_bronze_to_silver
from strata.plans.jobs import silver_to_gold as run_silver_to_gold
from strata.plans.pipeline import CHECK_DATE, MoviePipeline
from strata.plans.suites import silver_quality_suite
from strata.plans.vocabulary import CREDIT_ROLES, HISTORY_TABLE, RAW_TABLES, SILVER_TABLES
from strata.sources.csv_ingest import stamped_append as _stamped_append
from strata.sources.feeds import RawFeeds
from strata.sources.lakehouse import Lakehouse
from strata.sources.landing import landing_manifest_audit as _landing_manifest_audit
from strata.session import scratch_root
from strata.sources.quotes import ingest_quote_payloads, land_quote_payloads, restrict_to_window
from strata.streaming.merge import financials_merge, movies_merge


def _p(spark: SparkSession, folder: str) -> MoviePipeline:
    return MoviePipeline.from_folder(spark, folder, CHECK_DATE)


def _raw(spark: SparkSession, folder: str) -> RawFeeds:
    return RawFeeds(spark, folder)


# ---------------------------------------------------------------- rule tables
def null_sentinels(spark, folder):
    """Every distinct raw title and its cleaned form (trimmed; placeholder words become NULL)."""
    return rules.null_sentinels(_raw(spark, folder).movies_info)


def translate_category(spark, folder):
    """Every distinct raw release status and its Portuguese label (seven fixed labels)."""
    return rules.translate_category(_raw(spark, folder).movies_info)


def parse_dates(spark, folder):
    """Every distinct raw release date parsed by the first of six layouts that fits (day-first)."""
    return rules.parse_dates(_raw(spark, folder).movies_info)


def repair_text(spark, folder):
    """Every distinct raw synopsis with leaked trailing numbers and escape debris removed."""
    return rules.repair_synopses(_raw(spark, folder).movies_info)


def parse_money(spark, folder):
    """Every distinct raw budget or revenue text as a positive dollar amount (K/M/B expanded)."""
    return rules.parse_amounts(_raw(spark, folder).movies_financials)


def parse_bounded_number(spark, folder):
    """Every distinct raw metric text read as a 0-10 rating and as a non-negative count."""
    return rules.parse_metrics(_raw(spark, folder).movies_metrics)


def detect_column_shift(spark, folder):
    """Every distinct raw metrics tuple with popularity nulled when the row's columns slid."""
    return rules.column_shift(_raw(spark, folder).movies_metrics)


def lenient_int_cast(spark, folder):
    """Every distinct raw runtime or id text read as a 32-bit integer (fractions truncated)."""
    return rules.lenient_ints(_raw(spark, folder).movies_info)


def canonical_key(spark, folder):
    """Every distinct raw (tconst, id) pair with its canonical work key."""
    return rules.canonical_keys(_raw(spark, folder).movies_info)


def split_genre_tokens(spark, folder):
    """Every distinct raw genre list split into clean tokens, flagged when canonical."""
    return rules.split_genre_tokens(_raw(spark, folder).credits_tags)


def normalize_names(spark, folder):
    """Every distinct raw credit token as a title-cased name, or NULL when it is junk."""
    return rules.normalize_names(_raw(spark, folder).credits_tags)



# ---------------------------------------------------------------- survivorship
def dedup_latest(spark, folder):
    """The newest raw engagement row per raw movie id."""
    return rules.dedup_latest(_raw(spark, folder).movies_metrics)


def dedup_canonical(spark, folder):
    """One raw catalogue row per canonical work key: newest load, then smallest id text."""
    return rules.dedup_canonical(_raw(spark, folder).movies_info)


def dedup_best_value(spark, folder):
    """Per raw movie id, the money row with the largest revenue, then budget, then newest load."""
    return rules.dedup_best_value(_raw(spark, folder).movies_financials)


def last_per_day(spark, folder):
    """The last landed quote of each quote day, the newest load breaking ties."""
    return rules.last_per_day(_raw(spark, folder).usd_quotes)


def distinct_reviews(spark, folder):
    """Distinct raw reviews with their latest and first load and the number of loads."""
    return rules.distinct_reviews(_raw(spark, folder).movie_reviews)


def calendar_gap_fill(spark, folder):
    """Calendar days without a quote, the day their rate was carried from and the gap length."""
    return rules.calendar_gap_fill(_raw(spark, folder).usd_quotes)



# ---------------------------------------------------------------- pipeline steps on their own
def explode_delimited(spark, folder):
    """Every raw piece of every credit list, one row each, with its movie id and role."""
    return silver.credit_tokens(_raw(spark, folder).credits_tags).select("id_filme", "tipo_entidade", "raw_token")


def union_tagged(spark, folder):
    """The four credit-list columns stacked into one (id, role, list) table in a single scan."""
    credits = _raw(spark, folder).credits_tags
    return unpivot_tagged(credits, ["id"], CREDIT_ROLES, value_col="names", tag_col="tipo_entidade")


def calendar_spine(spark, folder):
    """One row per calendar day from the first to the last quote day."""
    return timeseries.calendar_spine(silver.last_quote_per_day(_raw(spark, folder).usd_quotes), "data_cotacao")


def spine_left_join(spark, folder):
    """The day spine with each day's kept rate, NULL on days without a quote."""
    kept = silver.last_quote_per_day(_raw(spark, folder).usd_quotes).select("data_cotacao", "cotacaoCompra")
    return timeseries.calendar_spine(kept, "data_cotacao").join(kept, "data_cotacao", "left")


def attach_latest_rate(spark, folder):
    """Each best-value money row with the one latest daily rate (NULL when there are no quotes)."""
    p = _p(spark, folder)
    best = silver.keep_best_financials(p.raw.movies_financials).select("id", "orcamento_usd", "receita_usd")
    return best.withColumn("cotacao_compra", silver.latest_rate(p.silver_fx_daily))


def rating_summary(spark, folder):
    """Per review movie id (NULL included): all distinct reviews, mean rating and latest stamp."""
    return gold.review_summary(_p(spark, folder).silver_reviews)


def list_agg_capped(spark, folder):
    """Per movie key, its first five actor names in ascending order, comma-joined."""
    p = _p(spark, folder)
    return gold.actor_names(p.bridge_movie_person, p.dim_people)


def list_agg_all(spark, folder):
    """Per movie key, all its director names in ascending order, comma-joined."""
    p = _p(spark, folder)
    return gold.director_names(p.bridge_movie_person, p.dim_people)


# ---------------------------------------------------------------- silver
def silver_fx_daily(spark, folder):
    """Gap-free daily USD buying-rate series at four decimals."""
    return _p(spark, folder).checked("silver_fx_daily")


def silver_movies(spark, folder):
    """Cleansed catalogue: one row per canonical work, newest load winning."""
    return _p(spark, folder).checked("silver_movies")


def silver_financials(spark, folder):
    """Per raw id: USD and local-currency money at the latest rate, profit and margin."""
    return _p(spark, folder).checked("silver_financials")


def silver_engagement(spark, folder):
    """Per raw id: newest engagement metrics, shifted popularity nulled, bounds applied."""
    return _p(spark, folder).checked("silver_engagement")


def silver_reviews(spark, folder):
    """Distinct user reviews with trimmed names, bounded ratings and a default comment."""
    return _p(spark, folder).checked("silver_reviews")


def silver_genres(spark, folder):
    """Distinct (movie, canonical genre) pairs from all credit rows."""
    return _p(spark, folder).checked("silver_genres")


def silver_entities(spark, folder):
    """Distinct (movie, name, role) credits for actors, directors, writers and companies."""
    return _p(spark, folder).checked("silver_entities")



# ---------------------------------------------------------------- gold
def dim_movies(spark, folder):
    """Movie dimension: one row per cleansed work, keyed 1..N in id order."""
    return _p(spark, folder).checked("dim_movies")


def dim_genres(spark, folder):
    """Genre dimension: distinct canonical genres keyed alphabetically."""
    return _p(spark, folder).checked("dim_genres")


def dim_people(spark, folder):
    """People dimension: distinct (name, role) keyed by role, then name."""
    return _p(spark, folder).checked("dim_people")


def dim_companies(spark, folder):
    """Company dimension: distinct company names keyed in name order."""
    return _p(spark, folder).checked("dim_companies")


def dim_reviews(spark, folder):
    """Review summary per catalogued movie, keyed in movie-key order."""
    return _p(spark, folder).checked("dim_reviews")


def bridge_movie_genre(spark, folder):
    """Movie-genre links by surrogate keys, without orphans or repeats."""
    return _p(spark, folder).checked("bridge_movie_genre")


def bridge_movie_person(spark, folder):
    """Movie-person links by surrogate keys, matched on name and role."""
    return _p(spark, folder).checked("bridge_movie_person")


def bridge_movie_company(spark, folder):
    """Movie-company links by surrogate keys."""
    return _p(spark, folder).checked("bridge_movie_company")


def fact_performance(spark, folder):
    """Performance fact: every catalogued movie with its money and engagement measures."""
    return _p(spark, folder).checked("fact_performance")


def context_documents(spark, folder):
    """One never-NULL retrieval paragraph per catalogued movie."""
    return _p(spark, folder).checked("context_documents")



# ---------------------------------------------------------------- the six questions
def total_revenue(spark, folder):
    """Total local-currency revenue over the whole performance fact."""
    return questions.total_revenue(_p(spark, folder).fact_performance)


def top_popularity(spark, folder):
    """The five most popular catalogued movies."""
    p = _p(spark, folder)
    return questions.top_popularity(p.fact_performance, p.dim_movies)


def movies_per_genre(spark, folder):
    """Catalogued movies per genre, largest first."""
    p = _p(spark, folder)
    return questions.movies_per_genre(p.bridge_movie_genre, p.dim_genres)


def revenue_ranking(spark, folder):
    """The ten highest USD revenues with rank position and local-currency revenue."""
    p = _p(spark, folder)
    return questions.revenue_ranking(p.fact_performance, p.dim_movies)


def anchor_date(spark, folder, as_of: date = CHECK_DATE):
    """The latest release that has happened and the 24- and 60-month window starts."""
    return questions.anchor_date(_p(spark, folder).dim_movies, as_of)


def top_actors_recent(spark, folder, as_of: date = CHECK_DATE):
    """The five actors in the most released movies of the trailing 24 months."""
    p = _p(spark, folder)
    return questions.top_actors_recent(p.dim_movies, p.bridge_movie_person, p.dim_people, as_of)


def top_companies_profit(spark, folder, as_of: date = CHECK_DATE):
    """The five companies with the most USD profit in the trailing 60 months."""
    p = _p(spark, folder)
    return questions.top_companies_profit(p.dim_movies, p.fact_performance, p.bridge_movie_company,
                                          p.dim_companies, as_of)


# ---------------------------------------------------------------- further analytics
def catalogue_status_by_year(spark, folder):
    """Catalogued works per release year and translated status."""
    return questions.catalogue_status_by_year(_p(spark, folder).dim_movies)


def people_filmography(spark, folder):
    """Per person and role: movies and the span of their release years."""
    p = _p(spark, folder)
    return questions.people_filmography(p.dim_people, p.bridge_movie_person, p.dim_movies)


def genre_revenue_by_year(spark, folder):
    """Movies and USD revenue per release year and genre."""
    p = _p(spark, folder)
    return questions.genre_revenue_by_year(p.dim_movies, p.bridge_movie_genre, p.dim_genres, p.fact_performance)


def company_profit_by_year(spark, folder):
    """Released movies and USD profit per company and release year."""
    p = _p(spark, folder)
    return questions.company_profit_by_year(p.dim_movies, p.bridge_movie_company, p.dim_companies,
                                            p.fact_performance)


def user_vs_critic_rating_gap(spark, folder):
    """Each movie's mean user rating against its first-source critic rating."""
    p = _p(spark, folder)
    return questions.user_vs_critic_rating_gap(p.dim_reviews, p.fact_performance)


def fx_monthly_average(spark, folder):
    """Monthly mean, low, high and day count of the daily rate."""
    return questions.fx_monthly_average(_p(spark, folder).silver_fx_daily)


def revenue_at_release_rate(spark, folder):
    """USD revenue converted at the daily rate of each movie's release date."""
    p = _p(spark, folder)
    return questions.revenue_at_release_rate(p.fact_performance, p.dim_movies, p.silver_fx_daily)


def top_director_actor_pairs(spark, folder):
    """The twenty director and actor pairs sharing the most catalogued movies."""
    p = _p(spark, folder)
    return network.top_director_actor_pairs(p.bridge_movie_person, p.dim_people)


def work_id_components(spark, folder):
    """Local ids grouped into works through shared universal ids."""
    return network.work_id_components(_raw(spark, folder).movies_info)


def cast_collaboration_components(spark, folder):
    """Actors connected through chains of shared movies."""
    p = _p(spark, folder)
    return network.cast_collaboration_components(p.bridge_movie_person, p.dim_people)


def degrees_from_top_actor(spark, folder):
    """Fewest shared-movie links from the most-credited actor to every reachable actor."""
    p = _p(spark, folder)
    return network.degrees_from_top_actor(p.bridge_movie_person, p.dim_people)


def approx_distinct_reviewers(spark, folder):
    """Approximate distinct reviewers per movie (HyperLogLog++)."""
    return network.approx_distinct_reviewers(_p(spark, folder).silver_reviews)


def approx_rating_median(spark, folder):
    """Approximate median user rating per movie (quantile sketch)."""
    return network.approx_rating_median(_p(spark, folder).silver_reviews)


def approx_frequent_actors(spark, folder):
    """Actors credited on at least one in a thousand actor credits."""
    p = _p(spark, folder)
    return network.frequent_actors(p.bridge_movie_person, p.dim_people)


# ---------------------------------------------------------------- curation and run review
def genre_cooccurrence(spark, folder):
    """Catalogued movies that each pair of canonical genres labels together."""
    p = _p(spark, folder)
    return reports.genre_cooccurrence(p.bridge_movie_genre, p.dim_genres)


def suspected_duplicate_works(spark, folder):
    """Catalogued works that share title and year although no universal id joins them."""
    return reports.suspected_duplicate_works(_p(spark, folder).dim_movies)


def dropped_id_impact(spark, folder):
    """Local ids dropped by the one-row-per-work rule, with their reviews, credits and revenue."""
    p = _p(spark, folder)
    return reports.dropped_id_impact(p.raw.movies_info, silver.build_movies(p.raw.movies_info, keep_key=True),
                                     p.silver_reviews, p.silver_entities, p.silver_financials)


def movie_version_history(spark, folder):
    """Every version of each catalogued work with the time it was valid, kept as a silver table."""
    lake = Lakehouse.scratch(spark, "history")
    lake.overwrite(reports.movie_version_history(_raw(spark, folder).movies_info), "silver", HISTORY_TABLE)
    return lake.read("silver", HISTORY_TABLE)


def review_burst_report(spark, folder):
    """Movies whose new reviews in one load exceed three times their average over seven loads."""
    return reports.review_burst_report(_raw(spark, folder).movie_reviews)


def gold_key_audit(spark, folder):
    """Key references of the star schema that lead nowhere, and keys that nothing uses."""
    p = _p(spark, folder)
    names = {name for child, _, parent in reports.GOLD_REFERENCES for name in (child, parent)}
    return reports.gold_key_audit({name: getattr(p, name) for name in sorted(names)})


def silver_change_report(spark, folder, since: datetime = datetime(2026, 12, 30, tzinfo=timezone.utc)):
    """Rows of each silver table added, removed and changed by the loads from ``since`` on."""
    lake = Lakehouse.scratch(spark, "changes")
    raw = {n: _raw(spark, folder).table(n) for n in RAW_TABLES}
    earlier = {n: df.filter(F.col("ingestion_datetime") < F.lit(since).cast("timestamp")) for n, df in raw.items()}
    run_bronze_to_silver(lake, earlier)
    keep_silver_snapshot(lake)
    run_bronze_to_silver(lake, raw)
    return reports.change_report(read_layer(lake, PREVIOUS_SILVER, SILVER_TABLES), read_layer(lake, "silver", SILVER_TABLES))


# ---------------------------------------------------------------- retrieval
# A question a catalogue assistant might ask, used for the runnable search example.
SAMPLE_QUESTION = "filmes lançados em 2020 estrelado por Jebraxmais Geasnurjejeth com a maior receita"


def context_document_search(spark, folder, question: str = SAMPLE_QUESTION, k: int = 5):
    """The k retrieval paragraphs most relevant to a question, for a language-model prompt."""
    return retrieval.search(_p(spark, folder).context_documents, question, k)


# ---------------------------------------------------------------- audits
def raw_duplicate_profile(spark, folder):
    """Rows, distinct records, loads and same-load repeats of each raw feed."""
    raw = _raw(spark, folder)
    return audits.raw_duplicate_profile({name: raw.table(name) for name in RAW_TABLES})


def id_collision_audit(spark, folder):
    """Integer ids reached from several distinct raw id texts, per feed."""
    raw = _raw(spark, folder)
    return audits.id_collision_audit({n: raw.table(n) for n in ("movies_info", "movies_financials", "movies_metrics")})


def duplicate_work_report(spark, folder):
    """Works catalogued under more than one local id."""
    return audits.duplicate_work_report(_raw(spark, folder).movies_info)


def orphan_review_audit(spark, folder):
    """Review ids with no catalogued movie, and how many reviews they hold."""
    p = _p(spark, folder)
    return audits.orphan_review_audit(p.silver_reviews, p.dim_movies)


def fact_grain_audit(spark, folder):
    """Movies that the performance fact repeats."""
    p = _p(spark, folder)
    return audits.fact_grain_audit(p.fact_performance, p.dim_movies)


def late_quote_report(spark, folder):
    """Quote days first landed more than three days after the day they quote."""
    return audits.late_quote_report(_raw(spark, folder).usd_quotes)


# ---------------------------------------------------------------- quality
# Fixed run clock of the registered checks, so their results are reproducible.
CHECK_CLOCK = datetime(2026, 12, 31, 6, 0, tzinfo=timezone.utc)


def check_predicate(spark, folder):
    """Reviews whose rating breaks the 0-10 rule (a NULL rating passes)."""
    reviews = _p(spark, folder).silver_reviews
    return _check_predicate(reviews, "silver.tb_avaliacoes_usuarios", "faixa_nota_usuario",
                            F.col("nota_usuario").between(0, 10), CHECK_CLOCK)


def check_unique(spark, folder):
    """Raw money-feed id texts that occur more than once."""
    return _check_unique(_raw(spark, folder).movies_financials, "movies_financials", "unicidade_id_filme", ["id"],
                         CHECK_CLOCK)


def silver_quality_suite_report(spark, folder):
    """Run the twelve silver checks over silver tables stored in a fresh lakehouse."""
    lake = Lakehouse.scratch(spark, "silver-suite")
    run_bronze_to_silver(lake, {n: _raw(spark, folder).table(n) for n in RAW_TABLES}, CHECK_CLOCK).collect()
    return read_quality_log(lake, "silver")


def gold_quality_suite_report(spark, folder):
    """Run the seven gold checks over gold tables stored in a fresh lakehouse."""
    lake = Lakehouse.scratch(spark, "gold-suite")
    run_bronze_to_silver(lake, {n: _raw(spark, folder).table(n) for n in RAW_TABLES}, CHECK_CLOCK).collect()
    run_silver_to_gold(lake, CHECK_DATE, CHECK_CLOCK).collect()
    return read_quality_log(lake, "gold")


def quality_log_history(spark, folder):
    """Two silver audits with fixed clocks appended to an empty log, read newest first."""
    lake = Lakehouse.scratch(spark, "quality-log")
    run_bronze_to_silver(lake, {n: _raw(spark, folder).table(n) for n in RAW_TABLES}, CHECK_CLOCK).collect()
    stored = read_layer(lake, "silver", SILVER_TABLES)
    append_quality_log(lake, "silver", silver_quality_suite(stored, datetime(2027, 1, 1, 6, 0, tzinfo=timezone.utc)))
    return read_quality_log(lake, "silver")


# ---------------------------------------------------------------- jobs
def bronze_to_silver(spark, folder):
    """Rebuild the seven silver tables in a fresh lakehouse, audit them, report row counts."""
    lake = Lakehouse.scratch(spark, "bronze-to-silver")
    return run_bronze_to_silver(lake, {n: _raw(spark, folder).table(n) for n in RAW_TABLES})


def silver_to_gold(spark, folder, as_of: date = CHECK_DATE):
    """Rebuild silver, then all gold tables together, answer the questions, report row counts."""
    lake = Lakehouse.scratch(spark, "silver-to-gold")
    run_bronze_to_silver(lake, {n: _raw(spark, folder).table(n) for n in RAW_TABLES}).collect()
    return run_silver_to_gold(lake, as_of)


# ---------------------------------------------------------------- sources
def landing_manifest_audit(spark, folder):
    """Expected feed files per landing day folder; missing ones are logged as warnings."""
    return _landing_manifest_audit(_raw(spark, folder).landing_files, warn=True)


def quote_json_ingest(spark, folder):
    """Validate the landed responses, quarantine bad ones, append the good quote rows with one
    load stamp to a fresh raw layer, and return the accepted rows."""
    lake = Lakehouse.scratch(spark, "quote-ingest")
    return land_quote_payloads(lake, _raw(spark, folder).quote_payloads, CHECK_CLOCK)


def quote_quarantine(spark, folder):
    """Invalid quote-service responses (copies counted once) with the reason each was rejected."""
    _, rejected = ingest_quote_payloads(_raw(spark, folder).quote_payloads)
    return rejected


def quote_date_range(spark, folder):
    """Landed quotes of the default window: the last seven days before the as-of date in the
    service's time zone (as-of 2026-12-31 02:30 UTC)."""
    as_of = datetime(2026, 12, 31, 2, 30, tzinfo=timezone.utc)
    return restrict_to_window(_raw(spark, folder).usd_quotes, None, None, as_of)


def stamped_append(spark, folder):
    """Append the review feed twice into an empty raw table, with two load stamps."""
    lake = Lakehouse.scratch(spark, "stamped-append")
    feed = _raw(spark, folder).movie_reviews.drop("ingestion_datetime")
    for loaded_at in (datetime(2027, 1, 1, 9, 0, tzinfo=timezone.utc), datetime(2027, 1, 2, 9, 0, tzinfo=timezone.utc)):
        _stamped_append(lake, feed, "raw", "movie_reviews", loaded_at)
    return lake.read("raw", "movie_reviews")



# ---------------------------------------------------------------- per-load merges
def financials_merge_upsert(spark, folder):
    """Merge the money feed load by load into a per-id best-value table."""
    return financials_merge(spark, _raw(spark, folder).movies_financials, scratch_root(spark, "financials-merge"))


def movies_merge_upsert(spark, folder):
    """Merge the catalogue feed load by load into the canonical movie table."""
    return movies_merge(spark, _raw(spark, folder).movies_info, scratch_root(spark, "movies-merge"))


# ---------------------------------------------------------------- across runs
def revenue_movement_by_run(spark, folder):
    """Total revenue after every daily run, with the parts of its change due to the rate and to data."""
    raw = _raw(spark, folder)
    return movement.revenue_movement_by_run(raw.movies_info, raw.movies_financials, raw.movies_metrics, raw.usd_quotes)


def stable_movie_keys(spark, folder):
    """Every work with a key that later loads never change, and the id and title kept for it."""
    info = _raw(spark, folder).movies_info
    return registry.described_keys(registry.register_movies(Lakehouse.scratch(spark, "keys"), info), info)


def gold_refresh_from_changes(spark, folder, since: datetime = datetime(2026, 12, 30, tzinfo=timezone.utc)):
    """The performance fact with lasting movie keys, refreshed from what the loads from ``since`` on changed."""
    lake = Lakehouse.scratch(spark, "refresh")
    raw = {n: _raw(spark, folder).table(n) for n in RAW_TABLES}
    earlier = {n: df.filter(F.col("ingestion_datetime") < F.lit(since).cast("timestamp")) for n, df in raw.items()}
    for loads in (earlier, raw):
        run_bronze_to_silver(lake, loads)
        refresh.refresh_gold(lake, loads["movies_info"], registry.register_movies(lake, loads["movies_info"]))
        keep_silver_snapshot(lake)
    measures = [c for c in lake.read(refresh.LAYER, "performance").columns if c not in ("movie_key", "bucket")]
    return lake.read(refresh.LAYER, "performance").select("movie_key", *measures)


def quote_in_force_at_load(spark, folder):
    """Each reported revenue figure at the exchange rate known when it first landed."""
    raw = _raw(spark, folder)
    return movement.revenue_at_first_rate(raw.movies_financials, raw.usd_quotes)


# ---------------------------------------------------------------- dashboards and people
def revenue_cube(spark, folder):
    """Movies and revenue by year, genre and production company with all subtotals."""
    p = _p(spark, folder)
    return reports.revenue_cube(p.dim_movies, p.fact_performance, p.bridge_movie_genre, p.dim_genres, p.bridge_movie_company, p.dim_companies)


def people_name_variants(spark, folder):
    """People who are probably credited under two spellings, with their movies."""
    p = _p(spark, folder)
    return people.name_variants(p.dim_people, p.bridge_movie_person)


def cast_influence(spark, folder):
    """Actors ranked by how closely shared casts tie them to movies with high revenue."""
    p = _p(spark, folder)
    return people.cast_influence(p.dim_people, p.bridge_movie_person, p.fact_performance)


# ---------------------------------------------------------------- suggestions
def review_rating_model(spark, folder):
    """Ratings predicted for the reviews that have none, with the model's error on held-out reviews."""
    return suggestions.predict_ratings(_p(spark, folder).silver_reviews)


def genre_from_synopsis(spark, folder):
    """Genres suggested for catalogued movies that have none, from title and synopsis."""
    p = _p(spark, folder)
    return suggestions.suggest_genres(p.silver_movies, p.silver_genres)
