"""Total revenue after every daily run, and what moved it: the exchange rate or the data.

Rebuilding the performance fact for each run would read the raw history once per run. Here all
runs come from one pass: whatever decides a movie's revenue (the id kept for its work, the best
amount of an id, the engagement rows that repeat it) enters and leaves as a signed change, and
running sums over the runs give each run's state.

Amounts are converted and rounded one by one, at another rate in each run. Cents times a rate of
four places round by their last four digits only, so sums per last four digits are enough to get
every run's exact total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import canonical_key, lenient_int, parse_money
from strata.operators.asof import known_at
from strata.session import materialize
from strata.sources.quotes import quote_day

STAMP = "ingestion_datetime"
TOTAL = "decimal(28,2)"

_WHOLE = "decimal(38,0)"
# Below this many cents no converted amount exceeds the largest one that the fact stores.
_SMALL_CENTS = 10 ** 16


def _utc_day(stamp: str = STAMP) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86400).cast("int"))


def _calendar(info: DataFrame, *others: DataFrame) -> DataFrame:
    """``day``, ``run`` (counted from 1) and ``run_date``: the first run on or after each day with a load.

    One row per day, so the windows without partitions stay small.
    """
    runs = info.select(_utc_day().alias("day")).distinct().withColumn("run_date", F.col("day"))
    days = runs
    for other in others:
        days = days.unionByName(other.select(_utc_day().alias("day")).distinct(), allowMissingColumns=True)
    days = days.groupBy("day").agg(F.max("run_date").alias("run_date"))
    following = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    dated = days.withColumn("run_date", F.min("run_date").over(following)).filter("run_date IS NOT NULL")
    return dated.withColumn("run", F.dense_rank().over(Window.orderBy("run_date")))


def _kept_ids(info: DataFrame) -> DataFrame:
    """``id``, ``run`` and ``movies``: by how many works that keep the id their number changes in the run."""
    # The newest load of a run decides, in it the smallest id text.
    choice = F.min(F.struct((-F.unix_micros(STAMP)).alias("age"), F.col("id").isNull().alias("missing"), F.col("id").alias("text")))
    kept = info.withColumn("chave", canonical_key("tconst", "id")).groupBy("chave", "run").agg(choice.alias("kept"))
    kept = kept.select("chave", "run", lenient_int("kept.text").alias("id"))
    before = F.lag("id").over(Window.partitionBy("chave").orderBy("run"))
    changed = kept.withColumn("before", before).filter(~F.col("id").eqNullSafe(F.col("before")))
    both = F.array(F.struct(F.col("id"), F.lit(1).alias("movies")), F.struct(F.col("before").alias("id"), F.lit(-1).alias("movies")))
    return changed.select("run", F.inline(both)).filter("id IS NOT NULL")


def _repeats(movies: DataFrame, metrics: DataFrame) -> DataFrame:
    """``id``, ``since`` and ``until`` (runs): how many fact rows ``times`` carry each amount of the id."""
    texts = metrics.groupBy(F.col("id").alias("text")).agg(F.min("run").alias("run"))
    engagement = texts.select(lenient_int("text").alias("id"), "run", F.lit(1).alias("texts")).filter("id IS NOT NULL")
    changes = movies.unionByName(engagement, allowMissingColumns=True).groupBy("id", "run").agg(F.sum("movies").alias("movies"), F.sum("texts").alias("texts"))
    by_run = Window.partitionBy("id").orderBy("run")

    def now(c: str) -> Column:
        return F.coalesce(F.sum(c).over(by_run), F.lit(0))

    states = changes.select("id", F.col("run").alias("since"), F.lead("run").over(by_run).alias("until"), (now("movies") * F.greatest(now("texts"), F.lit(1))).alias("times"))
    return states.filter("times > 0")


def _best_amounts(financials: DataFrame) -> DataFrame:
    """``id``, ``since``, ``until`` and ``cents``: the largest revenue so far of each raw id text."""
    by_run = Window.partitionBy("text").orderBy("run")
    largest = financials.groupBy(F.col("id").alias("text"), "run").agg(F.max(parse_money("revenue")).alias("amount"))
    largest = largest.withColumn("best", F.max("amount").over(by_run)).withColumn("before", F.lag("best").over(by_run))
    changed = largest.filter("best IS NOT NULL AND (before IS NULL OR best > before)")
    return changed.select(lenient_int("text").alias("id"), F.col("run").alias("since"), F.lead("run").over(by_run).alias("until"),
                          (F.col("best") * 100).cast("long").alias("cents")).filter("id IS NOT NULL")


def _rates(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """``run`` and ``rate`` (ten-thousandths): the last rate of the series after each run that has one."""
    dated = quotes.withColumn("quote_day", quote_day("dataHoraCotacao")).filter("quote_day IS NOT NULL")
    last = F.max(F.struct("quote_day", "dataHoraCotacao", STAMP, "cotacaoCompra")).alias("last")
    per_run = calendar.select("run").distinct().join(dated.groupBy("run").agg(last), "run", "left")
    so_far = F.max("last").over(Window.orderBy("run"))
    return per_run.withColumn("last", so_far).select("run", (F.col("last.cotacaoCompra").try_cast("decimal(18,4)") * 10000).cast("long").alias("rate"))


def revenue_movement_by_run(info: DataFrame, financials: DataFrame, metrics: DataFrame, quotes: DataFrame) -> DataFrame:
    """One row per run, which is a UTC date with a catalogue load, in the state that all loads up to it give.

    Besides the rate and both totals: the change of the local total since the run before, the part that
    the earlier dollar total takes from the new rate, and the rest, which new data brought.
    """
    # A row per day; many steps below read it.
    calendar = materialize(_calendar(info, financials, metrics, quotes))

    def placed(feed: DataFrame) -> DataFrame:
        # The calendar has one row per day.
        return feed.withColumn("day", _utc_day()).join(F.broadcast(calendar.select("day", "run")), "day")

    repeats = _repeats(_kept_ids(placed(info)), placed(metrics))
    amounts = _best_amounts(placed(financials))
    since, until = F.greatest(amounts.since, repeats.since), F.least(amounts.until, repeats.until)
    met = amounts.join(repeats, "id").select("cents", "times", since.alias("since"), until.alias("until")).filter("until IS NULL OR since < until")
    both = F.array(F.struct(F.col("since").alias("run"), F.col("times").alias("n")), F.struct(F.col("until").alias("run"), (-F.col("times")).alias("n")))
    digits = F.when(F.col("cents") < _SMALL_CENTS, F.col("cents") % 10000).otherwise(F.col("cents")).alias("digits")
    changes = met.select("cents", digits, F.inline(both)).filter("run IS NOT NULL").groupBy("digits", "run").agg(
        F.sum("n").alias("n"), F.sum(F.col("n").cast(_WHOLE) * F.col("cents")).cast(_WHOLE).alias("cents"))

    rates = materialize(_rates(placed(quotes), calendar))
    by_run = Window.partitionBy("digits").orderBy("run")
    last_run = calendar.agg(F.max("run")).scalar()
    states = changes.select("digits", "run", F.sum("n").over(by_run).alias("n"), F.sum("cents").over(by_run).cast(_WHOLE).alias("cents"),
                            F.coalesce(F.lead("run").over(by_run) - 1, last_run).alias("until")).filter("n > 0")
    states = states.select("digits", "n", "cents", F.explode(F.sequence("run", "until")).alias("run"))
    rated = states.join(F.broadcast(rates), "run")
    left_over = (F.col("digits") % 10000 * F.col("rate") + 5000) % 10000
    converted = ((F.col("cents") * F.col("rate")).cast(_WHOLE) + F.col("n") * (5000 - left_over)).cast(_WHOLE)
    too_large = (F.col("digits") >= _SMALL_CENTS) & (F.col("digits").cast("decimal(20,0)") * F.col("rate") + 5000 >= F.lit(str(10 ** 22)).cast("decimal(23,0)"))
    totals = rated.groupBy("run").agg(F.sum("cents").alias("usd"), F.sum(F.when(~too_large, converted)).alias("brl"))

    runs = calendar.select("run", "run_date").distinct().join(rates, "run").join(totals, "run", "left").select(
        "run_date", (F.col("rate") / F.lit(10000).cast("decimal(5,0)")).cast("decimal(18,4)").alias("cotacao_compra"),
        (F.col("usd").cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(TOTAL).alias("receita_total_usd"),
        (F.col("brl").cast("decimal(34,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast(TOTAL).alias("receita_total_brl"))
    in_order = Window.orderBy("run_date")
    change = (F.col("receita_total_brl") - F.lag("receita_total_brl").over(in_order)).cast(TOTAL)
    rate_change = F.col("cotacao_compra") - F.lag("cotacao_compra").over(in_order)
    effect = F.round(F.lag("receita_total_usd").over(in_order).cast("decimal(20,2)") * rate_change.cast("decimal(12,4)"), 2).cast(TOTAL)
    moved = runs.withColumns({"change_brl": change, "rate_effect_brl": effect})
    return moved.withColumn("data_effect_brl", (F.col("change_brl") - F.col("rate_effect_brl")).cast(TOTAL))


def revenue_at_first_rate(financials: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each revenue figure that was ever reported, at the exchange rate known when it first landed.

    A figure is an id text with an amount. Quotes that land later, also for an earlier day, change nothing.
    """
    figures = financials.select("id", parse_money("revenue").alias("receita_usd"), STAMP).filter("receita_usd IS NOT NULL")
    figures = figures.groupBy("id", "receita_usd").agg(F.min(STAMP).alias("first_loaded"))
    dated = quotes.select(F.col(STAMP).alias("first_loaded"), quote_day("dataHoraCotacao").alias("day"), "dataHoraCotacao", F.col(STAMP).alias("landed"), "cotacaoCompra")
    rates = known_at(figures, dated.filter("day IS NOT NULL"), "first_loaded", ["day", "dataHoraCotacao", "landed", "cotacaoCompra"])
    rate = F.col("known.cotacaoCompra").try_cast("decimal(18,4)")
    return figures.join(rates, "first_loaded", "left").select(
        "id", "receita_usd", "first_loaded", F.col("known.day").alias("data_cotacao"), rate.alias("cotacao_compra"), F.round(F.col("receita_usd") * rate, 2).cast(TOTAL).alias("receita_brl"))
