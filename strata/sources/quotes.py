"""Quote-service responses: validation, quarantine, flattening and date windows."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.csv_ingest import stamp_load

# Time zone of the quote service, used for the default request window.
SERVICE_TIME_ZONE = "America/Recife"
DEFAULT_WINDOW_DAYS = 7
REQUEST_DATE_LAYOUT = "%m-%d-%Y"

# A finite JSON number written as text.
_JSON_NUMBER = "^-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_numeric_variant(type_name: Column) -> Column:
    return type_name.isin(list(_NUMERIC_VARIANTS)) | type_name.startswith("DECIMAL")


def _item_problem(item: Column) -> Column:
    """NULL when one quote item is valid, else a short reason."""
    rate = F.try_variant_get(item, "$.cotacaoCompra", "variant")
    rate_type = F.schema_of_variant(rate)
    rate_text = F.try_variant_get(item, "$.cotacaoCompra", "string")
    time_type = F.schema_of_variant(F.try_variant_get(item, "$.dataHoraCotacao", "variant"))
    rate_ok = _is_numeric_variant(rate_type) | ((rate_type == "STRING") & rate_text.rlike(_JSON_NUMBER))
    return (F.when(~F.coalesce(F.schema_of_variant(item).startswith("OBJECT"), F.lit(False)), F.lit("item is not an object"))
            .when(~F.coalesce(rate_ok, F.lit(False)), F.lit("rate missing or not a number"))
            .when(~F.coalesce(time_type == "STRING", F.lit(False)), F.lit("quote time missing or not text")))


def validate_quote_payloads(payloads: DataFrame, payload_col: str = "payload",
                            id_col: str = "payload_id") -> DataFrame:
    """Parse each landed response once and attach ``problem`` (NULL when valid) and ``items``.

    Valid: the whole text is one JSON object with a string ``@odata.context`` and an array
    ``value`` whose every item has ``cotacaoCompra`` as a finite number (or text holding
    one) and ``dataHoraCotacao`` as text. Extra keys are ignored; an empty array is valid.
    Validation is per row with higher-order functions, so it needs no shuffle.
    """
    doc = F.try_parse_json(F.col(payload_col))
    parsed = payloads.select(id_col, *[c for c in payloads.columns if c not in (id_col,)],
                             doc.alias("__doc"))
    items = F.try_variant_get("__doc", "$.value", "array<variant>")
    ctx_type = F.schema_of_variant(F.try_variant_get("__doc", "$['@odata.context']", "variant"))
    problems = F.filter(F.transform(F.col("__items"), _item_problem), lambda p: p.isNotNull())
    parsed = parsed.withColumn("__items", items)
    return parsed.withColumn("problem", (
        F.when(F.col("__doc").isNull(), F.lit("not valid JSON"))
        .when(~F.schema_of_variant("__doc").startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~F.coalesce(ctx_type == "STRING", F.lit(False)), F.lit("missing @odata.context"))
        .when(F.col("__items").isNull(), F.lit("value is not an array"))
        .when(F.size(problems) > 0, F.element_at(problems, 1))
    )).withColumnRenamed("__items", "items").drop("__doc")


def flatten_quotes(validated: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """One row per item of each valid payload: (payload_id, cotacaoCompra, dataHoraCotacao)."""
    good = validated.filter(F.col("problem").isNull())
    items = good.select(id_col, F.explode("items").alias("__item"))
    return items.select(
        id_col,
        F.try_variant_get("__item", "$.cotacaoCompra", "double").alias("cotacaoCompra"),
        F.try_variant_get("__item", "$.dataHoraCotacao", "string").alias("dataHoraCotacao"),
    )


def quarantine(validated: DataFrame, id_col: str = "payload_id") -> DataFrame:
    """Invalid responses with their id and the reason they were rejected."""
    return validated.filter(F.col("problem").isNotNull()).select(id_col, F.col("problem").alias("reason"))


def ingest_quote_payloads(payloads: DataFrame, id_col: str = "payload_id") -> tuple[DataFrame, DataFrame]:
    """Deduplicate landed responses (copies share their id), validate, and split into the
    flattened quote rows and the quarantine."""
    distinct = payloads.dropDuplicates([id_col])
    validated = validate_quote_payloads(distinct, id_col=id_col)
    return flatten_quotes(validated, id_col), quarantine(validated, id_col)


def land_quote_payloads(lake, payloads: DataFrame, loaded_at=None, layer: str = "raw",
                        quotes_table: str = "usd_quotes", quarantine_table: str = "quote_quarantine",
                        id_col: str = "payload_id", window: tuple[date, date] | None = None) -> DataFrame:
    """Append the valid responses' quote rows to the raw quote table with one load stamp, and
    the invalid responses (id and reason) to the quarantine table; returns the accepted rows
    (payload_id, cotacaoCompra, dataHoraCotacao) as read back from the raw layer. With a
    ``window`` (first and last day), only quotes of those days are landed."""
    when = loaded_at or datetime.now(timezone.utc)
    quotes, rejected = ingest_quote_payloads(payloads, id_col)
    if window:
        quotes = quotes.filter(quote_day("dataHoraCotacao").between(*map(F.lit, window)))
    stamp = "ingestion_datetime"
    lake.write_load(stamp_load(quotes, when), layer, f"{quotes_table}_by_payload", stamp)
    landed = lake.read(layer, f"{quotes_table}_by_payload").filter(F.col(stamp) == F.lit(when).cast("timestamp"))
    lake.write_load(landed.drop(id_col), layer, quotes_table, stamp)
    lake.write_load(stamp_load(rejected, when), layer, quarantine_table, stamp)
    return landed.select(id_col, "cotacaoCompra", "dataHoraCotacao")


def request_window(start: str | None, end: str | None, as_of: datetime | None = None,
                   tz: str = SERVICE_TIME_ZONE, days: int = DEFAULT_WINDOW_DAYS) -> tuple[date, date]:
    """Resolve a ``MM-dd-yyyy`` request window; blank end is the as-of date in the service's
    time zone and blank start is that date minus ``days``."""
    now = as_of or datetime.now(timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    local_today = now.astimezone(ZoneInfo(tz)).date()
    end_d = datetime.strptime(end.strip(), REQUEST_DATE_LAYOUT).date() if end and end.strip() else local_today
    start_d = (datetime.strptime(start.strip(), REQUEST_DATE_LAYOUT).date() if start and start.strip()
               else end_d - timedelta(days=days))
    return start_d, end_d


def quote_day(time_text: Column | str) -> Column:
    """The calendar day of a quote: the date part of its ``yyyy-MM-dd HH:mm:ss.SSS`` text."""
    c = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def restrict_to_window(quotes: DataFrame, start: str | None, end: str | None,
                       as_of: datetime | None = None, tz: str = SERVICE_TIME_ZONE,
                       time_col: str = "dataHoraCotacao") -> DataFrame:
    """Quotes whose day lies in the resolved window (inclusive); rows are kept unchanged."""
    start_d, end_d = request_window(start, end, as_of, tz)
    return quotes.filter(quote_day(time_col).between(F.lit(start_d), F.lit(end_d)))
