"""Edge cases of the cleansing rules, checked with ANSI mode both on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    canonical_key,
    lenient_int,
    normalize_name,
    parse_date,
    parse_money,
    popularity_unless_shifted,
    read_count,
    read_plain_double,
    read_rating,
    repair_text,
    sentinel_clean,
    translate_status,
)
from strata.functions.money import convert_currency, format_money, safe_percentage
from strata.plans.vocabulary import STATUS_FALLBACK, STATUS_LABELS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def apply(spark, values, rule, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(rule(F.col("x")).alias("y")).collect()]


def test_sentinels(session):
    assert apply(session, [" Dune ", "n/a", "Não Informado", "  ", None, "Unknown", "\tTab "],
                 sentinel_clean) == ["Dune", None, None, None, None, None, "\tTab"]


def test_status_translation(session):
    got = apply(session, ["post-production", "Post--Production", "Released-", "Cancelled", None, " released ",
                          "IN  production", "Rumored"],
                lambda c: translate_status(c, STATUS_LABELS, STATUS_FALLBACK))
    assert got == ["Pós-Produção", "Pós-Produção", "Não Informado", "Não Informado", "Não Informado",
                   "Lançado", "Em Produção", "Rumores"]


def test_dates_are_day_first_and_strict(session):
    got = apply(session, ["2024/05/30", "30/05/2024", "05-30-2024", "03/04/2020", "31/02/2020", "1/2/2020",
                          " 2020-01-01", "2020-01-01 10:00", "2020", "TBA", None], parse_date)
    d = dt.date
    assert got == [d(2024, 5, 30), d(2024, 5, 30), d(2024, 5, 30), d(2020, 4, 3), None, None, None, None, None,
                   None, None]


def test_repair_text(session):
    got = apply(session, ['A tale""45.002', 'a ""big"" day', "set in 1984", '""', "back\\slash", "keep 12 here",
                          "N/A", "  "], repair_text)
    assert got == ["A tale", 'a "big" day', "set in", None, "backslash", "keep 12 here", None, None]


def test_money(session):
    got = apply(session, ["$ 1,500", "18.0K", "usd 10.0m", "2.8B", "1,5M", "0.001", "0", "-800526015",
                          "Unknown", "1.000.000", "US$ 10", "R$ 10", " 250409000 ", None], parse_money)
    assert got == [Decimal("1500.00"), Decimal("18000.00"), Decimal("10000000.00"), Decimal("2800000000.00"),
                   Decimal("15000000.00"), Decimal("0.00"), None, None, None, None, None, None,
                   Decimal("250409000.00"), None]


def test_bounded_numbers(session):
    values = ["7,5", "10", "79.97", "abc", "0", "12.0", "1,234", "-1", "N/A", None]
    assert apply(session, values, read_rating) == [7.5, 10.0, None, None, 0.0, None, 1.234, None, None, None]
    assert apply(session, values, read_count) == [None, 10, None, None, 0, None, None, None, None, None]


def test_review_rating_rejects_commas(session):
    got = apply(session, ["10", "11", "7,5", "8.0", " 8 ", "abc", ""],
                lambda c: F.when(read_plain_double(c).between(0, 10), read_plain_double(c)))
    assert got == [10.0, None, None, 8.0, 8.0, None, None]


def test_lenient_int(session):
    assert apply(session, [" 12 ", "12.7", "12.0", "abc", "3000000000", "07", "-0.5", "1h 40m", "", "12."],
                 lenient_int) == [12, 12, 12, None, None, 7, 0, None, None, 12]


def test_column_shift(session):
    df = session.createDataFrame(
        [("2020", "3", "7.0", "10"), ("2020", "30", "7.0", "10"), ("2020", None, "7.0", "10"),
         ("2020.0", "3", "7.0", "10"), ("154,34", "3", "7.0", "10"), ("5.0", "3", "7.0", "N/A"),
         ("Released", "3", "7.0", "10")],
        "popularity string, vote_count string, averageRating string, numVotes string")
    got = [r[0] for r in df.select(popularity_unless_shifted("popularity", "vote_count", "averageRating",
                                                             "numVotes")).collect()]
    assert got == [None, 2020.0, 2020.0, 2020.0, 154.34, None, None]


def test_names(session):
    got = apply(session, ["conan O'BRIEN", "jean-luc", "N/A", "x", "12.5", "/p.JPG", "www.a.b", "  ",
                          "HTTP://x.y", "['  Seldeas Housstemvul '"], normalize_name)
    assert got == ["Conan Obrien", "Jean-luc", None, None, None, None, None, None, None, "Seldeas Housstemvul"]


def test_canonical_key(session):
    df = session.createDataFrame([("tt1", "1"), (" tt1 ", "2"), ("N/A", "3"), (None, "4"), (" NULL ", None)],
                                 "tconst string, id string")
    assert [r[0] for r in df.select(canonical_key("tconst", "id")).collect()] == ["tt1", "tt1", "3", "4", None]


def test_currency_profit_margin(session):
    df = session.createDataFrame(
        [(Decimal("2800000000.00"), Decimal("5.1569")), (Decimal("2320250281.00"), Decimal("5.1569")),
         (Decimal("2052415039.00"), Decimal("5.1569"))], "amount decimal(18,2), rate decimal(18,4)")
    got = [r[0] for r in df.select(convert_currency(F.col("amount"), F.col("rate"))).collect()]
    assert got == [Decimal("14439320000.00"), Decimal("11965298674.09"), Decimal("10584099114.62")]
    pct = session.createDataFrame([(Decimal("300"), Decimal("100")), (Decimal("300"), None)],
                                  "revenue decimal(18,2), budget decimal(18,2)")
    profit = F.col("revenue") - F.col("budget")
    rows = pct.select(profit.alias("p"), safe_percentage(profit, F.col("revenue")).alias("m")).collect()
    assert [(r.p, r.m) for r in rows] == [(Decimal("200.00"), Decimal("66.67")), (None, None)]


def test_money_rendering(session):
    got = apply(session, [Decimal("1234.5"), Decimal("0"), None], lambda c: format_money(c), "decimal(18,2)")
    assert got == ["US$ 1,234.50", "valor não informado", "valor não informado"]
