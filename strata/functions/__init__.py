"""Column -> Column cleansing rules.

Every rule is a composition of built-in Spark expressions, so it runs inside whole-stage
code generation, needs no Python worker and gives the same result with ANSI mode on or off
(all casts are ``try_`` casts guarded by explicit patterns).
"""

from strata.functions.dates import DATE_LAYOUTS, parse_date
from strata.functions.keys import canonical_key
from strata.functions.money import convert_currency, format_money, safe_percentage
from strata.functions.numbers import (
    lenient_int,
    parse_money,
    popularity_unless_shifted,
    read_count,
    read_plain_double,
    read_rating,
)
from strata.functions.text import (
    SENTINELS,
    accept_name,
    clean_token,
    default_blank,
    is_canonical,
    normalize_name,
    repair_text,
    sentinel_clean,
    split_list,
    title_case_token,
    translate_status,
    trim_spaces,
)

__all__ = [
    "DATE_LAYOUTS", "SENTINELS", "accept_name", "canonical_key", "clean_token", "convert_currency",
    "default_blank", "format_money", "is_canonical", "lenient_int", "normalize_name",
    "parse_date", "parse_money", "popularity_unless_shifted", "read_count",
    "read_plain_double", "read_rating", "repair_text", "safe_percentage", "sentinel_clean",
    "split_list", "title_case_token", "translate_status", "trim_spaces",
]
