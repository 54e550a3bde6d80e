"""Text rules: placeholder nulling, status translation, synopsis repair, list splitting
and name normalisation."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder words that mean "no value", compared after trimming spaces and upper-casing.
SENTINELS = ("UNKNOWN", "NÃO INFORMADO", "NAO INFORMADO", "NONE", "N/A", "NULL", "")

# Separators of multi-valued text fields: any run of commas, semicolons and pipes.
LIST_SEPARATOR = "[,;|]+"

# Characters removed from each list item: double and single quotes, brackets and braces.
LIST_PUNCTUATION = "[\"'\\[\\]{}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_once(value: Column, rule: Callable[[Column], Column]) -> Column:
    """``rule(value)``, with ``value`` computed once per row however often the rule names it.

    Spark repeats an expression inside conditions and their branches, which multiplies the work
    of nested text rules."""
    return F.get(F.transform(F.array(value), rule), F.lit(0))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and newlines stay)."""
    return F.trim(_col(c))


def sentinel_clean(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Trim spaces, then turn a case-insensitive placeholder word into NULL."""
    trimmed = trim_spaces(c)
    return F.when(~F.upper(trimmed).isin(list(sentinels)), trimmed)


def default_blank(c: Column | str, default: str) -> Column:
    """Trimmed text, or ``default`` when it is NULL or empty after trimming."""
    trimmed = trim_spaces(c)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)


def translate_status(c: Column | str, labels: Mapping[str, str], fallback: str) -> Column:
    """Normalise a category (trim, upper-case, hyphens to spaces, collapse whitespace runs)
    and translate it through ``labels``; anything else, NULL included, becomes ``fallback``."""
    key = F.regexp_replace(F.regexp_replace(F.upper(trim_spaces(c)), "-", " "), "\\s+", " ")
    out = None
    for raw, label in labels.items():
        out = (F.when(key == raw, F.lit(label)) if out is None
               else out.when(key == raw, F.lit(label)))
    return F.lit(fallback) if out is None else out.otherwise(F.lit(fallback))


def repair_text(c: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Repair free text that leaked a trailing number and CSV escape debris.

    Steps: placeholder rule; drop a final integer or decimal together with the run of
    quotes, backslashes and whitespace right before it; collapse runs of two or more quotes
    or backslashes into one quote; drop other backslashes; strip quotes and whitespace at
    both ends; nothing left gives NULL.
    """
    s = sentinel_clean(c, sentinels)
    s = F.regexp_replace(s, "[\"\\\\\\s]+\\d+(\\.\\d+)?$", "")
    s = F.regexp_replace(s, "[\"\\\\]{2,}", "\"")
    s = F.regexp_replace(s, "\\\\", "")
    s = F.regexp_replace(s, "^[\"\\s]+|[\"\\s]+$", "")
    return apply_once(s, lambda text: F.when(~text.rlike("^\\s*$"), text))


def split_list(c: Column | str) -> Column:
    """Split a delimited list on runs of , ; | into its raw pieces (empty pieces kept).
    A NULL list gives a NULL array, which ``explode`` turns into no rows."""
    return F.split(_col(c), LIST_SEPARATOR, -1)


def clean_token(c: Column | str) -> Column:
    """Delete quotes, brackets and braces from a list piece and trim spaces."""
    return F.trim(F.regexp_replace(_col(c), LIST_PUNCTUATION, ""))


def is_canonical(c: Column | str, vocabulary: Iterable[str]) -> Column:
    """Case-sensitive membership in a closed vocabulary."""
    return _col(c).isin(list(vocabulary))


def title_case_token(raw_token: Column | str) -> Column:
    """Delete quotes, brackets and braces, trim, then upper-case the first letter of each
    space-separated word and lower-case the rest."""
    return F.initcap(clean_token(raw_token))


def _junk_name_pattern(sentinels: Iterable[str]) -> str:
    words = "|".join(re.escape(w.lower()) for w in sentinels if w)
    return (f"^({words})$"                     # a placeholder word
            "|^[0-9. \\-]+$"                  # only digits, dots, spaces and hyphens
            "|\\.(jpg|jpeg|png|webp)"         # an image file name
            "|^(http|www\\.)")                 # a URL


def accept_name(name: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """``name`` unless it is junk: shorter than two characters (empty included), a
    placeholder, only digits/dots/spaces/hyphens, an image file name, or a URL (``http`` or
    ``www.`` prefix); the tests ignore case."""
    name = _col(name)
    junk = (F.length(name) < 2) | F.lower(name).rlike(_junk_name_pattern(sentinels))
    return F.when(~junk, name)


def normalize_name(raw_token: Column | str, sentinels: Iterable[str] = SENTINELS) -> Column:
    """Clean a credit token into a title-cased name, or NULL when it is junk."""
    return apply_once(title_case_token(raw_token), lambda name: accept_name(name, sentinels))
