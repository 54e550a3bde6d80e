"""Removal of lines that recur across documents, by log templates.

Lines are parsed into a tree of fixed depth, as log parsers do: first by their number of
words, then by their leading words, where a word that holds a digit counts as a variable
field. Below that the rest of the line is cut into four segments. Two lines share a template
if all segments are equal, or, for lines long enough, all but one: the odd segment then holds
the variable field. Templates found in enough documents are boilerplate. Lines in which variable
fields outnumber the other words, as rows of a table do, are alike only if their text is equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

LEADING_WORDS = 2
SEGMENTS = 4
FIELD = "<*>"

# In a text with single blanks, one before each word. Without backtracking, so that very long words take linear time.
_VARIABLE = r" [^ 0-9]*+[0-9][^ ]*+"
_BLANKS = r"[\x20\x09-\x0D]+"


def line_words(line: Column) -> Column:
    """The words of a line in lower case, each word with a digit replaced by one mark."""
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(line), _BLANKS, " ")))
    return F.split(F.ltrim(F.regexp_replace(spaced, _VARIABLE, f" {FIELD}")), " ")


def with_templates(lines: DataFrame, min_words: int, min_words_variable: int) -> DataFrame:
    """``lines`` (``doc_id``, ``line`` and ``value``) with their number of words ``n``, one row for each hash of a
    ``template`` that a line belongs to; lines under ``min_words`` words have none.

    Words and the hashes of segments are columns of their own, so each is worked out once per line.
    """
    words = lines.withColumn("words", line_words(F.col("value"))).withColumn("n", F.size("words"))
    step = F.ceil((F.col("n") - LEADING_WORDS) / SEGMENTS).cast("int")
    segments = words.withColumn("step", step).select(
        "doc_id", "line", "value", "n", (2 * F.size(F.array_remove("words", FIELD)) < F.col("n")).alias("mostly_fields"),
        F.xxhash64("n", F.slice("words", 1, LEADING_WORDS)).alias("lead"),
        *[F.xxhash64(F.slice("words", F.lit(LEADING_WORDS + 1) + F.col("step") * i, F.col("step"))).alias(f"part{i}") for i in range(SEGMENTS)])
    parts = [f"part{i}" for i in range(SEGMENTS)]
    text = F.xxhash64(F.trim(F.regexp_replace("value", _BLANKS, " ")))
    whole = F.xxhash64("lead", *parts)
    open_one = [F.xxhash64("lead", F.lit(i), *[p for p in parts if p != parts[i]]) for i in range(SEGMENTS)]
    templates = (F.when((F.col("n") >= min_words) & F.col("mostly_fields"), F.array(text))
                 .when(F.col("n") >= max(min_words_variable, LEADING_WORDS + SEGMENTS), F.array(whole, *open_one))
                 .when(F.col("n") >= max(min_words, LEADING_WORDS + 1), F.array(whole)))
    return segments.select("doc_id", "line", "n", F.explode(templates).alias("template"))


def recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3,
                    min_words: int = 3, min_words_variable: int = 12, min_docs_long: int = 2, min_words_long: int = 50) -> DataFrame:
    """Lines whose template occurs in at least ``min_docs`` documents.

    For lines of ``min_words_long`` words or more ``min_docs_long`` documents are enough, as two
    authors do not write the same long passage by chance.

    Returns ``doc_id`` and ``lines``, the sorted positions (from 0) of the lines to drop. The
    document with the smallest id among those that carry a template keeps its lines, so of a
    group of copied documents one stays whole. Documents without such lines have no row.
    """
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "value"))
    least = F.when(F.col("n") >= min_words_long, min_docs_long).otherwise(min_docs).alias("least")
    found = with_templates(lines, min_words, min_words_variable).select("doc_id", "line", least, "template")
    found = stored(found, "line-templates")
    recurring = (found.groupBy("template", "doc_id").agg(F.min("least").alias("least"))
                 .groupBy("template").agg(F.count("least").alias("docs"), F.min("doc_id").alias("first_doc"), F.min("least").alias("least"))
                 .filter("docs >= least").select("template", "first_doc"))
    dropped = found.join(recurring, "template").filter(F.col("doc_id") != F.col("first_doc"))
    return dropped.groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_recurring_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``docs`` with the lines of recurring templates taken out of ``text``.

    All rows and columns stay; ``dropped_lines`` and ``kept_lines`` (int) are added, or replaced if
    ``docs`` has columns of these names.
    A text that loses all lines becomes empty; a NULL text stays NULL. Repeated ids count as one
    document. ``limits`` are those of ``recurring_lines``.
    """
    # Longer than any column's name, so none can clash.
    free = "_" * max(map(len, docs.columns))
    gone_id, gone, lines = f"{free}id", f"{free}gone", f"{free}lines"
    found = recurring_lines(docs, doc_id, text, **limits).toDF(gone_id, gone)
    joined = docs.join(found, F.col(doc_id) == F.col(gone_id), "left").withColumn(lines, F.split(F.col(text), "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get(F.col(lines), i)), "\n")
    dropped = F.when(F.col(gone).isNull(), F.lit(0)).otherwise(F.size(gone))
    count = F.when(F.col(lines).isNull(), F.lit(0)).otherwise(F.size(lines))
    return joined.withColumns({
        "dropped_lines": dropped, "kept_lines": count - dropped, text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(rebuilt),
    }).drop(gone_id, gone, lines)
