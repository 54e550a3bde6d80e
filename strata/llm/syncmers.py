"""Document fingerprints from closed syncmers.

A run of ``WORDS`` words is an anchor when, of the word pairs inside it, the one with the
smallest hash is the first or the last. Whether a run is an anchor depends on its own words
only, so equal passages carry the same anchors wherever they stand, and an edit changes only
the anchors that overlap it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5

_BLANKS = r"[\x20\x09-\x0D]+"


def _pair_hashes(text: Column) -> Column:
    """Hashes of the neighbouring word pairs of a text, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANKS), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _joined(hashes: Column) -> Column:
    return F.zip_with(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))), F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def _marks(pairs: Column) -> Column:
    """Per position the anchor's hash, or NULL where the run that starts there is none."""
    def mark(first, i):
        last = F.get(pairs, i + WORDS - 2)
        inner = F.least(*[F.get(pairs, i + k) for k in range(1, WORDS - 2)])
        return F.when(F.least(first, last) <= inner, F.xxhash64(first, F.get(pairs, i + 2), last))
    return F.transform(F.slice(pairs, 1, F.greatest(F.size(pairs) - (WORDS - 2), F.lit(0))), mark)


def add_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: an array with one entry per word run of ``text``, in order; the anchor's hash
    at its position, NULL at positions without an anchor.

    A text with words but without anchors (fewer than five words, for instance) gets one: the
    hash of all its words. NULL, empty and blank texts get an empty array.
    """
    words, pairs = f"__{name}_words", f"__{name}_pairs"
    marks = f"__{name}_marks"
    return (df.withColumn(words, _pair_hashes(F.col(text)))
            .withColumn(pairs, _joined(F.col(words)))
            .withColumn(marks, _marks(F.col(pairs)))
            .withColumn(name, F.when(F.size(F.array_compact(marks)) > 0, F.col(marks))
                        .when(F.size(words) > 0, F.array(F.xxhash64(F.col(words))))
                        .otherwise(F.array().cast("array<bigint>")))
            .drop(words, pairs, marks))


def fingerprint(anchors: Column) -> Column:
    """The anchors of a text in order, as text: the low 32 bits of each in hexadecimal digits."""
    return F.array_join(F.transform(F.array_compact(anchors), lambda h: F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over all anchors of two fingerprints, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def with_next(docs: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row values of the next row in descending ``order``; after the last comes the first.

    ``columns`` maps existing columns to the names under which the next row's values appear.
    The order is cut at quantiles of the key into many small stretches, each sorted on its own;
    the row that heads a stretch is also sent to the stretch before it, so no sort or window
    spans the table and rows travel once. Rows without a key come last.
    """
    spark = docs.sparkSession
    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(order, [i / stretches for i in range(1, stretches)], F.lit(10 * stretches)).alias("cuts"),
                    F.max(order).alias("top")).first()
    heads = sorted({*(cuts["cuts"] or []), *([] if cuts["top"] is None else [cuts["top"]])}, reverse=True) or [0]
    bounds = F.array(*[F.lit(h).cast("bigint") for h in heads])
    place = F.greatest(F.size(F.filter(bounds, lambda b: b >= F.col(order))) - 1, F.lit(0))
    place = F.when(F.col(order).isNull(), F.lit(len(heads) - 1)).otherwise(place)
    is_head = F.array_contains(bounds, F.col(order))
    copies = F.when(is_head, F.array(place, F.pmod(place - 1, F.lit(len(heads))))).otherwise(F.array(place))
    spread = docs.select("*", F.posexplode(copies).alias("__guest", "__stretch"))
    ahead = Window.partitionBy("__stretch").orderBy("__guest", F.col(order).desc_nulls_last(), F.xxhash64(*columns))
    return (spread.withColumns({new: F.lead(old).over(ahead) for old, new in columns.items()})
            .filter(F.col("__guest") == 0).drop("__guest", "__stretch"))


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, to show how fingerprints follow edits.

    The edit replaces the last third of a text's characters by the start of the next document's
    text. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness to the edited text) and ``near_next``
    (likeness to the next document). A NULL text counts as empty; repeated ids keep a row each;
    if no row has an id, the last one is followed by an empty text; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = add_anchors(rows, "text", "anchors").withColumn("anchors", F.array_compact("anchors"))
    rows = with_next(rows, "doc_id", {"text": "next_text", "anchors": "next_anchors"})
    rows = rows.withColumns({"next_text": F.coalesce("next_text", F.lit("")), "next_anchors": F.coalesce("next_anchors", F.array().cast("array<bigint>"))})
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n_chars - cut), F.substring(F.col("next_text"), F.lit(1), cut)))
    rows = add_anchors(rows, "edited", "edited_anchors").withColumn("edited_anchors", F.array_compact("edited_anchors"))
    return rows.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"), fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
