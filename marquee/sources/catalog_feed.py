"""The incoming catalogue feed: all-text rows turned into typed movie rows.

Cleaning is column expressions over the whole feed; ids come from ``assign_keys``. The
sampler draws a repeatable uniform sample by ranking entries on a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip
from marquee.operators.keys import assign_keys, max_key

NULL_TEXT = r"\N"
MAX_MINUTES = 2**31 - 1

_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _number(col: str, pattern: str) -> tuple[Column, Column]:
    """(parsed decimal or NULL, TRUE when the text is neither \\N nor a number).

    A missing value (SQL NULL) reads like \\N."""
    raw = F.col(col)
    text = strip(raw)
    is_null = raw.isNull() | (raw == F.lit(NULL_TEXT))
    ok = text.rlike(pattern)
    value = F.when(~is_null & ok, text.try_cast("decimal(38,28)"))
    bad = ~is_null & ~F.coalesce(ok, F.lit(False))
    return value, bad


def _missing(col: str) -> Column:
    """Whether a field has no value. A number too large for its type is not missing, so it
    fails the range check instead of passing as unknown."""
    return F.col(col).isNull() | (F.col(col) == F.lit(NULL_TEXT))


def clean_genres(col: Column) -> Column:
    """Split on commas, trim and lower-case items, drop empty ones, join with ', '."""
    items = F.transform(F.split(col, ","), lambda x: F.lower(strip(x)))
    kept = F.filter(items, lambda x: x != "")
    return F.when(col == F.lit(NULL_TEXT), F.lit(None)).otherwise(F.array_join(kept, ", "))


def clean_catalog(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the feed: (accepted typed rows keyed by source_key, rejected source rows
    with a reason). Rows repeating a source_key are copies and count once."""
    feed = raw.dropDuplicates(["source_key"])
    year, bad_year = _number("release_year", _INT)
    dur, bad_dur = _number("duration_minutes", _INT)
    rating, bad_rating = _number("imdb_rating", _DEC)
    reason = (
        F.when(bad_year, "release_year not a number")
        .when(bad_dur, "duration_minutes not a number")
        .when(bad_rating, "imdb_rating not a number")
        .when(~F.coalesce(year.between(1900, 2030), _missing("release_year")), "release_year out of range")
        .when(~F.coalesce(dur.between(1, MAX_MINUTES), _missing("duration_minutes")), "duration_minutes out of range")
        .when(~F.coalesce(rating.between(0, 10), _missing("imdb_rating")), "imdb_rating out of range")
    )
    typed = feed.select(
        "*",
        reason.alias("reason"),
        strip("title").alias("_title"),
        strip("director").alias("_director"),
        year.try_cast("int").alias("_year"),
        clean_genres(F.col("genres")).alias("_genres"),
        dur.try_cast("int").alias("_dur"),
        F.round(rating, 1).try_cast("decimal(3,1)").alias("_rating"),
    )
    rejected = typed.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    accepted = typed.where(F.col("reason").isNull()).select(
        "source_key", F.col("_title").alias("title"), F.col("_director").alias("director"),
        F.col("_year").alias("release_year"), F.col("_genres").alias("genres"),
        F.col("_dur").alias("duration_minutes"), F.col("_rating").alias("imdb_rating"),
    )
    return accepted, rejected


def catalog_ingest(raw: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted feed rows with new movie ids after the catalogue's maximum, in
    source_key order (the source_key to movie_id mapping is kept on each row), and the
    rejected rows."""
    accepted, rejected = clean_catalog(raw)
    numbered = assign_keys(accepted, ["source_key"], "movie_id", max_key(movies, "movie_id"))
    return numbered.select(
        "movie_id", "source_key", "title", "director", "release_year", "genres", "duration_minutes", "imdb_rating"
    ), rejected


CATALOG_INGEST_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM catalog_raw),
c AS (
  SELECT source_key,
         regexp_replace(title, '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS title,
         regexp_replace(director, '^[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS director,
         release_year AS y, duration_minutes AS d, imdb_rating AS r, genres,
         regexp_replace(release_year, '^\s+|\s+$', '', 'g') AS ty,
         regexp_replace(duration_minutes, '^\s+|\s+$', '', 'g') AS td,
         regexp_replace(imdb_rating, '^\s+|\s+$', '', 'g') AS tr
  FROM f),
p AS (
  SELECT *,
    CASE WHEN y = '\N' THEN NULL ELSE TRY_CAST(ty AS DECIMAL(38,10)) END AS yv,
    CASE WHEN d = '\N' THEN NULL ELSE TRY_CAST(td AS DECIMAL(38,10)) END AS dv,
    CASE WHEN r = '\N' THEN NULL ELSE TRY_CAST(tr AS DECIMAL(38,10)) END AS rv
  FROM c
  WHERE (y IS NULL OR y = '\N' OR regexp_matches(ty, '^[+-]?[0-9]+$'))
    AND (d IS NULL OR d = '\N' OR regexp_matches(td, '^[+-]?[0-9]+$'))
    AND (r IS NULL OR r = '\N' OR regexp_matches(tr, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))),
ok AS (
  SELECT * FROM p
  WHERE (yv IS NULL OR yv BETWEEN 1900 AND 2030) AND (dv IS NULL OR dv > 0) AND (rv IS NULL OR rv BETWEEN 0 AND 10))
SELECT ((SELECT max(movie_id) FROM movies) + row_number() OVER (ORDER BY source_key))::BIGINT AS movie_id,
       source_key, title, director, yv::INT AS release_year,
       CASE WHEN genres = '\N' THEN NULL ELSE
         array_to_string(list_filter(list_transform(string_split(genres, ','), lambda x: lower(trim(x))), lambda x: x <> ''), ', ')
       END AS genres,
       dv::INT AS duration_minutes, round(rv, 1)::DECIMAL(3,1) AS imdb_rating
FROM ok
"""


# Up to this many rows a sample is a per-partition top-n merged in one task; larger
# samples are ranked with a distributed sort instead.
TOP_N_LIMIT = 100_000


def sample_catalog(raw: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct feed entries (all if fewer), drawn
    before cleaning. Entries are ranked by a seeded hash of source_key, so the draw does
    not depend on partitioning. Small samples take the top n per partition and merge
    them; large ones number the entries in hash order and keep ranks 1..n."""
    feed = raw.dropDuplicates(["source_key"]).withColumn("_h", F.xxhash64(F.lit(seed), F.col("source_key")))
    if n <= TOP_N_LIMIT:
        return feed.orderBy("_h", "source_key").limit(n).drop("_h")
    ranked = assign_keys(feed, ["_h", "source_key"], "_rank", 0)
    return ranked.where(F.col("_rank") <= n).drop("_h", "_rank")
