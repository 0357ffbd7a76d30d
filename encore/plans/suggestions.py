"""Catalogue recordings that unmatched plays probably mean, despite differences in case, spacing, accents or length."""

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import truncate_utf8
from encore.plans import quality
from encore.plans import sqlparts as Q


def _plain(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield series.map(lambda text: " ".join(unicodedata.normalize("NFC", text).lower().split()), na_action="ignore")


def plain_text(text: Column) -> Column:
    """A text cut as in the catalogue, with composed accents, in lower case and with single spaces."""
    return F.pandas_udf(_plain, "string")(truncate_utf8(text))


def suggest(unmatched: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """(song, artist, song_id, artist_id, n_plays): recordings whose title and name agree with an unmatched pair.

    A pair may have several recordings, each with the pair's full n_plays, or none."""
    pairs = unmatched.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        "song", "artist", "n_plays", plain_text(F.col("song")).alias("title"), plain_text(F.col("artist")).alias("name"))
    titles = songs.select("song_id", "artist_id", "title").distinct().select("song_id", "artist_id", plain_text(F.col("title")).alias("title"))
    names = artists.select("artist_id", "name").distinct().select("artist_id", plain_text(F.col("name")).alias("name"))
    return (pairs.join(titles.distinct(), "title").join(names.distinct(), ["artist_id", "name"])
            .select("song", "artist", "song_id", "artist_id", "n_plays"))


def match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For plays without a catalogue match, the recordings they probably mean."""
    _, songs, artists = quality.star_inputs(spark, data_dir)
    return suggest(quality.unmatched_plays(spark, data_dir), songs, artists)


def _plain_sql(text: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({Q.truncated(text)})), '[\\s\\pZ]+', ' ', 'g'))"


# -- expected results as DuckDB SQL -------------------------------------------
MATCH_SUGGESTIONS_SQL = Q.with_clause(Q.STAGING_SONGS, Q.SONGS, Q.ARTISTS, f"unmatched AS ({quality.UNMATCHED_PLAYS_SQL})") + f"""
, pairs AS (
  SELECT song, artist, n_plays, {_plain_sql('song')} AS title, {_plain_sql('artist')} AS name
  FROM unmatched WHERE song IS NOT NULL AND artist IS NOT NULL),
titles AS (SELECT DISTINCT song_id, artist_id, {_plain_sql('title')} AS title FROM songs),
names AS (SELECT DISTINCT artist_id, {_plain_sql('name')} AS name FROM artists)
SELECT song, artist, song_id, artist_id, n_plays FROM pairs JOIN titles USING (title) JOIN names USING (artist_id, name)"""
