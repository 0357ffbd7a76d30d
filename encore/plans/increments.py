"""A later delivery of raw files added to staging and star tables, without building them again.

The tables end up as if all files had come at once: a song or artist that
arrives late also matches the plays stored before it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.checks import split_not_null
from encore.plans import jobs, star, upkeep
from encore.schemas import NOT_NULL
from encore.session import fresh_location
from encore.sources import tables
from encore.sources.store import TableStore


def new_matches(old_events: DataFrame, new_events: DataFrame, old: dict, new: dict) -> DataFrame:
    """Matches that the new events, songs or artists bring about, each once.

    ``old`` and ``new`` hold the stored and the added rows of ``songs`` and
    ``artists``.  New plays match everything.  Stored plays match what has a new
    song or a new artist in it, which is found on their distinct pairs, so only
    plays of such pairs are joined."""
    songs, artists = (old[name].unionByName(new[name]) for name in ("songs", "artists"))
    plays = star.song_plays(old_events)
    pairs = star.named_pairs(plays)
    late = star.pair_matches(pairs, new["songs"], artists).unionByName(star.pair_matches(pairs, old["songs"], new["artists"]))
    return star.match_plays(new_events, songs, artists).unionByName(star.join_matches(plays, late))


def add_delivery(store: TableStore, lines: DataFrame, paths: DataFrame, files: DataFrame) -> None:
    """Load new raw lines and song files into the tables that ``jobs.json_to_star`` has stored.

    Stored rows stay as they are, and the ids of new fact rows follow the
    largest stored one.  Everything is written aside first and shown in one
    step, so a load that stops part-way changes no table."""
    added = jobs.stage_events(store, lines, paths) | jobs.stage_songs(store, files)
    events = store.read_path(added["staging_events"])
    songs = store.read_path(added["staging_songs"])
    rows = {"users": star.users_dimension(events), "songs": star.songs_dimension(songs),
            "artists": star.artists_dimension(songs), "time": star.time_dimension(events)}
    rejects = []
    for name, dimension in rows.items():
        kept, broken = split_not_null(dimension, NOT_NULL.get(name, []))
        if name in NOT_NULL:
            rejects.append(jobs.reject_rows(name, broken))
        added[name] = store.stage(name, kept.subtract(store.read(name)), sort_by=jobs.SORT_KEYS.get(name))
    added["rejected_rows"] = store.stage(
        "rejected_rows", reduce(DataFrame.unionByName, rejects).subtract(store.read("rejected_rows")))

    dimensions = ("songs", "artists")
    matched = new_matches(store.read("staging_events"), events, {name: store.read(name) for name in dimensions},
                          {name: store.read_path(added[name]) for name in dimensions}).checkpoint()
    fact, no_time = star.songplays_fact(matched, jobs.next_id(store))
    added["songplays"] = store.stage("songplays", fact)
    added["songplays_rejects"] = store.stage("songplays_rejects", no_time)
    store.show(added=added)


def incremental_star_etl(spark: SparkSession, data_dir: str, day: str = "2018-12-01", song_key: str = "song_data/N") -> DataFrame:
    """The fact after two deliveries of raw files, with the delivery that brought each row.

    The first has the log files dated before ``day`` and the song files below ``song_key``, the second all others."""
    out = fresh_location(spark, "increments")
    store = TableStore(spark, out)
    lines, files, paths = tables.log_lines(spark, data_dir), tables.song_files(spark, data_dir), tables.log_json_paths(spark, data_dir)
    early_log, early_song = upkeep.in_first_delivery(day, song_key)
    jobs.json_to_star(spark, lines.where(early_log), paths, files.where(early_song), out)
    first_new = jobs.next_id(store)
    add_delivery(store, lines.where(~early_log), paths, files.where(~early_song))
    return store.read("songplays").select(F.when(F.col("songplay_id") < first_new, 1).otherwise(2).alias("delivery"), "*")
