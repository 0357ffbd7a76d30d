"""Declared column layouts of the staging and star tables.

Each table has one flat schema; loaders never infer types.  The star tables
follow the declared warehouse schema, with ``songplay_id`` widened to BIGINT so
that the fact is not capped near two billion rows.
"""

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Staging table of the event log, in load order.
STAGING_EVENTS = _schema(
    ("artist", _S), ("auth", _S), ("first_name", _S), ("gender", _S),
    ("item_in_session", _I), ("last_name", _S), ("length", _D), ("level", _S),
    ("location", _S), ("method", _S), ("page", _S), ("registration", _D),
    ("session_id", _I), ("song", _S), ("status", _I), ("ts", _L),
    ("user_agent", _S), ("user_id", _I),
)

# Staging table of the song catalogue, in load order.
STAGING_SONGS = _schema(
    ("artist_id", _S), ("artist_latitude", _D), ("artist_location", _S),
    ("artist_longitude", _D), ("artist_name", _S), ("duration", _D),
    ("num_songs", _D), ("song_id", _S), ("title", _S), ("year", _I),
)

USERS = _schema(("user_id", _I), ("first_name", _S), ("last_name", _S),
                ("gender", _S), ("level", _S))

SONGS = _schema(("song_id", _S), ("title", _S), ("artist_id", _S),
                ("year", _I), ("duration", _D))

ARTISTS = _schema(("artist_id", _S), ("name", _S), ("location", _S),
                  ("latitude", _D), ("longitude", _D))

TIME = _schema(("start_time", _TS), ("hour", _I), ("day", _I), ("week", _I),
               ("month", _I), ("year", _I), ("weekday", _I))

SONGPLAYS = _schema(
    ("songplay_id", _L), ("start_time", _TS), ("user_id", _I), ("level", _S),
    ("song_id", _S), ("artist_id", _S), ("session_id", _I), ("location", _S),
    ("user_agent", _S),
)

STAR_TABLES = {
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

# Columns the star schema declares NOT NULL, beside each table's key.
NOT_NULL = {
    "songs": ["title", "duration"],
    "artists": ["name"],
    "songplays": ["start_time", "user_id"],
}

# Declared primary key of each star table.
PRIMARY_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
    "songplays": "songplay_id",
}

# Raw event-log keys (as typed in the activity log table) and the staging
# column each maps to.  The loader of raw lines takes the mapping from a path
# table instead; this default serves the typed log.
EVENT_KEY_TO_COLUMN = {
    "artist": "artist", "auth": "auth", "firstName": "first_name",
    "gender": "gender", "itemInSession": "item_in_session",
    "lastName": "last_name", "length": "length", "level": "level",
    "location": "location", "method": "method", "page": "page",
    "registration": "registration", "sessionId": "session_id", "song": "song",
    "status": "status", "ts": "ts", "userAgent": "user_agent",
    "userId": "user_id",
}

# Columns of the typed activity log, in table order.
LISTEN_LOG_COLUMNS = [
    "log_key", "artist", "auth", "firstName", "gender", "itemInSession",
    "lastName", "length", "level", "location", "method", "page",
    "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]

STRING_LIMIT_BYTES = 256
