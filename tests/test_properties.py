"""Property tests: generated inputs, checked against plain-Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions.text import parse_int, truncate_utf8
from encore.operators.keys import with_dense_ids

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=400)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _cut(s, limit=256):
    return s.encode("utf-8")[:limit].decode("utf-8", errors="ignore")


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_truncate_matches_byte_prefix(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(truncate_utf8("s").alias("t")).collect()]
    for text, cut in zip(texts, got):
        assert cut == _cut(text)
        assert len(cut.encode("utf-8")) <= 256 and text.startswith(cut)


@SLOW
@given(st.lists(st.one_of(st.integers(-2**40, 2**40).map(str), TEXT,
                          st.integers(-10**6, 10**6).map(lambda i: f"  {i} ")),
                min_size=1, max_size=40))
def test_parse_int_matches_python(spark, texts):
    def expected(t):
        s = t.strip(" \t\n\r\x0b\x0c")
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isascii() or not body.isdigit():
            return None
        n = int(s)
        return n if -2**31 <= n < 2**31 else None
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["v"] for r in df.select(parse_int("s").alias("v")).collect()]
    assert got == [expected(t) for t in texts]


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=300),
       st.integers(1, 9))
def test_dense_ids_follow_the_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = with_dense_ids(df, "id", ["a", "b"], start=10).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(10, 10 + len(rows)))
    by_id = [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["id"])]
    assert by_id == sorted(rows)


_MAPPING = [("userId", "user_id", "int"), ("ts", "ts", "bigint"), ("length", "length", "double"),
            ("artist", "artist", "string"), ("sessionId", "session_id", "int")]
_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40), st.integers(-2**70, 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.integers(-10**6, 10**6).map(lambda i: f" {i} "), st.integers(0, 99).map(str),
    st.sampled_from(["", "  ", "abc", "1.5", "2e3", "+7", "-0"]),
    st.text(max_size=20), st.text(min_size=120, max_size=140).map(lambda t: t * 2),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))


@st.composite
def _lines(draw):
    import json
    obj = {key: draw(_VALUES) for key, _, _ in _MAPPING if draw(st.booleans())}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["plain", "plain", "plain", "cut", "twice", "comma", "blank"]))
    if shape == "cut":
        text = text[: max(1, len(text) // 2)]
    elif shape == "twice":
        text = text + text
    elif shape == "comma":
        text = text + "," + text
    elif shape == "blank":
        text = " " * draw(st.integers(0, 3))
    return text


@SLOW
@given(st.lists(_lines(), min_size=1, max_size=40))
def test_event_lines_match_brute_force(spark, lines):
    import json
    from encore.sources import json_load as J
    from tests import json_brute_force as R
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)],
                               "file_key string, line_no int, line string")
    got = J.parse_event_lines(df, _MAPPING).orderBy("line_no").collect()
    for row, line in zip(got, lines):
        values, reason = R.load_event_line(line, _MAPPING)
        assert row["reason"] == reason, line
        if reason is None:
            raw = json.loads(line)
            for key, col, t in _MAPPING:
                want = values[col]
                if t == "double" and want is not None:
                    assert abs(row[col] - want) <= 1e-9 * max(1.0, abs(want)), (line, col)
                elif t != "string" or raw.get(key) is None or isinstance(raw.get(key), str):
                    assert row[col] == want, (line, col)
                else:
                    # A non-string value in a string column is kept as Spark's
                    # JSON text of it; only its presence is fixed.
                    assert row[col] is not None, (line, col)


_SONG_VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40), st.integers(1900, 2100),
    st.floats(allow_nan=False, allow_infinity=False, width=32), st.sampled_from(["", "12", " x "]),
    st.text(max_size=20), st.text(min_size=100, max_size=130).map(lambda t: t * 3))


@st.composite
def _song_bodies(draw):
    import json
    from tests.json_brute_force import SONG_FIELDS
    obj = {key: draw(_SONG_VALUES) for key, _ in SONG_FIELDS if draw(st.booleans())}
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    return text[: len(text) // 2] if draw(st.integers(0, 5)) == 0 else text


@SLOW
@given(st.lists(_song_bodies(), min_size=1, max_size=30))
def test_song_bodies_match_brute_force(spark, bodies):
    from encore.sources import json_load as J
    from tests import json_brute_force as R
    df = spark.createDataFrame([(f"k{i}", b) for i, b in enumerate(bodies)], "file_key string, body string")
    got = {r["file_key"]: r for r in J.parse_song_files(df).collect()}
    for i, body in enumerate(bodies):
        values, reason = R.load_song_body(body)
        row = got[f"k{i}"]
        assert row["reason"] == reason, body
        if reason is None:
            for key, t in R.SONG_FIELDS:
                if t == "double" and values[key] is not None:
                    assert abs(row[key] - values[key]) <= 1e-9 * max(1.0, abs(values[key])), (body, key)
                else:
                    assert row[key] == values[key], (body, key)
