import pytest

from encore.plans import quality as QL
from tests.compare import assert_matches_sql

CASES = [
    (QL.catalog_quality_report, QL.CATALOG_QUALITY_REPORT_SQL),
    (QL.truncate_catalog_strings, QL.TRUNCATE_CATALOG_STRINGS_SQL),
    (QL.artist_profiles, QL.ARTIST_PROFILES_SQL),
    (QL.duplicate_events, QL.DUPLICATE_EVENTS_SQL),
    (QL.late_arriving_events, QL.LATE_ARRIVING_EVENTS_SQL),
    (QL.log_file_manifest, QL.LOG_FILE_MANIFEST_SQL),
    (QL.required_column_nulls, QL.REQUIRED_COLUMN_NULLS_SQL),
    (QL.duplicate_dimension_keys, QL.DUPLICATE_DIMENSION_KEYS_SQL),
    (QL.orphan_fact_rows, QL.ORPHAN_FACT_ROWS_SQL),
    (QL.unmatched_plays, QL.UNMATCHED_PLAYS_SQL),
    (QL.play_length_mismatch, QL.PLAY_LENGTH_MISMATCH_SQL),
    (QL.duplicate_song_files, QL.DUPLICATE_SONG_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_query_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_query_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), odd, sql)
