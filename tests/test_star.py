import pytest

from encore.plans import star
from tests.compare import assert_matches_sql

CASES = [
    (star.build_dim_users, star.USERS_DIMENSION_SQL),
    (star.build_dim_songs, star.SONGS_DIMENSION_SQL),
    (star.build_dim_artists, star.ARTISTS_DIMENSION_SQL),
    (star.build_dim_time, star.TIME_DIMENSION_SQL),
    (star.build_fact_songplays, star.SONGPLAYS_FACT_SQL),
    (star.strict_songplays, star.STRICT_SONGPLAYS_SQL),
    (star.male_user_count, star.MALE_USER_COUNT_SQL),
    (star.users_by_gender, star.USERS_BY_GENDER_SQL),
    (star.mobile_user_agents, star.MOBILE_USER_AGENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_query_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_query_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), odd, sql)
