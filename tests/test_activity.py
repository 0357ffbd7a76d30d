import pytest

from encore.plans import activity as A
from tests.compare import assert_matches_sql

CASES = [
    (A.daily_active_users, A.DAILY_ACTIVE_USERS_SQL),
    (A.plays_by_hour_weekday, A.PLAYS_BY_HOUR_WEEKDAY_SQL),
    (A.plays_by_level_daily, A.PLAYS_BY_LEVEL_DAILY_SQL),
    (A.status_by_page, A.STATUS_BY_PAGE_SQL),
    (A.plays_by_state, A.PLAYS_BY_STATE_SQL),
    (A.listening_time_per_user_month, A.LISTENING_TIME_PER_USER_MONTH_SQL),
    (A.repeat_listens_daily, A.REPEAT_LISTENS_DAILY_SQL),
    (A.ad_exposure_daily, A.AD_EXPOSURE_DAILY_SQL),
    (A.hourly_active_sessions, A.HOURLY_ACTIVE_SESSIONS_SQL),
    (A.new_listeners_daily, A.NEW_LISTENERS_DAILY_SQL),
    (A.monthly_subscription_moves, A.MONTHLY_SUBSCRIPTION_MOVES_SQL),
    (A.registration_cohort_retention, A.REGISTRATION_COHORT_RETENTION_SQL),
    (A.top_songs_per_week, A.TOP_SONGS_PER_WEEK_SQL),
    (A.top_artists_by_listeners, A.TOP_ARTISTS_BY_LISTENERS_SQL),
    (A.user_day_snapshot, A.USER_DAY_SNAPSHOT_SQL),
    (A.upgrade_funnel, A.UPGRADE_FUNNEL_SQL),
    (A.artist_payout_shares, A.ARTIST_PAYOUT_SHARES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_query_matches_expected_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_activity_query_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(query(spark, odd), odd, sql)
