import pytest
from encore.plans import users as U


def test_user_state_upsert_is_idempotent(spark, sf001, scratch_dir):
    from encore.sources import tables
    from encore.sources.store import TableStore
    store = TableStore(spark, scratch_dir + "/state")
    prior = U.prior_user_state(tables.prior_songplays(spark, sf001))
    log_state = U.log_user_state(tables.listen_log(spark, sf001))
    assert U.upsert_user_state(store, "users_state", prior) > 0
    assert U.upsert_user_state(store, "users_state", log_state) > 0
    rows = store.read("users_state").count()
    assert U.upsert_user_state(store, "users_state", log_state) == 0
    assert U.upsert_user_state(store, "users_state", prior) == 0
    assert store.read("users_state").count() == rows
