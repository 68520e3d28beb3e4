"""Properties that must hold for any input: idempotent upserts, partition-independent picks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finlake.operators import corporate as c
from finlake.operators import universe as u

KEYS = st.sampled_from(["c1", "c2", "c3", "c4"])
ROWS = st.lists(st.tuples(KEYS, st.integers(0, 9)), max_size=8)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def unique_by_key(rows):
    seen = {}
    for k, v in rows:
        seen.setdefault(k, v)
    return list(seen.items())


@SLOW
@given(target=ROWS, batch=ROWS)
def test_upsert_is_idempotent_and_keeps_unmatched_rows(spark, target, batch):
    schema = "company_id string, v int"
    t = spark.createDataFrame(unique_by_key(target), schema)
    b = spark.createDataFrame(unique_by_key(batch), schema)
    once = sorted(map(tuple, u.upsert(t, b, ["company_id"]).collect()))
    twice = sorted(map(tuple, u.upsert(spark.createDataFrame(once, schema), b, ["company_id"]).collect()))
    expected = dict(unique_by_key(target))
    expected.update(dict(unique_by_key(batch)))
    assert once == twice == sorted(expected.items())


FETCHES = st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(1, 3),
                             st.sampled_from(["2026-07-01T00:00:00.000000+00:00", "2026-07-02T00:00:00.000000+00:00",
                                              "2026-07-01T07:00:00.000000+07:00", "not a time"]),
                             st.floats(0, 100, allow_nan=False)), min_size=1, max_size=12)


@SLOW
@given(rows=FETCHES, parts=st.integers(1, 5))
def test_newest_pick_does_not_depend_on_partitioning(spark, rows, parts):
    schema = "ticker string, day int, retrieved_at string, close double"
    df = spark.createDataFrame(rows, schema)
    one = sorted(map(tuple, c.newest_per_key(df.coalesce(1), ["ticker", "day"]).collect()))
    many = sorted(map(tuple, c.newest_per_key(df.repartition(parts, "close"), ["ticker", "day"]).collect()))
    assert one == many
    assert len(one) == len({(r[0], r[1]) for r in rows})
