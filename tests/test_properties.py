"""Property tests of the stated laws, on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from keyedflow.functions import utf16_parity
from keyedflow.operators.records import subscribe

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.lists(st.text(max_size=6), min_size=1, max_size=20)


@SETTINGS
@given(keys, st.randoms())
def test_parity_is_unchanged_by_reordering_characters(spark, ks, rnd):
    shuffled = ["".join(rnd.sample(k, len(k))) for k in ks]
    df = spark.createDataFrame(list(zip(ks, shuffled)), "a string, b string")
    assert df.where(utf16_parity("a") != utf16_parity("b")).count() == 0


TOPICS = ["feed_action", "feed_exposure", "app_log", " app_log", ""]


@SETTINGS
@given(st.lists(st.sampled_from(TOPICS), min_size=0, max_size=4),
       st.lists(st.sampled_from(TOPICS[:3]), min_size=1, max_size=30))
def test_topic_list_selects_union_of_its_pieces(spark, pieces, topics):
    bus = spark.createDataFrame([(i, t) for i, t in enumerate(topics)], "offset long, topic string")
    whole = Counter(r.offset for r in subscribe(bus, ",".join(pieces)).collect())
    union = Counter()
    for p in set(pieces):
        union.update(r.offset for r in subscribe(bus, p).collect())
    assert set(whole) == set(union)
    assert all(n == 1 for n in whole.values())
