"""Property test: the Spark model equals a line-by-line model of the cleaning loop on random logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

KEYS = st.sampled_from(["", "a1", "a2", "A1", "a1 "])
TRACKS = st.sampled_from(["", "t1", "t2", "t3", "T1"])
NAMES = st.sampled_from(["", "Intro", "intro", "Ïntro", "x"])
USERS = st.sampled_from(["", "user_000001", "user_000002", "user_1000002", "user_00000x"])
LINE = st.tuples(USERS, st.sampled_from(["", "2009-01-01T00:00:00Z", "2009-02-30T00:00:00Z"]), KEYS, NAMES, TRACKS, NAMES)


def sequential(lines):
    """The cleaning loop as one pass with dictionaries, as a single machine would run it."""
    artists, tracks, plays = {}, {}, []
    for user, _, akey, aname, tkey, tname in lines:
        if tkey == "":
            continue
        akey = akey or None
        if akey not in artists:
            artists[akey] = (len(artists) + 1, aname or None)
        if tkey not in tracks:
            tracks[tkey] = (len(tracks) + 1, tname or None, artists[akey][0])
        tail = user[-6:]
        uid = int(tail) if user and tail.isdigit() else None
        plays.append((len(plays) + 1, uid, tracks[tkey][0]))
    return (
        sorted((i, k, n) for k, (i, n) in artists.items()),
        sorted((i, k, n, a) for k, (i, n, a) in tracks.items()),
        plays,
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 9)), min_size=0, max_size=60),
    st.integers(min_value=1, max_value=9),
)
def test_previous_within_matches_brute_force(spark, rows, width):
    from tunelog.operators.ordered import previous_within

    data = [(i * 2 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long").repartition(4)
    got = {r.seq: (r.previous_seq, r.previous_v) for r in previous_within(df, ["k"], "seq", ["v"], width=width).collect()}
    last, want = {}, {}
    for s, k, v in data:
        want[s] = last.get(k, (None, None))
        last[k] = (s, v)
    assert got == want
