"""Decoding a message encoded from a flat record gives the record back."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedstats import schemas
from feedstats.operators.decode import decode_messages
from feedstats.operators.flatten import to_messages

RECORD = (
    "seq long, tweet_id long, user string, is_retweet boolean, reply_user_id long, quoted_status_id long, "
    "country_code string, source string, text string, language string, created timestamp"
)

texts = st.one_of(st.none(), st.text(max_size=40))
ids = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2200, 1, 1)),
)
records = st.lists(
    st.tuples(ids, texts, st.one_of(st.none(), st.booleans()), ids, ids, texts, texts, texts, texts, times),
    min_size=1,
    max_size=30,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_decode_inverts_encode(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, RECORD)
    messages = to_messages(df).selectExpr("seq", "CAST(value AS BINARY) AS value")
    decoded = {r.seq: r for r in decode_messages(messages).collect()}
    for seq, *fields in data:
        got = decoded[seq]
        want = dict(zip(schemas.RECORD_COLUMNS, fields))
        for wire, stored in schemas.WIRE_TO_STORED.items():
            assert got[stored] == want[schemas.WIRE_TO_RECORD[wire]], (wire, fields)
