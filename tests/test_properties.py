"""Property tests: encoding round-trips through parsing; UUID normalization is idempotent."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagflow.functions.json_reading import with_reading_verdict
from tagflow.functions.uuids import normalize_uuid
from tagflow.operators.devices import encode_readings
from tagflow.schemas import READING_FIELDS

# Any text that UTF-8 can carry (lone surrogates cannot).
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
READING = st.tuples(*[TEXT for _ in READING_FIELDS])
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(READING, min_size=1, max_size=25))
def test_encoded_payload_parses_back_exactly(spark, readings):
    rows = [(i, *r) for i, r in enumerate(readings)]
    df = spark.createDataFrame(rows, "poll_id long, " + ", ".join(f"{f} string" for f in READING_FIELDS))
    encoded = encode_readings(df).withColumn("value", F.encode("payload", "UTF-8"))
    judged = with_reading_verdict(encoded, "value").orderBy("poll_id").collect()
    for r, original in zip(judged, readings):
        assert r["is_valid"], r["reason"]
        assert tuple(r[f] for f in READING_FIELDS) == original
        assert r["payload"] == json.dumps(dict(zip(READING_FIELDS, original)))


HEX = "0123456789abcdefABCDEF"
UUID_LIKE = st.one_of(
    st.text(alphabet=HEX, min_size=4, max_size=4),
    st.text(alphabet=HEX, min_size=8, max_size=8),
    st.text(alphabet=HEX + "-", min_size=32, max_size=36),
    st.builds(lambda s: "{" + s + "}", st.text(alphabet=HEX + "-", min_size=4, max_size=36)),
    st.text(max_size=12),
)


@SLOW
@given(st.lists(UUID_LIKE, min_size=1, max_size=40))
def test_uuid_normalization_is_idempotent_and_case_blind(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "u string")
    out = df.select(normalize_uuid(F.col("u")).alias("n"),
                    normalize_uuid(normalize_uuid(F.col("u"))).alias("nn"),
                    normalize_uuid(F.upper(F.col("u"))).alias("upper"),
                    normalize_uuid(F.lower(F.col("u"))).alias("lower")).collect()
    for r in out:
        assert r["nn"] == r["n"]
        assert r["upper"] == r["lower"]
