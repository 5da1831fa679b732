"""Properties that hold for any input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.functions.codecs import first_two_fields


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab, é水\"")), max_size=12)),
                min_size=1, max_size=40))
def test_first_two_fields_laws(spark, lines):
    # Generated lines, made up for the test.
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    first, second = first_two_fields(F.col("v"))
    for r in df.select("v", first.alias("a"), second.alias("b")).collect():
        if r.v is None:
            assert r.a is None and r.b is None
            continue
        assert "," not in r.a
        if r.b is None:
            assert r.a == r.v
        else:
            assert r.v.startswith(r.a + "," + r.b)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
                          st.one_of(st.none(), st.text(max_size=8)),
                          st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))), min_size=1, max_size=30))
def test_json_decoding_undoes_encoding(spark, rows):
    from runnel.sources.decoded import decode_json
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a long, b string, c int")
    encoded = df.select("i", F.to_json(F.struct("a", "b", "c"), {"ignoreNullFields": "false"}).alias("value"))
    back = decode_json(encoded, [("a", "bigint"), ("b", "string"), ("c", "int")], keep=["i"])
    got = sorted((r.i, r.a, r.b, r.c) for r in back.collect())
    assert got == sorted((i, *r) for i, r in enumerate(rows))
    assert all(r._is_object for r in back.collect())
