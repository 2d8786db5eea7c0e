"""Decoding generated request bodies agrees with the sequential reference decoder."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.sources import scans as S
from tests import brute

PADS = ["", " ", "\t", "\n", " ", "　", "﻿", "   "]
ids = st.builds(lambda a, core, b: a + core + b, st.sampled_from(PADS),
                st.sampled_from(["pf00000007", "PF00000123", "30045489", "ca00000029", "", "ß1"]),
                st.sampled_from(PADS))
json_values = st.one_of(st.none(), st.booleans(), st.integers(-2, 3), st.floats(0, 1),
                        st.sampled_from(["true", "False", "YES", "n", "0", "1", "maybe", ""]),
                        st.lists(st.integers(0, 1), max_size=2))
members = st.fixed_dictionaries(
    {}, optional={"staff_id": st.one_of(ids, json_values), "token": st.one_of(
        st.sampled_from(["0123456789", " 0123456789", "12"]), json_values),
        "confirm": json_values, "device": json_values})


def render(obj, kind):
    text = json.dumps(obj, ensure_ascii=kind == 0)
    return {0: text, 1: text, 2: text[:-3], 3: json.dumps([obj]), 4: "null",
            5: '{"device": 1, "device": [2], ' + text[1:] if obj else text}[kind]


# Text after the value, made up to break the parser: some of it closes what a parser may have open.
TAILS = ["", "", "", "", " ", "\n", " garbage", "}", "]", "] x", "} x", ", 1", ',"a":1', "]]", ", null", "{}"]
bodies = st.builds(lambda text, tail: text + tail,
                   st.builds(render, members, st.sampled_from([0, 0, 1, 1, 2, 3, 4, 5, 5])), st.sampled_from(TAILS))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies, min_size=1, max_size=40))
def test_decoder_agrees_with_reference(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "scan_id long, body string")
    got = {r.scan_id: (r.reason, r.staff_id, r.token, r.confirm)
           for r in S.decode_bodies(df).collect()}
    assert got == {i: brute.decode(b) for i, b in enumerate(batch)}


def test_conditions_on_decoded_columns_parse_no_body_again(spark):
    decoded = S.decode_bodies(spark.createDataFrame([(1, "{}")], "scan_id long, body string"))
    every, chosen = (df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") for df in (
        decoded, decoded.where("reason IS NULL AND staff_id IS NOT NULL AND token != ''")))
    assert every == chosen > 0
