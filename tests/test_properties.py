"""Property tests against brute-force Python versions."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fitloom.functions.cleaning import parse_double
from fitloom.plans.suite import parse_args, table_paths

_NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def brute_parse(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if _NUMBER.fullmatch(t):
        return float(t)
    return {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf,
            "-Infinity": -math.inf}.get(t)


pieces = st.sampled_from(["1", "0", "9", ".", ",", "-", "+", "e", "E", " ", "NaN", "Infinity",
                          "d", "x", "/", "\t"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_double_agrees_with_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_double("t")).collect()]
    for v, g in zip(values, got):
        want = brute_parse(v)
        if want is None or g is None:
            assert want is None and g is None, (v, g, want)
        elif math.isnan(want):
            assert math.isnan(g), (v, g)
        else:
            assert g == want, (v, g, want)


def test_suite_arguments_map_tables_to_paths():
    args = parse_args(["--tables", "/data", "--table", "mass_train=/x/m.parquet",
                       "--output", "/out"])
    paths = table_paths(args)
    assert paths["mass_train"] == "/x/m.parquet"
    assert paths["song_features"] == "/data/song_features.parquet"
