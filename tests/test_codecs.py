"""Codecs and decoders on rows built here, including malformed and non-ASCII ones."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from lathe.sources.capture import REQUEST_FEATURES, decode_capture
from lathe.sources.codecs import decode_csv, decode_libsvm, encode_csv, encode_libsvm, encode_npy, npy_roundtrip_equal
from lathe.sources.vectors import parse_vector_lines

FEATURE_ROW = "41,blue-collar,married,basic.9y,no,yes,no,cellular,may,mon,2,999,0,nonexistent"


def capture_rows(spark, rows):
    schema = ("event_id long, endpoint string, inference_id string, event_ts timestamp, content_type string, "
              "request_body string, status_code int, response_body string")
    return spark.createDataFrame(rows, schema)


def test_request_decoding_cases(spark):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 12, 30)
    # Made-up request bodies covering each decoding rule.
    rows = [
        (1, "e", "a", ts, "text/csv", FEATURE_ROW, 200, "0.25"),
        (2, "e", "b", ts, "application/JSON; charset=utf-8",
         '{"age": 30, "job": "ç\\u00e9", "note": "x", "pdays": 999}', 200, '{"predictions":[{"score":0.75}]}'),
        (3, "e", "c", ts, None, ' {"age": 1}', 500, '{"error":"x"}'),
        (4, "e", "d", ts, None, FEATURE_ROW.replace("basic.9y", '"basic, 9y"'), 200, "0.5"),
        (5, "e", "f", ts, "text/csv", "1,2,3", 200, "0.1"),
        (6, "e", "g", ts, "application/json", '{"age": 30, "job": ', 200, "0.1"),
        (7, "e", "h", ts, "text/csv", FEATURE_ROW.replace("41,", "forty,", 1), 200, "0.1"),
        (8, "e", "i", ts, "text/csv", ",,,,,,,,,,,,,", 200, "0.1"),
    ]
    out = {r.event_id: r for r in decode_capture(capture_rows(spark, rows)).collect()}
    assert out[1].bad_reason is None and out[1].age == 41 and out[1].score == 0.25 and out[1].hour == 12
    assert out[2].bad_reason is None and out[2].job == "çé" and out[2].pdays == 999 and out[2].score == 0.75
    assert out[3].bad_reason is None and out[3].age == 1 and out[3].score is None
    assert out[4].bad_reason is None and out[4].education == "basic, 9y"
    assert out[5].bad_reason == "csv_shape"
    assert out[6].bad_reason == "unparseable_json"
    assert out[7].bad_reason == "bad_value:age"
    assert out[8].bad_reason is None and all(out[8][f] is None for f in REQUEST_FEATURES)


def test_csv_line_round_trip_keeps_every_value(spark):
    # Made-up values with separators, quotes, line breaks, empty strings and non-ASCII text.
    rows = [("a,b", 'say "hi"', "line\nbreak", 1), ("", None, "日本語 ü", None), (" lead", "trail ", "x", -3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, n int")
    enc = df.select("*", encode_csv(["a", "b", "c", "n"]).alias("line"))
    back = enc.select("*", decode_csv(F.col("line"), "a string, b string, c string, n int").alias("r"))
    for r in back.collect():
        assert (r.r.a, r.r.b, r.r.c, r.r.n) == (r.a, r.b, r.c, r.n)


def test_libsvm_round_trip(spark):
    df = spark.createDataFrame([(1, 0, 3, None, 2.5), (0, 0, 0, 0, 0.0)], "y int, a int, b int, c int, d double")
    enc = encode_libsvm(df, "y", ["a", "b", "c", "d"], keep=["y"]).collect()
    assert [(r.line, r.feature_count) for r in enc] == [("1 2:3 4:2.5", 2), ("0", 0)]
    lines = spark.createDataFrame([(r.line,) for r in enc], "line string")
    dec = lines.select(decode_libsvm(F.col("line"), 4).alias("d")).collect()
    assert [(r.d.label, r.d.features) for r in dec] == [(1.0, [0.0, 3.0, 0.0, 2.5]), (0.0, [0.0, 0.0, 0.0, 0.0])]


def test_npy_bytes_load_with_numpy(spark):
    import io

    vals = [1.5, -0.0, 3.25e-8, float(np.float32(0.1))]
    df = spark.createDataFrame([("w", vals)], "word string, vector array<float>")
    enc = encode_npy(df, "vector")
    blob = enc.first().npy
    arr = np.load(io.BytesIO(bytes(blob)), allow_pickle=False)
    assert arr.dtype == np.dtype("<f4") and arr.tolist() == np.asarray(vals, dtype="<f4").tolist()
    assert npy_roundtrip_equal(enc, "vector", "npy").first().roundtrip_equal


def test_vector_lines_quarantine_reasons(spark):
    # Made-up vector file lines: a header, a good line, and lines broken in each way.
    lines = [(1, "5 3"), (2, "</s> 0.1 0.2 0.3"), (3, "Ven 1 2"), (4, "ven 1 nan 2"), (5, "x 1 two 3"),
             (6, " 1 2 3"), (7, "ven 1 2 3")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.line_no: (r.word, r.reason) for r in parse_vector_lines(df, 3).collect()}
    assert got[2] == ("</s>", None) and got[7] == ("ven", None)
    assert got[3][1].startswith("component_count") and got[4][1] == "not_finite"
    assert got[5][1] == "not_a_number" and got[6][1] == "empty_word"


def test_csv_values_with_quotes_and_commas(spark):
    rows = [('a,",b', "", None), ("", '""', ',"",'), (None, '",""', ""), ("x" * 50_000 + '"', None, "y")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    back = df.withColumn("r", decode_csv(encode_csv(["a", "b", "c"]), "a string, b string, c string")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_long_quoted_request_field_decodes(spark):
    from lathe.sources.capture import REQUEST_FEATURES, decode_requests

    fields = ["1" if f in ("age", "campaign", "pdays", "previous") else "a" for f in REQUEST_FEATURES]
    fields[1] = '"' + "long, " * 20_000 + '"'
    bodies = [(",".join(fields), "text/csv"), (",".join(fields[:-1]), "text/csv")]
    got = decode_requests(spark.createDataFrame(bodies, "request_body string, content_type string")).select("job", "bad_reason").collect()
    assert got[0].bad_reason is None and len(got[0].job) >= 119_000 and got[1].bad_reason is not None


def test_format_problems(spark):
    from lathe.sources.capture import format_problems

    full = {n: "1" for n in REQUEST_FEATURES}
    js = lambda **changed: json.dumps({k: v for k, v in (full | changed).items() if v != "drop"})
    tail = [("missing", n) for n in REQUEST_FEATURES]
    # Made-up bodies, each broken in its own way.
    cases = [
        ("text/csv", FEATURE_ROW, []),
        ("text/csv", '"41",' + "x," * 9 + '"","+7",0,"a,""b"', []),
        ("text/csv", FEATURE_ROW + ',x,"a,b"', [("extra", "column_15"), ("extra", "column_16")]),
        ("text/csv", '4.5,"no, end', [("unreadable", "(body)")]),
        ("text/csv", "4.5,x", [("type", "age"), *tail[2:]]),
        ("text/csv", "", tail[1:]),
        ("text/csv", "9999999999" + FEATURE_ROW[2:], [("type", "age")]),
        ("text/csv", '"' + "x" * 100_000 + '"' + FEATURE_ROW[2:], [("type", "age")]),
        (None, " " + js(age=None, campaign="", pdays=5, job={"a": [1]}), []),
        (" Application/JSON; charset=utf-8", js(age="drop", Age=3, previous=1.5), [("missing", "age"), ("extra", "Age"), ("type", "previous")]),
        ("application/json", "{}", tail),
        *[("application/json", b, [("unreadable", "(body)")]) for b in
          ("[1]", "7", "null", "", "{", js() + "]", js() + "}", js() + " x", js() + "," + js(), "[" + js() + "]", None)],
    ]
    df = spark.createDataFrame([(i, c, b) for i, (c, b, _) in enumerate(cases)], "i int, c string, b string")
    rows = df.select("i", format_problems(F.col("c"), F.col("b")).alias("p")).collect()
    for r in rows:
        assert sorted((p.problem, p.field) for p in r.p) == sorted(cases[r.i][2]), cases[r.i][:2]
