"""Archive and blob readers, and scoring with models kept outside MLlib."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile
import zipfile

import pytest

from lathe.models.batch_inference import linear_scorer, routed_scores, score_with
from lathe.sources.files import read_archived_tables, read_archives, read_blobs


def test_archives_and_blobs(spark):
    folder = tempfile.mkdtemp(prefix="lathe-archives-")
    # Made-up text members: one zip with two members, one gzipped tar with one.
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as z:
        z.writestr("x.txt", "one\ntwo\n")
        z.writestr("dir/y.txt", "ünï\n")
    data = "first\nsecond\nthird".encode()
    with tarfile.open(os.path.join(folder, "b.tar.gz"), "w:gz") as t:
        info = tarfile.TarInfo("z.txt")
        info.size = len(data)
        t.addfile(info, io.BytesIO(data))
    rows = read_archives(spark, folder).collect()
    got = sorted((os.path.basename(r.archive), r.member, r.line_no, r.line) for r in rows)
    assert got == [("a.zip", "dir/y.txt", 1, "ünï"), ("a.zip", "x.txt", 1, "one"), ("a.zip", "x.txt", 2, "two"),
                   ("b.tar.gz", "z.txt", 1, "first"), ("b.tar.gz", "z.txt", 2, "second"), ("b.tar.gz", "z.txt", 3, "third")]
    blobs = read_blobs(spark, folder, glob="*.zip").collect()
    assert len(blobs) == 1 and blobs[0].length == os.path.getsize(os.path.join(folder, "a.zip"))


def test_score_with_user_model(spark):
    df = spark.createDataFrame([(1.0, 2.0), (0.0, -1.0), (3.0, 0.5)], "a double, b double")
    out = score_with(df, linear_scorer([0.5, -2.0], 1.0, "logistic"), ["a", "b"]).collect()
    import math

    for r in out:
        z = 1.0 + 0.5 * r.a - 2.0 * r.b
        assert r.prediction == pytest.approx(1 / (1 + math.exp(-z)))


def test_routed_scores(spark):
    rows = spark.createDataFrame(
        [("s1", 1.0, "a"), ("s2", 2.0, "b"), ("s2", None, None), ("s3", 5.0, "a"), (None, 1.0, "a"), ("s4", 1.0, "a")],
        "seg string, x double, c string")
    # Made-up terms: a repeated one, a null weight, a level of other case and an unknown feature.
    terms = spark.createDataFrame(
        [("s1", "x", None, 1.0), ("s1", "x", None, 1.0), ("s1", "c", "A", 7.0), ("s2", "(intercept)", None, 1.0),
         ("s2", "x", None, 10.0), ("s2", "c", "b", 0.5), ("s2", "c", None, 9.0), ("s2", "X", None, 9.0), ("s4", "x", None, None)],
        "seg string, feature string, level string, weight double")
    got = {(r.seg, r.x): r.prediction for r in routed_scores(rows, terms, "seg", ["x", "c"]).collect()}
    assert got == {("s1", 1.0): 2.0, ("s2", 2.0): 21.5, ("s2", None): 1.0, ("s3", 5.0): None, (None, 1.0): None, ("s4", 1.0): 0.0}


def test_archived_tables_keep_every_character(spark):
    folder = tempfile.mkdtemp(prefix="lathe-archives-")
    # Made-up text with every kind of separator, in two files whose columns differ in order.
    odd = 'a;"b"\r\n\x0c  \n'
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as z:
        z.writestr("1.csv", 'id;text\n1;"' + odd.replace('"', '""') + '"\n2;\n3;""\n')
        z.writestr("2.csv", 'text;id\r\n" x ";\r\n')
        z.writestr("3.csv", "")
    schema = spark.createDataFrame([], "id int, text string").schema
    rows = read_archived_tables(spark, folder, schema, delimiter=";").collect()
    assert {(r.id, r.text) for r in rows} == {(1, odd), (2, None), (3, ""), (None, " x ")} and len(rows) == 4


def test_only_line_feeds_cut_archived_lines(spark):
    folder = tempfile.mkdtemp(prefix="lathe-archives-")
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as z:
        z.writestr("x.txt", "a\x0cb c\r\n\nd\re")
    assert [r.line for r in read_archives(spark, folder).orderBy("line_no").collect()] == ["a\x0cb c", "", "d\re"]
