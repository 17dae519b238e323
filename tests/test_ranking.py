"""Tiles found by histograms, compared with SQL's NTILE over sorted rows."""

from __future__ import annotations

import contextlib
import io
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlife.operators import rfm
from orderlife.operators.ranking import find_cuts, splits, tile_of
from orderlife.plans import jobs


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 5, 400])
def test_tiles_equal_ntile(spark, rows):
    rng = random.Random(rows)
    made = [(i * 7_919, rng.choice((-5, 0, 3, 10**15)), rng.randrange(-(10**17), 10**17), rng.choice((1, 1, 2, 9, 200))) for i in range(rows)]
    df = spark.createDataFrame(made, "id long, few long, many long, n long")
    cuts = find_cuts(df, ["few", "many"], "id", "n", 4, bins=16)
    tiles = [tile_of(name, "id", cuts[name], position=F.col("p")).alias(name) for name in cuts]
    found = df.selectExpr("*", "explode(sequence(0, n - 1)) AS p").select("id", "p", *tiles)
    con = duckdb.connect()
    con.execute("CREATE TABLE made (id BIGINT, few BIGINT, many BIGINT, n BIGINT)")
    if made:
        con.executemany("INSERT INTO made VALUES (?, ?, ?, ?)", made)
    expected = con.execute(
        "SELECT id, p, ntile(4) OVER (ORDER BY few, id, p) AS few, ntile(4) OVER (ORDER BY many, id, p) AS many FROM made, range(0, 200) AS r(p) WHERE p < n"
    ).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Inside a row, tiles change only where ``splits`` says so.
    changes = {(i, p) for i, p, *tiles in expected if not p or (i, p - 1, *tiles) not in set(expected)}
    assert changes <= set(map(tuple, df.select("id", "n", splits(cuts, "id").alias("p")).selectExpr("id", "explode(p)").collect()))


def test_scores_need_no_global_sort(spark):
    for score in (rfm.rfm_customer_scores, rfm.rfm_segments):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            score(jobs.lifecycle_fact(spark, data_dir("sf0.001"))).explain()
        assert "Sort" not in out.getvalue() and "rangepartitioning" not in out.getvalue()
