"""Revisit resolution against a plain search through all captures."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderlife.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, day string"
START = datetime(2024, 1, 1)


def test_latest_earlier_response_equals_plain_search(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        at = START + timedelta(seconds=rng.choice([rng.randrange(50), rng.randrange(86_400 * 5)]))
        url = rng.choice(["http://a.org/x", "https://www.a.org/x#top", "http://b.org", None])
        rows.append((i, url, at, rng.choice([200, 304, 304, 404]), {"ETag": rng.choice(["1", "2"])}, "odd"))
    key = {"http://a.org/x": "a", "https://www.a.org/x#top": "a", "http://b.org": "b"}
    found = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == sum(r[3] == 304 for r in rows)
    for i, url, at, status, headers, _ in rows:
        if status == 304:
            full = [r for r in rows if r[3] == 200 and url and r[1] and key[r[1]] == key[url] and r[2] < at]
            last = max(full, key=lambda r: (r[2], r[0]), default=None)
            want = "no response" if last is None else "resolved" if last[4] == headers else "changed"
            assert found[i].outcome == want
            assert found[i].response_id == (last[0] if want == "resolved" else None)


def test_headers_of_the_revisit_update_the_stored_ones(spark):
    stored = {"ETag": 'W/"a"', "Content-Length": "90", "Cache-Control": "max-age=1", "Server": "s"}
    fresh = {"etag": '"a"', "CONTENT-LENGTH": "0", "cache-control": "max-age=9"}
    rows = [
        (1, "http://a.org", START, 200, stored, ""), (2, "http://A.org:80/", START + timedelta(hours=30), 304, fresh, ""),
        (3, "http://a.org", START + timedelta(hours=31), 304, None, ""), (4, "http://a.org", None, 304, fresh, ""),
    ]
    found = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[2].headers == {"etag": '"a"', "content-length": "90", "cache-control": "max-age=9", "server": "s"}
    assert found[3].outcome == "unchecked" and found[3].response_id == 1
    assert found[4].outcome == "no response"


def test_no_captures(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_url(spark):
    same = ["http://www.Site.org:80/a/?b=2&a=1#x", "https://site.org/a?a=1&b=2", " HTTPS://SITE.org:443/a?a=1&&b=2"]
    urls = spark.createDataFrame([(u,) for u in [*same, "http://site.org/A", ""]], "url string")
    assert [r[0] for r in urls.select(canonical_url(F.col("url"))).collect()] == ["site.org/a?a=1&b=2"] * 3 + ["site.org/A", ""]
