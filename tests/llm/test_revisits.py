"""Revisits against looking through all captures of a url in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cellwise.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string, "
          "source string, full int")


def expected(rows):
    out, latest = {}, {}
    for i, url, at, status, headers, body, *_ in sorted(rows, key=lambda r: (r[2] is not None, r[2], r[0])):
        known = latest.get(url) if at is not None else None
        if status != 304:
            out[i] = ("none", None, headers, body)
            if status == 200 and body is not None and None not in (url, at):
                latest[url] = (i, headers or {}, body)
        elif known is None or url is None:
            out[i] = ("missing", None, headers, body)
        else:
            tag = (headers or {}).get("ETag")
            if tag is not None and tag.removeprefix("W/") != (known[1].get("etag") or "").removeprefix("W/"):
                out[i] = ("changed", known[0], headers, body)
            else:
                kept = {k: v for k, v in known[1].items() if not (k == "etag" and tag is not None) and not (k == "date" and "date" in (headers or {}))}
                new = {k: v for k, v in (headers or {}).items() if k != "Content-Length"}
                out[i] = ("resolved", known[0], kept | new, known[2])
    return out


@pytest.mark.parametrize("in_a_stretch", [10_000, 4])
def test_resolutions(spark, in_a_stretch):
    rng, start, rows = random.Random(9), dt.datetime(2024, 1, 1), []
    for i in range(400):  # captures made up for the test
        url = rng.choice(["http://a.com/x"] * 6 + ["http://b.com/", "http://c.com/?q", None])
        at = None if rng.random() < 0.03 else start + dt.timedelta(hours=rng.randrange(60))
        status = rng.choice([200, 304, 304, 404])
        tag = rng.choice(['"1"', 'W/"1"', '"2"'])
        if status == 304:
            headers = rng.choice([None, {}, {"ETag": tag, "Content-Length": "0", "date": "new"}])
        else:
            headers = rng.choice([None, {"etag": tag, "date": "old", "content-length": "7"}])
        rows.append((i, url, at, status, headers, None if status == 304 or rng.random() < 0.1 else f"text {i}", "s", 5))
    records = spark.createDataFrame(rows, SCHEMA)
    got = {r.record_id: (r.resolution, r.source_id, r.headers, r.body) for r in resolve_revisits(records, in_a_stretch).collect()}
    assert got == expected(rows)
    assert resolve_revisits(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://A.com:80": "a.com/", "https://a.COM:443/X?q#f": "a.com/X?q", "//a.com?q": "a.com/?q", "plain": "plain", None: None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", canonical_url("url")).collect()
    assert {r[0]: r[1] for r in rows} == urls
