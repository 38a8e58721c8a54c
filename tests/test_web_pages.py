"""Fetching through a transport made up for the test, which notes when each address was asked."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import pytest

from pagemill.sources import web_pages
from pagemill.sources.web_pages import Answer, fetch_pages


def noting(folder):
    """A small web: ``/r<n>`` redirects n times, ``/loop`` to itself, ``/slow`` does not answer, ``/bad`` breaks."""
    def ask(address, timeout):
        with open(os.path.join(folder, "asked"), "a") as f:
            f.write(f"{time.time()} {address}\n")
        name = address.rsplit("/", 1)[1]
        if name == "slow":
            time.sleep(3)
        if name == "bad":
            raise ConnectionError("reset")
        if name == "loop":
            return Answer(302, "", "loop")
        if name == "mail":
            return Answer(301, "", "mailto:a@b.example")
        if name.startswith("r") and name != "r0":
            return Answer(301, "", f"/r{int(name[1:]) - 1}#part")
        return Answer(404 if name == "gone" else 200, None if name == "empty" else "page " + name)

    return ask


def fetched(spark, tmp_path, addresses, **more):
    df = spark.createDataFrame([(a, 1) for a in addresses], "url_key string, address int")
    out = {r.url_key: r for r in fetch_pages(df, noting(str(tmp_path)), str(tmp_path / "run"), **more).collect()}
    with open(tmp_path / "asked") as f:
        return out, [(float(t), a) for t, a in (line.split() for line in f)]


def test_redirects_and_errors(spark, tmp_path):
    web = "http://one.example/"
    names = ["r0", "r2", "r5", "r6", "r7", "loop", "gone", "slow", "bad", "mail", "empty"]
    found, asked = fetched(spark, tmp_path, [web + n for n in names] * 2 + [None], rate=1000.0, timeout=0.5)
    got = {n: (found[web + n].final_url[len(web):], found[web + n].n_redirects, found[web + n].http_status, found[web + n].html) for n in names}
    assert got["r0"] == ("r0", 0, 200, "page r0") and got["r2"] == ("r0", 2, 200, "page r0") and got["r5"] == ("r0", 5, 200, "page r0")
    assert got["r6"] == ("r1", 5, 301, None) and got["r7"] == ("r2", 5, 301, None) and got["loop"] == ("loop", 5, 302, None)
    assert got["gone"] == ("gone", 0, 404, None) and got["empty"] == ("empty", 0, 200, "")
    errors = {n: found[web + n].error for n in names}
    assert errors["r5"] is None and errors["gone"] == "Fetch failed: HTTP 404" and errors["mail"] == "Fetch failed: HTTP 301"
    assert "0.5 seconds" in errors["slow"] and "reset" in errors["bad"] and "redirects" in errors["r6"] and "redirects" in errors["loop"]
    assert len(found) == len(names) and len(asked) == len({a for _, a in asked})


@pytest.mark.parametrize("per_task", [10_000, 5])
def test_the_rate_of_a_host_is_kept(spark, tmp_path, monkeypatch, per_task):
    monkeypatch.setattr(web_pages, "PER_TASK", per_task)
    addresses = [f"http://{h}.example/{i}" for h, n in (("large", 30), ("small", 5)) for i in range(n)]
    found, asked = fetched(spark, tmp_path, addresses, rate=20.0)
    assert len(found) == 35 and len(asked) == 35
    times = defaultdict(list)
    for at, address in asked:
        times[address.split("/")[2]].append(at)
    for own in times.values():
        own.sort()
        slices = -(-len(own) // per_task)
        # In any stretch of time no more requests than the rate allows, but for one per slice at its start.
        for i, first in enumerate(own):
            for j in range(i, len(own)):
                assert j - i <= 20 * (own[j] - first) * 1.05 + slices + 1e-6


def test_no_addresses(spark, tmp_path):
    df = spark.createDataFrame([], "url_key string")
    assert fetch_pages(df, noting(str(tmp_path)), str(tmp_path / "run"), rate=1.0).count() == 0


def test_web_addresses_have_a_host_and_need_one_worker(spark):
    rows = [("HTTP://A.test:80/x#y",), ("http://[",), ("mailto:a@b.test",), (None,), (" https://b.test ",)]
    df = web_pages.web_addresses(spark.createDataFrame(rows, "url string"))
    assert df.columns == ["url", "url_key"]
    assert [r.url_key for r in df.collect()] == ["http://a.test/x", "https://b.test/"]
    assert df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
