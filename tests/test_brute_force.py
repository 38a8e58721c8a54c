"""Jobs without a SQL statement, compared with plain Python over the same
rows.  The Python side reuses only the per-row helpers (HTML scan, URL
serialization, strict JSON); grouping, joining, ranking and limits are
written out by hand here."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pagemill import tables
from pagemill.functions import htmlscan, jsontext, urls
from pagemill.operators import crawl, dbtables, replies
from pagemill.sources import stored_pages

JS_WS = htmlscan.JS_SPACE


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def key_of(url):
    k = urls.serialize(url, None, fragment=False)
    return k if k is not None else url.strip()


def ok(status):
    return status is not None and 200 <= status <= 299


def current_pages(folder):
    best = {}
    for r in rows(folder, tables.SNAPSHOTS):
        k = key_of(r["url"])
        if k not in best or (r["fetched_at"], r["snap_id"]) > (best[k]["fetched_at"], best[k]["snap_id"]):
            best[k] = r
    return best


def links_of(url, html, limit=50):
    sc = htmlscan.scan(html)
    base = urls.parse(url) if urls.serialize(url) is not None else None
    out = []
    for parts, href, in_noise, _ in sc.links:
        if in_noise or href is None:
            continue
        try:
            resolved, good = urls.parse(href, base).serialize(), True
        except ValueError:
            resolved, good = href, False
        out.append(("".join(parts).strip(JS_WS), resolved, good))
        if len(out) == limit:
            break
    return out


def http_host(href):
    m = re.match(r"^https?://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", href)
    return m.group(1) if m and m.group(1) else None


def collect(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def snaps(spark, folder):
    return tables.read(spark, folder, tables.SNAPSHOTS).select(*crawl.SNAPSHOT_COLUMNS)


def test_host_link_graph_and_top_hosts(spark, folder):
    edges = defaultdict(lambda: [0, set()])
    for k, r in current_pages(folder).items():
        if not ok(r["http_status"]):
            continue
        for _, href, good in links_of(r["url"], r["html"]):
            dst = http_host(href) if good else None
            if dst:
                e = edges[(r["host"], dst)]
                e[0] += 1
                e[1].add(k)
    want = {k: (v[0], len(v[1])) for k, v in edges.items()}
    got = {(r["src_host"], r["dst_host"]): (r["n_links"], r["n_pages"]) for r in collect(crawl.host_link_graph(snaps(spark, folder)))}
    assert got == want
    ext = defaultdict(lambda: [0, set()])
    for (src, dst), (n, _) in want.items():
        if src != dst:
            ext[dst][0] += n
            ext[dst][1].add(src)
    top = sorted(ext.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got_top = sorted(collect(crawl.top_linked_hosts(snaps(spark, folder))), key=lambda r: r["rank"])
    assert [(r["rank"], r["dst_host"], r["n_links"], r["n_src_hosts"]) for r in got_top] == [
        (i + 1, h, v[0], len(v[1])) for i, (h, v) in enumerate(top)]


def test_broken_links(spark, folder):
    cur = current_pages(folder)
    want = set()
    for k, r in cur.items():
        if not ok(r["http_status"]):
            continue
        for pos, (_, href, good) in enumerate(links_of(r["url"], r["html"])):
            target = cur.get(href.split("#")[0]) if good else None
            if target is not None and not ok(target["http_status"]):
                want.add((k, pos, href, target["http_status"]))
    got = {(r["url_key"], r["pos"], r["href"], r["target_status"]) for r in collect(crawl.broken_link_report(snaps(spark, folder)))}
    assert got == want


def test_crawl_health(spark, folder):
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
    for r in rows(folder, tables.SNAPSHOTS):
        a = acc[(r["host"], r["fetched_at"].date())]
        s = r["http_status"]
        a[0] += 1
        a[1] += ok(s)
        a[2] += 400 <= s <= 499
        a[3] += 500 <= s <= 599
        a[4] += ok(s) and not r["html"]
        a[5].add(key_of(r["url"]))
    want = {k: (a[0], a[1], a[2], a[3], a[4], len(a[5])) for k, a in acc.items()}
    got = {(r["host"], r["day"]): (r["n_fetches"], r["n_ok"], r["n_client_error"], r["n_server_error"], r["n_empty"], r["n_urls"])
           for r in collect(crawl.crawl_health_by_host(snaps(spark, folder)))}
    assert got == want


def test_image_alt_and_languages(spark, folder):
    imgs = defaultdict(lambda: [0, 0, 0])
    langs = defaultdict(Counter)
    for r in current_pages(folder).values():
        if not ok(r["http_status"]):
            continue
        sc = htmlscan.scan(r["html"])
        kept = [a for a, _, noise in sc.images if not noise][:20]
        i = imgs[r["host"]]
        i[0] += 1
        i[1] += len(kept)
        i[2] += sum(1 for a in kept if a.strip(JS_WS) == "")
        lang = (sc.lang or "").strip(JS_WS).lower() or None
        langs[r["host"]][lang] += 1
    got = {r["host"]: (r["n_pages"], r["n_images"], r["n_missing_alt"]) for r in collect(crawl.image_alt_coverage(snaps(spark, folder)))}
    assert got == {h: tuple(v) for h, v in imgs.items()}
    got_l = {(r["host"], r["lang"]): (r["n_pages"], round(r["share"], 9)) for r in collect(crawl.page_languages(snaps(spark, folder)))}
    want_l = {(h, l): (n, round(n / sum(c.values()), 9)) for h, c in langs.items() for l, n in c.items()}
    assert got_l == want_l


def test_snapshot_changes(spark, folder):
    by_key = defaultdict(list)
    for r in rows(folder, tables.SNAPSHOTS):
        text = htmlscan.normalize_space("".join(htmlscan.scan(r["html"]).body))[:8000]
        by_key[key_of(r["url"])].append((r["fetched_at"], r["snap_id"], r["http_status"], text))
    want = {}
    for v in by_key.values():
        v.sort()
        for prev, cur in zip(v, v[1:]):
            want[cur[1]] = (prev[1], cur[2] != prev[2], cur[3] != prev[3])
    got = {r["snap_id"]: (r["prev_snap_id"], r["status_changed"], r["text_changed"])
           for r in collect(crawl.snapshot_change_log(snaps(spark, folder)))}
    assert got == want


def test_fetch_stored_pages(spark, folder):
    cur = current_pages(folder)
    want = {}
    for r in rows(folder, tables.REQUESTS):
        if r["tool"] in stored_pages.SCRAPE_TOOLS and r["url"]:
            s = cur.get(key_of(r["url"]))
            if s is None:
                want[r["request_id"]] = (None, None, None, True)
            elif ok(s["http_status"]):
                want[r["request_id"]] = (s["snap_id"], s["http_status"], s["html"] or "", False)
            else:
                want[r["request_id"]] = (s["snap_id"], s["http_status"], None, True)
    reqs, snaps_ = tables.read(spark, folder, tables.REQUESTS), tables.read(spark, folder, tables.SNAPSHOTS)
    got = {r["request_id"]: (r["snap_id"], r["http_status"], r["html"], r["error"] is not None)
           for r in collect(stored_pages.fetch_stored_pages(reqs, snaps_))}
    assert got == want


def _same_value(text):
    """JSON text in a form where equal values compare equal: numbers as floats, keys sorted."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _falsy(v):
    return v is None or v is False or v == "" or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def test_reply_texts_and_parsed_replies(spark, folder):
    want_text, want_parsed = Counter(), Counter()
    for r in rows(folder, tables.REPLIES):
        body = jsontext.loads_lenient(r["body"])
        content = body.get("content") if isinstance(body, dict) else None
        parts = [c.get("text") if isinstance(c, dict) and isinstance(c.get("text"), str) else ""
                 for c in content] if isinstance(content, list) else []
        text = "".join(parts).strip(JS_WS)
        want_text[(r["request_id"], r["attempt"], text)] += 1
        if ok(r["http_status"]):
            cleaned = re.sub("```json|```", "", text).strip(JS_WS)
            value = jsontext.loads_lenient(cleaned)
            if isinstance(value, dict):
                want_parsed[(r["request_id"], r["attempt"], False, _same_value(json.dumps(value)))] += 1
            else:
                fb = {"success": True, "title": r["url"], "extracted": {"raw": text}, "summary": text[:200], "itemCount": 1}
                want_parsed[(r["request_id"], r["attempt"], True, _same_value(json.dumps(fb)))] += 1
    m = tables.read(spark, folder, tables.REPLIES)
    got_text = Counter((r["request_id"], r["attempt"], r["text"]) for r in collect(replies.reply_texts(m)))
    assert got_text == want_text
    got_parsed = Counter((r["request_id"], r["attempt"], r["fallback"], _same_value(r["result"]))
                         for r in collect(replies.parse_replies(m)))
    assert got_parsed == want_parsed


def _flat(text):
    try:
        v = jsontext.loads_strict(text)
    except (ValueError, TypeError):
        return None, None
    if not isinstance(v, dict):
        return None, None
    kind = v.get("type")
    inner = v.get(kind) if isinstance(kind, str) else None
    if kind in ("title", "rich_text"):
        if kind in v and v[kind] is None:
            return kind, None
        runs = inner if isinstance(inner, list) else []
        return kind, "".join(x.get("plain_text") if isinstance(x, dict) and isinstance(x.get("plain_text"), str) else ""
                             for x in runs)
    if kind in ("url", "number"):
        return kind, None if inner is None else jsontext.as_text(inner)
    if kind == "select":
        name = inner.get("name") if isinstance(inner, dict) else None
        return kind, None if name is None else jsontext.as_text(name)
    if kind == "date":
        start = inner.get("start") if isinstance(inner, dict) else None
        return kind, None if start is None else jsontext.as_text(start)
    return kind, jsontext.dumps(v, js_order=False)


def test_table_queries_and_fill_rates(spark, folder):
    db = rows(folder, tables.DB_ROWS)
    flat = {(r["row_id"], k): _flat(v) for r in db for k, v in r["properties"]}
    got = {(r["row_id"], r["prop_name"]): (r["kind"], r["value"]) for r in collect(dbtables.flatten_properties(tables.read(spark, folder, tables.DB_ROWS)))}
    assert got == flat
    by_db = defaultdict(list)
    for r in db:
        by_db[r["database_id"]].append(r)
    want = Counter()
    seen = set()
    for q in rows(folder, tables.REQUESTS):
        if q["tool"] != "query_table" or not q["database_id"] or q["request_id"] in seen:
            continue
        seen.add(q["request_id"])
        size = q["page_size"]
        n = 20 if not size else (0 if size < 0 else min(size, 100))
        picked = sorted(by_db.get(q["database_id"], []), key=lambda r: r["row_id"])[:n]
        for r in picked:
            for k, _ in r["properties"]:
                want[(q["request_id"], r["row_id"], r["url"], k, flat[(r["row_id"], k)][1], len(picked))] += 1
    got_q = Counter((r["request_id"], r["row_id"], r["row_url"], r["prop_name"], r["value"], r["n_rows"])
                    for r in collect(dbtables.query_table_rows(tables.read(spark, folder, tables.REQUESTS),
                                                               tables.read(spark, folder, tables.DB_ROWS))))
    assert got_q == want
    declared = {(s["database_id"], s["prop_name"]) for s in rows(folder, tables.DB_SCHEMAS)}
    want_f = {}
    for d, p in declared:
        n = len(by_db.get(d, []))
        k = sum(1 for r in by_db.get(d, []) if dict(r["properties"]).get(p) is not None
                and flat[(r["row_id"], p)][1] not in (None, ""))
        want_f[(d, p)] = (n, k, round(k / n, 9) if n else None)
    got_f = {(r["database_id"], r["prop_name"]): (r["n_rows"], r["n_filled"], None if r["fill_rate"] is None else round(r["fill_rate"], 9))
             for r in collect(dbtables.property_fill_rates(tables.read(spark, folder, tables.DB_SCHEMAS),
                                                          tables.read(spark, folder, tables.DB_ROWS)))}
    assert got_f == want_f


def test_filtered_rows_match_a_python_filter(spark, folder):
    import datetime as dt

    from pyspark.sql import functions as F

    start = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    want = Counter()
    for r in rows(folder, tables.DB_ROWS):
        flat = {k: _flat(v)[1] for k, v in r["properties"]}
        title = next((flat[k] for k in ("Name", "Title", "Headline") if flat.get(k) is not None), "")
        created = r["created_at"] if r["created_at"].tzinfo else r["created_at"].replace(tzinfo=dt.timezone.utc)
        if created >= start and title != "":
            for k, v in flat.items():
                want[(r["row_id"], k, v)] += 1
    recent = F.col("created_at") >= F.lit(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc))
    titled = F.coalesce(F.col("props")["Name"], F.col("props")["Title"], F.col("props")["Headline"], F.lit("")) != ""
    df = dbtables.filter_table_rows(tables.read(spark, folder, tables.DB_ROWS), titled, stored_predicate=recent)
    assert "created_at" in df._jdf.queryExecution().executedPlan().toString().split("FileScan")[1].split("Format")[0]
    got = Counter((r["row_id"], r["prop_name"], r["value"]) for r in collect(df))
    assert got == want
