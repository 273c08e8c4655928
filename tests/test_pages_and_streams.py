"""Page parsing, keyed tables and streaming jobs. The pages and rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from valora.functions.html import extract_elements
from valora.operators import pages as P

LISTING = """<html><head><script>var t='</p><a class="hit" href="/fake">x</a>';</script></head><body>
<h1 class="addr title">Lilla Exempelgatan 12B</h1><h4 class="facts">54,5 m², 2 rum</h4>
<h4 class="sub facts">Lägenhet, Södra Ek</h4><p>unclosed paragraph
<div class="attrs box"><div class="kv"><div class="k">Utropspris</div><div class="v">3 450 000 kr</div></div>
<div class="kv"><div class="k">Avgift</div><div class="v">2 950 kr/mån</div></div>
<div class="kv"><div class="k">Sista bud</div><div class="v">3 500 000 kr</div></div>
<div class="kv"><div class="k">Slutpris</div><div class="v">3 600 000 kr</div></div>
<div class="kv"><div class="k">Prisutveckling</div><div class="v">-20 000 kr (-0.8 %)</div></div>
<div class="kv"><div class="k">BRF</div><div class="v"><a href="/brf/1">BRF Ek</a></div></div>
<div class="kv"><div class="k">Avgift</div><div class="v">3 000 kr/mån</div></div></div>
<div class="hist"><div class="ev"><span class="amt">3 600 000 kr</span><span class="when">2020-06-15</span>
<span class="when by">Mäklare &amp; Co</span></div><div class="ev"><span class="amt"></span>
<span class="when by">Annan</span></div></div><a class="hit card" href="/bostad/a-1">a</a><a class="hit">no href</a>
<div class="hist"><div class="ev"><span class="amt">1 kr"""


def test_extractor_handles_scripts_unclosed_and_truncated_pages():
    res = extract_elements(LISTING, P.LISTING_RULES + [P.HITS])
    assert [h["href"] for h in res["hits"]] == ["/bostad/a-1", None]
    assert res["addr"][0]["text"] == "Lilla Exempelgatan 12B"
    assert [e["when"] for e in res["ev"]] == ["2020-06-15", None, None]
    assert res["ev"][0]["by"] == "Mäklare & Co"
    assert res["kv"][5]["link"] == "/brf/1"


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, kind string, district string, page_no int, "
                                       "fetched_at timestamp, http_status int, html string")


def test_header_attributes_and_history(spark):
    t = dt.datetime(2024, 7, 1)
    df = pages_df(spark, [(1, "https://h.example/bostad/a-1", "listing", "Ek", None, t, 200, LISTING),
                          (2, "https://h.example/bostad/b-2", "listing", "Ek", None, t, 200, "<h1 class='addr'>X"),
                          (3, "https://h.example/bostad/c-3", "listing", "Ek", None, t, 500, None)])
    parsed = P.parse_listing_pages(df)
    header = {r.page_id: r for r in P.listing_header(parsed).collect()}
    assert (header[1].street_name, header[1].number, header[1].sqm, header[1].rooms, header[1].area) == \
        ("LillaExempelgatanB", 12, 54.0, 5.0, "SödraEk")
    assert header[2].street_name is None and 3 not in header
    attrs = P.attribute_pivot(parsed).collect()
    assert len(attrs) == 1
    a = attrs[0]
    assert (a.asking_price, a.final_price, a.price_change, a.monthly_fee, a.brf, a.brf_link) == \
        (3450000.0, 3600000.0, -20000.0, 3000.0, "BRF Ek", "/brf/1")
    events = P.history_events(parsed).orderBy("event_idx").collect()
    assert [(e.event_idx, e.final_price, e.sold_date, e.agency, e.asking_price) for e in events[:2]] == \
        [(0, 3600000.0, "2020-06-15", "Mäklare & Co", 3450000.0), (1, None, None, "Annan", None)]


def test_page_plan_and_pages_until_stale(spark):
    t = dt.datetime(2024, 7, 1)

    def search(pid, no, dates, count="34 sålda"):
        spans = "".join(f'<span class="sold-on">{d}</span>' for d in dates)
        return (pid, f"https://h.example/s?o=Ek&page={no}", "search", "Ek", no, t, 200,
                f'<div class="result-count">{count}</div><a class="hit" href="/b/{pid}">x</a>{spans}')

    df = pages_df(spark, [search(1, 1, ["2024-06-01"], "35 sålda"), search(2, 2, ["2020-01-01"]),
                          search(3, 3, ["2024-06-02"])])
    parsed = P.parse_pages(P.latest_fetch(P.successful(df, "search")), P.SEARCH_RULES,
                           keep=["page_id", "district", "page_no"])
    kept = P.pages_until_stale(parsed, F.lit(dt.date(2024, 1, 1)))
    assert [r.page_no for r in kept.collect()] == [1]
    plan = P.page_plan(parsed.where(F.col("page_no") == 1)).collect()
    assert [r.page_no for r in plan] == [1, 2]


def test_streaming_monitors_equal_batch_and_survive_restart(spark, sf0001, tmp_path):
    from valora.jobs.reports import price_metrics
    from valora.streaming import monitors

    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = sorted(monitors.price_error_monitor(spark, sf0001, out, ckpt).collect())
    again = sorted(monitors.price_error_monitor(spark, sf0001, out, ckpt).collect())
    batch = sorted(price_metrics(spark, sf0001).collect())
    assert first == again
    assert [(r.version, r.n, r.zero_labels) for r in first] == [(r.version, r.n, r.zero_labels) for r in batch]
    for a, b in zip(first, batch):
        assert abs(a.mae - b.mae) <= 1e-6 * abs(b.mae) and abs(a.rmse - b.rmse) <= 1e-6 * abs(b.rmse)


def test_incremental_ingest_equals_batch_refresh(spark, sf0001, tmp_path):
    from valora.jobs.streams import stored_watermark
    from valora.sources.tables import read_table
    from valora.streaming import ingest

    stored = read_table(spark, sf0001, "listing_rows")
    w = stored_watermark(stored)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    table = ingest.incremental_ingest(spark, sf0001, stored, w, out, ckpt)
    streamed = table.read().collect()
    batch = ingest.refresh(stored, read_table(spark, sf0001, "fetched_pages"), w).collect()
    assert sorted(map(tuple, streamed), key=repr) == sorted(map(tuple, batch), key=repr)
    ingest.incremental_ingest(spark, sf0001, stored, w, out, ckpt)
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(map(tuple, batch), key=repr)


def test_prediction_monitor_gate_and_late_rows(spark, tmp_path):
    from valora.sources.tables import PREDICTION_LOG_SCHEMA
    from valora.streaming import monitors

    t0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    first = [(1, "survival", 1, 10, 0.0, 0.0, t0), (2, "survival", 1, 11, 0.0, 1.0, t0),
             (2, "survival", 1, 11, 0.0, 1.0, t0), (3, "price", 1, 12, 5.0, 4.0, t0)]
    folder = tmp_path / "log"
    spark.createDataFrame(first, PREDICTION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    glob = "*.parquet"
    assert monitors.prediction_monitor(spark, str(folder), out, ckpt, glob).count() == 0
    late = [(4, "survival", 1, 12, 1.0, 1.0, t0 - dt.timedelta(days=30)), (1, "survival", 1, 10, 0.0, 0.0, t0)]
    spark.createDataFrame(late, PREDICTION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))
    got = {(r.label, r.prediction): r["count"] for r in
           monitors.prediction_monitor(spark, str(folder), out, ckpt, glob).collect()}
    assert got == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_page_links_match_a_regex_scan_of_the_pages(spark, sf001):
    import html as htmllib
    import re

    from valora.jobs.pages import page_links
    from valora.sources.tables import read_table

    pages = read_table(spark, sf001, "fetched_pages").where(F.col("html").isNotNull()).select("page_id", "html")
    expected = []
    tag = re.compile(r"<a\b([^>]*)>", re.I)
    attr = re.compile(r'([a-zA-Z_:][-a-zA-Z0-9_:.]*)\s*=\s*("([^"]*)"|\'([^\']*)\'|([^\s>]+))')
    for row in pages.collect():
        body = re.sub(r"(?is)<script\b.*?</script>", "", row.html)
        pos = 0
        for m in tag.finditer(body):
            attrs = {a.group(1).lower(): htmllib.unescape(a.group(3) or a.group(4) or a.group(5) or "")
                     for a in attr.finditer(m.group(1))}
            if "hit" in attrs.get("class", "").split() and "href" in attrs:
                expected.append((row.page_id, pos, attrs["href"]))
                pos += 1
    got = sorted(tuple(r) for r in page_links(spark, sf001).collect())
    assert got == sorted(expected)


def test_page_addresses_match_a_regex_scan_of_the_pages(spark, sf001):
    import html as htmllib
    import re

    from valora.jobs.pages import page_addresses
    from valora.sources.tables import read_table

    pages = read_table(spark, sf001, "fetched_pages").where(
        (F.col("kind") == "listing") & (F.col("http_status") == 200) & F.col("html").isNotNull())
    expected = {}
    h1 = re.compile(r"<h1\b[^>]*class=\"([^\"]*)\"[^>]*>(.*?)</h1>", re.I | re.S)
    for row in pages.select("page_id", "html").collect():
        body = re.sub(r"(?is)<script\b.*?</script>", "", row.html)
        for m in h1.finditer(body):
            if "addr" in m.group(1).split():
                text = htmllib.unescape(re.sub(r"<[^>]+>", "", m.group(2))).strip()
                run = re.search(r"[0-9]+", text)
                street = (text.replace(run.group(0), "") if run else text).replace("-", "").replace(" ", "")
                expected[row.page_id] = (text, street, int(run.group(0)) if run else None)
                break
    got = {r.page_id: (r.address, r.street_name, r.number) for r in page_addresses(spark, sf001).collect()}
    assert got == expected


def test_attribute_pairs_match_a_regex_scan_of_complete_pages(spark, sf001):
    import html as htmllib
    import re

    from valora.jobs.pages import page_amounts
    from valora.sources.tables import read_table

    pages = read_table(spark, sf001, "fetched_pages").where(
        (F.col("kind") == "listing") & (F.col("http_status") == 200) & F.col("html").isNotNull())
    names = {"Utropspris", "Slutpris", "Sista bud", "Avgift", "Driftskostnad", "Kvadratmeterpris", "Prisutveckling"}
    div = re.compile(r"<div\b[^>]*class=\"([^\"]*)\"[^>]*>", re.I)

    def text(fragment):
        return htmllib.unescape(re.sub(r"<[^>]+>", "", fragment)).strip()

    expected, complete = set(), set()
    for row in pages.select("page_id", "html").collect():
        body = re.sub(r"(?is)<script\b.*?</script>", "", row.html)
        if "</html>" not in body or body.count("<div") != body.count("</div>"):
            continue
        start = next((m for m in div.finditer(body) if "attrs" in m.group(1).split()), None)
        if start is None:
            continue
        complete.add(row.page_id)
        rest = body[start.end():]
        pairs = re.findall(r"<div class=\"k\">(.*?)</div>\s*<div class=\"v\">(.*?)</div>", rest.split('class="hist"')[0],
                           re.S)
        for pos, (k, v) in enumerate(pairs):
            if text(k) in names:
                expected.add((row.page_id, pos, text(k), text(v)))
    got = {(r.page_id, r.pos, r.name, r.value) for r in page_amounts(spark, sf001).collect() if r.page_id in complete}
    assert len(expected) > 100 and got == expected


def test_ingest_reads_pages_kept_as_a_folder_of_files(spark, sf0001, tmp_path):
    from valora.jobs.streams import ingest_pages
    from valora.sources.tables import read_table

    for name in ("fetched_pages", "listing_rows"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(map(repr, ingest_pages(spark, str(tmp_path)).collect())) == \
        sorted(map(repr, ingest_pages(spark, sf0001).collect()))


def test_prediction_monitor_reads_a_log_kept_as_a_folder_of_files(spark, sf0001, tmp_path):
    from valora.jobs.streams import survival_monitor
    from valora.sources.tables import read_table

    read_table(spark, sf0001, "prediction_log").repartition(3).write.parquet(str(tmp_path / "prediction_log.parquet"))
    matrix = sorted(survival_monitor(spark, str(tmp_path)).collect())
    assert len(matrix) == 4 and matrix == sorted(survival_monitor(spark, sf0001).collect())


def test_price_monitor_reads_a_log_kept_as_a_folder_of_files(spark, sf0001, tmp_path):
    from valora.jobs.streams import price_monitor
    from valora.sources.tables import read_table

    read_table(spark, sf0001, "prediction_log").repartition(3).write.parquet(str(tmp_path / "prediction_log.parquet"))
    counts = [sorted((r.version, r.n, r.zero_labels) for r in price_monitor(spark, d).collect()) for d in (str(tmp_path), sf0001)]
    assert counts[0] and counts[0] == counts[1]
