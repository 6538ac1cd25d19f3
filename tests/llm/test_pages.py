"""WARC archives read back, and url verdicts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ledgerworks.llm import urls, warc


def test_archives_return_every_page(spark, tmp_path):
    same = "<p>" + "x" * 200
    rows = [
        (4, "https://Example.com/a", same), (2, "https://example.com/b", same), (9, "https://example.com/a", same), (1, None, None),
        (3, "not a url", ""), (5, "https://example.com/a", "short"), (6, "https://example.com/ü\r\nX: y", "short"), (7, "https://b.org", "é" * 80),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.archive_pages(pages, f"file://{tmp_path}/warc").collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert found[page_id]["refers_to"] == (2 if page_id in (4, 9) else None)
        assert found[page_id]["record_type"] == ("revisit" if page_id in (4, 9) else "response")


def test_lookup_by_url_over_many_blocks(spark, tmp_path):
    folder = f"file://{tmp_path}/warc"
    pages = spark.range(9_000).select(F.col("id").alias("page_id"), F.concat(F.lit("https://site.example/"), (F.col("id") % 3).cast("string")).alias("url"), F.lit("x").alias("html"))
    directory = warc.build_index(warc.write_archives(pages, folder), folder)
    wanted = spark.createDataFrame([("https://site.example/1",), ("https://site.example/7",)], "url string")
    places = warc.find_captures(wanted.select(warc.url_key(F.col("url")).alias("url_key"), F.lit(None).cast("long").alias("page_id")), directory, folder)
    assert sorted(r["page_id"] for r in warc.read_records(places, folder).collect()) == list(range(1, 9_000, 3))


def test_repeated_rows_over_many_blocks_all_come_back(spark, tmp_path):
    pages = spark.range(5_000).select(F.lit(7).cast("long").alias("page_id"), F.lit("https://site.example/a").alias("url"), F.lit("x").alias("html"))
    assert warc.archive_pages(pages, f"file://{tmp_path}/warc").count() == 5_000


def test_pages_sharing_an_id_keep_their_own_payloads(spark, tmp_path):
    copied, single = "<p>" + "x" * 200, "<p>" + "y" * 300
    pages = spark.createDataFrame([(1, "https://a.org", copied), (2, "https://b.org", copied), (2, "https://b.org", single)], "page_id long, url string, html string")
    found = warc.archive_pages(pages, f"file://{tmp_path}/warc").collect()
    sizes = sorted((r["page_id"], r["record_type"], r["payload_bytes"], r["payload_digest"]) for r in found)
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in (copied, single)}
    assert sizes == [(1, "response", 203, digest[copied]), (2, "response", 303, digest[single]), (2, "revisit", 203, digest[copied])]


def test_rules_and_hosts(spark):
    cases = [
        ("https://Shop.Example.com/en/x?q=1", "shop.example.com", "/en/x", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://a.www.example.com/en/1#t", "a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://x.net/es/", "x.net", "/es/", "net/es/", "block"),
        ("http://x.net/es", "x.net", "/es", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("http://x.com?u=http://y.net/es/", "x.com", "", None, "allow"),
        ("x.net/es/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in urls.filter_urls(pages).collect()}
    assert found == {i: c[1:] for i, c in enumerate(cases)}
    only_allowed = urls.filter_urls(pages.where("page_id = 1 or page_id = 9"))
    assert {r["verdict"] for r in only_allowed.collect()} == {"allow"}


def test_words_decide_whatever_the_spelling(spark):
    """Harmless names with hyphens and harmful ones without, of words and fillers put together anew."""
    harmless = ["open-library", "the-old-museum", "grand-theatre", "a-weather-map", "school-of-music", "new-physics-books", "rural-railway", "kids-science"]
    harmful = ["onlinecasino", "megapokerroom", "cheappillsnow", "freewarez", "bigjackpotwin", "sportsbettingtips", "paydaycash", "luxuryreplica"]
    truth = {f"{n}.example.org": label for label, names in (("allow", harmless), ("block", harmful)) for n in names}
    pages = spark.createDataFrame([(i, f"https://{h}/p/{i}") for i, h in enumerate(truth)], "page_id long, url string")
    found = {r["host"]: r["verdict"] for r in urls.filter_urls(pages, {}, urls.example_urls(spark)).collect()}
    assert sum(found[h] == label for h, label in truth.items()) >= 0.85 * len(truth), found


def test_trees_judge_held_out_urls(spark):
    # Some hosts of each kind are kept from training.
    held = F.pmod(F.xxhash64(F.regexp_extract("url", r"([a-z0-9-]+)\.example", 1)), F.lit(4)) == 0
    known = urls.example_urls(spark).withColumn("held", held)
    asked = known.where("held").withColumn("page_id", F.monotonically_increasing_id())
    truth = {r["url"].split("/")[2]: r["label"] for r in asked.collect()}
    found = urls.filter_urls(asked, {}, known.where("not held")).collect()
    assert set(truth.values()) == {"block", "allow"}
    assert sum(r["verdict"] == truth[r["host"]] for r in found) >= 0.85 * len(found)


def test_urls_without_a_rule_are_judged_by_the_trees(spark, data_root):
    found = [r for r in urls.url_verdicts(spark, str(data_root / "sf0.01")).collect() if r["rule"] is None]
    assert 0 < sum(r["verdict"] == "block" for r in found) < 0.2 * len(found)
