"""Parts of pages, read while these are parsed.  All pages are made up."""

from __future__ import annotations

import gc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.operators.html import Element, trees_freed_at_once
from shoplens.operators.parts import Reader, each, with_parts
from shoplens.operators.select import CLOSED, Field, Part, S
from shoplens.operators.shred import parse_nodes
from shoplens.plans import detail, listing
from shoplens.session import few_rows_at_once
from shoplens.sources.captures import NodeStore, parse_input, read_captures


def test_parts_inside_parts_keep_their_place(spark):
    page = '<div class="ad" id="a"><p>one<b>!</b></p><p>two</p></div><div class="ad"></div><div class="ad" id="c"><p>three'
    fields = (Part("ads", (S("div", "ad"),), (CLOSED, Field("name", (), "attr:id"), Field("n", (S("p"),), "count"), Part("lines", (S("p"),), (Field("all", (), "inner"),)))),)
    ads = each(with_parts(spark.createDataFrame([(7, page), (8, None)], "page_id long, html string"), fields), "ads", "pos")
    assert [tuple(r) for r in ads.orderBy("pos").collect()] == [
        (7, 1, True, "a", 2, [("one!",), ("two",)]), (7, 2, True, None, 0, []), (7, 3, False, "c", 1, [("three",)])]


def test_trees_are_gone_once_they_are_read():
    reader = Reader((Field("n", (S("p"),), "count"),))
    gc.collect()
    with trees_freed_at_once():
        assert reader.values("<div><p>one<b>!</b></p></div><p>two")["n"] == 2 and len(parse_nodes("<ul><li>a<li>b</ul>")) == 8
        assert not any(isinstance(x, Element) for x in gc.get_objects())
    assert gc.isenabled()


def test_few_pages_are_held_at_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], ["n"])

    with few_rows_at_once(spark):
        assert max(r.n for r in spark.range(1000).coalesce(1).mapInArrow(sizes, "n long").collect()) <= 128
    assert spark.conf.get(name) == before


def test_no_trees_are_written_for_items(spark, tmp_path):
    page = "<div data-asin='B1'><h2 class='a-size-mini'><a class='a-link-normal' href='/dp/B1'></a></h2></div><span id='productTitle'>Mug</span>"
    (spark.range(20).selectExpr("id AS page_id", "if(id % 2 = 0, 'detail', 'listing') AS kind", "'https://shop.example/dp/B1' AS original_url",
                               "200 AS status", f'"{page}" AS html').write.parquet(str(tmp_path / "pages")))
    pages = read_captures(spark, str(tmp_path / "pages"))
    assert listing.product_cards(pages).count() == 10 and detail.product_details(pages).count() == 10
    assert NodeStore._known(pages, "nodes-listing") is None and NodeStore._known(pages, "nodes-detail") is None
    assert NodeStore._known(pages, "parts-listing").count() == 10


def test_pages_of_one_large_row_group_are_parsed_by_many_tasks(spark, tmp_path):
    # Made-up pages in one row group: only one of the file's many splits has rows.
    pages = pa.table({"page_id": range(400), "kind": ["offers"] * 400, "status": pa.array([200] * 400, pa.int32()), "html": [f"<p>{n}" * 50 for n in range(400)]})
    pq.write_table(pages, tmp_path / "captures.parquet", compression="none", use_dictionary=False)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, 4096)
    try:
        captures = read_captures(spark, str(tmp_path))
        assert captures.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
        rows = parse_input(captures, "offers").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(name, before)
    assert sum(r["count"] for r in rows) == 400 and max(r["count"] for r in rows) < 100
