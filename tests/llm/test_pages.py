"""Page texts and archives; all pages and archives are made up for the tests."""

import pytest

from floorline.llm import site_tree, warc

PAGES = [
    (1, "http://a.example/1", "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article><h1>One "
                              "&amp; only</h1><p><b>First<br>line<p>Second  line</article><div class='ad'>Buy</div>"),
    (2, "http://b.example/1", None),
    (3, "http://b.example/2", ""),
    (4, "bad[url", "<p>Plain &lt;text&gt; <!-- hidden --><script>var x = '</p>'</script>stays"),
]


def test_page_texts(spark):
    site = [(10 + i, "http://c.example/", f"<div class=top>Same for all</div><div class=body>Text {i}</div>")
            for i in range(5)]
    pages = spark.createDataFrame(PAGES + site, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_tree.extract_texts(pages).collect()}
    assert got == {1: "One & only\nFirst line\nSecond line", 2: "", 3: "", 4: "Plain <text> stays",
                   **{10 + i: f"Text {i}" for i in range(5)}}
    assert site_tree.extract_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<div class='with-sidebar'><div class=sidebar>No</div><article>Yes</article></div>",
    "<div class='page no-comments'><main>Yes</main></div>",
    "<main><div id=has-banner><article>Yes</article><div class=comments><article>No</article></div></div></main>",
    "<article>Yes</article><div class=related><article>No</article></div>",
    "<div class=has-banner><article>Yes</article><div class=comments><article class=comment>No</article></div></div>",
])
def test_a_layout_label_keeps_the_article(page):
    assert [block["text"] for block in site_tree.page_blocks(page)] == ["Yes"]


def test_repeated_boxes_go_from_articles_and_copies_stay(spark):
    page = "<article><p>Text {}</p><div class=x1>Tell your friends</div></article>"
    rows = [(i, "http://d.example/", page.format(i)) for i in range(5)]
    rows += [(10 + i, "http://e.example/", "<article><p>Copied</p></article>") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_tree.extract_texts(pages).collect()}
    assert got == {**{i: f"Text {i}" for i in range(5)}, **{10 + i: "Copied" for i in range(50)}}


def test_headings_stay_with_their_text(spark):
    page = ("<article><h1>Dish {0}</h1><h2 id='header-1'>Ingredients</h2><ul><li>Thing {0}</li></ul>"
            "<p class='share-price'>Price {0}</p><div class=x1><h3>Like it?</h3><span>Tell your friends</span></div></article>")
    pages = spark.createDataFrame([(i, "http://f.example/", page.format(i)) for i in range(20)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_tree.extract_texts(pages).collect()}
    assert got == {i: f"Dish {i}\nIngredients\nThing {i}\nPrice {i}" for i in range(20)}


def arc(version, names, more, bodies):
    block = f"{version} 0 test\n{names}\n"
    out = f"filedesc://x 0.0.0.0 20200101000000 text/plain{more} {len(block)}\n{block}\n"
    for day, body in enumerate(bodies, 1):
        content = "HTTP/1.1 200 OK\r\nX-A: b\r\n\r\n" + body
        out += f"http://a.example/ 192.0.2.1 202001{day:02}000000 text/html{more} {len(content.encode())}\n{content}\n"
    return out.encode()


def test_archives_survive_the_conversion(spark, scratch):
    bodies = ["", "é\r\n\r\nWARC/1.1\r\n", "same", "same", "\n\n"]
    files = [("one", arc(1, "URL IP-address Archive-date Content-type Archive-length", "", bodies)),
             ("two", arc(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                            "Archive-length", " 200 - - 0 f", ["same", "new"]))]
    warc.convert_archives(spark.createDataFrame(files, "name string, content binary"), f"{scratch}/out")
    rows = warc.read_warc(spark, f"{scratch}/out").collect()
    kept = sorted(bytes(r.payload).decode() for r in rows if r.record_type == "response")
    assert kept == sorted({*bodies, "new"})
    again = [r for r in rows if r.record_type == "revisit"]
    first = {r.record_id: bytes(r.payload) for r in rows}
    assert [first[r.refers_to_id] for r in again] == [b"same"] * 2
    assert {r.payload_bytes for r in again} == {4} and {r.head for r in rows} == {"HTTP/1.1 200 OK\r\nX-A: b"}


def test_a_short_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.arc_records("x", arc(1, "URL IP-address Archive-date Content-type Archive-length", "", ["abc"])[:-4]))
