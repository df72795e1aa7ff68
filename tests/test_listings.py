import pytest

from quarry.plans import listings
from quarry.sources.html import extract_records
from tests.oracle import duck

# Made-up listing pages for the test: one per site, with the markup problems seen in scrapes.
AURORA = """<html><head><script>var s='</p>';</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="lister"><div class="lister-item"><h3 class="lister-item-header"><a href="/t/1">  North&#39;s
   Return </a> <span class="lister-item-year">(1989)</span></h3><div class="ratings-bar"><strong>9,8</strong></div></div>
<div class="ad"><p>Sponsored<p>Watch now</div>
<div class="lister-item"><h3 class="lister-item-header"><a href="/t/2">Glass &amp; Salt</a>
<span class="lister-item-year">(II) (1955)</span></h3></div></div></body></html>"""
BOREALIS = """<html><body><ul class="clamp-list"><li class="product"><a><h3 class="title">the lantern</h3></a>
<span class="release">Jul 9, 1978</span><div class="metascore">53</div>
<li class="product"><a><h3 class="title">GLASS &amp; SALT</h3></a><span class="release">Nov 21, 1955</span></li>
<li class="product"><h3 class="title">North's Return</h3><span class="release">May 1, 1989</span><div class="metascore">90</div>
</ul><footer><p>&copy; listings</p></footer></body></html>"""


def test_extracts_blocks_from_broken_markup(spark):
    pages = spark.createDataFrame([(1, "aurora", "u1", AURORA), (2, "borealis", "u2", BOREALIS)],
                                  "page_id bigint, source string, url string, html string")
    rows = [r.asDict() for r in listings.extract_listings(pages).orderBy("page_id", "pos").collect()]
    assert [(r["page_id"], r["pos"], r["title"]) for r in rows] == [
        (1, 1, "North's Return"), (1, 2, "Glass & Salt"),
        (2, 1, "the lantern"), (2, 2, "GLASS & SALT"), (2, 3, "North's Return"),
    ]
    assert [r["year"] for r in rows] == [1989, 1955, 1978, 1955, 1989]
    assert [r["rating_raw"] for r in rows] == ["9,8", None, "53", None, "90"]
    assert rows[0]["rating_100"] == pytest.approx(98.0) and rows[1]["rating_100"] is None
    cmp = {r["title_upper"]: r for r in listings.compare_sources(listings.extract_listings(pages)).collect()}
    assert set(cmp) == {"NORTH'S RETURN", "__mean__"}
    assert cmp["NORTH'S RETURN"]["diff"] == pytest.approx(8.0)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_block_counts_match_markup(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    got = {r["page_id"]: r["n"] for r in listings.listing_html_records(spark, d).groupBy("page_id").count()
           .withColumnRenamed("count", "n").collect()}
    want = dict(duck(d).execute(
        "SELECT page_id, CASE WHEN source = 'aurora' THEN len(regexp_extract_all(html, 'class=\"lister-item\"')) "
        "ELSE len(regexp_extract_all(html, '<li class=\"product\"')) END FROM listing_html").fetchall())
    assert {k: v for k, v in want.items() if v} == got


def test_plain_parser_helpers():
    recs = extract_records(BOREALIS, listings.SPECS["borealis"])
    assert len(recs) == 3 and recs[1]["rating_raw"] is None


def test_attribute_fields_and_unclosed_items():
    from quarry.sources.html import FieldSpec, RecordSpec

    spec = RecordSpec(("li", "product"), [FieldSpec("link", [("a", None)], attr="href"), FieldSpec("t", [("h3", None)])])
    recs = extract_records(BOREALIS, spec)
    assert [r["link"] for r in recs] == [None, None, None]
    html = '<ul><li class="product"><a href="/m/1"><h3>One</h3></a><li class="product"><a href="/m/2">Two</a></ul>'
    assert [(r["link"], r["t"]) for r in extract_records(html, spec)] == [("/m/1", "One"), ("/m/2", None)]
