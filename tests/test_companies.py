import pytest
from pyspark.sql import functions as F

from quarry.operators.documents import any_element, single_element
from quarry.plans import companies
from tests.oracle import assert_same, duck

CASES = [
    (companies.company_doc_filter, companies.COMPANY_DOC_FILTER_SQL),
    (companies.company_field_compare, companies.COMPANY_FIELD_COMPARE_SQL),
    (companies.company_text_search, companies.COMPANY_TEXT_SEARCH_SQL),
    (companies.acquisition_match_modes, companies.ACQUISITION_MATCH_MODES_SQL),
    (companies.company_projection, companies.COMPANY_PROJECTION_SQL),
    (companies.category_counts, companies.CATEGORY_COUNTS_SQL),
    (companies.top_office_countries, companies.TOP_OFFICE_COUNTRIES_SQL),
    (companies.top_cities_per_country, companies.TOP_CITIES_PER_COUNTRY_SQL),
    (companies.company_doc_update, companies.COMPANY_DOC_UPDATE_SQL),
    (companies.company_doc_delete, companies.COMPANY_DOC_DELETE_SQL),
    (companies.extra_key_types, companies.EXTRA_KEY_TYPES_SQL),
    (companies.stage_as_array, companies.STAGE_AS_ARRAY_SQL),
    (companies.acquisitions_embed, companies.ACQUISITIONS_EMBED_SQL),
    (companies.acquisitions_split, companies.ACQUISITIONS_SPLIT_SQL),
    (companies.company_json_export, companies.COMPANY_JSON_EXPORT_SQL),
    (companies.office_array_edit, companies.OFFICE_ARRAY_EDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_any_and_single_element_differ(spark):
    # Two acquisitions: one in USD before 2010, one in EUR after; only any-element matches.
    df = spark.createDataFrame(
        [([("USD", 2001), ("EUR", 2015)],), ([("USD", 2012)],), (None,), ([],), ([(None, 2020)],)],
        "a array<struct<cur:string,yr:int>>",
    )
    out = df.select(
        (any_element(F.col("a"), lambda x: x["cur"] == "USD") & any_element(F.col("a"), lambda x: x["yr"] >= 2010)).alias("any"),
        single_element(F.col("a"), lambda x: x["cur"] == "USD", lambda x: x["yr"] >= 2010).alias("one"),
    ).collect()
    assert [(r["any"], r["one"]) for r in out] == [(True, False), (True, True), (False, False), (False, False), (False, False)]


def test_append_refuses_taken_ids_and_names_new_ones(spark):
    docs = spark.createDataFrame([("a", "x"), ("b", "y")], "_id string, name string")
    batch = spark.createDataFrame([(None, "new1"), (None, "new2"), ("a", "dup"), ("c", "ok")], "_id string, name string")
    snapshot = companies.append_batch(spark, docs, batch)
    rows = snapshot.collect()
    assert len(rows) == 5
    ids = [r["_id"] for r in rows]
    assert len(set(ids)) == 5 and None not in ids
    assert sorted(r["name"] for r in rows) == ["new1", "new2", "ok", "x", "y"]
    assert all(len(i) == 24 for i in ids if i not in ("a", "b", "c"))


def test_append_refuses_ids_repeated_within_the_batch(spark):
    docs = spark.createDataFrame([("a", "x")], "_id string, name string")
    batch = spark.createDataFrame([("b", "one"), ("b", "two"), ("b", "one")], "_id string, name string")
    rows = sorted((r["_id"], r["name"]) for r in companies.append_batch(spark, docs, batch).collect())
    assert rows == [("a", "x"), ("b", "one")]
