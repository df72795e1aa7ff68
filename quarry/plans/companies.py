"""Jobs over nested company documents (``company_docs``).

Documents carry arrays of structs (offices, relationships, acquisitions) and a free-form
JSON text field (``extra``). Queries use the two-valued predicates of
``operators.documents``; bulk edits write a new snapshot and leave the input untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.documents import (
    any_element,
    append_documents,
    at,
    delete_first,
    delete_where,
    embed_array,
    field_values,
    holds,
    json_object_entries,
    json_type_name,
    last,
    push_to_first,
    set_field,
    single_element,
    size_or_zero,
    split_array,
    write_snapshot,
)
from quarry.operators.ordering import ranked_top, top_per_group
from quarry.sources.jsonlines import read_json_lines, write_json_lines
from quarry.operators.search import ranked_search
from quarry.sources.tables import read_table
from quarry.workspace import fresh_dir

DOC_SCHEMA = (
    "_id string, name string, permalink string, category_code string, founded_year int, "
    "number_of_employees int, description string, "
    "offices array<struct<city:string,state_code:string,country_code:string,latitude:double,longitude:double>>, "
    "relationships array<struct<is_past:boolean,title:string,person:struct<first_name:string,last_name:string,permalink:string>>>, "
    "acquisitions array<struct<price_amount:bigint,price_currency_code:string,term_code:string,acquired_year:int,"
    "acquired_month:int,acquired_day:int,company:struct<name:string,permalink:string>>>, "
    "tag_list string, extra string"
)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_docs")


# --------------------------------------------------------------------------- queries


def company_doc_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web companies founded in 2005 or later whose first office is in the USA."""
    d = _docs(spark, data_dir)
    cond = (
        holds(F.col("category_code") == "web") & holds(F.col("founded_year") >= 2005)
        & holds(at(F.col("offices"), 0)["country_code"] == "USA")
    )
    return d.where(cond).select("_id", "name", "founded_year", at(F.col("offices"), 0)["city"].alias("first_city"))


COMPANY_DOC_FILTER_SQL = """
SELECT _id, name, founded_year, offices[1].city AS first_city FROM company_docs
WHERE category_code = 'web' AND founded_year >= 2005 AND offices[1].country_code = 'USA'
"""


def company_field_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose founding year equals the year of their first acquisition."""
    d = _docs(spark, data_dir)
    return d.where(holds(F.col("founded_year") == at(F.col("acquisitions"), 0)["acquired_year"])).select(
        "_id", "name", "founded_year"
    )


COMPANY_FIELD_COMPARE_SQL = """
SELECT _id, name, founded_year FROM company_docs WHERE founded_year = acquisitions[1].acquired_year
"""


def company_text_search(spark: SparkSession, data_dir: str, pattern: str = "lab", tags=("iron", "salt")) -> DataFrame:
    """Names or descriptions containing ``pattern`` ignoring case, and tag lists holding
    one of ``tags`` exactly (items split on commas and trimmed)."""
    d = _docs(spark, data_dir)
    low = pattern.lower()
    text = holds(F.lower(F.col("name")).contains(low)) | holds(F.lower(F.col("description")).contains(low))
    items = F.transform(F.split(F.col("tag_list"), ","), lambda x: F.trim(x))
    tag = any_element(items, lambda x: x.isin(*tags))
    return d.select("_id", "name", text.alias("matched_text"), tag.alias("matched_tag")).where(
        F.col("matched_text") | F.col("matched_tag")
    )


COMPANY_TEXT_SEARCH_SQL = """
SELECT * FROM (
  SELECT _id, name,
         coalesce(contains(lower(name), 'lab'), false) OR coalesce(contains(lower(description), 'lab'), false) AS matched_text,
         coalesce(list_has_any(list_transform(string_split(tag_list, ','), lambda x: trim(x)), ['iron', 'salt']), false) AS matched_tag
  FROM company_docs)
WHERE matched_text OR matched_tag
"""


def acquisition_match_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any-element matching (conditions may hold on different acquisitions) against
    single-element matching (one acquisition meets both)."""
    d = _docs(spark, data_dir)
    acq = F.col("acquisitions")

    def usd(a):
        return a["price_currency_code"] == "USD"

    def recent(a):
        return a["acquired_year"] >= 2010

    return d.select(
        "_id",
        (any_element(acq, usd) & any_element(acq, recent)).alias("any_match"),
        single_element(acq, usd, recent).alias("elem_match"),
    )


ACQUISITION_MATCH_MODES_SQL = """
SELECT _id,
  coalesce(list_bool_or(list_transform(acquisitions, lambda a: coalesce(a.price_currency_code = 'USD', false))), false)
  AND coalesce(list_bool_or(list_transform(acquisitions, lambda a: coalesce(a.acquired_year >= 2010, false))), false) AS any_match,
  coalesce(list_bool_or(list_transform(acquisitions, lambda a: coalesce(a.price_currency_code = 'USD' AND a.acquired_year >= 2010, false))), false) AS elem_match
FROM company_docs
"""


def company_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshaped documents: office cities, relationship count, current titles and a label
    for the first acquisition."""
    d = _docs(spark, data_dir)
    rel = F.col("relationships")
    first = at(F.col("acquisitions"), 0)
    current = F.filter(rel, lambda r: holds(r["is_past"] == F.lit(False)))
    return d.select(
        "_id", "name",
        field_values(F.col("offices"), "city").alias("office_cities"),
        size_or_zero(rel).alias("n_relationships"),
        field_values(current, "title").alias("current_titles"),
        F.concat(first["company"]["name"], F.lit(" ("), first["acquired_year"].cast("string"), F.lit(")")).alias(
            "first_acquisition_label"
        ),
    )


COMPANY_PROJECTION_SQL = """
SELECT _id, name,
  CASE WHEN offices IS NULL THEN []::VARCHAR[] ELSE list_transform(offices, lambda o: o.city) END AS office_cities,
  CAST(coalesce(len(relationships), 0) AS INTEGER) AS n_relationships,
  CASE WHEN relationships IS NULL THEN []::VARCHAR[]
       ELSE list_transform(list_filter(relationships, lambda r: coalesce(r.is_past = false, false)), lambda r: r.title) END AS current_titles,
  acquisitions[1].company.name || ' (' || CAST(acquisitions[1].acquired_year AS VARCHAR) || ')' AS first_acquisition_label
FROM company_docs
"""


def _offices(d: DataFrame) -> DataFrame:
    return d.select("_id", F.explode("offices").alias("o")).select("_id", "o.country_code", "o.city")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category (null is a group): documents, documents with offices, and the sorted
    distinct office countries. The country sets are bounded by the number of countries,
    so collecting them per category stays small however many documents a category has."""
    d = _docs(spark, data_dir)
    counts = d.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.size("offices") > 0).alias("n_with_offices")
    )
    countries = (
        d.select("category_code", F.explode("offices.country_code").alias("cc")).where(F.col("cc").isNotNull())
        .groupBy("category_code").agg(F.array_sort(F.collect_set("cc")).alias("countries"))
    )
    j = counts.join(countries, counts.category_code.eqNullSafe(countries.category_code), "left")
    return j.select(
        counts.category_code, "n_docs", "n_with_offices",
        F.coalesce(countries.countries, F.array().cast("array<string>")).alias("countries"),
    )


CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT category_code, count(*) AS n_docs, count(*) FILTER (WHERE len(offices) > 0) AS n_with_offices
           FROM company_docs GROUP BY 1),
o AS (SELECT category_code, list_sort(list(DISTINCT u.o.country_code)) AS countries
      FROM company_docs, unnest(offices) AS u(o) WHERE u.o.country_code IS NOT NULL GROUP BY 1)
SELECT c.category_code, n_docs, n_with_offices, coalesce(o.countries, []::VARCHAR[]) AS countries
FROM c LEFT JOIN o ON c.category_code IS NOT DISTINCT FROM o.category_code
"""


def top_office_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top countries by number of offices, with the number of companies having one."""
    offices = _offices(_docs(spark, data_dir)).where(F.col("country_code").isNotNull())
    per = offices.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_offices"), F.count_distinct("_id").alias("n_companies")
    )
    top = ranked_top(per, [F.col("n_offices").desc(), F.col("country_code").asc()], k)
    return top.select("rank", "country_code", "n_offices", "n_companies")


TOP_OFFICE_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_offices DESC, country_code) AS INTEGER) AS rank, country_code, n_offices, n_companies
FROM (SELECT u.o.country_code AS country_code, count(*) AS n_offices, count(DISTINCT _id) AS n_companies
      FROM company_docs, unnest(offices) AS u(o) WHERE u.o.country_code IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""


def top_cities_per_country(spark: SparkSession, data_dir: str, countries: int = 5, cities: int = 3) -> DataFrame:
    """Nested buckets: top cities inside each of the top countries by office count. City
    counts are aggregated first, so the per-country ranking sees one row per city."""
    offices = _offices(_docs(spark, data_dir)).where(F.col("country_code").isNotNull())
    per_country = offices.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    top_c = ranked_top(per_country, [F.col("n").desc(), F.col("country_code").asc()], countries, "country_rank")
    per_city = (
        offices.where(F.col("city").isNotNull()).groupBy("country_code", "city").agg(F.count(F.lit(1)).alias("n_offices"))
        .join(F.broadcast(top_c.select("country_code", "country_rank")), "country_code")
    )
    ranked = top_per_group(per_city, ["country_code"], [F.col("n_offices").desc(), F.col("city").asc()], cities, "city_rank")
    return ranked.select("country_code", "country_rank", "city", "city_rank", "n_offices")


TOP_CITIES_PER_COUNTRY_SQL = """
WITH o AS (SELECT u.o.country_code AS cc, u.o.city AS city FROM company_docs, unnest(offices) AS u(o) WHERE u.o.country_code IS NOT NULL),
tc AS (SELECT cc, CAST(row_number() OVER (ORDER BY count(*) DESC, cc) AS INTEGER) AS country_rank FROM o GROUP BY cc),
ct AS (SELECT o.cc, tc.country_rank, city, count(*) AS n_offices FROM o JOIN tc ON o.cc = tc.cc
       WHERE tc.country_rank <= 5 AND city IS NOT NULL GROUP BY 1, 2, 3)
SELECT cc AS country_code, country_rank, city, city_rank, n_offices FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cc ORDER BY n_offices DESC, city) AS INTEGER) AS city_rank FROM ct)
WHERE city_rank <= 3
"""


# --------------------------------------------------------------------------- bulk edits


def append_batch(spark: SparkSession, docs: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``docs`` as a new snapshot: fresh ids for documents without
    one, refused documents written to a reject table beside it. Returns the snapshot."""
    snapshot, rejects = append_documents(docs, batch)
    base = fresh_dir(spark, "company_doc_append")
    rejects.write.parquet(f"{base}/rejects")
    snapshot.write.parquet(f"{base}/snapshot")
    return spark.read.parquet(f"{base}/snapshot")


def company_doc_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot after two updates: old web companies become 'legacy_web'; the lowest-id
    biotech company gets a 'Newtown, USA' office appended."""
    d = _docs(spark, data_dir)
    d = set_field(d, (F.col("category_code") == "web") & (F.col("founded_year") < 2000), "category_code", F.lit("legacy_web"))
    office = F.struct(
        F.lit("Newtown").alias("city"), F.lit(None).cast("string").alias("state_code"),
        F.lit("USA").alias("country_code"), F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
    )
    d = push_to_first(d, F.col("category_code") == "biotech", "offices", office)
    return spark.read.parquet(write_snapshot(spark, d, "company_doc_update"))


COMPANY_DOC_UPDATE_SQL = """
WITH u AS (
  SELECT * REPLACE (CASE WHEN category_code = 'web' AND founded_year < 2000 THEN 'legacy_web' ELSE category_code END AS category_code)
  FROM company_docs),
t AS (SELECT min(_id) AS id FROM u WHERE category_code = 'biotech')
SELECT * REPLACE (CASE WHEN _id = (SELECT id FROM t)
  THEN list_append(coalesce(offices, []), {'city': 'Newtown', 'state_code': NULL, 'country_code': 'USA', 'latitude': NULL, 'longitude': NULL})
  ELSE offices END AS offices)
FROM u
"""


def company_doc_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot after removing companies with fewer than 5 employees (unknown counts stay)
    and then the lowest-id company without a category."""
    d = _docs(spark, data_dir)
    d = delete_where(d, F.col("number_of_employees") < 5)
    d = delete_first(d, F.col("category_code").isNull())
    return spark.read.parquet(write_snapshot(spark, d, "company_doc_delete"))


COMPANY_DOC_DELETE_SQL = """
WITH k AS (SELECT * FROM company_docs WHERE NOT coalesce(number_of_employees < 5, false))
SELECT * FROM k WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM k WHERE category_code IS NULL)
"""


# --------------------------------------------------------------------------- free-form JSON


def extra_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level keys and JSON value types occur in ``extra``, and in how many
    documents. Text is parsed once into a variant; non-objects contribute nothing."""
    d = _docs(spark, data_dir)
    entries = d.select("_id", F.explode(json_object_entries(F.col("extra"))).alias("key", "v"))
    return entries.groupBy("key", json_type_name(F.col("v")).alias("json_type")).agg(
        F.count_distinct("_id").alias("n_docs")
    )


EXTRA_KEY_TYPES_SQL = """
WITH o AS (SELECT _id, extra FROM company_docs WHERE json_valid(extra) AND json_type(extra) = 'OBJECT'),
k AS (SELECT _id, unnest(json_keys(extra)) AS key, extra FROM o),
t AS (SELECT _id, key, json_type(extra, '$."' || key || '"') AS jt FROM k)
SELECT key, CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'BOOLEAN' THEN 'boolean' WHEN jt = 'ARRAY' THEN 'array'
                 WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT _id) AS n_docs
FROM t GROUP BY 1, 2
"""


def stage_as_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """``extra.stage`` normalised to an array: a string becomes a one-item array, an array
    keeps its items as text; absent, null or unparseable gives null."""
    d = _docs(spark, data_dir)
    v = F.try_parse_json(F.col("extra"))
    stage = F.try_variant_get(v, "$.stage", "variant")
    kind = F.schema_of_variant(stage)
    stages = (
        F.when(stage.isNull() | F.is_variant_null(stage), F.lit(None))
        .when(kind.startswith("ARRAY"), F.try_variant_get(stage, "$", "array<string>"))
        .otherwise(F.array(F.try_variant_get(stage, "$", "string")))
    )
    return d.select("_id", stages.alias("stages"))


STAGE_AS_ARRAY_SQL = """
SELECT _id,
  CASE WHEN NOT json_valid(extra) THEN NULL
       WHEN json_type(extra, '$.stage') = 'ARRAY' THEN CAST(json_extract(extra, '$.stage') AS VARCHAR[])
       WHEN json_type(extra, '$.stage') IS NULL OR json_type(extra, '$.stage') = 'NULL' THEN NULL
       ELSE [json_extract_string(extra, '$.stage')] END AS stages
FROM company_docs
"""


# --------------------------------------------------------------------------- layout and export


def acquisitions_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move embedded acquisitions into a child table linked by ``parent_id`` and 0-based
    position; parent and child tables are written side by side. Returns the child rows."""
    d = _docs(spark, data_dir)
    child = d.select(F.col("_id").alias("parent_id"), F.posexplode("acquisitions").alias("pos", "a")).select(
        "parent_id", F.col("pos").cast("int"), "a.price_amount", "a.price_currency_code", "a.term_code",
        "a.acquired_year",
        F.to_date(F.try_make_timestamp_ntz(
            F.col("a.acquired_year"), F.col("a.acquired_month"), F.col("a.acquired_day"),
            F.lit(0), F.lit(0), F.lit(0))).alias("acquired_date"),
        F.col("a.company.name").alias("target_name"), F.col("a.company.permalink").alias("target_permalink"),
    )
    base = fresh_dir(spark, "acquisitions_split")
    d.drop("acquisitions").write.parquet(f"{base}/companies")
    child.write.parquet(f"{base}/acquisitions")
    return spark.read.parquet(f"{base}/acquisitions")


ACQUISITIONS_SPLIT_SQL = """
SELECT parent_id, CAST(pos AS INTEGER) AS pos, a.price_amount, a.price_currency_code, a.term_code, a.acquired_year,
       CAST(try_strptime(printf('%04d-%02d-%02d', a.acquired_year, a.acquired_month, a.acquired_day), '%Y-%m-%d') AS DATE) AS acquired_date,
       a.company.name AS target_name, a.company.permalink AS target_permalink
FROM (SELECT _id AS parent_id, generate_subscripts(acquisitions, 1) - 1 AS pos, unnest(acquisitions) AS a FROM company_docs)
"""


def acquisitions_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put acquisitions that are kept in a table of their own back into their companies' documents.

    The two tables are written first, as a store of linked tables would hold them; the documents
    that come back equal those they were split from."""
    base = fresh_dir(spark, "acquisitions_embed")
    tables = []
    for name, table in zip(("companies", "acquisitions"), split_array(_docs(spark, data_dir), "_id", "acquisitions")):
        table.write.parquet(f"{base}/{name}")
        tables.append(spark.read.schema(table.schema).parquet(f"{base}/{name}"))
    return embed_array(*tables, "_id", "acquisitions")


ACQUISITIONS_EMBED_SQL = "SELECT * FROM company_docs"


def company_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as JSON lines and read them back with the declared schema."""
    path = f"{fresh_dir(spark, 'company_json_export')}/docs"
    write_json_lines(_docs(spark, data_dir), path)
    return read_json_lines(spark, path, DOC_SCHEMA)


COMPANY_JSON_EXPORT_SQL = "SELECT * FROM company_docs"


def office_array_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operations on each document's office countries: ends, membership, distinct
    values in first-seen order, the tail, and the position of 'USA'."""
    d = _docs(spark, data_dir)
    c = field_values(F.col("offices"), "country_code")
    return d.select(
        "_id",
        at(c, 0).alias("first_country"),
        last(c).alias("last_country"),
        any_element(c, lambda x: x == "USA").alias("has_usa"),
        F.array_distinct(F.array_compact(c)).alias("distinct_countries"),
        F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))).alias("rest"),
        F.array_position(c, "USA").cast("int").alias("usa_pos"),
    )


OFFICE_ARRAY_EDIT_SQL = """
WITH c AS (SELECT _id, CASE WHEN offices IS NULL THEN []::VARCHAR[] ELSE list_transform(offices, lambda o: o.country_code) END AS cs
           FROM company_docs)
SELECT _id, cs[1] AS first_country, cs[len(cs)] AS last_country,
       coalesce(list_bool_or(list_transform(cs, lambda x: coalesce(x = 'USA', false))), false) AS has_usa,
       list_filter(cs, lambda x, i: x IS NOT NULL AND list_position(cs, x) = i) AS distinct_countries,
       cs[2:] AS rest,
       CAST(coalesce(list_position(cs, 'USA'), 0) AS INTEGER) AS usa_pos
FROM c
"""


def company_exclusion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that aren't in category 'web' and have no office in the USA; a missing
    value differs from every value."""
    usa = F.exists("offices", lambda o: o["country_code"].eqNullSafe("USA"))
    return _docs(spark, data_dir).where(~holds(F.col("category_code") == "web") & ~holds(usa)).select("_id", "name", "category_code")


COMPANY_EXCLUSION_FILTER_SQL = """
SELECT _id, name, category_code FROM company_docs
WHERE category_code IS DISTINCT FROM 'web'
  AND NOT coalesce(list_contains(list_transform(offices, lambda o: o.country_code), 'USA'), false)
"""


SEARCH_WORDS = ["silver", "harbor", "night"]


def company_search_ranking(spark: SparkSession, data_dir: str, words: list[str] = SEARCH_WORDS) -> DataFrame:
    """Companies whose description has any of ``words``, with a relevance score."""
    docs = read_table(spark, data_dir, "company_docs").select("_id", "name", "description")
    return ranked_search(docs, "_id", "description", words).select("_id", "name", "n_matched", "score")


COMPANY_SEARCH_RANKING_SQL = """
WITH t AS (SELECT _id, name, regexp_extract_all(lower(description), '[\\p{L}\\p{N}]+') AS terms FROM company_docs),
d AS (SELECT *, len(terms) AS size FROM t WHERE len(terms) > 0),
w AS (SELECT unnest(['silver', 'harbor', 'night']) AS word),
f AS (SELECT _id, name, size, word, len(list_filter(terms, lambda x: x = word)) AS f FROM d CROSS JOIN w),
n AS (SELECT word, count(*) FILTER (WHERE f > 0) AS n, count(*) AS texts, avg(size) AS mean_size FROM f GROUP BY word)
SELECT _id, name, CAST(count(*) AS INTEGER) AS n_matched,
       sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
FROM f JOIN n USING (word) WHERE f > 0 GROUP BY _id, name
"""
