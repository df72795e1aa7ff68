"""Nested-document queries and bulk edits as Column and DataFrame functions.

Predicates over documents are two-valued: a comparison on a missing field (null value,
null or empty array) is false, never null. Array conditions come in two forms that must
not be confused:

* ``any_element`` tests one condition against the elements; separate calls may be
  satisfied by different elements;
* ``single_element`` tests a conjunction that one element must meet on its own.

Edits never touch their input: they return a new DataFrame, and ``write_snapshot``
materialises it into a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import fresh_dir


def holds(p: Column) -> Column:
    """Two-valued truth: null counts as false."""
    return F.coalesce(p, F.lit(False))


def any_element(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """True when some element satisfies ``pred``; false for null or empty arrays."""
    return holds(F.exists(arr, lambda x: holds(pred(x))))


def single_element(arr: Column, *preds: Callable[[Column], Column]) -> Column:
    """True when one element satisfies every predicate at once."""
    def both(x):
        out = F.lit(True)
        for p in preds:
            out = out & holds(p(x))
        return out

    return holds(F.exists(arr, both))


def at(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based), null when out of range or the array is null."""
    return F.get(arr, i)


def last(arr: Column) -> Column:
    return F.get(arr, F.size(arr) - 1)


def field_values(arr: Column, field: str, element_type: str = "string") -> Column:
    """The ``field`` of every element in order, nulls kept; empty for a null array."""
    return F.coalesce(F.transform(arr, lambda x: x[field]), F.array().cast(f"array<{element_type}>"))


def size_or_zero(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def first_by_id(df: DataFrame, cond: Column, id_col: str = "_id"):
    """The lowest id among documents matching ``cond`` (a driver-side scalar)."""
    return df.where(holds(cond)).agg(F.min(id_col)).first()[0]


def set_field(df: DataFrame, cond: Column, field: str, value: Column) -> DataFrame:
    """Set ``field`` to ``value`` on every document matching ``cond``."""
    return df.withColumn(field, F.when(holds(cond), value).otherwise(F.col(field)))


def push_to_first(df: DataFrame, cond: Column, array_field: str, element: Column, id_col: str = "_id") -> DataFrame:
    """Append ``element`` to ``array_field`` of the lowest-id document matching ``cond``;
    a null array becomes a one-item array."""
    target = first_by_id(df, cond, id_col)
    if target is None:
        return df
    arr = F.col(array_field)
    grown = F.array_append(F.coalesce(arr, F.array().cast(df.schema[array_field].dataType)), element)
    return df.withColumn(array_field, F.when(F.col(id_col) == F.lit(target), grown).otherwise(arr))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove every document matching ``cond`` (documents where it is null stay)."""
    return df.where(~holds(cond))


def delete_first(df: DataFrame, cond: Column, id_col: str = "_id") -> DataFrame:
    """Remove the lowest-id document matching ``cond``."""
    target = first_by_id(df, cond, id_col)
    return df if target is None else df.where(F.col(id_col) != F.lit(target))


def append_documents(
    existing: DataFrame, batch: DataFrame, id_col: str = "_id", new_ids: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append ``batch`` to ``existing``: documents without an id get a fresh one, documents
    whose id is already taken (in ``existing`` or earlier in the batch) are refused.

    Returns ``(snapshot, rejects)``. The id check is a join on the id, not a collected
    key list. ``new_ids`` builds the fresh ids (default: 24 hex digits made of a random
    run prefix and a per-row unique number).
    """
    import secrets

    if new_ids is None:
        prefix = secrets.token_hex(4)
        new_ids = F.concat(F.lit(prefix), F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    fresh = batch.where(F.col(id_col).isNull()).withColumn(id_col, new_ids)
    given = batch.where(F.col(id_col).isNotNull())
    taken = existing.select(F.col(id_col).alias("_taken"), F.lit(True).alias("_exists"))
    checked = given.join(taken, given[id_col] == taken["_taken"], "left").drop("_taken")
    exists = checked.where(F.col("_exists").isNotNull()).drop("_exists").withColumn("reject_reason", F.lit("id exists"))
    new = checked.where(F.col("_exists").isNull()).drop("_exists")
    # Within the batch the first document per id (smallest JSON form) is kept and later
    # ones are refused; the choice is a grouped min, so a much-repeated id is reduced
    # inside each task before the shuffle.
    new = new.withColumn("_doc", F.to_json(F.struct(*[F.col(c) for c in batch.columns])))
    firsts = new.groupBy(id_col).agg(F.min("_doc").alias("_first"))
    tagged = new.join(firsts, id_col)
    same = tagged.where(F.col("_doc") == F.col("_first"))
    accepted = same.dropDuplicates([id_col]).select(*batch.columns)
    # Exact copies of an accepted document are refused as often as they occur.
    more = same.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("_n")).where("_n > 1")
    copies = accepted.join(more, id_col).withColumn("_copy", F.explode(F.sequence(F.lit(2), "_n"))).select(*batch.columns)
    repeated = tagged.where(F.col("_doc") != F.col("_first")).select(*batch.columns).unionByName(copies).withColumn(
        "reject_reason", F.lit("id repeated in batch")
    )
    rejects = exists.unionByName(repeated)
    snapshot = existing.unionByName(accepted).unionByName(fresh)
    return snapshot, rejects


def write_snapshot(spark: SparkSession, df: DataFrame, job: str, name: str = "snapshot") -> str:
    """Write ``df`` as a new snapshot folder and return its path."""
    path = f"{fresh_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return path


def json_type_name(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, array, object or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def json_object_entries(text: Column) -> Column:
    """Top-level (key, value) entries of a JSON object text as a map of variants; null
    for null, unparseable or non-object text."""
    v = F.try_parse_json(text)
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_obj, F.try_variant_get(v, "$", "map<string,variant>"))


def split_array(docs: DataFrame, key: str, field: str) -> tuple[DataFrame, DataFrame]:
    """Move the elements of an array field into a table of their own: (parents, children).

    Children are (``parent``, ``pos`` from 0, ``element``). In the parents the array's length
    takes its place, which tells an empty array from a missing one. ``key`` must be unique."""
    children = docs.select(F.col(key).alias("parent"), F.posexplode(field).alias("pos", "element"))
    return docs.withColumn(field, F.array_size(field)), children


def embed_array(parents: DataFrame, children: DataFrame, key: str, field: str) -> DataFrame:
    """Put child rows back into an array field of their parents, in the order of ``pos``.

    The reverse of ``split_array``. A parent whose length is null or 0 gets a missing or an empty
    array; one whose children are new or gone gets those there are. Children without a parent are
    left out."""
    item = F.struct("pos", "element")
    lists = children.groupBy(F.col("parent").alias("_parent")).agg(
        F.array_sort(F.collect_list(item), lambda a, b: a["pos"] - b["pos"])["element"].alias("_found"))
    none = F.when(F.col(field).isNotNull(), F.array().cast(lists.schema["_found"].dataType))
    joined = parents.join(lists, parents[key] == lists["_parent"], "left")
    return joined.withColumn(field, F.coalesce("_found", none)).select(*parents.columns)
