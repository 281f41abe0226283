"""Which fields occur in semi-structured documents, found without a list of expected ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.sources.storage import staged

LEVEL = "array<struct<path string, value variant>>"


def json_type(value: Column) -> Column:
    """object, array, string, number, boolean or null, for a JSON null."""
    name = F.schema_of_variant(value)
    return (F.when(name == "VOID", "null").when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").otherwise("number"))


def _children(parent: Column) -> Column:
    """path and value of the members of an object or the elements of an array; none for other values."""
    members = F.map_entries(F.try_variant_get(parent["value"], "$", "map<string,variant>"))
    elements = F.try_variant_get(parent["value"], "$", "array<variant>")
    named = F.transform(members, lambda e: F.struct(
        F.concat(parent["path"], F.lit("."), e["key"]).alias("path"), e["value"].alias("value")))
    listed = F.transform(elements, lambda e: F.struct(F.concat(parent["path"], F.lit("[]")).alias("path"), e.alias("value")))
    return F.coalesce(named, listed, F.array().cast(LEVEL))


def profile_documents(docs: DataFrame) -> DataFrame:
    """One row per path and type that occur in the variant column ``data``, at any depth.

    Columns: path ($ for the document, [] for an element, .key for a member), type, value_count,
    document_count (documents with at least one), first_received and last_received.

    The documents are opened level by level until nothing is left to open, so a key that occurs
    once in all files is found. Each document stays in its row, where it is counted once per path
    and type; only these counts, added up per task, are shuffled.
    """
    top = F.array(F.struct(F.lit("$").alias("path"), F.col("data").alias("value"))).cast(LEVEL)
    opened = docs.select("received_at", F.array().cast("array<string>").alias("seen"), top.alias("level"))
    while True:
        # The type has no spaces, so path and type can be told apart again.
        labels = F.transform("level", lambda v: F.concat(v["path"], F.lit(" "), json_type(v["value"])))
        opened = staged(opened.select(
            "received_at", F.concat("seen", labels).alias("seen"), F.flatten(F.transform("level", _children)).alias("level")), "opened")
        if opened.where(F.size("level") > 0).isEmpty():
            break
    counted = F.concat(
        F.transform("seen", lambda s: F.struct(s.alias("label"), F.lit(1).alias("values"), F.lit(0).alias("documents"))),
        F.transform(F.array_distinct("seen"), lambda s: F.struct(s.alias("label"), F.lit(0).alias("values"), F.lit(1).alias("documents"))))
    found = opened.select("received_at", F.inline(counted)).groupBy("label").agg(
        F.sum("values").alias("value_count"), F.sum("documents").alias("document_count"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    kind = F.substring_index("label", " ", -1)
    return found.select(
        F.left("label", F.length("label") - F.length(kind) - 1).alias("path"), kind.alias("type"),
        "value_count", "document_count", "first_received", "last_received")
