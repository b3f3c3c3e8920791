"""Shipments with hub, customer and status in their listed spelling.

Depots type names by hand, so one customer turns up in many spellings.  Each
distinct text is looked up once: first as it stands, then in a form that ignores
case, spacing and how accents are encoded.  The finished lookup is small and is
joined to the shipments, which are neither counted nor sorted for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.functions.text import matching_form_of

CONFORMED_COLUMNS = [
    "shipment_id", "awb", "status", "hub_id", "hub", "driver", "vehicle_model", "shipper_id", "customer", "picked_at",
    "first_ofd_at", "latest_ofd_at", "delivered_at", "unable_at", "returned_at", "last_attempted_at", "weight_grams",
    "cod_amount", "drop_address",
]
#: The column that receives the id of the listed row, where it has one.
ID_COLUMNS = {"hub": "hub_id", "customer": "shipper_id", "status": None}


def listed_names(hubs: DataFrame, shippers: DataFrame) -> DataFrame:
    """(field, listed, listed_id) of every hub, shipper and known status."""
    status = F.explode(F.array(*map(F.lit, config.KNOWN_STATUSES)))
    statuses = hubs.sparkSession.range(1).select(F.lit("status").alias("field"), status.alias("listed"), F.lit(None).cast("long").alias("listed_id"))
    return statuses.union(hubs.select(F.lit("hub"), "hub_name", "hub_id")).union(shippers.select(F.lit("customer"), "shipper_name", "shipper_id"))


def resolve_names(shipments: DataFrame, listed: DataFrame, fields: Sequence[str] = tuple(ID_COLUMNS)) -> DataFrame:
    """(field, text, rows, listed, listed_id) for every text that the shipments hold in ``fields``.

    ``listed`` is NULL where the text resolves to no row or to several.
    Repeated shipment rows are counted as often as they occur.
    """
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    found = shipments.select(F.inline(texts)).where("text is not null").groupBy("field", "text").agg(F.count("*").alias("rows"))
    listed = listed.where(F.col("listed").isNotNull() & F.col("field").isin(list(fields)))
    one = [F.count("*").alias("n"), F.min("listed").alias("name"), F.min("listed_id").alias("id")]
    exact = listed.groupBy("field", F.col("listed").alias("text")).agg(*one)
    form = matching_form_of(F.col("listed"))
    alike = listed.withColumn("form", form).groupBy("field", "form").agg(*one).where("n = 1").drop("n")
    known = found.join(exact, ["field", "text"], "left")
    # A text that equals several listed rows is ambiguous, whatever else resembles it.
    direct = known.where("n is not null").select("field", "text", "rows", *[F.when(F.col("n") == 1, F.col(c)).alias(c) for c in ("name", "id")])
    others = known.where("n is null").select("field", "text", "rows").withColumn("form", matching_form_of(F.col("text")))
    variants = others.join(alike, ["field", "form"], "left").select("field", "text", "rows", "name", "id")
    return direct.union(variants).withColumnsRenamed({"name": "listed", "id": "listed_id"})


def conform_shipments(shipments: DataFrame, resolved: DataFrame, fields: Sequence[str] = tuple(ID_COLUMNS)) -> DataFrame:
    """One row per shipment with the listed spelling and id of each resolved field.

    ``resolved`` comes from :func:`resolve_names`.  A text that resolves to
    nothing stays as it is, with a NULL id.  Ids that the input already carries
    are worked out anew, so the result can be conformed again without a change.
    """
    known = resolved.where("listed is not null")

    def looked_up(rows: DataFrame, field: str) -> DataFrame:
        names = known.where(F.col("field") == field).select(F.col("text").alias(field), F.col("listed").alias("_name"), F.col("listed_id").alias("_id"))
        joined = rows.join(names, field, "left").withColumn(field, F.coalesce("_name", field))
        return (joined.withColumn(ID_COLUMNS[field], F.col("_id")) if ID_COLUMNS[field] else joined).drop("_name", "_id")

    own = shipments.drop(*[c for c in ID_COLUMNS.values() if c]).dropDuplicates(["shipment_id"])
    rows = reduce(looked_up, fields, own)
    return rows.select(*[c for c in CONFORMED_COLUMNS if c in rows.columns])


def unresolved_names(resolved: DataFrame) -> DataFrame:
    """(field, text, rows) of the texts that someone has to look at."""
    return resolved.where("listed is null").select("field", "text", "rows")
