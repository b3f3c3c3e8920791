"""The usual ways of shipments through their statuses, found by growing frequent paths one status at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import config
from lastmile.sources.outputs import ensure_checkpoint_dir


def status_courses(updates: DataFrame) -> DataFrame:
    """(course, shipments): the distinct lists of successive statuses, and how many shipments had each.

    Of several updates with one ``updated_at`` the last to arrive counts.
    """
    changes = F.sort_array(F.collect_set(F.struct("updated_at", "received_at", "update_id", "status")))
    differs = lambda rows, i, step, field: ~F.get(rows, i + step)[field].eqNullSafe(F.get(rows, i)[field])
    per_shipment = updates.groupBy("shipment_id").agg(changes.alias("changes"))
    counting = F.filter("changes", lambda _, i: differs(F.col("changes"), i, 1, "updated_at"))
    moved = F.filter("counting", lambda _, i: (i == 0) | differs(F.col("counting"), i, -1, "status"))
    courses = per_shipment.select(counting.alias("counting")).select(moved["status"].alias("course"))
    return courses.groupBy("course").agg(F.count("*").alias("shipments"))


def frequent_status_paths(updates: DataFrame, percent: float = 1) -> DataFrame:
    """(path, shipments, share, delivered) for every path that at least ``percent`` of all shipments follow.

    A shipment follows a path when its statuses hold the path's in that order,
    whatever lies between.  ``delivered`` counts those that ended delivered.  Only
    distinct courses are searched, each with its number of shipments.  A path can
    only be frequent if it is without its last status, so each round extends the
    paths that were, at the first place where the next status can follow.
    """
    ensure_checkpoint_dir(updates.sparkSession)
    courses = status_courses(updates).checkpoint()
    total = courses.agg(F.sum("shipments")).first()[0] or 0
    ended = F.when(F.element_at("course", -1) == config.DELIVERED, F.col("shipments")).otherwise(0)

    def following(at: Column) -> Column:
        """The places after ``at`` where a status stands for the first time since then."""
        places = F.sequence(at + 1, F.size("course"))
        fresh = lambda i: F.array_position(F.slice("course", at + 1, F.size("course")), F.get("course", i - 1)) == i - at
        return F.when(at < F.size("course"), F.filter(places, fresh))

    grown = courses.withColumns({"ended": ended, "path": F.array().cast("array<string>"), "at": F.lit(0)})
    found = []
    while True:
        longer = grown.withColumn("next", F.explode(following(F.col("at"))))
        longer = longer.withColumns({"path": F.concat("path", F.array(F.get("course", F.col("next") - 1))), "at": F.col("next")}).drop("next")
        sums = longer.groupBy("path").agg(F.sum("shipments").alias("followers"), F.sum("ended").cast("long").alias("delivered"))
        frequent = sums.where(F.col("followers") * 100 >= percent * total).checkpoint()
        found.append(frequent)
        if frequent.isEmpty():
            break
        grown = longer.join(frequent.select("path"), "path", "left_semi").checkpoint()
    paths = reduce(DataFrame.union, found)
    return paths.select("path", F.col("followers").alias("shipments"), (F.col("followers") / F.lit(total)).alias("share"), "delivered")
