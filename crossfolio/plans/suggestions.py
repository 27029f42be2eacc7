"""Countries suggested for the names that no lookup resolved.

An unresolved name drops its rows from the holdings or its country from the
study. Most are new or unusual spellings of a country that the dictionary has, so
the closest known spellings tell which pattern or override to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfolio.operators.spelling import close_spellings, name_spellings

SUGGESTION_COLUMNS = ["origin", "name", "position", "iso3", "known_name", "distance", "likeness"]


def country_suggestions(unresolved: DataFrame, economies: DataFrame) -> DataFrame:
    """Every country whose name is spelled much like an unresolved one, the likeliest first.

    ``unresolved`` has ``origin`` and ``name``. ``likeness`` is the share of letters that
    need no change; countries that are equally like a name are in order of their code.
    Parts of names that several countries share, such as ``Rep. of``, count only against
    a whole unresolved name: ``China`` then leads to all its economies. A name like none
    keeps one row without a country.
    """
    countries = economies.where(F.col("iso3").isNotNull()).select("iso3", F.col("name").alias("known_name")).distinct()
    known = (
        name_spellings(countries, "known_name")
        .join(countries, "known_name")
        .withColumnRenamed("spelling", "known_spelling")
    )
    owners = known.groupBy("known_spelling").agg(F.count_distinct("iso3").alias("_owners"))
    known = known.join(owners, "known_spelling").select(
        "known_spelling", "iso3", "known_name", (F.col("whole") | (F.col("_owners") == 1)).alias("_telling")
    )

    names = name_spellings(unresolved, "name")
    longer = F.greatest(F.length("spelling"), F.length("known_spelling"))
    best = F.struct((F.col("distance") / longer).alias("_gap"), "distance", "known_name")
    found = (
        names.join(close_spellings(names, known), "spelling")
        .join(known, "known_spelling")
        .where("whole or _telling")
        .groupBy("name", "iso3")
        .agg(F.min(best).alias("_best"))
        .select("name", "iso3", "_best.*")
    )
    order = Window.partitionBy("name").orderBy("_gap", "iso3")
    ranked = found.select("*", F.row_number().over(order).alias("position"), (1 - F.col("_gap")).alias("likeness"))
    return unresolved.select("origin", "name").distinct().join(ranked, "name", "left").select(*SUGGESTION_COLUMNS)
