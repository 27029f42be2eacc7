"""Names matched by spelling, without comparing every name with every other.

Two spellings count as close when at most one letter in ``letters_per_edit`` has to
be inserted, dropped or replaced to turn one into the other. Each such edit
changes at most two of a spelling's pairs of neighbouring letters, so close
spellings always share some. An equi-join on these pairs finds the candidates, a
count of the shared ones rules most of them out, and the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_spelling(name: Column) -> Column:
    """Lower case, with one space for everything between letters and digits."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))


def name_spellings(names: DataFrame, name_col: str) -> DataFrame:
    """Each distinct name with the plain spellings of the whole and of its parts.

    Parts stand between commas, colons, semicolons and brackets: ``China, P.R.: Macao``
    is also known as ``macao``. ``whole`` marks the name itself. Names without a
    letter or digit give no row.
    """
    name = F.col(name_col)
    parts = F.filter(F.transform(F.split(name, r"[,:;()]"), plain_spelling), lambda part: part != "")
    every = F.array_distinct(F.concat(F.array(plain_spelling(name)), parts))
    return (
        names.select(name_col)
        .distinct()
        .select(name_col, F.explode(every).alias("spelling"))
        .where("spelling != ''")
        .withColumn("whole", F.col("spelling") == plain_spelling(name))
    )


def _letter_pairs(spellings: DataFrame, column: str, count: str) -> DataFrame:
    """How often each pair of neighbouring letters occurs in a spelling, its ends included."""
    padded = F.concat(F.lit("^"), F.col(column), F.lit("$"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(column) + 1), lambda i: F.substring(padded, i, F.lit(2)))
    return (
        spellings.select(column)
        .distinct()
        .select(column, F.explode(pairs).alias("_pair"))
        .groupBy(column, "_pair")
        .agg(F.count("*").alias(count))
    )


def close_spellings(spellings: DataFrame, known: DataFrame, letters_per_edit: int = 3) -> DataFrame:
    """All pairs of a ``spelling`` and a ``known_spelling`` that are close, with their ``distance``.

    Both tables hold texts in the column of that name; repeated and null ones are
    looked at once or not at all.
    """
    if letters_per_edit < 2:
        raise ValueError("spellings that differ in more than every second letter may share no pair of letters")
    longer = F.greatest(F.length("spelling"), F.length("known_spelling"))
    edits = (longer / letters_per_edit).cast("int")
    return (
        _letter_pairs(spellings, "spelling", "_n")
        .join(_letter_pairs(known, "known_spelling", "_known_n"), "_pair")
        .groupBy("spelling", "known_spelling")
        .agg(F.sum(F.least("_n", "_known_n")).alias("_shared"))
        .where(F.col("_shared") >= longer + 1 - 2 * edits)
        .withColumn("distance", F.levenshtein("spelling", "known_spelling"))
        .where(F.col("distance") <= edits)
        .drop("_shared")
    )
