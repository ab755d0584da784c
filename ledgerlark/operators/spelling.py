"""Find the known name a misspelt one stands for, without comparing every pair.

A known name is cut into one more part than errors are allowed, so at least one
part survives in any misspelling, shifted by no more than the errors.  Names that
share a part at such a place are compared; no others can be near enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the equal parts of a name of ``length`` characters."""
    start = F.floor(length * number / parts)
    return start, F.floor(length * (number + 1) / parts) - start


def name_parts(name: Column, errors: int) -> Column:
    """The parts of a known name, each with the name's length and its own number."""
    length = F.char_length(name)

    def part(number: Column) -> Column:
        start, size = _part(length, number, errors + 1)
        return F.struct(length.alias("length"), number.alias("number"), F.substr(name, start + 1, size).alias("part"))

    return F.transform(F.sequence(F.lit(0), F.lit(errors)), part)


def possible_parts(name: Column, errors: int) -> Column:
    """Every part that a known name within ``errors`` of ``name`` may share with it."""
    own = F.char_length(name)
    numbers = F.sequence(F.lit(0), F.lit(errors))
    shifts = F.sequence(F.lit(-errors), F.lit(errors))

    def for_length(length: Column) -> Column:
        def for_number(number: Column) -> Column:
            start, size = _part(length, number, errors + 1)
            places = F.filter(F.transform(shifts, lambda shift: start + shift), lambda at: (at >= 0) & (at + size <= own))
            return F.transform(places, lambda at: F.struct(length.alias("length"), number.alias("number"),
                                                           F.substr(name, at + 1, size).alias("part")))
        return F.flatten(F.transform(numbers, for_number))

    lengths = F.sequence(F.greatest(own - errors, F.lit(0)), own + errors)
    return F.array_distinct(F.flatten(F.transform(lengths, for_length)))


def suggest_names(names: DataFrame, known: DataFrame, errors: int = 2) -> DataFrame:
    """The nearest known name of each name that is not known itself.

    ``names`` has ``kind, name, rows`` and ``known`` has ``kind, name``.  Names are
    compared within their kind, without regard to case; null and empty ones are left
    out.  Returns one row per kind and lower-case name: ``kind, name, rows`` (added
    up), ``suggestion`` (as the known name is spelt; null if there is none or several
    are equally near) and ``distance``, the fewest characters to insert, delete or
    replace, null if more than ``errors``.
    """
    right = (known.where(F.col("name") != "").groupBy("kind", F.lower("name").alias("known"))
             .agg(F.min("name").alias("spelt")))
    wrong = (names.where(F.col("name") != "").groupBy("kind", F.lower("name").alias("name")).agg(F.sum("rows").alias("rows"))
             .join(right.select("kind", F.col("known").alias("name")), ["kind", "name"], "left_anti"))
    asked = wrong.select("kind", "name", F.explode(possible_parts(F.col("name"), errors)).alias("part"))
    parts = right.select("kind", "known", "spelt", F.explode(name_parts(F.col("known"), errors)).alias("part"))
    distance = F.levenshtein("name", "known", errors)
    nearest = (asked.join(parts, ["kind", "part"]).select("kind", "name", "known", "spelt").distinct()
               .withColumn("distance", distance).where("distance >= 0")
               .groupBy("kind", "name", "distance").agg(F.count(F.lit(1)).alias("count"), F.min("spelt").alias("spelt"))
               .groupBy("kind", "name").agg(F.min(F.struct("distance", "count", "spelt")).alias("best")))
    return (wrong.join(nearest, ["kind", "name"], "left")
            .select("kind", "name", "rows", F.when(F.col("best.count") == 1, F.col("best.spelt")).alias("suggestion"),
                    F.col("best.distance").alias("distance")))
