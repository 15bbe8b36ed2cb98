"""What occurs together often among violations, and more often than chance."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.calendar import day_type, hour_window
from roadstats.workspace import checkpointed

ATTRIBUTES = ["Violation_Type", "Vehicle_Type", "Severity", "Location", "Day_Type", "Hour_Window"]


def violation_patterns(violations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Values of two or more attributes that at least `min_share` of all rows have together.

    `n_rows` counts the rows that fit; `lift` is how many times more they are than if
    the attributes were independent.  A null value fits no pattern.

    Rows are counted once by all attributes.  Only values that are frequent by
    themselves can be part of a pattern, and there are at most 1 / min_share of them
    for each attribute, so what is combined stays small however many rows there are.
    """
    cells = hour_window(day_type(violations)).groupBy(*ATTRIBUTES).agg(F.count("*").alias("n"))
    cells = checkpointed(cells, "attribute-counts")
    total = cells.agg(F.sum("n")).first()[0] or 0
    enough = F.col("n") >= F.lit(Decimal(str(min_share)) * total)
    values = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in ATTRIBUTES])).alias("v")
    single = cells.select("n", values).where("v.value is not null").groupBy("v").agg(F.sum("n").alias("n")).where(enough).select("v.*", "n")
    frequent: dict[str, dict[str, int]] = {a: {} for a in ATTRIBUTES}
    for attribute, value, n in single.collect():  # at most 1 / min_share values of each attribute
        frequent[attribute][value] = n

    known = {a: F.when(F.col(a).cast("string").isin(list(frequent[a])), F.col(a)) for a in ATTRIBUTES}
    cells = cells.withColumns(known).groupBy(*ATTRIBUTES).agg(F.sum("n").alias("n"))
    choices = [F.array(*map(F.lit, c)) for size in range(2, len(ATTRIBUTES) + 1) for c in combinations(ATTRIBUTES, size)]
    set_in = {a: F.when(F.array_contains("chosen", a), F.col(a)) for a in ATTRIBUTES}
    fits = [F.col(a).isNotNull() | ~F.array_contains("chosen", a) for a in ATTRIBUTES]
    chosen = cells.withColumn("chosen", F.explode(F.array(*choices)))
    for test in fits:
        chosen = chosen.where(test)
    found = chosen.withColumns(set_in).groupBy(*ATTRIBUTES).agg(F.sum("n").alias("n")).where(enough)

    by_chance = F.lit(1.0)
    for a in ATTRIBUTES:
        shares = [F.lit(x) for value, n in frequent[a].items() for x in (value, n / total)]
        by_chance = by_chance * (F.coalesce(F.create_map(*shares)[F.col(a).cast("string")], F.lit(1.0)) if shares else F.lit(1.0))
    return found.select(*ATTRIBUTES, F.col("n").alias("n_rows"), (F.col("n") / F.lit(float(total or 1)) / by_chance).alias("lift"))
