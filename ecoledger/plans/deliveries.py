"""New deliveries of batched feeds, checked against what earlier ones taught.

What a feed has taught is one small row per column: how many nulls it had,
which kinds of value, and the values themselves while they are few and all
plain text. These rows are stored, so a new delivery is checked without
reading the old ones again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL
from ..functions.periods import day_from_text
from ..functions.text import trim_ws
from ..session import stored

MOST_VALUES = 100
LEARNT = "feed string, field string, batch_id long, nulls long, kinds array<string>, values array<string>"


def kind_of(value: Column) -> Column:
    """'date', 'number' or 'text'; null for null."""
    text = trim_ws(value)
    return (F.when(value.isNull(), F.lit(None)).when(day_from_text(text).isNotNull(), "date")
            .when(text.rlike(DECIMAL), "number").otherwise("text"))


def _seen(rows: DataFrame, learnt: DataFrame, fields: list[str], text: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nulls per field and delivery, and the delivery that first brought each kind and each value."""
    counts = rows.groupBy("batch_id").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fields])
    nulls = counts.unpivot("batch_id", fields, "field", "nulls").unionByName(learnt.select("batch_id", "field", "nulls"))
    cell = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in text])
    cells = rows.select("batch_id", F.inline(cell.cast("array<struct<field: string, value: string>>"))).where("value IS NOT NULL")
    first = F.min("batch_id").alias("batch_id")
    kinds = (cells.select("batch_id", "field", kind_of(F.col("value")).alias("kind"))
             .unionByName(learnt.select("batch_id", "field", F.explode("kinds").alias("kind"))).groupBy("field", "kind").agg(first))
    # Values of columns that have shown too many, or another kind than text, are never asked for again.
    closed = learnt.where("values IS NULL").select("field")
    values = (cells.join(closed, "field", "left_anti").select("batch_id", "field", "value")
              .unionByName(learnt.select("batch_id", "field", F.explode("values").alias("value"))).groupBy("field", "value").agg(first))
    return nulls, kinds, values


def check_feed(feed: str, rows: DataFrame, learnt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Findings on the deliveries of ``rows`` later than what was ``learnt``, and what is known after them.

    The first delivery of all has nothing to be compared with and gives no findings.
    """
    learnt = learnt.where(F.col("feed") == feed)
    last = learnt.agg(F.max("batch_id")).first()[0]
    fields = [c for c in rows.columns if c != "batch_id"]
    text = [c for c, kind in rows.dtypes if kind == "string"]
    rows = rows.where(F.col("batch_id").isNotNull() if last is None else F.col("batch_id") > last)
    nulls, kinds, values = (stored(df, "learnt") for df in _seen(rows, learnt, fields, text))
    number = values.groupBy("field", "batch_id").agg(F.count("*").alias("number"))
    kinds_of_batch = kinds.groupBy("field", "batch_id").agg(F.sort_array(F.collect_set("kind")).alias("new_kinds"))
    before = Window.partitionBy("field").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    grid = (nulls.join(number, ["field", "batch_id"], "left").join(kinds_of_batch, ["field", "batch_id"], "left")
            .join(learnt.select("field", F.col("values").isNull().alias("closed")), "field", "left")
            .withColumn("known_nulls", F.coalesce(F.sum("nulls").over(before), F.lit(0)))
            .withColumn("known_values", F.coalesce(F.sum("number").over(before), F.lit(0)))
            .withColumn("other_kinds", F.coalesce(F.max(F.size(F.array_remove("new_kinds", "text"))).over(before), F.lit(0)))
            .withColumn("listed", ~F.coalesce("closed", F.lit(False)) & (F.col("known_values") <= MOST_VALUES) & (F.col("other_kinds") <= 0))
            .withColumn("first", F.min("batch_id").over(Window.partitionBy("field"))))
    grid = stored(grid, "deliveries").where("batch_id > first")
    fresh = (values.join(grid.where("listed").select("field", "batch_id"), ["field", "batch_id"], "left_semi")
             .groupBy("field", "batch_id").agg(F.sort_array(F.collect_list("value")).alias("new_values")))
    none = F.array().cast("array<string>")
    found = grid.join(fresh, ["field", "batch_id"], "left").select(
        F.lit(feed).alias("feed"), "batch_id", "field", F.when(F.col("known_nulls") == 0, F.col("nulls")).otherwise(0).alias("new_nulls"),
        F.coalesce("new_kinds", none).alias("new_kinds"), F.coalesce("new_values", none).alias("new_values"))
    return found, _known(feed, nulls, kinds, values, learnt)


def _known(feed: str, nulls: DataFrame, kinds: DataFrame, values: DataFrame, learnt: DataFrame) -> DataFrame:
    count = values.groupBy("field").agg(F.count("*").alias("number"))
    all_kinds = kinds.groupBy("field").agg(F.sort_array(F.collect_set("kind")).alias("kinds"))
    closed = (count.where(F.col("number") > MOST_VALUES).select("field")
              .unionByName(all_kinds.where(F.size(F.array_remove("kinds", "text")) > 0).select("field"))
              .unionByName(learnt.where("values IS NULL").select("field"))).distinct().withColumn("closed", F.lit(True))
    few = values.join(closed, "field", "left_anti").groupBy("field").agg(F.sort_array(F.collect_list("value")).alias("values"))
    none = F.array().cast("array<string>")
    return (nulls.groupBy("field").agg(F.max("batch_id").alias("batch_id"), F.sum("nulls").alias("nulls"))
            .join(all_kinds, "field", "left").join(closed, "field", "left").join(few, "field", "left")
            .select(F.lit(feed).alias("feed"), "field", "batch_id", "nulls", F.coalesce("kinds", none).alias("kinds"),
                    F.when(F.col("closed").isNull(), F.coalesce("values", none)).alias("values")))
