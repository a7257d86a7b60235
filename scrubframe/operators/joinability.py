"""Which columns of undocumented tables can be joined, found from their values.

Every table is read once; each row yields one entry for each column. Equal
entries are counted before they are shuffled, so a value that fills a third of a table costs one
row a task. Every distinct value then knows the columns that hold it,
and values with the same set of columns are added up. Pairs of columns are made
from these few sets, never from rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

#: Longer texts are compared by their SHA-256, whose 64 digits no text of this length equals.
LONGEST_TEXT = 40


def _entries(table: DataFrame, places: list[tuple[int, str, bool]]) -> DataFrame:
    """``place, number, text`` for every cell of the given columns; the value is in one of the last two."""
    cells = []
    for place, name, is_text in places:
        value = F.col(f"`{name}`")
        text = F.when(F.length(value) <= LONGEST_TEXT, value).otherwise(F.sha2(value, 256)) if is_text else F.lit(None).cast("string")
        number = F.lit(None).cast("long") if is_text else value.cast("long")
        cells.append(F.struct(F.lit(place).alias("place"), number.alias("number"), text.alias("text")))
    return table.select(F.inline(F.array(*cells)))


def joinable_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column and key column, other than itself, that share a value.

    Integer and string columns are compared. A key column has rows, no NULL and no value
    twice. ``column_values``, ``matched_values`` and ``key_values`` count distinct
    values: of the column, those that the key column holds too, and of the key column.
    """
    places, parts = [], []
    for table, df in tables.items():
        own = [(f.name, isinstance(f.dataType, StringType)) for f in df.schema.fields if isinstance(f.dataType, (IntegralType, StringType))]
        if own:
            parts.append(_entries(df, [(len(places) + i, name, is_text) for i, (name, is_text) in enumerate(own)]))
            places += [(table, name) for name, _ in own]
    if not parts:
        raise ValueError("no column of integers or strings")
    counted = reduce(DataFrame.union, parts).groupBy("number", "text", "place").agg((F.count("*") > 1).alias("again"))
    holders = counted.groupBy("number", "text").agg(F.sort_array(F.collect_list(F.struct("place", "again"))).alias("holders"))
    absent = F.col("number").isNull() & F.col("text").isNull()
    sets = holders.groupBy("holders", absent.alias("absent")).agg(F.count("*").alias("values"))
    sides = sets.select(F.explode("holders.place").alias("column"), "holders", "absent", "values").select("column", F.explode("holders").alias("key"), "absent", "values")
    pairs = sides.groupBy("column", F.col("key.place").alias("key")).agg(
        F.sum(F.when(~F.col("absent"), F.col("values"))).alias("matched_values"), F.max(F.col("absent") | F.col("key.again")).alias("no_key")
    )
    # A column paired with itself tells how many values it has, and whether it is a key.
    itself = F.col("column") == F.col("key")
    total = F.when(itself, F.col("matched_values"))
    of_column, of_key = Window.partitionBy("column"), Window.partitionBy("key")
    pairs = pairs.select(
        "column", "key", "matched_values", F.max(total).over(of_column).alias("column_values"), F.max(total).over(of_key).alias("key_values"),
        F.max(F.when(itself, F.col("no_key"))).over(of_key).alias("no_key"),
    )
    names = F.array(*(F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in places))
    column, key = names[F.col("column")], names[F.col("key")]
    return pairs.filter(~itself & ~F.col("no_key") & (F.col("matched_values") > 0)).select(
        column["table"].alias("table_name"), column["column"].alias("column_name"), key["table"].alias("key_table"), key["column"].alias("key_column"),
        "column_values", "matched_values", "key_values",
    )
