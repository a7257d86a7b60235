"""A register of leaked credentials that holds fingerprints, never the credentials.

Every string of a table, at any depth, is searched where it is read. Strings without
the literals that credentials begin with are dropped first; from the others the
ordered rules take their matches, which are hashed before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from scrubframe.functions.rules import RULES_BY_NAME
from scrubframe.functions.text import guarded_rule

#: Rules whose matches are credentials in themselves. They come first in the rule list.
CREDENTIAL_RULES = (
    "private_key",
    "jwt",
    "anthropic_key",
    "openai_key",
    "stripe_key",
    "github_token",
    "slack_token",
    "aws_access_key",
    "google_api_key",
    "google_oauth",
)


def strings_within(value: Column, dtype: DataType) -> Column | None:
    """All strings inside a value as one array, map keys excluded; None if the type holds none."""
    if isinstance(dtype, StringType):
        return F.array(value)
    if isinstance(dtype, StructType):
        inner = [strings_within(value.getField(f.name), f.dataType) for f in dtype.fields]
        inner = [c for c in inner if c is not None]
        return F.concat(*inner) if inner else None
    if isinstance(dtype, MapType):
        return strings_within(F.map_values(value), ArrayType(dtype.valueType))
    if not isinstance(dtype, ArrayType) or strings_within(F.lit(None), dtype.elementType) is None:
        return None
    found = value if isinstance(dtype.elementType, StringType) else F.flatten(F.transform(value, lambda x: strings_within(x, dtype.elementType)))
    return F.coalesce(found, F.array().cast("array<string>"))


def _hashed(texts: Column, label: str) -> Column:
    return F.transform(texts, lambda text: F.struct(F.lit(label).alias("label"), F.sha2(text, 256).alias("fingerprint")))


def credentials_found(table: DataFrame, name: str) -> DataFrame:
    """``label, fingerprint, place, record`` for every credential in ``table``.

    ``place`` is ``name.column``; ``record`` is ``name`` and the value of the first column.
    """
    rules = [RULES_BY_NAME[r] for r in CREDENTIAL_RULES]
    searched = [(f.name, strings_within(F.col(f"`{f.name}`"), f.dataType)) for f in table.schema.fields]
    cells = [F.struct(F.lit(f"{name}.{c}").alias("place"), s.alias("texts")) for c, s in searched if s is not None]
    record = F.concat_ws(":", F.lit(name), F.col(f"`{table.columns[0]}`").cast("string"))
    texts = table.select(record.alias("record"), F.explode(F.array(*cells)).alias("cell"))
    texts = texts.select("record", "cell.place", F.explode("cell.texts").alias("text"))
    likely = reduce(Column.__or__, (F.col("text").contains(x) for r in rules for x in r.needs))
    out = texts.filter(likely).withColumn("found", F.array().cast("array<struct<label:string,fingerprint:string>>"))
    for rule in rules:
        hits = _hashed(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), rule.label)
        present = reduce(Column.__or__, (F.col("text").contains(x) for x in rule.needs))
        found = F.when(present, F.concat("found", hits)).otherwise(F.col("found"))
        out = out.select("record", "place", guarded_rule("text", rule).alias("text"), found.alias("found"))
    # From a plain inline, Spark infers a filter on the size of ``found`` and runs all rules again for it, each on the nested replacements before it.
    return out.select("record", "place", F.inline_outer("found")).filter(F.col("label").isNotNull()).select("label", "fingerprint", "place", "record")


def credential_register(tables: dict[str, DataFrame]) -> DataFrame:
    """``label, fingerprint, places, records`` for every distinct credential in the tables.

    ``fingerprint`` is the SHA-256 of the credential, ``places`` the sorted
    ``table.column`` names where it occurs, ``records`` the number of distinct records that hold it. A
    credential that a third of all records hold is reduced to one row for
    each combination of places before its records are added up.
    """
    found = reduce(DataFrame.unionByName, (credentials_found(df, name) for name, df in tables.items()))
    by_record = found.groupBy("label", "fingerprint", "record").agg(F.sort_array(F.collect_set("place")).alias("places"))
    by_places = by_record.groupBy("label", "fingerprint", "places").agg(F.count("*").alias("records"))
    return by_places.groupBy("label", "fingerprint").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("places")))).alias("places"), F.sum("records").alias("records")
    )
