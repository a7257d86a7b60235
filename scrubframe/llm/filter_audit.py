"""How quality filters act on each other, for every order in which they can run.

Each document fails some of the filters. What an order of filters does to a document
follows from that set alone, so documents are first counted by part and set of
failed filters: at most 32 cells for a part. Each cell is then folded over the list of all
orders, which gives one weighted row of counts for each order and step, and the rows
of a part's cells are added up.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.sources.storage import ensure_checkpoint_dir

#: The filters by letter; the bit of each in a set is 1, 2, 4 and so on.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
WORD = r"([^\x20\x09-\x0D]+)"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_by_text(documents: DataFrame) -> DataFrame:
    """``doc_id, part, failed, digest`` for every document; ``failed`` has the bits of filters A to D.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the
    characters are capitals A-Z; D: holds one of ``#$%&*|``. NULL counts as empty,
    as text and as part.
    """
    text = F.col("text")
    known = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = known.withColumns({"words": F.regexp_extract_all(text, F.lit(WORD)), "capitals": F.length(F.regexp_replace(text, "[^A-Z]+", ""))})
    words = F.size("words")
    fails = (
        words < 50,
        F.size(F.array_distinct("words")) * 100 < words * 65,
        F.col("capitals") * 100 > F.length(text) * 5,
        text.rlike(r"[#$%&*|]"),
    )
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return split.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))


def failure_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each part by the set of filters that they fail.

    A document fails filter E if its text is also that of a document with a smaller
    doc_id; one without doc_id does not. ``good`` and ``toxic`` count those with such a row in ``labels``.

    Copies are counted by text and part before they meet, so a text that a third of
    all documents share is a few rows, and the first of each text is found by its id. These counts are
    kept in the checkpoint folder, so every text is read once.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    ensure_checkpoint_dir(documents.sparkSession)
    judged = failed_by_text(documents).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    same = ["digest", "part", "failed", "good", "toxic"]
    rows = judged.groupBy("doc_id", *same).agg(F.count("*").alias("n"))
    numbered = F.col("doc_id").isNotNull()
    texts = rows.groupBy(*same).agg(
        F.min(F.when(numbered, F.struct("doc_id", "n"))).alias("least"),
        F.sum(F.when(numbered, 0).otherwise(F.col("n"))).alias("passes"),
        F.sum("n").alias("n"),
    )
    texts = texts.withColumn("doc_id", F.col("least.doc_id")).checkpoint()
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).dropna().withColumn("first", F.lit(True))
    found = texts.join(firsts, ["digest", "doc_id"], "left").withColumn("passes", F.col("passes") + F.when(F.col("first"), F.col("least.n")).otherwise(0))
    split = F.array(
        F.struct("failed", F.col("passes").alias("n")),
        F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("passes")).alias("n")),
    )
    cells = found.select("part", "good", "toxic", F.explode(split).alias("cell")).select("part", "good", "toxic", "cell.*").filter("n > 0")
    return cells.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.expr("n * good")).alias("good"), F.sum(F.expr("n * toxic")).alias("toxic"))


def _folded(orders: Column) -> Column:
    """What happens to the documents of one cell in each step of each order, as one array of counts."""
    failed = F.col("failed")

    def counts(order: Column, bit: Column, place: Column) -> Column:
        earlier = F.aggregate(F.slice(order, 1, place), F.lit(0), lambda bits, b: bits + b)
        here, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(earlier) != 0
        when = {"kept": ~gone & ~here, "removed": ~gone & here, "redundant": gone & here, "unique_fails": failed == bit}
        out = {name: F.when(condition, F.col("n")).otherwise(0) for name, condition in when.items()}
        out |= {f"{name}_lost": F.when(~gone & here, F.col(name)).otherwise(0) for name in ("good", "toxic")}
        return F.struct(bit.alias("bit"), *(out[c].cast("long").alias(c) for c in COUNTS))

    return F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, place: counts(order, bit, place))))


def audit_orders(cells: DataFrame) -> DataFrame:
    """``part, filter_order, step`` and counts for each order of the filters, from :func:`failure_cells`.

    In each step: documents ``kept`` after it, ``removed`` by its filter, ``redundant`` (failing
    it, but removed before), ``unique_fails`` (failing no other filter), and
    the good and toxic ones among those removed. ``shapley`` is the number that the step's filter
    removes in all orders together. Without documents there are no parts and no rows.
    """
    names = ["".join(p) for p in permutations(FILTERS)]
    orders = F.lit([[1 << FILTERS.index(letter) for letter in name] for name in names])

    def added(a: Column, b: Column) -> Column:
        return F.struct(a["bit"].alias("bit"), *((a[c] + b[c]).alias(c) for c in COUNTS))

    parts = cells.select("part", _folded(orders).alias("steps")).groupBy("part").agg(F.collect_list("steps").alias("cells"))
    steps = F.aggregate(F.slice("cells", 2, F.size("cells")), F.col("cells")[0], lambda a, b: F.zip_with(a, b, added))
    summed = parts.select("part", steps.alias("steps"))

    def removed_by(bit: int) -> Column:
        return F.aggregate("steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s["bit"] == bit, s["removed"]).otherwise(0))

    removed = F.array(*(removed_by(1 << i) for i in range(len(FILTERS))))
    rows = summed.select("part", removed.alias("shapley"), F.posexplode("steps").alias("at", "s"))
    size = len(FILTERS)
    return rows.select(
        "part",
        F.get(F.lit(names), F.floor(F.col("at") / size).cast("int")).alias("filter_order"),
        (F.col("at") % size + 1).alias("step"),
        *(F.col(f"s.{c}") for c in COUNTS),
        F.get("shapley", F.log2("s.bit").cast("int")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored documents, by source."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return audit_orders(failure_cells(documents, labels))
