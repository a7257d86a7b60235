"""Filtering crawled pages by dated URL lists.

List changes (an entry is added or removed on a date) become validity
intervals. Every capture is joined as of its fetch time: it is listed if an
entry for its host, a parent domain or a leading part of its path was active
when the page was fetched, whatever the list says today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def list_intervals(changes: DataFrame) -> DataFrame:
    """``entry, list_name, valid_from, valid_to`` from rows of ``entry, list_name, action, changed_at``.

    ``action`` is ``add`` or ``remove``; an entry is valid from its addition up
    to, and not at, its removal. Repeated additions and removals change
    nothing, and of an addition and a removal at the same time the removal
    counts. Rows with a NULL are left out. An entry never removed has a NULL ``valid_to``.
    """
    known = changes.select("entry", "list_name", "action", "changed_at").dropna().filter(F.col("action").isin("add", "remove"))
    state = known.groupBy(clean_entry(F.col("entry")).alias("entry"), "list_name", "changed_at").agg((F.max("action") == "add").alias("on"))
    order = Window.partitionBy("entry", "list_name").orderBy("changed_at")
    turns = state.withColumn("was", F.lag("on", 1, False).over(order)).filter("on <> was")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(order))
        .filter("on")
        .select("entry", "list_name", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def clean_entry(entry: Column) -> Column:
    """An entry or URL as ``host/path``: no scheme, login, port, query or trailing slash; the host in lower case."""
    rest = F.regexp_replace(F.trim(entry), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"[?#].*$", ""), r"^[^/@]*@", "")
    host = F.rtrim(F.lower(F.regexp_extract(rest, r"^([^/:]*)", 1)), F.lit("."))
    return F.concat(host, F.rtrim(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1), F.lit("/")))


def _keys(url: Column) -> Column:
    """All entries that would cover a URL: its host, every parent domain, and the host with leading parts of the path."""
    parts = F.split(clean_entry(url), "/")
    labels = F.split(F.element_at(parts, 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``capture_id, listed, entries`` for every row of ``capture_id, url, fetched_at``.

    ``entries`` holds ``list_name: entry`` of all entries active at the fetch
    time, sorted. A capture without URL or fetch time is not listed. What is
    active follows from URL and fetch time alone, so ids may be NULL or repeat.

    The join is by entry, so a host that holds a third of all captures meets only its own
    few intervals, and adaptive execution splits its captures over several tasks.
    """
    keyed = captures.select("url", "fetched_at", F.explode_outer(_keys(F.col("url"))).alias("entry"))
    spans = list_intervals(changes)
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = keyed.join(spans, "entry").filter(active).groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set(F.concat_ws(": ", "list_name", "entry"))).alias("entries"))
    return captures.join(hits, ["url", "fetched_at"], "left").select("capture_id", F.col("entries").isNotNull().alias("listed"), F.coalesce("entries", F.array().cast("array<string>")).alias("entries"))
