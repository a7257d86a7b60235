"""Estimates that trade a little accuracy for much less work.

* Prevalence of each label is measured on a Bernoulli sample: the expensive
  rule chain runs only on sampled rows, and the sample size is chosen so that
  every label's share is within ``0.005 + 0.05 * share`` of the exact value
  with probability 0.99 for all labels at once.
* Distinct addresses per group use HyperLogLog++ (``approx_count_distinct``),
  whose sketches merge map-side, so a group holding most rows never gathers
  its values in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubframe.functions.rules import LABELS
from scrubframe.functions.text import email_addresses, placeholder_labels
from scrubframe.operators.redact import scrub_text_columns

def required_sample_rows(labels: int = len(LABELS), confidence: float = 0.99) -> int:
    """Sample size meeting ``|share - exact| <= 0.005 + 0.05 * exact`` for every label.

    Uses the normal approximation with a union bound over ``labels`` labels,
    maximised over the unknown share.
    """
    tail = (1 - confidence) / labels
    # Two-sided normal quantile by bisection; no extra dependency needed.
    lo, hi = 0.0, 10.0
    for _ in range(100):
        mid = (lo + hi) / 2
        if math.erfc(mid / math.sqrt(2)) > tail:
            lo = mid
        else:
            hi = mid
    z = hi
    worst = 0
    for i in range(1, 1000):
        p = i / 1000
        n = p * (1 - p) * (z / (0.005 + 0.05 * p)) ** 2
        worst = max(worst, math.ceil(n))
    return worst


def sample_fraction(total_rows: int, wanted_rows: int | None = None) -> float:
    """The share of rows to draw so that about ``wanted_rows`` come out; by default, enough for the stated error."""
    return min(1.0, (wanted_rows or required_sample_rows()) / max(1, total_rows))


def label_prevalence(
    df: DataFrame,
    text: str,
    fraction: float,
    seed: int | None = 17,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Estimated share of rows whose redacted ``text`` holds each label.

    NULL text counts as a row without any label. Every label gets a row, with
    share 0 when the sample holds none.
    """
    sampled = df.select(text).sample(False, fraction, seed)
    found = scrub_text_columns(sampled, [text]).select(placeholder_labels(F.col(text)).alias("labels"))
    counts = found.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(F.when(F.array_contains("labels", lab), 1)).alias(f"h{i}") for i, lab in enumerate(labels)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(lab).alias("label"),
                F.when(F.col("n") > 0, F.col(f"h{i}") / F.col("n")).otherwise(F.lit(0.0)).cast("double").alias(
                    "share"
                ),
            )
            for i, lab in enumerate(labels)
        ]
    )
    return counts.select(F.inline(rows))


def approx_distinct_emails(
    df: DataFrame,
    group: str,
    text: str,
    rsd: float = 0.01,
) -> DataFrame:
    """Per group with at least one address: estimated distinct addresses, ignoring ASCII case."""
    found = df.select(group, F.explode(email_addresses(F.col(text))).alias("address"))
    return found.groupBy(group).agg(
        F.approx_count_distinct(F.lower("address"), rsd).cast("double").alias("distinct_emails")
    )
