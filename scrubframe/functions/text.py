"""Column functions that scrub text with the ordered rules.

Everything here builds plain Spark expressions (``regexp_replace`` and
higher-order functions), so the work stays on the JVM and runs the same on
batch and streaming DataFrames. Three forms give the same result:

* ``redact_text``: the plain chain of 19 replacements, one nested expression;
* ``rule_stages`` with ``stage_expression``: the rules grouped into stages that
  skip their regular expressions when a value lacks the literals every match
  needs; ``scrub_text_columns`` runs one stage per projection, the fastest form
  for top-level columns;
* ``redact_value``: the same stages folded into one expression, for values
  inside structs, arrays and maps, where no projection is available.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubframe.functions.rules import (
    EMAIL_ADDRESS_GROUP,
    LABELS,
    RULES_BY_NAME,
    SECRET_WORDS,
    Rule,
    select_rules,
)

ColumnOrName = Column | str

# A placeholder produced by one of the rules; group 1 is its label.
PLACEHOLDER_PATTERN = r"\[REDACTED:(" + "|".join(LABELS) + r")\]"

# Spark (Java) form of the secret-name test, for names that are data (map keys).
SECRET_NAME_PATTERN = r"(?iu)(?:" + SECRET_WORDS + r")"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_rule(text: ColumnOrName, rule: Rule | str) -> Column:
    """Replace every match of one rule by its placeholder."""
    rule = RULES_BY_NAME[rule] if isinstance(rule, str) else rule
    return F.regexp_replace(_col(text), rule.pattern, rule.replacement)


def guarded_rule(text: ColumnOrName, rule: Rule | str) -> Column:
    """One rule, skipped without running the regex when the text lacks the rule's literals.

    Rows that cannot match (most rows, for the vendor-key rules) then cost one
    byte search instead of a conversion to a JVM string and a regex scan.
    ``text`` is referenced three times, so pass a plain column, not a chain.
    """
    rule = RULES_BY_NAME[rule] if isinstance(rule, str) else rule
    c = _col(text)
    replaced = F.regexp_replace(c, rule.pattern, rule.replacement)
    if not rule.needs:
        return replaced
    present = c.contains(rule.needs[0])
    for literal in rule.needs[1:]:
        present = present | c.contains(literal)
    return F.when(present, replaced).otherwise(c)


def redact_text(text: ColumnOrName, labels: list[str] | tuple[str, ...] | None = None) -> Column:
    """Apply the text rules in order, each to the output of the one before.

    ``labels`` restricts the chain to rules with those labels (or rule names),
    still in list order. NULL stays NULL and the empty string stays empty.
    """
    out = _col(text)
    for rule in select_rules(labels):
        out = F.regexp_replace(out, rule.pattern, rule.replacement)
    return out


def rule_stages(labels: tuple[str, ...] | None = None) -> list[tuple[tuple[str, ...], list]]:
    """The rules in order, grouped into stages of (literals, rules).

    A stage runs its rules only on values holding at least one of its literals.
    Consecutive rules that need a literal of three or more characters (the key
    and token shapes, which most text lacks) share one stage; a rule needing a
    single character gets its own; a rule with no literal joins the stage
    before it, since it must run on every value anyway.
    """
    stages: list[tuple[tuple[str, ...], list]] = []
    for rule in select_rules(labels):
        rare = bool(rule.needs) and all(len(x) >= 3 for x in rule.needs)
        if not rule.needs and stages:
            stages[-1][1].append(rule)
            continue
        if rare and stages:
            literals, rules = stages[-1]
            joinable = literals and all(len(x) >= 3 for x in literals) and all(r.needs for r in rules)
            if joinable:
                stages[-1] = (literals + rule.needs, rules + [rule])
                continue
        stages.append((rule.needs, [rule]))
    return stages


def stage_expression(c: Column, literals: tuple[str, ...], rules: list) -> Column:
    """The rules of one stage on ``c``: guarded ones behind the literal test, then the rest."""
    out = c
    for rule in rules:
        if rule.needs:
            out = F.regexp_replace(out, rule.pattern, rule.replacement)
    if literals:
        # A function over an array, so that Spark compiles the rules as many small methods; in one large one the JVM would interpret them.
        present = F.exists(F.lit(list(literals)), lambda literal: c.contains(literal))
        out = F.when(present, out).otherwise(c)
    for rule in rules:
        if not rule.needs:
            out = F.regexp_replace(out, rule.pattern, rule.replacement)
    return out


def redact_value(text: ColumnOrName, labels: list[str] | tuple[str, ...] | None = None) -> Column:
    """The rule list with literal guards, for values inside arrays, maps and structs.

    Top-level columns are best scrubbed one stage per projection
    (``scrub_text_columns``). Inside a lambda no projection is available, so the
    stages run as a fold whose accumulator carries the text from stage to
    stage; each stage can then test and reuse the text without copying the
    expressions of the stages before it. Same result as :func:`redact_text`.
    """
    stages = rule_stages(labels)
    if not stages:
        return _col(text)

    def step(acc: Column, i: Column) -> Column:
        out = None
        for k, (literals, rules) in enumerate(stages):
            expr = stage_expression(acc, literals, rules)
            out = F.when(i == k, expr) if out is None else out.when(i == k, expr)
        return out

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(stages) - 1)), _col(text), step)


def placeholder_labels(text: ColumnOrName) -> Column:
    """The label of every placeholder in ``text``, one entry per occurrence."""
    return F.regexp_extract_all(_col(text), F.lit(PLACEHOLDER_PATTERN), 1)


def email_addresses(text: ColumnOrName) -> Column:
    """Every match of the email rule in ``text``, in order of appearance."""
    return F.regexp_extract_all(
        _col(text), F.lit(RULES_BY_NAME["email"].pattern), EMAIL_ADDRESS_GROUP
    )


def is_secret_name(name: ColumnOrName) -> Column:
    """True when a name held as data (such as a map key) contains a secret word."""
    return _col(name).rlike(SECRET_NAME_PATTERN)
