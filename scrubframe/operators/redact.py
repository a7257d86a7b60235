"""Redaction of whole tables: masking by name and text rules at every depth.

The walk is decided from the schema on the driver and compiled into
projections: strings get the text rules, values under a secret name become the
``[REDACTED:secret]`` placeholder, structs are rebuilt field by field, arrays
go through ``transform`` and maps through ``transform_values``. Top-level
strings are scrubbed in a few guarded stages, one projection each; nested ones
by the same stages folded into one expression. The same projections work on
streams. Only Variant values need a Python helper, which splits them as JSON text;
an array or map that holds some becomes one Variant for that, and is cast back.

Masking turns any atomic value into a string, so a masked column or field
changes its type to ``string``; NULL and the empty string are kept as they are.
A container under a secret name is walked, not masked, because its parts have
their own names (or none, for array elements).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from scrubframe.functions.names import is_secret_name, is_switch_on
from scrubframe.functions.rules import sentinel
from scrubframe.functions.text import is_secret_name as key_is_secret
from scrubframe.functions.text import redact_value, rule_stages, stage_expression
from scrubframe.operators.json_docs import redact_variant

SECRET_SENTINEL = sentinel("secret")


@dataclass(frozen=True)
class Policy:
    """What the walk does: mask secret names, apply text rules, or both."""

    mask_names: bool = True
    text_rules: bool = True
    labels: tuple[str, ...] | None = None


def mask_value(value: Column, dtype: DataType) -> Column:
    """The placeholder for a present value; NULL and the empty string stay."""
    if isinstance(dtype, StringType):
        return F.when(value.isNull() | (value == F.lit("")), value).otherwise(F.lit(SECRET_SENTINEL))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.lit(SECRET_SENTINEL))


def _holds_variant(dtype: DataType) -> bool:
    return "variant" in dtype.simpleString().replace(":", " ").replace("<", " ").replace(",", " ").replace(">", " ").split()


def _masked_type(dtype: DataType, secret: bool, policy: Policy) -> DataType:
    """The type of a value after redaction: whatever can be masked is a string."""
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _masked_type(f.dataType, policy.mask_names and is_secret_name(f.name), policy)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_masked_type(dtype.elementType, False, policy))
    if isinstance(dtype, MapType):
        atomic = not isinstance(dtype.valueType, (StructType, ArrayType, MapType, VariantType))
        return MapType(dtype.keyType, StringType() if atomic and policy.mask_names else _masked_type(dtype.valueType, False, policy))
    return StringType() if secret and not isinstance(dtype, VariantType) else dtype


def _walk_as_variant(value: Column, dtype: DataType, policy: Policy) -> Column:
    """An array or map that holds Variants: scrubbed as one Variant, then given its type again."""
    if "binary" in dtype.simpleString() or "map<" in dtype.simpleString().replace("map<string,", ""):
        raise ValueError("a column that holds Variants beside binary values or maps without text keys cannot be scrubbed")
    scrubbed = redact_variant(F.to_variant_object(value), policy.labels if policy.text_rules else ())
    return scrubbed.cast(_masked_type(dtype, False, policy))


def _changes(dtype: DataType, secret: bool, policy: Policy) -> bool:
    """Whether walking a value of this type can change it."""
    if isinstance(dtype, StructType):
        return any(
            _changes(f.dataType, policy.mask_names and is_secret_name(f.name), policy)
            for f in dtype.fields
        )
    if isinstance(dtype, ArrayType):
        return _changes(dtype.elementType, False, policy)
    if isinstance(dtype, MapType):
        key_can_be_name = isinstance(dtype.keyType, StringType) and policy.mask_names
        return key_can_be_name or _changes(dtype.valueType, False, policy)
    if secret or isinstance(dtype, VariantType):
        return True
    return isinstance(dtype, StringType) and policy.text_rules


def walk(value: Column, dtype: DataType, policy: Policy, secret: bool = False) -> Column:
    """Redacted form of ``value``, a column or nested value of type ``dtype``.

    ``secret`` says the value sits directly under a secret name.
    """
    if not _changes(dtype, secret, policy):
        return value
    if isinstance(dtype, StructType):
        fields = [
            walk(
                value.getField(f.name),
                f.dataType,
                policy,
                policy.mask_names and is_secret_name(f.name),
            ).alias(f.name)
            for f in dtype.fields
        ]
        return F.when(value.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, (ArrayType, MapType)) and _holds_variant(dtype):
        return _walk_as_variant(value, dtype, policy)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: walk(x, dtype.elementType, policy))
    if isinstance(dtype, MapType):
        return _walk_map(value, dtype, policy)
    if secret:
        return mask_value(value, dtype)
    if isinstance(dtype, VariantType):
        return redact_variant(value, policy.labels if policy.text_rules else ())
    return redact_value(value, policy.labels)


def _walk_map(value: Column, dtype: MapType, policy: Policy) -> Column:
    vtype = dtype.valueType
    names_are_keys = isinstance(dtype.keyType, StringType) and policy.mask_names
    container = isinstance(vtype, (StructType, ArrayType, MapType))
    if not names_are_keys or container:
        return F.transform_values(value, lambda k, v: walk(v, vtype, policy))
    if isinstance(vtype, StringType):
        return F.transform_values(
            value,
            lambda k, v: F.when(key_is_secret(k), mask_value(v, vtype)).otherwise(
                walk(v, vtype, policy)
            ),
        )
    # Other atomic values: a masked entry is a string, so every value becomes one.
    return F.transform_values(
        value,
        lambda k, v: F.when(key_is_secret(k), mask_value(v, vtype)).otherwise(
            walk(v, vtype, policy).cast("string")
        ),
    )


def redact_columns(
    df: DataFrame,
    policy: Policy,
    exclude: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Walk every top-level column by position, keeping names and order.

    Columns named in ``exclude`` are never masked by name (they still get text
    rules when the policy applies them); those in ``keep`` stay as they are. Going by position keeps results with
    repeated column names, such as a join of two tables, intact.
    """
    excluded, kept = set(exclude), set(keep)
    names = df.columns
    positional = [f"_c{i}" for i in range(len(names))]
    renamed = df.toDF(*positional)
    out = []
    staged = []
    for pos, (name, f) in enumerate(zip(names, renamed.schema.fields, strict=True)):
        if name in kept:
            out.append(F.col(positional[pos]))
            continue
        secret = policy.mask_names and name not in excluded and is_secret_name(name)
        if isinstance(f.dataType, StringType) and not secret and policy.text_rules:
            staged.append(positional[pos])
            out.append(F.col(positional[pos]))
            continue
        out.append(walk(F.col(positional[pos]), f.dataType, policy, secret).alias(positional[pos]))
    walked = renamed.select(*out)
    return scrub_text_columns(walked, staged, policy.labels).toDF(*names)


def redact_table(
    df: DataFrame,
    switch: object = True,
    *,
    exclude: Iterable[str] = (),
    keep: Iterable[str] = (),
    labels: tuple[str, ...] | None = None,
) -> DataFrame:
    """Full redaction of every column when ``switch`` is on; the identity when off.

    ``switch`` is a boolean or a setting string: on, true, 1 or yes in any case
    turn it on, anything else (or ``None``) leaves the table as it is.
    """
    if not is_switch_on(switch):
        return df
    return redact_columns(df, Policy(mask_names=True, text_rules=True, labels=labels), exclude, keep)


def mask_secret_columns(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Mask values under secret names at any depth; leave all other values unchanged."""
    return redact_columns(df, Policy(mask_names=True, text_rules=False), exclude)


def redact_nested(df: DataFrame, labels: tuple[str, ...] | None = None) -> DataFrame:
    """Text rules and name masking at every depth, keeping the shape of each value."""
    return redact_columns(df, Policy(mask_names=True, text_rules=True, labels=labels))


def scrub_text_columns(
    df: DataFrame,
    columns: Iterable[str],
    labels: tuple[str, ...] | None = None,
) -> DataFrame:
    """Apply the text rules to the given top-level string columns, stage by stage.

    Each stage (see ``rule_stages``) is one projection that skips its
    regular expressions for values lacking its literals, so a row without any
    key-shaped text costs a few byte searches instead of ten regex scans. The
    projections are not merged by the optimizer, because each refers to its
    input more than once, and they run inside one generated stage.
    """
    targets = set(columns)
    if not targets:
        return df
    names = df.columns
    positional = [f"_c{i}" for i in range(len(names))]
    out = df.toDF(*positional)
    todo = {positional[i] for i, n in enumerate(names) if n in targets}
    for literals, rules in rule_stages(labels):
        out = out.select(
            *[(stage_expression(F.col(c), literals, rules) if c in todo else F.col(c)).alias(c) for c in positional]
        )
    return out.toDF(*names)


def redact_text_columns(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    labels: tuple[str, ...] | None = None,
) -> DataFrame:
    """Text rules on the given string columns (all string columns for ``None``), no masking."""
    wanted = None if columns is None else set(columns)
    chosen = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, StringType) and (wanted is None or f.name in wanted)
    ]
    return scrub_text_columns(df, chosen, labels)
