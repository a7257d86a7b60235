"""Secret-name matching for names known from a schema."""

from __future__ import annotations

import re

from scrubframe.functions.rules import SECRET_WORDS

_SECRET_NAME = re.compile(SECRET_WORDS, re.IGNORECASE)


def is_secret_name(name: str) -> bool:
    """True when ``name`` contains, ignoring case, one of the secret words.

    The match is by substring on purpose: ``token_count`` and ``secretary``
    count as secret, which over-masks rather than leaks.
    """
    return bool(_SECRET_NAME.search(name))


SWITCH_ON_VALUES = ("on", "true", "1", "yes")


def is_switch_on(value: object) -> bool:
    """Read a redaction switch: on for on, true, 1 or yes in any case; off otherwise."""
    if isinstance(value, bool):
        return value
    if value is None:
        return False
    return str(value).lower() in SWITCH_ON_VALUES
