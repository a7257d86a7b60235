"""The ordered text rules that find personal data and secrets.

Each rule is a Java regular expression (the dialect Spark's ``regexp_replace``
speaks) plus the label of the placeholder that replaces its matches. Rules run
in list order, each on the output of the one before, so a later rule may
rewrite the placeholder of an earlier one (``api_key=`` followed by a vendor
key ends as ``api_key=[REDACTED:secret]``).

The patterns follow Unicode semantics throughout:

* a *word character* is a Unicode letter, a Unicode number or ``_``
  (``[\\p{L}\\p{N}_]``), and a word boundary is written out with look-arounds
  on that class, because Java's own ``\\b`` counts combining marks and
  connector punctuation as word characters;
* a *digit* is a Unicode decimal digit (``\\p{Nd}``);
* *whitespace* is the Unicode White_Space property plus the four ASCII
  information separators U+001C..U+001F;
* *alnum* is ASCII letters and digits, *url-safe* is alnum, ``_`` and ``-``.

Three patterns are written for the JVM's backtracking engine without changing
what they match:

* ``email`` starts only where a run of local-part characters begins (or where
  the previous match ended) and skips to the first word boundary of that run
  itself. Every start inside one run reaches the same ``@``, so trying only
  the first boundary of each run gives the same matches as trying them all,
  in linear instead of quadratic time. The repeats of the domain never give
  characters back, so a domain of any length needs no deep JVM stack.
* ``secret`` and ``ipv6`` use possessive repeats where giving characters back
  can never produce a match.
"""

from __future__ import annotations

from dataclasses import dataclass

SENTINEL_FORMAT = "[REDACTED:{label}]"


def sentinel(label: str) -> str:
    """The placeholder text that replaces a match of the rule ``label``."""
    return SENTINEL_FORMAT.format(label=label)


# Parts of the rules below. Each follows one term of their descriptions.
DIGIT = r"\p{Nd}"
NOT_IN_WORD = (r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])")
NOT_BY_ALNUM = (r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])")
PHONE_GAP = r"[\p{IsWhite_Space}\x{1c}-\x{1f}.-]"


def digits(least: int, most: int | None = None) -> str:
    """A group of ``least`` to ``most`` digits."""
    return f"{DIGIT}{{{least},{most or least}}}"


def _card() -> str:
    """Thirteen digits, and up to six more until a word ends; blanks and hyphens may stand before each but the first."""
    further = rf"(?:[ -]*+{DIGIT})"
    return NOT_IN_WORD[0] + DIGIT + further + "{12}" + further + "{0,6}?" + NOT_IN_WORD[1]


def _domain() -> str:
    """Two or more labels joined by dots; hyphens only within a label. A label that does not end a word ends the domain before it."""
    alnum = "[A-Za-z0-9]++"
    label = f"{alnum}(?:-++{alnum}{NOT_IN_WORD[1]})*+"
    return rf"{label}(?:\.{label}{NOT_IN_WORD[1]})++"


# An international number leaves no choice of form: which digits belong to a match depends on how its groups are tried,
# so they are tried in the order in which the description names them.
PHONE_ABROAD = (
    r"(?<![A-Za-z0-9])\+\p{Nd}{1,3}[\p{IsWhite_Space}\x{1c}-\x{1f}.-]?\(?\p{Nd}{2,5}\)?"
    r"(?:[\p{IsWhite_Space}\x{1c}-\x{1f}.-]?\p{Nd}{2,5}){1,3}(?![A-Za-z0-9])"
)


def _phone_at_home() -> str:
    """Three, three and four digits with a gap between; the first three with a parenthesis before, after, on both sides or on none."""
    rest = f"{PHONE_GAP}{digits(3)}{PHONE_GAP}{digits(4)}{NOT_BY_ALNUM[1]}"
    area = "|".join(rf"{left}{digits(3)}{right}" for left in (r"\(", "") for right in (r"\)", ""))
    return f"{NOT_BY_ALNUM[0]}(?>{area}){rest}"


# Words that make a field name, map key or ``key=value`` key secret, matched
# case-insensitively anywhere inside the name.
SECRET_WORDS = r"password|passwd|pwd|secret|credential|token|(?:api|access|private)[_-]?key"


@dataclass(frozen=True)
class Rule:
    """One text rule: every match of ``pattern`` becomes ``replacement``."""

    name: str
    label: str
    pattern: str
    replacement: str
    description: str
    # Literals of which every match holds at least one; empty when there is no such literal.
    needs: tuple[str, ...] = ()


def _rule(
    name: str, label: str, pattern: str, description: str, keep: str = "", needs: tuple[str, ...] = ()
) -> Rule:
    return Rule(name, label, pattern, keep + sentinel(label), description, needs)


# The text rules, in the order they are applied.
RULES: tuple[Rule, ...] = (
    _rule(
        "private_key",
        "private_key",
        r"(?s)-----BEGIN[A-Z0-9 ]*PRIVATE KEY-----.*?-----END[A-Z0-9 ]*PRIVATE KEY-----",
        "PEM private-key block, BEGIN marker to the nearest END marker, across lines",
        needs=("-----BEGIN",),
    ),
    _rule(
        "jwt",
        "jwt",
        r"(?<![\p{L}\p{N}_])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        "three url-safe segments joined by dots, the first two starting eyJ",
        needs=("eyJ",),
    ),
    _rule(
        "anthropic_key",
        "anthropic_key",
        r"(?<![\p{L}\p{N}_])sk-ant-[A-Za-z0-9_-]{20,}",
        "sk-ant- and 20 or more url-safe characters",
        needs=("sk-ant-",),
    ),
    _rule(
        "openai_key",
        "openai_key",
        r"(?<![\p{L}\p{N}_])sk-(?:proj-)?[A-Za-z0-9]{20,}",
        "sk-, optionally proj-, and 20 or more alnum characters",
        needs=("sk-",),
    ),
    _rule(
        "stripe_key",
        "stripe_key",
        r"(?<![\p{L}\p{N}_])(?:sk|pk|rk)_(?:live|test)_[A-Za-z0-9]{20,}",
        "sk, pk or rk, _live_ or _test_, and 20 or more alnum characters",
        needs=("_live_", "_test_"),
    ),
    _rule(
        "github_token",
        "github_token",
        r"(?<![\p{L}\p{N}_])(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}",
        "ghp, gho, ghu, ghs or ghr, _, and 36 or more alnum characters",
        needs=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    ),
    _rule(
        "slack_token",
        "slack_token",
        r"(?<![\p{L}\p{N}_])xox[bpars]-[A-Za-z0-9-]{20,}",
        "xox, one of b p a r s, -, and 20 or more alnum or hyphens",
        needs=("xox",),
    ),
    _rule(
        "aws_access_key",
        "aws_access_key",
        r"(?<![\p{L}\p{N}_])AKIA[0-9A-Z]{16}(?![\p{L}\p{N}_])",
        "AKIA and exactly 16 ASCII capitals or digits",
        needs=("AKIA",),
    ),
    _rule(
        "google_api_key",
        "google_api_key",
        r"(?<![\p{L}\p{N}_])AIza[0-9A-Za-z_-]{35}"
        r"(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_]))",
        "AIza and exactly 35 url-safe characters, then a word boundary",
        needs=("AIza",),
    ),
    _rule(
        "google_oauth",
        "google_oauth",
        r"(?<![\p{L}\p{N}_])ya29\.[A-Za-z0-9._-]{20,}",
        "ya29. and 20 or more url-safe characters or dots",
        needs=("ya29.",),
    ),
    _rule(
        "secret",
        "secret",
        r"(?iu)((?<![\p{L}\p{N}_])[\p{L}\p{N}_]*(?:" + SECRET_WORDS + r")[\p{L}\p{N}_]*+"
        r"[\p{IsWhite_Space}\x{1c}-\x{1f}]*+[:=][\p{IsWhite_Space}\x{1c}-\x{1f}]*+[\"']?+)"
        r"[^\p{IsWhite_Space}\x{1c}-\x{1f}\"',;]{6,}",
        "the value of a secret-named key=value or key: value pair; the key is kept",
        keep="$1",
        needs=(":", "="),
    ),
    _rule(
        "bearer_token",
        "bearer_token",
        r"(?iu)(?<![\p{L}\p{N}_])(?:bearer|token)[\p{IsWhite_Space}\x{1c}-\x{1f}]+"
        r"[A-Za-z0-9._~+/-]{20,}={0,2}",
        "bearer or token, whitespace, 20 or more token characters, up to two =",
    ),
    _rule(
        "credit_card",
        "credit_card",
        _card(),
        "13 to 19 digits with spaces or hyphens between them",
    ),
    _rule(
        "ssn",
        "ssn",
        r"(?<![\p{L}\p{N}_])\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}(?![\p{L}\p{N}_])",
        "US social security number written 3-2-4 with hyphens",
        needs=("-",),
    ),
    _rule(
        "email",
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)"
        r"((?<=[\p{L}\p{N}_])(?=[A-Za-z0-9_])[A-Za-z0-9_]++"
        r"|(?<![\p{L}\p{N}_])(?=[.%+-])[.%+-]++"
        r"|(?:(?<=[\p{L}\p{N}_])(?![\p{L}\p{N}_])|(?<![\p{L}\p{N}_])(?=[\p{L}\p{N}_])))"
        r"([A-Za-z0-9._%+-]++@" + _domain() + ")",
        "local part of alnum and . _ % + -, @, two or more dot-joined labels",
        keep="$1",
        needs=("@",),
    ),
    _rule(
        "phone_intl",
        "phone",
        PHONE_ABROAD,
        "+, 1 to 3 digits, then 2 to 4 groups of 2 to 5 digits",
        needs=("+",),
    ),
    _rule(
        "phone_us",
        "phone",
        _phone_at_home(),
        "3, 3 and 4 digits with one separator between groups",
    ),
    _rule(
        "ipv4",
        "ipv4",
        r"(?<![\p{L}\p{N}_])(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}(?![\p{L}\p{N}_])",
        "four dot-joined groups of 1 to 3 digits",
        needs=(".",),
    ),
    _rule(
        "ipv6",
        "ipv6",
        r"(?<![A-Za-z0-9:])(?:[A-Fa-f0-9]{0,4}:){2,}+[A-Fa-f0-9]{0,4}(?![A-Za-z0-9:])",
        "two or more groups of up to 4 hex digits and a colon, then up to 4 hex digits",
        needs=(":",),
    ),
)

RULES_BY_NAME: dict[str, Rule] = {rule.name: rule for rule in RULES}

# Distinct placeholder labels in rule order (both phone rules share "phone").
LABELS: tuple[str, ...] = tuple(dict.fromkeys(rule.label for rule in RULES))

# Labels of credentials, as opposed to personal data.
SECRET_LABELS: tuple[str, ...] = (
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
    "secret",
    "bearer_token",
)

# The email rule keeps a filler before the address in group 1; the address is group 2.
EMAIL_ADDRESS_GROUP = 2


def select_rules(labels: list[str] | tuple[str, ...] | None = None) -> tuple[Rule, ...]:
    """Rules whose label or name is in ``labels``, in list order; all rules for ``None``."""
    if labels is None:
        return RULES
    wanted = set(labels)
    unknown = wanted - set(LABELS) - set(RULES_BY_NAME)
    if unknown:
        raise ValueError(f"unknown redaction labels: {sorted(unknown)}")
    return tuple(rule for rule in RULES if rule.label in wanted or rule.name in wanted)
