"""Default secret detection rules."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is valid if its ``secret_group`` has at
    least ``min_length`` characters. ``cues`` are literal substrings used as a prefilter: every match
    must contain one, and the regex is skipped for texts that contain none.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1
    cues: tuple[str, ...] = ()

    @property
    def version(self) -> int:
        """A hash of the definition, so that editing a rule triggers a rescan of every blob with it."""
        digest = hashlib.sha256(repr(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


# Secrets detected by their context or character set.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
        cues=("=", ":"),
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", cues=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        cues=("PRIVATE KEY",),
    ),
    Rule(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36,}",
        cues=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    ),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", cues=("xox",)),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}", cues=("AIza",)),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", cues=("k_live_",)),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", cues=(".eyJ",)),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", cues=("://",)),
)

RULES = GENERIC_RULES + FORMAT_RULES
