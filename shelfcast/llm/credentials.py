"""Detect secrets in text, using proximity to confirm weak matches.

Strong matches are always reported. Weak matches such as usernames, addresses and high-entropy
tokens are common in harmless text, so they are reported only with a complementary match nearby in
the same scope: a secret for an identifier or endpoint, and either of those for a secret. A scope is
a paragraph or a config file section. Scopes never span documents, so the interval join runs during
the scan and needs no shuffle.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_MIN_ENTROPY_BITS = 3.5
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "role": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "strong": pa.bool_(),
            "linked": pa.bool_(),
            "scope": pa.int64(),
        }
    )
)


class DetectionRule(NamedTuple):
    """A rule for one credential component. ``pattern`` must behave the same in Python and RE2."""

    kind: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _has_high_entropy(match: re.Match) -> bool:
    token = match[0]
    entropy = -sum(
        n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()
    )
    has_all_char_classes = all(
        re.search(pattern, token) for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )
    return has_all_char_classes and entropy >= _MIN_ENTROPY_BITS


RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        rf"((?i:password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    DetectionRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    DetectionRule(
        "user",
        IDENTIFIER,
        False,
        rf"(?i:user_?name|user|login|(?:account|app|client|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        False,
        rf"""(?i:pass(?:word|phrase|wd)?|pwd|secret|token|key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    DetectionRule("url_password", SECRET, False, r"://[^\s:/@]+:[^\s:/@]+@"),
    DetectionRule("random", SECRET, False, r"[A-Za-z0-9+/_-]{20,}", _has_high_entropy),
    DetectionRule("url", ENDPOINT, False, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    DetectionRule(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]{{3,}}",
    ),
    DetectionRule(
        "address", ENDPOINT, False, r"\b(?:\d{1,3}\.){3}\d{1,3}(?::\d{1,5})?\b"
    ),
)
# Matches a blank line or a section header such as "[default]".
SCOPE_DELIMITER_PATTERN = r"\n[ \t\r]*(?:\[[^\n\]]+\][ \t\r]*)?(?=\n)"


class _RuleMatch(NamedTuple):
    start: int
    order: int
    end: int
    rule: DetectionRule


def find_secrets(
    text: Column | str,
    max_distance: int = 200,
    rules: Sequence[DetectionRule] = RULES,
    scope_delimiter: str = SCOPE_DELIMITER_PATTERN,
) -> Column:
    """Return an array of credential findings, sorted by start offset and then by rule order.

    Each finding has ``kind``, ``role``, ``start`` and ``end`` (in code points, end exclusive), a
    ``strong`` flag, a ``linked`` flag (a complementary match is within ``max_distance`` code
    points) and a ``scope`` index. Each rule produces leftmost, non-overlapping matches. A weak
    match contained in a strong match with the same role is suppressed.

    Each row is scanned independently and in full, so ids, duplicate rows and other columns do not
    affect the result. Null or empty text yields an empty array.
    """
    # A finding requires a strong or secret match, so use RE2 to quickly skip texts with neither.
    prefilter = "|".join(
        f"(?:{r.pattern})" for r in rules if r.strong or r.role == SECRET
    )

    def scan(document: str) -> list[tuple]:
        boundaries = [match.start() for match in re.finditer(scope_delimiter, document)]
        matches_by_scope = defaultdict(list)
        for rule_match in sorted(_find_rule_matches(document, rules)):
            matches_by_scope[bisect_right(boundaries, rule_match.start)].append(
                rule_match
            )
        return [
            (m.rule.kind, m.rule.role, m.start, m.end, m.rule.strong, is_linked, scope)
            for scope, matches in matches_by_scope.items()
            for m, is_linked in _link_matches(matches, max_distance)
            if m.rule.strong or is_linked
        ]

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def findings(texts: pa.Array) -> pa.Array:
        mask = pc.match_substring_regex(texts, prefilter).to_pylist()
        results = [
            scan(doc.as_py()) if has_match else []
            for doc, has_match in zip(texts, mask)
        ]
        return pa.array(results, _FINDINGS_TYPE)

    return findings(text)


def _find_rule_matches(
    document: str, rules: Sequence[DetectionRule]
) -> Iterator[_RuleMatch]:
    for rule_index, rule in enumerate(rules):
        for match in filter(
            rule.accepts, re.finditer(rule.pattern, document, re.ASCII)
        ):
            yield _RuleMatch(match.start(), rule_index, match.end(), rule)


def _link_matches(
    matches: list[_RuleMatch], max_distance: int
) -> Iterator[tuple[_RuleMatch, bool]]:
    """Yield ``(match, is_linked)`` for one scope's sorted matches, without enumerating pairs.

    Weak matches contained in a strong match with the same role are skipped.
    """
    strong_by_role = {
        role: _IntervalIndex(
            [m for m in matches if m.rule.strong and m.rule.role == role]
        )
        for role in {m.rule.role for m in matches}
    }
    secret_index = _IntervalIndex([m for m in matches if m.rule.role == SECRET])
    context_index = _IntervalIndex([m for m in matches if m.rule.role != SECRET])
    for match in matches:
        if match.rule.strong or not strong_by_role[match.rule.role].has_one(
            match.start, match.end
        ):
            complements = context_index if match.rule.role == SECRET else secret_index
            yield match, complements.has_one(
                match.end + max_distance, match.start - max_distance
            )


class _IntervalIndex:
    def __init__(self, matches: list[_RuleMatch]) -> None:
        self._starts = [match.start for match in matches]
        self._furthest_ends = list(accumulate((match.end for match in matches), max))

    def has_one(self, max_start: int, min_end: int) -> bool:
        num_candidates = bisect_right(self._starts, max_start)
        return num_candidates > 0 and self._furthest_ends[num_candidates - 1] >= min_end
