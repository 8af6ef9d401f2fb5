"""Secret scanning that links the components of a credential: identifier, secret and endpoint.

A username, host or random-looking string is weak evidence on its own, so it is reported only if a
complementary match is nearby in the same scope. Scopes never cross document boundaries, so the
interval join runs map-side with no shuffle.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tradestrata.llm.columns import valid_utf8_text

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
_COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}

# A blank line, a section header such as "[prod]" or a YAML document marker starts a new scope.
_SCOPE_START = re.compile(r"\n[ \t]*(?:\[[^\[\]\n]+\][ \t]*|---[ \t]*)?\r?(?=\n)")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Detector:
    """A detector for one kind of credential component. The pattern must work in ``re`` and RE2.

    Matches are leftmost and non-overlapping. A match is dropped if its ``value`` group (or the full
    match, if there is no such group) is shorter than ``min_chars`` or fails any regex in ``needs``.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_chars: int = 1
    needs: tuple[str, ...] = ()


DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_chars=6,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Detector(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|[_ ]?id)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}"
        r"[\w.@+-]{2,}",
    ),
    Detector("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?:pwd|pass(?:phrase|code)?|(?:access|account|private|secret)_?key){_ASSIGNMENT_PATTERN}"""
        r"""[^\s"';,]{4,}""",
    ),
    Detector(
        "random",
        SECRET,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        needs=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    Detector("url_login", SECRET, r"://[^\s:/@]{1,64}:[^\s/@]{1,128}@"),
    Detector("url", ENDPOINT, r"\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+"),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]+(?::\d+)?",
    ),
    Detector("address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"),
)

_SPAN_TYPE = "struct<kind:string, role:string, start:long, end:long, strong:boolean, linked:boolean>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "strong": pa.bool_(),
        "linked": pa.bool_(),
    }
)


class _DetectorMatch(NamedTuple):
    kind: str
    role: str
    start: int
    end: int
    strong: bool


def scan_secrets(
    docs: DataFrame, max_distance: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, ordered by start and then by detector.

    A span has a ``kind``, a ``role``, a ``start`` and an exclusive ``end`` in code points, and the
    flags ``strong`` and ``linked``. It is linked if it lies within ``max_distance`` code points of a
    complementary match in the same scope. Secrets complement identifiers and endpoints. Strong
    matches are always reported; weak matches only if they are linked.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved.
    Null or empty text has no spans. Other columns are ignored; empty input returns no rows.
    """

    @arrow_udf(f"array<{_SPAN_TYPE}>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        # Prefilter with one fast RE2 pass so that each detector only scans candidate texts.
        detectors_by_row = defaultdict(list)
        for detector in detectors:
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            )
            for row in candidate_rows.to_pylist():
                detectors_by_row[row].append(detector)
        spans = [
            (
                _detect_spans(texts[row].as_py(), detectors_by_row[row], max_distance)
                if row in detectors_by_row
                else []
            )
            for row in range(len(texts))
        ]
        return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))

    return docs.select("doc_id", detect_spans_udf(valid_utf8_text()).alias("spans"))


def _detect_spans(
    text: str, detectors: Sequence[Detector], max_distance: int
) -> list[tuple]:
    matches = (
        match for detector in detectors for match in _find_matches(text, detector)
    )
    sorted_matches = sorted(matches, key=lambda match: match.start)
    scope_starts = [delimiter.end() for delimiter in _SCOPE_START.finditer(text)]
    matches_by_scope = defaultdict(list)
    for match in sorted_matches:
        matches_by_scope[bisect_right(scope_starts, match.start)].append(match)
    links = (
        link
        for group in matches_by_scope.values()
        for link in _link_nearby_matches(group, max_distance)
    )
    return [
        (*match, is_linked) for match, is_linked in links if match.strong or is_linked
    ]


def _find_matches(text: str, detector: Detector) -> Iterator[_DetectorMatch]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match.groupdict().get("value", match[0])
        if len(value) >= detector.min_chars and all(
            re.search(pattern, value) for pattern in detector.needs
        ):
            yield _DetectorMatch(
                detector.kind, detector.role, *match.span(), detector.strong
            )


def _link_nearby_matches(
    matches: list[_DetectorMatch], max_distance: int
) -> Iterator[tuple[_DetectorMatch, bool]]:
    """Flag matches that have a nearby complement, as a semi-join that never materialises pairs.

    ``matches`` must belong to one scope and be sorted by start.
    """
    starts, running_max_ends = {}, {}
    for role in _COMPLEMENTARY_ROLES:
        role_matches = [match for match in matches if match.role == role]
        starts[role] = [match.start for match in role_matches]
        running_max_ends[role] = list(
            accumulate((match.end for match in role_matches), max)
        )

    def is_near_role(match: _DetectorMatch, role: str) -> bool:
        n_candidates = bisect_right(starts[role], match.end + max_distance)
        return (
            n_candidates > 0
            and running_max_ends[role][n_candidates - 1] >= match.start - max_distance
        )

    for match in matches:
        yield match, any(
            is_near_role(match, role) for role in _COMPLEMENTARY_ROLES[match.role]
        )
