"""Detect credentials in text, including those recognizable only from a combination of parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are
distinctive and always reported. Weak matches, such as a username, an address or a random-looking
token, are reported only if a chain of nearby matches in the same scope has a complementary role.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.runtime import prepare_session

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# An identifier and an endpoint alone grant no access, so every link must include a secret.
COMPLEMENTARY_KINDS = {
    IDENTIFIER: {SECRET},
    ENDPOINT: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
}

# Maximum number of characters between adjacent parts of one credential.
MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of credential part.

    The pattern must be valid in both `re` and RE2, which is used to prefilter the texts.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _has_mixed_case_and_digits(match: re.Match) -> bool:
    return all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = "([A-Za-z0-9+/_.=-]+)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        False,
        f"((?i:password|passwd|secret|token|api_?key)){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", IDENTIFIER, False, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, False, "[0-9a-f]{24,}"),
    Detector(
        "account",
        IDENTIFIER,
        True,
        f"(?i:user(?:_?name)?|login|account|(?:client|key|app|user)_?id){_ASSIGNMENT_PATTERN}[\\w.@+-]+",
    ),
    Detector(
        "passphrase",
        SECRET,
        True,
        rf"(?:\b|_)(?i:pass(?:phrase)?|pwd|pin|key|auth){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        lambda match: len(match[1]) >= 4,
    ),
    Detector(
        "opaque", SECRET, True, "[A-Za-z0-9+/_-]{24,}={0,2}", _has_mixed_case_and_digits
    ),
    Detector("userinfo", SECRET, True, r"\b[a-z][a-z0-9+]{1,15}://[\w.%-]*:[^\s/@]+@"),
    Detector("url", ENDPOINT, True, r"\b[a-z][a-z0-9+]{1,15}://[\w.~:/?#@%&=+-]*[\w/]"),
    Detector(
        "host",
        ENDPOINT,
        True,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]*\w",
    ),
    Detector("address", ENDPOINT, True, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"),
)

# A scope ends at a blank line or before a section header such as [production].
_SCOPE_BREAK_PATTERN = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\])")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A finding at code points [start, end). It is `linked` if it has a complementary match."""

    kind: str
    start: int
    end: int
    linked: bool


class _Detection(NamedTuple):
    scope: int
    start: int
    end: int
    detector: Detector


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a `secrets` column of all spans in the text, sorted by start and then detector order.

    Scopes never cross documents, so matches are linked within each row and no shuffle is needed.
    A null or empty text has no spans. Each row is scanned independently, regardless of its id.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def secret_spans(texts: pa.Array) -> pa.Array:
        spans: list[Sequence[Span]] = [()] * len(texts)
        for row, text in _prefilter_texts(texts):
            spans[row] = find_secrets(text, max_distance)
        return pa.array(spans, _SPANS_TYPE)

    return docs.withColumn("secrets", secret_spans(valid_utf8_text()))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    max_distance: int = MAX_LINK_DISTANCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping spans in `text` with `mask`, leaving other rows unchanged.

    If `length_column` is given, it is updated with the new character count of each redacted text.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("string")
    def redacted_text(texts: pa.Array) -> pa.Array:
        masked_texts: list[str | None] = [None] * len(texts)
        for row, text in _prefilter_texts(texts):
            if spans := find_secrets(text, max_distance):
                masked_texts[row] = _mask_spans(text, spans, mask)
        return pa.array(masked_texts, pa.string())

    redacted = redacted_text(valid_utf8_text())
    updates = {"text": coalesce(redacted, "text")}
    if length_column:
        updates[length_column] = coalesce(length(redacted), length_column)
    return docs.withColumns(updates)


def find_secrets(text: str, max_distance: int = MAX_LINK_DISTANCE) -> list[Span]:
    """Return all strong matches in a text, plus weak matches linked to a complementary match."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    detections = [
        _Detection(bisect_left(scope_breaks, match.start()), *match.span(), detector)
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match)
    ]
    detections.sort(key=lambda d: d.start)
    # URL paths often look random. Drop opaque matches in a URL so it cannot link to its own path.
    overlaps_url = _make_overlap_predicate(
        [d for d in detections if d.detector.kind == "url"]
    )
    detections = [
        d for d in detections if not (d.detector.kind == "opaque" and overlaps_url(d))
    ]

    spans = []
    for group in _group_by_proximity(detections, max_distance):
        roles = {d.detector.role for d in group}
        for _, start, end, detector in group:
            linked = not roles.isdisjoint(COMPLEMENTARY_KINDS[detector.role])
            if linked or not detector.weak:
                spans.append(Span(detector.kind, start, end, linked))
    return spans


def _group_by_proximity(
    detections: Sequence[_Detection], max_distance: int
) -> list[list[_Detection]]:
    """Group sorted detections, splitting at each new scope or gap larger than `max_distance`."""
    groups: list[list[_Detection]] = []
    max_end = (-1, 0)
    for detection in detections:
        if max_end < (detection.scope, detection.start - max_distance):
            groups.append([])
        groups[-1].append(detection)
        max_end = max(max_end, (detection.scope, detection.end))
    return groups


def _make_overlap_predicate(
    detections: Sequence[_Detection],
) -> Callable[[_Detection], bool]:
    """Return a predicate that tests for overlap with any of the sorted `detections` in one scope.

    Among those that start before the tested detection ends, only the maximum end matters, which
    avoids pairwise comparisons.
    """
    starts = [(d.scope, d.start) for d in detections]
    max_ends = list(accumulate(((d.scope, d.end) for d in detections), max))

    def overlaps(detection: _Detection) -> bool:
        n_candidates = bisect_left(starts, (detection.scope, detection.end))
        return n_candidates > 0 and max_ends[n_candidates - 1] > (
            detection.scope,
            detection.start,
        )

    return overlaps


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for texts matching a strong or secret pattern. Others have no findings."""
    patterns = (d.pattern for d in DETECTORS if d.role == SECRET or not d.weak)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(patterns))
    ).to_pylist():
        yield row, texts[row].as_py()


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    pieces, position = [], 0
    for span in spans:
        if span.start >= position:
            pieces += [text[position : span.start], mask]
        position = max(position, span.end)
    return "".join([*pieces, text[position:]])
