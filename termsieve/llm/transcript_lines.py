"""Per-line feature extraction for chat transcripts: speaker markers and formatting."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant", "tool")

# Common speaker labels for each role, in the order of ROLES.
_ROLE_WORDS = (
    {"system", "sys", "developer", "context"},
    {
        "user",
        "human",
        "customer",
        "client",
        "me",
        "q",
        "question",
        "instruction",
        "prompt",
    },
    {"assistant", "ai", "bot", "model", "agent", "gpt", "a", "answer", "response"},
    {"tool", "function", "observation"},
)

_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?)"
_SPEAKER_MARKER = re.compile(
    r"(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:<\|{_SPEAKER_NAME_PATTERN}\|>|<{_SPEAKER_NAME_PATTERN}>|\[{_SPEAKER_NAME_PATTERN}\]:?|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)"
    rf"|#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|\s*$)|{_SPEAKER_NAME_PATTERN}:(?=\s|$))"
)

# Marker classes that follow the role classes: the first, second and any later name without a known
# role, a likely non-speaker label, an unlabelled line, and a line in an unlabelled transcript.
_NAME_CLASS_OFFSET = len(ROLES)
_STRAY, _UNLABELLED, _NEVER_LABELLED = range(
    _NAME_CLASS_OFFSET + 3, _NAME_CLASS_OFFSET + 6
)

# Gap buckets: first line, directly after another line, or after a blank line.
NUM_GAP_BUCKETS = 3

_SIZES, _ENDINGS = 13, "?.!:"
_LIST_OR_CODE = re.compile(r"\s|[-*>|] |\d+[.)] |```")

# Cardinality of each feature: marker class crossed with the preceding gap, line length, length of
# the paragraph the line starts, last character, and whether the line looks like a list or code.
FEATURE_SIZES = (
    (_NEVER_LABELLED + 1) * NUM_GAP_BUCKETS,
    _SIZES,
    _SIZES + 1,
    len(_ENDINGS) + 1,
    2,
)


class TranscriptFeatures(NamedTuple):
    """All ``lines``, plus the line number, marker length and features of each non-blank line."""

    lines: list[str]
    numbers: list[int]
    marker_ends: list[int]
    features: np.ndarray


def extract_line_features(transcript: str) -> TranscriptFeatures:
    """Extract categorical features for each non-blank line of a transcript."""
    lines = transcript.replace("\r\n", "\n").split("\n")
    line_numbers = [line_no for line_no, line in enumerate(lines) if line.strip()]
    markers, marker_ends = _detect_speaker_markers(
        [lines[line_no] for line_no in line_numbers]
    )
    features, paragraph_len = [], 0
    for idx in reversed(range(len(line_numbers))):
        line = lines[line_numbers[idx]]
        body = line[marker_ends[idx] :].strip()
        gap = min(line_numbers[idx] - line_numbers[idx - 1], 2) if idx else 0
        starts_paragraph = gap != 1 or marker_ends[idx] > 0
        paragraph_len = paragraph_len + len(body)
        features.append(
            (
                markers[idx] * NUM_GAP_BUCKETS + gap,
                _length_bucket(len(body)),
                _length_bucket(paragraph_len) + 1 if starts_paragraph else 0,
                _ENDINGS.find(line.rstrip()[-1]) + 1,
                bool(_LIST_OR_CODE.match(line)),
            )
        )
        paragraph_len *= not starts_paragraph
    matrix = np.array(features[::-1], np.int64).reshape(-1, len(FEATURE_SIZES))
    return TranscriptFeatures(lines, line_numbers, marker_ends, matrix)


def _length_bucket(length: int) -> int:
    return min(length.bit_length(), _SIZES - 1)


def _detect_speaker_markers(lines: list[str]) -> tuple[list[int], list[int]]:
    """Return each line's marker class and marker end offset.

    A transcript is assumed to use one marker format throughout, so labels in other formats or
    inside fenced code are not treated as speakers. If both the user and assistant have known role
    labels, labels without a known role are not treated as speakers either.
    """
    labels, in_code_block = {}, False
    for idx, line in enumerate(lines):
        if not in_code_block and (match := _SPEAKER_MARKER.match(line)):
            name = match[match.lastindex].lower()
            role = next(
                (role for role, words in enumerate(_ROLE_WORDS) if name in words), None
            )
            labels[idx] = (match.lastindex, name, role, match.end())
        in_code_block ^= line.count("```") % 2 == 1
    format_votes = Counter()
    for idx, (marker_format, _, role, _) in labels.items():
        format_votes[marker_format] += 1 + len(labels) * (
            (role is not None) + (idx == 0)
        )
    dominant_format = max(format_votes, key=format_votes.get, default=None)
    speakers = {
        idx: label for idx, label in labels.items() if label[0] == dominant_format
    }
    known_roles = {
        ROLES[role] for _, _, role, _ in speakers.values() if role is not None
    }
    has_repeated_name = len({name for _, name, _, _ in speakers.values()}) < len(
        speakers
    )
    if not (known_roles or has_repeated_name or 0 in speakers):
        speakers = {}

    classes = [_UNLABELLED if speakers else _NEVER_LABELLED] * len(lines)
    ends, order = [0] * len(lines), {}
    for idx, (_, name, role, end) in labels.items() if speakers else ():
        if idx not in speakers or (
            role is None and {"user", "assistant"} <= known_roles
        ):
            classes[idx] = _STRAY
        elif role is None:
            classes[idx], ends[idx] = (
                _NAME_CLASS_OFFSET + order.setdefault(name, min(len(order), 2)),
                end,
            )
        else:
            classes[idx], ends[idx] = role, end
    return classes, ends
