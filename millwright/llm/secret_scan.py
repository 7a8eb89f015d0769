"""Detect credentials in text using known formats and Shannon entropy.

The scan is a single projection of built-in functions, so it needs no shuffle and runs no Python on the executors.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.values import column
from millwright.llm.expressions import (
    let,
    slices_outside_spans,
    running,
    sanitize_text,
    merge_overlapping_spans,
)


@dataclass(frozen=True)
class SecretFormat:
    """A regex for a known secret format. A match is reported if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a sliding window is flagged.

    A run shorter than the window but at least ``min_length`` characters long is scored as a whole. Since the entropy
    of n characters is at most log2(n) bits, its threshold is scaled by log(n) / log(window).
    """

    kind: str
    alphabet: str
    window: int
    min_entropy: float
    min_length: int = 16


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)

# Smallest alphabet first. A single random window meets its threshold more than 98% of the time.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 3.9
    ),
)

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOWLIST_PATTERNS = (
    r"[A-Z]?[a-z_/-]+|[A-Z_/-]+|(?:[A-Z]?[a-z]{2,}+|[_/-])++",  # words, paths and identifiers
    r"[0-9_/+-]+",  # numbers and dates
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity hashes
)

# Case-insensitive markers of placeholders and alphabet literals. Only the matching slash-delimited segment is skipped.
PLACEHOLDER_WORDS = ("example", "placeholder", "changeme", "abcdefgh", "01234567")

_FINDINGS_SCHEMA = "array<struct<start: bigint, rule: int, end: bigint, kind: string>>"


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    sample_words: Sequence[str] = PLACEHOLDER_WORDS,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(kind, start, end)`` with end-exclusive code point offsets.

    Each format is matched independently, left to right without overlap, and its full match is reported. In addition,
    every sufficiently long run of characters from ``classes`` is an entropy candidate. The whole candidate is reported
    if any window in it, or a shorter run (at least 16 characters by default), meets a class's entropy threshold,
    unless it matches an ``allowed`` pattern. Path segments containing any of ``sample_words`` are skipped, but the
    rest of the candidate is still scored. The allowlist never suppresses a known format.
    Findings are sorted by start offset, then by format order, with entropy findings last.

    Rows are processed independently, so duplicate rows get the same result, and no other column is read. Null or empty
    text has no findings, and long text is never truncated. An existing ``secrets`` column is replaced,
    and empty input produces empty output.
    """
    rules = [
        (secret_format.pattern, partial(_classify_by_format, secret_format))
        for secret_format in formats
    ]
    if classes:
        alphabet = "".join(charset.alphabet for charset in classes)
        min_length = min(min(charset.window, charset.min_length) for charset in classes)
        rules.append(
            (
                _build_run_pattern(alphabet, min_length),
                partial(_classify_by_entropy, classes, allowed, sample_words),
            )
        )

    def scan_text(content: Column) -> Column:
        spans = F.sort_array(
            F.concat(
                *(_extract_findings(content, i, *rule) for i, rule in enumerate(rules))
            )
        )
        return F.transform(
            spans,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    return docs.withColumn("secrets", let(sanitize_text(text), scan_text))


def redact_secrets(
    scanned_docs: DataFrame, text: str = "text", replacement: str = "[SECRET]"
) -> DataFrame:
    """Redact the spans found by :func:`find_secrets`. Text without findings, including null, is unchanged."""
    segments = slices_outside_spans(
        F.split(sanitize_text(text), ""), merge_overlapping_spans(F.col("secrets"))
    )
    redacted = F.array_join(
        F.transform(segments, lambda characters: F.array_join(characters, "")),
        replacement,
    )
    return scanned_docs.withColumn(
        text, F.when(F.size("secrets") > 0, redacted).otherwise(column(text))
    )


def max_window_entropy(
    run: Column, alphabet: str, window: int, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum sliding-window Shannon entropy of a run of ``alphabet``, or 0 if it is shorter than a window.

    Each step updates the counts of the incoming and outgoing characters and their two entropy terms. The window is
    initially filled with a padding character (code 0) and is only scored once it holds no padding.
    Updates stop shortly after a window reaches ``stop_threshold``, so a result at or above it may not be the maximum.
    """
    terms = F.lit(
        [0.0]
        + [count / window * math.log2(window / count) for count in range(1, window + 1)]
    )

    def build_state(counts: Column, entropy: Column, peak: Column) -> Column:
        return F.struct(
            counts.alias("counts"), entropy.alias("entropy"), peak.alias("peak")
        )

    def get_peak(acc: Column) -> Column:
        return F.when(
            acc["counts"][0] == 0, F.greatest(acc["peak"], acc["entropy"])
        ).otherwise(acc["peak"])

    def slide_window(acc: Column, step: Column) -> Column:
        in_code, out_code = step["enters"], step["leaves"]
        in_count = acc["counts"][in_code]
        out_count = acc["counts"][out_code]
        delta = (
            terms[in_count + 1]
            - terms[in_count]
            + terms[out_count - 1]
            - terms[out_count]
        )
        counts = F.transform(
            acc["counts"],
            lambda n, code: F.when(code == in_code, n + 1)
            .when(code == out_code, n - 1)
            .otherwise(n),
        )
        skip_update = (in_code == out_code) | (acc["peak"] >= stop_threshold)
        return F.when(skip_update, acc).otherwise(
            build_state(counts, acc["entropy"] + delta, get_peak(acc))
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            return F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(0)).alias("leaves"),
            )

        return F.transform(codes, build_step)

    codes = F.transform(
        F.regexp_extract_all(run, F.lit("."), 0),
        lambda char: F.position(char, F.lit(alphabet)),
    )
    initial_state = build_state(
        F.lit([window] + [0] * len(alphabet)), F.lit(0.0), F.lit(0.0)
    )
    return F.aggregate(let(codes, build_steps), initial_state, slide_window, get_peak)


def _shannon_entropy(run: Column) -> Column:
    def add_surprisal(acc: Column, char: Column) -> Column:
        return acc + F.log2(
            F.length(run) / (F.length(run) - F.length(F.replace(run, char)))
        )

    return F.aggregate(
        F.regexp_extract_all(run, F.lit("."), 0), F.lit(0.0), add_surprisal
    ) / F.length(run)


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _classify_by_format(known: SecretFormat, match: Column) -> Column:
    captured = (
        F.regexp_extract(match, known.pattern, known.group) if known.group else match
    )
    return F.when(F.length(captured) >= known.min_length, known.kind)


def _classify_by_entropy(
    classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    sample_words: Sequence[str],
    candidate: Column,
) -> Column:
    is_allowed = (
        candidate.rlike("|".join(rf"\A(?:{pattern})\z" for pattern in allowed))
        if allowed
        else F.lit(False)
    )
    return F.when(
        ~is_allowed,
        let(
            _mask_placeholders(candidate, sample_words),
            partial(_first_high_entropy_class, classes),
        ),
    )


def _mask_placeholders(candidate: Column, sample_words: Sequence[str]) -> Column:
    """Replace each path segment that contains a placeholder word with a newline, which terminates any run."""
    if not sample_words:
        return candidate
    pattern = f"(?i){'|'.join(map(re.escape, sample_words))}"
    segments = F.transform(
        F.split(candidate, "/"),
        lambda part: F.when(part.rlike(pattern), "\n").otherwise(part),
    )
    return F.array_join(segments, "/")


def _first_high_entropy_class(
    classes: Sequence[CharacterClass], candidate: Column
) -> Column:
    def classify_long_runs(charset: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(_build_run_pattern(charset.alphabet, charset.window)), 0
        )
        threshold = charset.min_entropy
        has_high_entropy = F.exists(
            runs,
            lambda run: max_window_entropy(
                run, charset.alphabet, charset.window, threshold
            )
            >= threshold - 1e-9,
        )
        return F.when(has_high_entropy, charset.kind)

    def classify_short_runs(charset: CharacterClass) -> Column:
        def is_short_high_entropy(run: Column) -> Column:
            threshold = (
                charset.min_entropy * F.log2(F.length(run)) / math.log2(charset.window)
            )
            return (F.length(run) < charset.window) & (
                _shannon_entropy(run) >= threshold - 1e-9
            )

        runs = F.regexp_extract_all(
            candidate,
            F.lit(_build_run_pattern(charset.alphabet, charset.min_length)),
            0,
        )
        return F.when(F.exists(runs, is_short_high_entropy), charset.kind)

    return F.coalesce(
        *map(classify_long_runs, classes), *map(classify_short_runs, classes)
    )


def _extract_findings(
    text: Column, rule_index: int, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the matches that ``classify`` assigns a kind. Offsets come from cumulative match and gap lengths."""

    def locate_matches(matches: Column, kinds: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offsets = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.transform(
            F.slice(offsets, 2, F.size(matches)),
            lambda end, i: F.struct(
                end - F.length(matches[i]), F.lit(rule_index), end, kinds[i]
            ),
        )
        hits = F.filter(
            spans.cast(_FINDINGS_SCHEMA), lambda span: span["kind"].isNotNull()
        )
        return F.when(F.exists(kinds, lambda kind: kind.isNotNull()), hits).otherwise(
            F.array().cast(_FINDINGS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, lambda match: classify(match)),
            partial(locate_matches, matches),
        ),
    )
