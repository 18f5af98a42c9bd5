"""Detect and redact credentials using known patterns and sliding-window entropy.

Implemented entirely as row-level column expressions, with no Python UDFs and no shuffle.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import (
    slice_array,
    let,
    prefix_scan,
    text_or_empty,
    with_derived_columns,
)

ENTROPY = "entropy"
MASK = "[SECRET]"

_MAX_ASCII = 127
_SPANS_SCHEMA = (
    "array<struct<start:int, end:int, kind:string, value_start:int, entropy:double>>"
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. The trailing ``value_group`` must meet ``min_value_length``."""

    kind: str
    pattern: str
    value_group: int = 0
    min_value_length: int = 1


@dataclass(frozen=True)
class Alphabet:
    """An ASCII character class, with the window size and entropy threshold (bits) for detection."""

    characters: str
    window: int
    min_entropy: float

    def __post_init__(self) -> None:
        if not 2 <= self.window <= _MAX_ASCII:
            raise ValueError(f"a window holds 2 to {_MAX_ASCII} characters")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal, uppercase base36 and base64. About 95% of random windows meet these thresholds.
ALPHABETS = (
    Alphabet("0-9a-fA-F", window=24, min_entropy=3.15),
    Alphabet("0-9A-Z", window=20, min_entropy=3.5),
    Alphabet("0-9A-Za-z+/_-", window=24, min_entropy=4.0),
)

# Common high-entropy false positives. A candidate is ignored if it contains a match for any entry.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, names and paths without a digit
    r"^[^A-Za-z]*$",  # numbers
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]{2,}+)*+(?:[a-z]|[A-Z]*+)[0-9]*+(?:[/_-]++|$))++$",  # paths, slugs
    r"(?i)example|sample|placeholder|changeme|dummy|xxxxxx",  # documentation placeholders
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"^sha(256|384|512)-",  # integrity checksums
)


def scan_secrets(
    documents: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the spans ``(start, end, kind, value_start, entropy)``, sorted by start.

    Positions are zero-based code point offsets and ends are exclusive. The secret value begins at
    ``value_start``, after the name it is assigned to, if any. Each pattern matches left to right
    without overlapping itself. A run of an alphabet's characters is reported as an ``entropy`` span
    if any of its windows meets the entropy threshold and the run does not match the allow-list.
    The allow-list never suppresses a known-pattern match. Spans of different kinds may overlap.

    Null and empty texts have no spans. Each row is scanned independently and in full, so ids and
    duplicates have no effect. An existing ``secrets`` column is overwritten; others pass through.
    """
    text = text_or_empty()
    span_arrays = [
        _find_pattern_spans(text, secret_pattern) for secret_pattern in shapes
    ]
    span_arrays += [
        _find_high_entropy_spans(text, alphabet, allow_list) for alphabet in alphabets
    ]
    spans = F.sort_array(F.concat(F.array().cast(_SPANS_SCHEMA), *span_arrays))
    return with_derived_columns(
        documents, let(spans, _deduplicate_spans), lambda deduped: {"secrets": deduped}
    )


def redact_secrets(scanned: DataFrame, mask: str = MASK) -> DataFrame:
    """Mask the ``secrets`` values in ``text``, merging overlapping values into a single mask.

    The surrounding text, null texts and all other columns are unchanged.
    """
    value_spans = F.transform(
        "secrets", lambda span: span.withField("start", span.value_start)
    )

    def build_masked_text(
        characters: Column, spans: Column, running_max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(slice_array(characters, start, end), "")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(mask)),
            )

        tail = slice_text(F.element_at(running_max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def redact_spans(spans: Column) -> Column:
        mask_inputs = F.struct(
            F.split(text_or_empty(), "").alias("characters"),
            prefix_scan(spans["end"], F.greatest).alias("covered"),
        )
        return let(
            mask_inputs,
            lambda inputs: build_masked_text(inputs.characters, spans, inputs.covered),
        )

    redacted = F.when(
        F.size("secrets") > 0, let(F.sort_array(value_spans), redact_spans)
    )
    return scanned.withColumn("text", redacted.otherwise(F.col("text")))


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over all full windows of an ASCII string.

    A window's entropy is ``log2(window) - sum(count * log2(count)) / window``. Each step changes
    two counts and updates the sum incrementally, in fixed point (scaled by 1e9) so that rounding
    errors do not accumulate. The counts are encoded as characters in a short string, because Spark
    can update one of them without iterating over the others.
    """
    scale = 10**9
    terms = (
        round(scale * count * math.log2(max(count, 1))) for count in range(window + 1)
    )
    term_lookup = F.expr(f"array({', '.join(f'{value}L' for value in terms)})")

    def update_count(
        state: Column, code: Column, delta: int, is_full: Column
    ) -> Column:
        count = F.ascii(F.substring(state.counts, code, 1))
        total = (
            state.total + F.get(term_lookup, count + delta) - F.get(term_lookup, count)
        )
        return F.struct(
            F.overlay(state.counts, F.char(count + delta), code, 1).alias("counts"),
            total.alias("total"),
            F.least(state.least, F.when(is_full, total)).alias("least"),
        )

    def find_min_total(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            after_eviction = update_count(
                state, F.get(codes, i - window), -1, F.lit(False)
            )
            before_insert = F.when(i >= window, after_eviction).otherwise(state)
            return let(
                before_insert,
                lambda acc: update_count(acc, F.get(codes, i), 1, i >= window - 1),
            )

        initial_state = F.struct(
            F.repeat(F.char(F.lit(0)), _MAX_ASCII).alias("counts"),
            F.lit(0).cast("long").alias("total"),
            F.lit(None).cast("long").alias("least"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, slide_window
        ).least

    codes = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    return F.round(math.log2(window) - let(codes, find_min_total) / (scale * window), 6)


def _find_pattern_spans(text: Column, secret_pattern: SecretPattern) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        value = F.regexp_extract(
            match, secret_pattern.pattern, secret_pattern.value_group
        )
        span = _build_span(match, end, secret_pattern.kind, value, F.lit(None))
        return F.when(F.length(value) >= secret_pattern.min_value_length, span)

    return _find_spans(text, secret_pattern.pattern, to_span)


def _find_high_entropy_spans(
    text: Column, alphabet: Alphabet, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def to_span(match: Column, end: Column) -> Column:
        def apply_threshold(entropy: Column) -> Column:
            return F.when(
                entropy >= alphabet.min_entropy,
                _build_span(match, end, ENTROPY, match, entropy),
            )

        return F.when(
            ~match.rlike(allow_regex),
            let(max_window_entropy(match, alphabet.window), apply_threshold),
        )

    return _find_spans(text, f"[{alphabet.characters}]{{{alphabet.window},}}", to_span)


def _build_span(
    match: Column, end: Column, kind: str, value: Column, entropy: Column
) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        (end - F.length(value)).alias("value_start"),
        entropy.cast("double").alias("entropy"),
    )


def _find_spans(
    text: Column, pattern: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span(match, end)`` to each regex match and drop null results.

    End offsets are the cumulative sum of the gap and match lengths.
    """

    def build_spans(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern), matches, lambda a, b: F.length(a) + F.length(b)
        )
        ends = F.slice(prefix_scan(lengths, operator.add), 1, F.size(matches))
        spans = F.array_compact(F.zip_with(matches, ends, to_span))
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate sorted spans matched by multiple alphabets, keeping the highest-entropy one."""

    def is_last_in_group(span: Column, i: Column) -> Column:
        return ~span.dropFields("entropy").eqNullSafe(
            F.get(spans, i + 1).dropFields("entropy")
        )

    return F.filter(spans, is_last_in_group)
