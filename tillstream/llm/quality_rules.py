"""Quality rules: remove per-host boilerplate lines and reject documents with too little content.

Lines are counted by their 64-bit hashes to avoid shuffling text.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import apply_text_udf
from tillstream.llm.columns import (
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    with_derived_columns,
)
from tillstream.operators.skew import salted_join
from tillstream.storage.scratch import materialize

# Characters that indicate menus, markup or spam when they occur frequently.
SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW = 8
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is boilerplate for a host if it appears in more than ``line_share`` of the host's
    distinct texts. This cutoff is at least ``line_floor`` texts, to protect small hosts, and at
    most ``line_ceiling``. Exact duplicates count once; removing them is left to deduplication.
    """

    line_share: float = 0.01
    line_floor: int = 4
    line_ceiling: int = 1000
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 70


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Compute the quality metrics for one text, in ``METRIC_COLUMNS`` order."""
    words = text.split()
    whitespace_count = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.decode(errors="replace")) - whitespace_count,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams, using prefix doubling to assign n-gram ids."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    ngram_ids = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64)
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        pair_keys = ngram_ids[:-step] * len(words) + ngram_ids[step:]
        _, ngram_ids, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        if len(counts) == len(ngram_ids):
            return 0
        width += step
    return np.count_nonzero(np.convolve(counts[ngram_ids] > 1, np.ones(REPEAT_WINDOW)))


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add quality metrics, boilerplate-free text and filter flags to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line in the text.
    - ``n_repeat_words``: words covered by 8-grams that occur more than once in the text.
    - ``base_failed``: the original text is too short or too repetitive.
    - ``n_removed_lines``, ``n_removed_words``, ``clean_text``: boilerplate counts and cleaned text.
    - ``depleted``: boilerplate removal dropped too large a share of the words.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores case, spacing and numeric values; blank lines are never removed.
    Null and empty texts have no words and fail, and null text stays null. Null hosts form their
    own group. Ids may be null or duplicated: every row is evaluated and returned. Input columns
    with the names above are overwritten and all others pass through. Empty input returns no rows.
    """
    key_col = unique_column_name(documents, "key")
    removed_col = unique_column_name(documents, "removed")
    page_key = document_key().withField("host", F.xxhash64(host_col))
    boilerplate = _find_boilerplate_by_page(documents, page_key, thresholds).toDF(
        key_col, removed_col
    )

    metrics = apply_text_udf(
        measure, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    keyed = documents.withColumn(key_col, page_key)
    with_metrics = with_derived_columns(
        keyed, metrics, lambda row: {name: row[name] for name in METRIC_COLUMNS}
    )
    word_count = F.col("n_words")
    removed_lines = F.col(removed_col)["lines"]
    removed_word_count = F.coalesce(F.col(removed_col)["words"], F.lit(0))
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    exceeds_removal_limit = (
        100 * removed_word_count > thresholds.max_removed_percent * word_count
    )
    result_cols = {
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": removed_word_count,
        "clean_text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
            _remove_lines(removed_lines)
        ),
        "depleted": exceeds_removal_limit,
        "kept": ~base_failed & ~exceeds_removal_limit,
    }
    return (
        with_metrics.join(boilerplate, key_col, "left")
        .withColumns(result_cols)
        .drop(key_col, removed_col)
    )


def _find_boilerplate_by_page(
    documents: DataFrame, page_key: Column, thresholds: QualityThresholds
) -> DataFrame:
    """Return boilerplate line indices and their total word count for each page that has any."""
    pages = materialize(
        documents.select(page_key.alias("page"), _hash_lines().alias("lines"))
    )
    lines = pages.select("page", "page.host", F.inline("lines")).filter(
        F.col("words") > 0
    )
    text_count = F.count_distinct("page.text_hash")

    capped_limit = F.least(
        text_count * thresholds.line_share, F.lit(thresholds.line_ceiling)
    )
    host_limits = materialize(
        pages.groupBy("page.host").agg(capped_limit.alias("limit"))
    )
    line_counts = lines.groupBy("host", "line").agg(text_count.alias("texts"))
    line_counts = materialize(
        line_counts.filter(F.col("texts") > thresholds.line_floor)
    )
    boilerplate = salted_join(line_counts, host_limits, "host").filter(
        F.col("texts") > F.col("limit")
    )

    matched_lines = F.collect_set(F.struct("number", "words"))
    word_count = F.aggregate(
        matched_lines["words"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        salted_join(
            lines, boilerplate.select("host", "line"), "host", "line", how="semi"
        )
        .groupBy("page")
        .agg(
            F.struct(matched_lines["number"].alias("lines"), word_count.alias("words"))
        )
    )


def _hash_lines() -> Column:
    """Return the index, hash and word count of each normalized line."""
    normalized = F.regexp_replace(
        F.lower(text_or_empty()), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " "
    )
    lines = F.transform(
        F.split(F.regexp_replace(normalized, "[0-9]+", "0"), "\n"), lambda x: F.trim(x)
    )

    def build_line_struct(line: Column, index: Column) -> Column:
        word_count = (
            F.when(line == "", 0).otherwise(F.size(F.split(line, " "))).alias("words")
        )
        return F.struct(
            index.alias("number"), F.xxhash64(line).alias("line"), word_count
        )

    return F.transform(lines, build_line_struct)


def _remove_lines(line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: F.get(lines, i)), "\n"
        )

    return let(F.split(text_or_empty(), "\n"), join_remaining_lines)
