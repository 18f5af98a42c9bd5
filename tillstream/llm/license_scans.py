"""Licence notice detection using a positional inverted index of each template's rarest words.

1. Each occurrence of an indexed word votes for the implied start position of every template that
   contains it.
2. When two votes for a template agree (its postings intersect), the position becomes a candidate.
3. A candidate is a match if all required key phrases are present and the words found near their
   expected positions cover enough of the template's weight.

The index is a literal in the query plan and rows are scanned independently, with no Python UDFs
or shuffles.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import (
    constant,
    slice_array,
    let,
    positions_where,
    text_or_empty,
    with_derived_columns,
)
from tillstream.llm.common_words import STOP_WORDS
from tillstream.llm.license_templates import TEMPLATES, Template

# After ASCII lowercasing, a word is a sequence of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MIN_COVERAGE = 0.75

# Maximum offset in words, in either direction, between a reworded notice and its template.
POSITION_TOLERANCE = 3

_STOP_WORD_WEIGHT = 0.1
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_POSTINGS_SCHEMA = "map<string, array<struct<template:int, offset:int>>>"
_TEMPLATE_DETAILS_SCHEMA = """array<struct<label:string, exact:boolean, slack:int, phrases:array<string>,
    words:array<struct<word:string, offset:int, share:double>>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the sorted ``(start, label, exact, coverage)`` matches.

    ``start`` is a zero-based word offset. Every occurrence of an exact template is a match,
    including overlapping ones. ``coverage`` is the matched fraction of the template's IDF weight.

    Null and empty texts have no words and no matches. Each row is scanned independently and in
    full, so IDs and duplicates have no effect. Existing ``n_words`` and ``licenses`` columns are
    replaced and all others pass through. Empty input produces no rows.
    """
    index = _TemplateIndex(templates, min_coverage)
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("words"), index.matches(words).alias("matches")
        )

    result = let(F.regexp_extract_all(lowercased, F.lit(LICENSE_WORD_PATTERN), 0), scan)
    return with_derived_columns(
        documents,
        result,
        lambda row: {"n_words": row.words.cast("long"), "licenses": row.matches},
    )


class _TemplateIndex:
    """Inverted index of the templates' rarest words, with the metadata needed to verify matches."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        template_words = [_tokenize(template.wording) for template in templates]
        if any(len(words) < 2 for words in template_words):
            raise ValueError("a template needs at least two words")
        doc_freq = Counter(word for words in template_words for word in set(words))
        idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        idf |= dict.fromkeys(STOP_WORDS, _STOP_WORD_WEIGHT)

        postings, details = defaultdict(list), []
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            is_exact, total_idf = not template.key_phrases, sum(
                idf[word] for word in words
            )
            weights = [idf[word] / total_idf for word in words]
            for offset in _select_rarest_words(
                weights, 1.0 if is_exact else min_coverage
            ):
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )
            phrases = template.key_phrases or (template.wording,)
            terms = enumerate(zip(words, weights))
            details.append(
                {
                    "label": template.label,
                    "exact": is_exact,
                    "slack": 0 if is_exact else POSITION_TOLERANCE,
                    "phrases": [
                        f" {' '.join(_tokenize(phrase))} " for phrase in phrases
                    ],
                    "words": [
                        {"word": w, "offset": i, "share": wt} for i, (w, wt) in terms
                    ],
                }
            )
        self._rare_words = sorted(postings)
        self._postings = constant(postings, _POSTINGS_SCHEMA)
        self._details = constant(details, _TEMPLATE_DETAILS_SCHEMA)
        self._min_coverage = min_coverage

    def matches(self, words: Column) -> Column:
        """Return the verified matches in an array of words."""
        candidates = let(self._votes(words), _filter_supported_votes)
        verified = F.array_compact(
            F.transform(candidates, lambda c: self._verify(words, c))
        )
        deduplicated = let(verified, _deduplicate_matches)
        return F.sort_array(
            F.transform(deduplicated, lambda match: match.dropFields("template"))
        )

    def _votes(self, words: Column) -> Column:
        """Return sorted ``(template, start)`` votes, one per posting of each rare word found."""

        def get_votes_at(position: Column) -> Column:
            def to_vote(posting: Column) -> Column:
                start = position - posting.offset
                return F.struct(
                    posting.template.alias("template"), start.alias("start")
                )

            return F.transform(self._postings[F.get(words, position)], to_vote)

        rare_positions = positions_where(
            words, lambda word: word.isin(self._rare_words)
        )
        return F.sort_array(F.flatten(F.transform(rare_positions, get_votes_at)))

    def _verify(self, words: Column, candidate: Column) -> Column:
        """Return the match at a candidate position, or null if verification fails."""
        start = candidate.start

        def match_template(template: Column) -> Column:
            def get_nearby_words(position: Column, length: Column | int) -> Column:
                tolerance = template.slack
                return slice_array(
                    words, position - tolerance, position + length + tolerance
                )

            def has_phrases(passage: Column) -> Column:
                return F.forall(
                    template.phrases, lambda phrase: passage.contains(phrase)
                )

            def add_matched_weight(acc: Column, term: Column) -> Column:
                is_found = F.array_contains(
                    get_nearby_words(start + term.offset, 1), term.word
                )
                return acc + F.when(is_found, term.share).otherwise(0.0)

            def build_match_if_covered(coverage: Column) -> Column:
                match = F.struct(
                    candidate.template.alias("template"),
                    F.greatest(start, F.lit(0)).cast("long").alias("start"),
                    template.label.alias("label"),
                    template.exact.alias("exact"),
                    coverage.alias("coverage"),
                )
                return F.when(coverage >= self._min_coverage, match)

            passage = F.concat_ws(
                " ",
                F.lit(""),
                get_nearby_words(start, F.size(template.words)),
                F.lit(""),
            )
            coverage = F.round(
                F.aggregate(template.words, F.lit(0.0), add_matched_weight), 6
            )
            return F.when(
                let(passage, has_phrases), let(coverage, build_match_if_covered)
            )

        return let(F.get(self._details, candidate.template), match_template)


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.translate(_LOWER_ASCII))


def _select_rarest_words(weights: Sequence[float], min_coverage: float) -> list[int]:
    """Return the offsets of a template's highest-weighted words.

    Selects just enough words that any text reaching ``min_coverage`` contains at least two of them.
    """
    offsets = sorted(range(len(weights)), key=lambda offset: -weights[offset])
    for count in range(2, len(offsets)):
        if (
            weights[offsets[0]] + sum(weights[i] for i in offsets[count:])
            < min_coverage - 1e-6
        ):
            return offsets[:count]
    return offsets


def _is_same_notice(first: Column, second: Column) -> Column:
    return (first.template == second.template) & (
        second.start - first.start <= POSITION_TOLERANCE
    )


def _filter_supported_votes(votes: Column) -> Column:
    """Deduplicate sorted votes, keeping those with an adjacent vote for the same notice."""

    def is_supported(vote: Column, i: Column) -> Column:
        return _is_same_notice(F.get(votes, i - 1), vote) | _is_same_notice(
            vote, F.get(votes, i + 1)
        )

    def is_first_occurrence(vote: Column, i: Column) -> Column:
        return ~vote.eqNullSafe(F.get(votes, i - 1))

    return F.filter(
        votes, lambda vote, i: is_first_occurrence(vote, i) & is_supported(vote, i)
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Keep only the first match when a reworded notice matches at several nearby positions."""

    def is_first_occurrence(match: Column, i: Column) -> Column:
        return (i == 0) | match.exact | ~_is_same_notice(F.get(matches, i - 1), match)

    return F.filter(matches, is_first_occurrence)
