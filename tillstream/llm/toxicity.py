"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar weights each match by its context: higher if it targets a person, lower if it is negated
or reported speech. The lexicon defines which words are insults and their severity. It starts from a
curated word list and learns additional words and stems, in any language, from labelled data.

Scoring is a single pass over the texts with no shuffle. The model has at most ``max_terms`` terms.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tillstream.llm.abuse_grammar import (
    INSULT,
    MATCH,
    OTHER,
    TRIGGERS,
    WORD_CLASSES,
    abuse_grammar,
)
from tillstream.llm.batches import apply_text_udf
from tillstream.llm.columns import logistic, with_derived_columns
from tillstream.llm.training import MAX_EXAMPLES, fit_lasso, sample_labelled_documents
from tillstream.operators.ordering import top_n_per_group
from tillstream.storage.scratch import materialize

THRESHOLD = 0.5
MAX_TERMS = 600

# A term is a word, or a stem of one of these lengths followed by "*".
STEM_LENGTHS = range(4, 9)

# Minimum severity of a curated word. A document is toxic once its evidence reaches 1, so one such
# word is not enough unless it targets a person.
KNOWN_SEVERITY = 0.4

_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_KNOWN_TRIGGERS = frozenset(
    word for word, name in _WORD_TO_CLASS.items() if name in TRIGGERS
)
_GRAMMAR = abuse_grammar()

_WORD_PATTERN = re.compile(r"\w+")
_TOKEN_PATTERN = re.compile(r'\w+|[,"“”„«»]')
_CLAUSE_END_PATTERN = re.compile(r'[.!?;]+["”“»]?|\n')

# Matches a quotation closed on the same line, or else an unpaired quotation mark.
_QUOTATION_PATTERN = re.compile(r'(["“”„«»][^"“”„«»\n]*+["“”„«»])|["“”„«»]')

_CLAUSES_SCHEMA = "array<struct<start:int, end:int, evidence:double>>"
_DEDUP_SHINGLE_WORDS = 5
_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_CANDIDATE_TERMS_PER_TEXT = 6
_L1_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Learned term severities and the steepness of the logistic curve from evidence to score.

    The default ``ToxicityModel()`` uses only the curated word list.
    """

    severities: Mapping[str, float] = field(default_factory=dict)
    steepness: float = 6.0

    def clauses(self, text: bytes) -> list[tuple[int, int, float]]:
        """Return ``(start, end, evidence)`` for each clause that the grammar matches."""
        return [
            (start, end, sum(weight * self._severity(word) for word, weight in matches))
            for start, end, matches in self.matches(text)
        ]

    def matches(
        self, text: bytes
    ) -> Iterator[tuple[int, int, list[tuple[str, float]]]]:
        """Yield each matched clause's start, end, and matched words with their context weights.

        A match requires a trigger word, so only clauses containing one are parsed. A quotation may
        span several clauses on the same line. Unpaired quotation marks are ignored.
        """
        lowered = _lower_preserving_length(text)
        hit_starts = (
            last - length + 1 for last, length in self._triggers.iter(lowered)
        )
        trigger_starts = [
            pos for pos in hit_starts if pos == 0 or not lowered[pos - 1].isalnum()
        ]
        if not trigger_starts:
            return
        lowered = _QUOTATION_PATTERN.sub(lambda m: m[1] or " ", lowered)
        quote_bounds = [
            pos for m in _QUOTATION_PATTERN.finditer(lowered) for pos in m.span()
        ]
        clause_bounds = [
            0,
            *(m.end() for m in _CLAUSE_END_PATTERN.finditer(lowered)),
            len(lowered),
        ]
        for clause_idx in sorted(
            {bisect_right(clause_bounds, pos) for pos in trigger_starts}
        ):
            start = clause_bounds[clause_idx - 1]
            end = clause_bounds[clause_idx]
            quote_idx = bisect_right(quote_bounds, start)
            quote_prefix = (
                ['"'] if quote_idx % 2 and quote_bounds[quote_idx - 1] < start else []
            )
            tokens = quote_prefix + _TOKEN_PATTERN.findall(lowered, start, end)
            if weights := _GRAMMAR.marks(
                [self._word_class(token) for token in tokens], MATCH
            ):
                yield start, end, [
                    (tokens[pos], weight) for pos, weight in weights.items()
                ]

    def terms_of(self, word: str) -> list[str]:
        """Return the learned terms that match a word exactly or by stem."""
        stems = (f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word))
        return [term for term in (word, *stems) if term in self.severities]

    def _word_class(self, word: str) -> str:
        return _WORD_TO_CLASS.get(word) or (INSULT if self.terms_of(word) else OTHER)

    def _severity(self, word: str) -> float:
        learned = sum(self.severities[term] for term in self.terms_of(word))
        return max(learned, KNOWN_SEVERITY if word in _KNOWN_TRIGGERS else 0.0)

    @cached_property
    def _triggers(self) -> Automaton:
        automaton = Automaton()
        for prefix in _KNOWN_TRIGGERS | {term.rstrip("*") for term in self.severities}:
            automaton.add_word(prefix, len(prefix))
        automaton.make_automaton()
        return automaton


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= ``threshold``) and matched ``clauses``.

    Each clause is ``(start, end, evidence)``, with offsets in code points. The score is 0.5 when
    the total evidence is 1, and depends only on the text, which is never truncated. Null and empty
    texts have no matches and get the minimum score. Every row is returned regardless of its id.
    Existing columns with these three names are overwritten and all others pass through. Empty input
    yields no rows.
    """

    def build_score_columns(clauses: Column) -> dict[str, Column]:
        evidence = F.aggregate(clauses["evidence"], F.lit(0.0), lambda acc, x: acc + x)
        score = logistic(model.steepness * (evidence - 1))
        return {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "clauses": clauses,
        }

    return with_derived_columns(
        documents, apply_text_udf(model.clauses, _CLAUSES_SCHEMA), build_score_columns
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn insults and their severities from at most ``max_examples`` labelled documents.

    A term's feature value is the total grammar weight of its matches, so negated or quoted uses are
    down-weighted in training just as in scoring. Exact duplicates and most near-duplicates with the
    same label count once. Returns the untrained model if either class is missing or no term
    discriminates between them.
    """
    sample = _deduplicate_examples(
        sample_labelled_documents(documents, labels, label_col, max_examples)
    )
    terms = _select_candidate_terms(sample, max_terms)
    if not terms:
        return ToxicityModel()
    features = sample.select("label", _term_weights(terms).alias("features"))
    intercept, weights = fit_lasso(features, len(terms), _L1_PENALTY)
    steepness = max(-intercept, 1.0)
    severities = {
        term: weight / steepness for term, weight in zip(terms, weights) if weight
    }
    return ToxicityModel(severities, steepness)


def _lower_preserving_length(text: bytes) -> str:
    """Decode and lowercase, preserving length. Only dotted capital I would become two code points."""
    return text.decode(errors="replace").replace("İ", "I").lower()


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value.

    Two texts share a MinHash with probability equal to their Jaccard similarity. Without this step,
    duplicates of one mislabelled text would make its rare, harmless words look like insults.
    """

    def compute_minhash(text: bytes) -> bytes:
        words = text.split()
        shingles = zip(
            *(words[offset:] for offset in range(min(_DEDUP_SHINGLE_WORDS, len(words))))
        )
        return min(map(xxh64_digest, map(b" ".join, shingles)), default=b"")

    hashed = sample.withColumn("family", apply_text_udf(compute_minhash, "binary"))
    deduplicated = top_n_per_group(hashed, ["family", "label"], [F.asc("doc_id")], 1)
    return materialize(deduplicated.select(*sample.columns))


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms strongly overrepresented in toxic texts, ranked by log-likelihood ratio.

    Each toxic text contributes only its top-ranked terms. Otherwise the ordinary words of one long,
    heavily duplicated text would crowd out the real insults.
    """
    words = apply_text_udf(
        lambda text: list(set(_WORD_PATTERN.findall(_lower_preserving_length(text)))),
        "array<string>",
    )
    doc_words = sample.select("doc_id", "label", F.explode(words).alias("word"))
    counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    counts = materialize(counts)
    base_rate = counts.agg(F.sum("toxic") / F.sum("all")).first()[0]
    if base_rate in (None, 0, 1):
        return []

    toxic, total = F.sum("toxic"), F.sum("all")
    llr = _log_ratio(toxic, total * base_rate) + _log_ratio(
        total - toxic, total * (1 - base_rate)
    )
    significant_terms = (
        counts.select("toxic", "all", F.explode(_word_and_stems("word")).alias("term"))
        .groupBy("term")
        .agg(llr.alias("surprise"), (toxic / total).alias("share"))
        .filter(
            (F.col("share") > (1 + base_rate) / 2)
            & (F.col("surprise") > _MIN_LOG_LIKELIHOOD_RATIO)
        )
    )
    toxic_doc_terms = doc_words.filter("label = 1").select(
        "doc_id", F.explode(_word_and_stems("word")).alias("term")
    )
    toxic_doc_terms = toxic_doc_terms.join(
        materialize(significant_terms), "term"
    ).distinct()
    order = [F.desc("surprise"), F.asc("term")]
    candidates = top_n_per_group(
        toxic_doc_terms, ["doc_id"], order, _CANDIDATE_TERMS_PER_TEXT
    )
    top_terms = (
        candidates.select("term", "surprise").distinct().orderBy(*order).take(max_terms)
    )
    return [row.term for row in top_terms]


def _log_ratio(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _word_and_stems(word_col: str) -> Column:
    stems = (
        F.when(
            F.length(word_col) >= length,
            F.concat(F.substring(word_col, 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    )
    return F.array_compact(F.array(F.col(word_col), *stems))


def _term_weights(terms: list[str]) -> Column:
    """Build a feature array with the total grammar weight of each term's matches in the text."""
    matcher = ToxicityModel(dict.fromkeys(terms, 1.0))
    term_to_index = {term: index for index, term in enumerate(terms)}

    def compute_weights(text: bytes) -> list[float]:
        weights = [0.0] * len(term_to_index)
        for _, _, matches in matcher.matches(text):
            for word, weight in matches:
                for term in matcher.terms_of(word):
                    weights[term_to_index[term]] += weight
        return weights

    return apply_text_udf(compute_weights, "array<double>")
