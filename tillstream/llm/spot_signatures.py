"""SpotSigs: fingerprints of the running prose in a page (Theobald et al., 2008).

A signature is a common anchor word with a short chain of the content words that follow it. Menus
and link lists hold few such anchors, so they leave almost no trace in a fingerprint. All of it is
DataFrame code, with no Python on the executors.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import (
    let,
    positions_where,
    text_or_empty,
    with_derived_columns,
)
from tillstream.llm.common_words import STOP_WORDS
from tillstream.llm.set_matching import cluster_similar_sets

SIMILARITY_THRESHOLD = 0.8

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ChainConfig:
    """After each anchor, take ``length`` words: every ``spacing``-th that is no stop word."""

    length: int = 3
    spacing: int = 1
    anchors: Collection[str] = STOP_WORDS
    stop_words: Collection[str] = STOP_WORDS


def spot_signatures(text: Column, chains: ChainConfig = ChainConfig()) -> Column:
    """A text's fingerprint: the sorted, distinct 64-bit hashes of its signatures. Never empty.

    Case and punctuation do not count. A chain that the end of the text cuts short counts if it has
    a word. In a text without any chain, every word serves as an anchor. A text without words, null
    included, has one signature: the hash of the text itself.
    """
    anchors = sorted(chains.anchors)
    skipped = sorted({*chains.anchors, *chains.stop_words})
    steps = range(chains.spacing - 1, chains.spacing * chains.length, chains.spacing)
    text = F.coalesce(text, F.lit(""))

    def signature(anchor: Column, following: Column, first: Column) -> Column:
        return F.xxhash64(anchor, *(F.get(following, first + step) for step in steps))

    def anchored(words: Column, content: Column) -> Column:
        # The content words before a stop word are its position less the stop words before it.
        def after(at: Column, stops_before: Column) -> Column:
            anchor = F.get(words, at)
            first = at - stops_before
            has_chain = anchor.isin(anchors) & (first + steps[0] < F.size(content))
            return F.when(has_chain, signature(anchor, content, first))

        stops = positions_where(words, lambda word: word.isin(skipped))
        return F.array_compact(F.transform(stops, after))

    def of_words(words: Column) -> Column:
        content = F.filter(words, lambda word: ~word.isin(skipped))
        unanchored = F.transform(words, lambda word, at: signature(word, words, at + 1))
        fallback = F.when(F.size(words) > 0, unanchored).otherwise(
            F.array(F.xxhash64(text))
        )
        spots = let(content, lambda rest: anchored(words, rest))
        return let(
            spots, lambda found: F.when(F.size(found) > 0, found).otherwise(fallback)
        )

    hashes = let(
        F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0), of_words
    )
    return F.sort_array(F.array_distinct(hashes))


def fingerprint_documents(
    documents: DataFrame, chains: ChainConfig = ChainConfig()
) -> DataFrame:
    """Add ``signatures``, the fingerprint of each whole text. Null is the empty text.

    Every row is returned, whatever its id. An input column of that name is replaced and all others
    pass through. An empty table gives no rows.
    """
    signatures = spot_signatures(text_or_empty(), chains)
    return with_derived_columns(
        documents, signatures, lambda found: {"signatures": found}
    )


def cluster_by_spot_signatures(
    documents: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    chains: ChainConfig = ChainConfig(),
) -> DataFrame:
    """``(doc_id, class_id)`` for every input row; other columns are ignored.

    Documents link if their fingerprints have a Jaccard similarity of ``similarity`` or more, and
    ``class_id`` is the least id that a chain of links reaches. Null and empty texts form one class.
    Repeated rows are repeated. A null id joins its class but does not name it.
    """
    fingerprints = fingerprint_documents(documents.select("doc_id", "text"), chains)
    return cluster_similar_sets(fingerprints.select("doc_id", "signatures"), similarity)
