"""Language-agnostic document statistics that distinguish prose from menus, spam and filler."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.columns import WORD, let, text_or_empty
from tillstream.llm.common_words import STOP_WORDS


def text_statistics() -> Column:
    """Return text statistics as a struct of non-null doubles. A zero denominator gives a 0 share."""
    text = text_or_empty()
    parsed_text = F.struct(
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.length(text).alias("characters"),
    )

    def compute_statistics(parsed: Column) -> Column:
        word_count = F.size(parsed.words)
        line_count = F.size(parsed.lines)
        stop_words = F.filter(parsed.words, lambda word: word.isin(sorted(STOP_WORDS)))
        consecutive_repeats = F.filter(
            parsed.words, lambda word, i: word == F.get(parsed.words, i - 1)
        )

        def count_matches(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern))

        ratios = {
            "words": (word_count, F.lit(1)),
            "chars_per_word": (parsed.characters, word_count),
            "words_per_line": (word_count, line_count),
            "distinct_word_share": (F.size(F.array_distinct(parsed.words)), word_count),
            "distinct_line_share": (F.size(F.array_distinct(parsed.lines)), line_count),
            "stutter_share": (F.size(consecutive_repeats), word_count),
            "stop_word_share": (F.size(stop_words), word_count),
            "symbols_per_word": (count_matches("[#*$%&|<>]"), word_count),
            "sentence_ends_per_word": (count_matches("[.!?]"), word_count),
            "capital_share": (count_matches(r"\p{Lu}"), parsed.characters),
            "digit_share": (count_matches("[0-9]"), parsed.characters),
        }
        values = (
            count / F.greatest(total, F.lit(1)) for count, total in ratios.values()
        )
        return F.struct(*(value.alias(name) for name, value in zip(ratios, values)))

    return let(parsed_text, compute_statistics)
