"""Surface statistics of a text, from built-in functions alone and without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from stallhouse.llm.expressions import (
    let,
    index_array,
    text_or_empty,
    with_struct_fields,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add these counts to every row, replacing columns of the same names. All are 0 for a null or empty text.

    ``n_words`` and ``word_chars``: runs of characters between ASCII white space, and their code points.
    ``n_symbols``, ``n_capitals`` and ``n_digits``: characters of ``#*$%&|<>``, upper-case letters and 0-9.
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those of them that equal an earlier one.
    ``n_repeat_words``: words in a three-word window that occurs more than once, the first occurrence included.
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(_WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in named.items()]
        )

    return with_struct_fields(
        docs, let(words, lambda words: let(lines, lambda lines: counts(words, lines)))
    )


def _repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. The hash in front only makes comparing cheap; the words decide."""
    shifts = range(_REPEAT_WINDOW)

    def window_at(start: Column) -> Column:
        members = [words[start + shift].alias(f"word{shift}") for shift in shifts]
        return struct(F.hash(*members).alias("hash"), *members, start.alias("start"))

    def covered(windows: Column) -> Column:
        def equals_next(rank: Column) -> Column:
            same = windows[rank]["hash"] == windows[rank + 1]["hash"]
            for shift in shifts:
                same &= (
                    windows[rank][f"word{shift}"] == windows[rank + 1][f"word{shift}"]
                )
            return same

        def words_of_both(rank: Column) -> Column:
            return array(
                *[
                    windows[rank + side]["start"] + shift
                    for side in (0, 1)
                    for shift in shifts
                ]
            )

        repeated = F.filter(index_array(size(windows) - 1), equals_next)
        return size(array_distinct(flatten(transform(repeated, words_of_both))))

    return let(
        sort_array(transform(index_array(size(words) - _REPEAT_WINDOW + 1), window_at)),
        covered,
    )
