"""Line-first cleaning and document quality, in DataFrame expressions only.

Every line is judged on its own: lines that are mostly marks (separators of
menus, runs of symbols, shouting), short fragments without an ending, and
stock phrases of web pages fail. A document is rejected when its failed lines
hold too much of its text, when it is too short, or when it repeats itself.

Nothing is shuffled: each document is judged inside its own row, so a hot
source needs no special care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Marks that running text seldom needs: symbols and the separators of menus.
MARK = r"[#*$%&|<>=~_^»›•·]"
#: The end of a sentence or clause, closing quotes and brackets included.
ENDING = r"[.!?:;,…。！？；：][\"'”’»)\]]*$"
#: Stock phrases of menus, notices and footers.
STOCK = (
    r"(?i)\b(enable javascript|cookie policy|use cookies|privacy policy|terms of (use|service)"
    r"|all rights reserved|lorem ipsum|click here|sign in|log in|subscribe to our)\b"
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
#: A line fails with more marks than this share of its characters.
MAX_MARKS = 0.06
#: Lines shorter than this need an ending; lines shorter than that may not hold a stock phrase.
FRAGMENT_CHARS, STOCK_CHARS = 20, 200
#: A document is rejected when its failed lines hold more than this share of its characters.
MAX_LOST = 0.5


def _line_fails(line: Column) -> Column:
    chars = F.char_length(line)
    doubled = chars - F.char_length(F.replace(line, F.lit("!!"), F.lit("")))
    return (
        (F.regexp_count(line, F.lit(MARK)) + doubled > chars * MAX_MARKS)
        | ((chars < FRAGMENT_CHARS) & ~F.rtrim(line).rlike(ENDING))
        | ((chars < STOCK_CHARS) & line.rlike(STOCK))
    )


def _windows(words: Column) -> Column:
    """The hash of every window of words, in text order, from the hashes of the words."""
    hashed = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(keys: Column, bits: Column) -> Column:
    """Words inside the windows that occur twice or more.

    ``keys`` holds one sorted number per window, its hash above its position
    in the low ``bits``, so equal windows are neighbours.
    """
    def shared(key, i):
        high = lambda other: F.coalesce(F.call_function("shiftright", key.bitwiseXOR(other), bits), F.lit(1))
        return (high(F.get(keys, i - 1)) == 0) | (high(F.get(keys, i + 1)) == 0)

    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
    starts = F.sort_array(F.transform(F.filter(keys, shared), lambda key: key.bitwiseAND(mask)))
    # a window adds the words up to the next repeated one
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(-WINDOW).cast("bigint").alias("last")),
        lambda acc, s: F.struct((acc.total + F.least(s - acc.last, F.lit(WINDOW))).alias("total"), s.alias("last")),
        lambda acc: acc.total,
    )


def judge_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures, the verdict ``kept`` and the cleaned text to every row of ``docs``.

    New columns: ``cleaned`` (the text without failed lines, unchanged if none failed), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in windows of five found twice or more),
    ``base_failed`` (too short or too repetitive) and ``kept``. Columns of
    these names in ``docs`` are replaced. A null text counts as empty: it has
    no words and is rejected. Repeated rows get equal verdicts.
    """
    own = ["cleaned", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    names = [c for c in docs.columns if c not in own]
    rest = [f"kept_{i}" for i in range(len(names))]  # until the end, so that no column of the table clashes with those used here
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(
        *(F.col(f"`{c}`").alias(plain) for c, plain in zip(names, rest)),
        F.regexp_count(body, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        F.array_remove(F.split(body, SPACE), "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        body.alias("_body"),
    )
    measured = split.select(
        *rest,
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.char_length(F.array_join("_lines", "")).alias("_line_chars"),
        F.filter("_lines", lambda line: ~_line_fails(line)).alias("_good"),
        F.size("_lines").alias("_n_lines"),
        "_body",
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    windows = measured.withColumn("_windows", _windows(F.col("_hashes"))).drop("_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    bits = F.length(F.bin(F.size("_windows")))
    key = lambda w, i: F.call_function(
        "shiftleft", F.call_function("shiftright", w, F.col("_bits")), F.col("_bits")
    ).bitwiseOR(i.cast("bigint"))
    keyed = windows.withColumn("_bits", bits).withColumn(
        "_keys", F.when(repeats, F.sort_array(F.transform("_windows", key)))
    )
    counted = keyed.withColumn(
        "n_repeat_words",
        F.when(F.col("_keys").isNull(), F.lit(0).cast("bigint")).otherwise(
            _repeated_words(F.col("_keys"), F.col("_bits"))
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    cleaned = F.when(F.size("_good") == F.col("_n_lines"), F.col("_body")).otherwise(F.array_join("_good", "\n"))
    lost = F.col("_line_chars") - F.char_length(F.array_join("_good", ""))
    judged = counted.select(
        *(F.col(plain).alias(c) for c, plain in zip(names, rest)), cleaned.alias("cleaned"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (lost <= MAX_LOST * F.col("_line_chars"))).alias("kept"),
    )
    # behind a generator, a later filter on the verdict doesn't repeat all the work above
    return judged.select(F.inline_outer(F.array(F.struct(*(F.col(f"`{c}`") for c in judged.columns)))))
