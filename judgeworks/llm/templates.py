"""Text templates: sliding token windows with typed placeholders for numbers, names and units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

# Template codes for the placeholders. Any other word is encoded as a 64-bit hash.
NUMBER, UNIT, NAME = 0, 1, 2

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units (length, mass, volume, time, currency, etc.) that form their plural by adding "s".
_PLURALISABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart
    gallon second minute hour day week month year cent dollar euro rupee degree acre hectare
    watt volt joule calorie byte
""".split()
# Unit symbols, and units with irregular plurals.
_OTHER_UNITS = """
    mm cm m km ft yd mi inch inches foot feet mg g kg oz lb lbs ml l ms sec min h hr hrs mph kph
    penny pence yen usd eur gbp $ € £ ¥ ₹ % percent ° celsius fahrenheit kelvin kw kwh kb mb gb
""".split()
_UNITS = [
    *_PLURALISABLE_UNITS,
    *(f"{unit}s" for unit in _PLURALISABLE_UNITS),
    *_OTHER_UNITS,
]

# Kana and ideographs are written without spaces, so each character is a token.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
# Unicode classes are slow to match, so plain words and trailing punctuation use an ASCII fast path.
_TOKEN_PATTERN = (
    r"([a-z]++(?= )"
    rf"|[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++"
    r"|[0-9]++(?:[.,][0-9]++){0,8}"
    rf"|[{_CJK_RANGES}\p{{N}}\p{{Sc}}%°])[ ,.]*+"
)


def tokenise_text(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, dropping punctuation."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 1)


def is_placeholder(code: Column) -> Column:
    """Return whether a template code is a placeholder."""
    return code.isin(NUMBER, UNIT, NAME)


def explode_template_windows(
    df: DataFrame, keep_columns: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Explode the ``tokens`` array into one row per sliding window, for each of the ``widths``.

    Returns ``keep_columns``, the window's 0-based ``start``, its lowercased ``words``, their
    template ``codes`` and its ``key``, a hash of the codes. A window that is mostly placeholders
    would match any numeric table, so its key is a hash of the words instead.
    """
    words = col("words")
    codes = col("codes")
    start = col("start")
    n_starts = greatest(F.size(codes) - min(widths) + 1, lit(1))
    starts_df = (
        df.select(
            *keep_columns,
            "tokens",
            transform("tokens", lambda t: lower(t)).alias("words"),
        )
        .select(
            *keep_columns,
            "words",
            zip_with("tokens", "words", _encode_token).alias("codes"),
        )
        .select("*", explode_outer(sequence(lit(0), n_starts - 1)).alias("start"))
    )

    def hash_window(width: int) -> Column:
        window_codes = [get(codes, start + offset) for offset in range(width)]
        n_placeholders = sum(is_placeholder(code).cast("int") for code in window_codes)
        words_hash = xxhash64(F.slice(words, start + 1, width))
        return when(2 * n_placeholders > width, words_hash).otherwise(
            xxhash64(*window_codes)
        )

    width = col("width")
    # A non-nullable last branch stops joins from computing the key a second time for a null check.
    keys = [
        *(when(width == size, hash_window(size)) for size in widths[:-1]),
        hash_window(widths[-1]),
    ]
    return (
        starts_df.withColumn("width", explode(lit(list(widths))))
        .filter(start + width <= F.size(codes))
        .select(
            *keep_columns,
            "start",
            coalesce(*keys).alias("key"),
            F.slice(words, start + 1, width).alias("words"),
            F.slice(codes, start + 1, width).alias("codes"),
        )
    )


def _encode_token(token: Column, word: Column) -> Column:
    """Return a token's template code. Any mixed-case word is a name, so codes never depend on context."""
    return (
        when(((word >= "0") & (word < ":")) | word.isin(_NUMBER_WORDS), NUMBER)
        .when(word.isin(_UNITS), UNIT)
        .when((token != word) & (token != upper(token)), NAME)
        .otherwise(xxhash64(word))
    )
