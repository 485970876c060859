"""Default stop words, used when no custom list is provided."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from cinefold.schemas import TABLE_SCHEMAS
from cinefold.sources.tables import create_literal_df

# The 33 English stop words commonly used by search engines. Spark's default list would remove many more.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then there these they "
    "this to was will with"
).split()


def load_default_stop_words(spark: SparkSession) -> DataFrame:
    """Return ``(word, lang)`` rows for the standard English search stop words and Spark's Russian stop words."""
    words_by_language = {
        "en": ENGLISH_STOP_WORDS,
        "ru": StopWordsRemover.loadDefaultStopWords("russian"),
    }
    rows = [
        {"word": word, "lang": lang}
        for lang, words in words_by_language.items()
        for word in words
    ]
    return create_literal_df(spark, rows, TABLE_SCHEMAS["stop_words"])
