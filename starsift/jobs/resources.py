"""Job that imports published word lists into the language resource tables used by other jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, lit

from starsift.jobs.results import JobResult
from starsift.operators.cleaning import union_batches
from starsift.operators.keywords import KEYWORD_STOP_LIST
from starsift.operators.lemmas import CLEANING_STOP_LIST
from starsift.sources import word_files
from starsift.sources.tables import table_path, write_table


def import_resources(
    spark: SparkSession,
    lexicon: str,
    cleaning_stop_words: str,
    keyword_stop_words: str,
    noun_index: str,
    noun_exceptions: str,
    output: str,
) -> JobResult:
    """Build the four resource tables from text files, write them to ``output`` and return their row counts."""
    tables = {
        "lexicon": word_files.read_lexicon_file(spark, lexicon),
        "modifiers": word_files.english_modifiers(spark),
        "stopwords": union_batches(
            word_files.read_stop_list(spark, cleaning_stop_words, CLEANING_STOP_LIST),
            word_files.read_stop_list(spark, keyword_stop_words, KEYWORD_STOP_LIST),
        ),
        "nouns": word_files.read_noun_index(spark, noun_index, noun_exceptions),
    }
    row_counts = [
        write_table(df, table_path(output, name)).agg(
            lit(name).alias("table"), count("*").alias("rows")
        )
        for name, df in tables.items()
    ]
    return JobResult(union_batches(*row_counts))
