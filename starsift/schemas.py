"""Explicit schemas for the tables that the library reads and writes. Schemas are never inferred."""

LANDED_REVIEWS = (
    "ingest_seq BIGINT, record_id STRING, app_id STRING, lang STRING, country STRING, content STRING, "
    "score INT, posted_at TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, reviewer_id BIGINT, app_version STRING"
)
DUMP_LINES = "line_id BIGINT, dump_name STRING, app_id STRING, lang STRING, country STRING, payload STRING"
CSV_RECORDS = "record_seq BIGINT, file_name STRING, record_text STRING"
LABELLED_REVIEWS = (
    "review_id BIGINT, review STRING, rating INT, review_date STRING, bank STRING, source STRING, "
    "sentiment_label STRING, sentiment_score DOUBLE, identified_theme STRING"
)
STORED_REVIEWS = (
    "review_id BIGINT, bank_id BIGINT, review_text STRING, rating INT, review_date DATE, "
    "sentiment_label STRING, sentiment_score DOUBLE, identified_theme STRING, source STRING"
)
APPS = "app_id STRING, bank STRING, app_order BIGINT"
BANKS = "bank_id BIGINT, bank_name STRING, app_name STRING"
THEMES = "priority INT, theme STRING, keyword STRING"
LEXICON = "token STRING, valence DOUBLE"
MODIFIERS = "phrase STRING, kind STRING, weight DOUBLE"
STOPWORDS = "list_name STRING, word STRING"
NOUNS = "lemma STRING, irregular_forms ARRAY<STRING>"

TABLES = {
    "landed_reviews": LANDED_REVIEWS,
    "dump_lines": DUMP_LINES,
    "csv_records": CSV_RECORDS,
    "labelled_reviews": LABELLED_REVIEWS,
    "stored_reviews": STORED_REVIEWS,
    "apps": APPS,
    "banks": BANKS,
    "themes": THEMES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "stopwords": STOPWORDS,
    "nouns": NOUNS,
}

CLEAN_COLUMNS = ("review", "rating", "date", "bank", "source")
ANALYSIS_COLUMNS = ("sentiment_label", "sentiment_score", "identified_theme")
ANALYSED_COLUMNS = ("review_id", *CLEAN_COLUMNS, *ANALYSIS_COLUMNS)
FACT_COLUMNS = (
    "review_id",
    "bank_id",
    "review_text",
    "rating",
    "review_date",
    *ANALYSIS_COLUMNS,
    "source",
)
BANK_COLUMNS = ("bank_id", "bank_name", "app_name")

# Maximum lengths of the star schema's string columns, in code points.
BANK_WIDTHS = {"bank_name": 255, "app_name": 255}
FACT_WIDTHS = {"sentiment_label": 50, "identified_theme": 100, "source": 100}
REVIEW_TEXT_WIDTH = 2000
