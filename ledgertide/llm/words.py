"""Split text into words on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}+"), 0)
