"""Text expressions for titles, reviews and prompts."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_key(title: Column) -> Column:
    """Normalize a movie title into a join key, since models may change its padding or case."""
    return F.lower(strip(title))


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited tokens in ``text``."""
    return F.regexp_count(text, F.lit(r"\P{IsWhite_Space}+"))


def words(text: Column) -> Column:
    """Tokenize ``text`` into an array of lowercase sequences of Unicode letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def fill_template(template: str) -> Column:
    """Render ``template``, replacing each ``{name}`` placeholder with that column's value verbatim.

    Escape literal braces by doubling them, as in ``str.format``. Braces in values are preserved.
    """
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column is not None:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)
