"""Scalar parsers for numbers written inside category labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_DIGIT_RUN = "[0-9]+"


def first_integer(text: Column) -> Column:
    """First run of ASCII digits in ``text`` read as an int.

    'DAMAGED 1 MINIMUM' gives 1 and 'LEVEL 4 OF 7' gives 4.  Null text, text
    without digits and runs too large for an int give null rather than an
    error, whatever the session's ANSI setting.  ``regexp_substr`` yields null
    when nothing matches, so texts without digits never reach the cast; a
    failed cast is the slow path of ``try_cast``, and most damage texts
    ('NA', 'NO DAMAGE') hold no digits.
    """
    return F.regexp_substr(text, F.lit(FIRST_DIGIT_RUN)).try_cast("int")
