"""Text expressions: tickers, white space, case folding and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange suffix every listed ticker carries.
EXCHANGE_SUFFIX = ".IS"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def add_suffix(symbol: str | Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Symbol to ticker: ``ABCDE`` -> ``ABCDE.IS``; NULL stays NULL."""
    return F.concat(_c(symbol), F.lit(suffix))


def strip_suffix(ticker: str | Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Ticker to symbol, removing the suffix only where it ends the text."""
    return F.regexp_replace(_c(ticker), _anchored(suffix), "")


def _anchored(suffix: str) -> str:
    escaped = "".join(ch if ch.isalnum() else "\\" + ch for ch in suffix)
    return escaped + "$"


def collapse_spaces(col: str | Column) -> Column:
    """Trim and turn every inner run of white space (Unicode included) into one space."""
    return F.regexp_replace(F.regexp_replace(_c(col), r"(?U)\s+", " "), r"^ | $", "")


def fold_dotted_i(col: str | Column) -> Column:
    """Map the Turkish dotted capital and dotless small i onto plain ``i``/``I``."""
    return F.translate(_c(col), "İı", "Ii")


def name_key(col: str | Column) -> Column:
    """Comparison key of a company name: spacing collapsed, upper case, i-variants as I."""
    return F.upper(fold_dotted_i(collapse_spaces(col)))


# Lower-case letters that Unicode's simple case folding maps to another one, and those.
FOLDED_LOWER = ("µſςϐϑϕϖϰϱϵẛι", "μsσβθφπκρεṡι")


def case_fold(col: str | Column) -> Column:
    """Case-insensitive form for literal matching; dotted and dotless i both fold to i."""
    return F.translate(F.lower(fold_dotted_i(_c(col))), *FOLDED_LOWER)


# A plain decimal number as the providers write it: optional sign, digits,
# optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_decimal(col: str | Column) -> Column:
    """Text to double when it is a plain decimal number (surrounding spaces allowed), else NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def number_text(col: str | Column) -> Column:
    """The number that display text begins with, as plain digits: ``'-5,400.5 TL'`` -> ``'-5400.5'``.

    Commas and white space around the text are ignored.  The number must end the text or be
    followed by white space, after which a unit may stand; other text gives NULL.
    """
    first = F.regexp_replace(F.regexp_extract(_c(col), r"(?U)^\s*(\S*)", 1), ",", "")
    return F.when(first.rlike(DECIMAL_PATTERN), first)


def parse_number(col: str | Column) -> Column:
    """Number that display text begins with: ``'5,400,000'`` -> 5400000, ``'85 puan'`` -> 85."""
    return number_text(col).try_cast("double")


def format_thousands(col: str | Column) -> Column:
    """Round half up to a whole number and group digits by commas: 1234567.4 -> '1,234,567'."""
    whole = F.round(_c(col), 0).cast("decimal(38,0)")
    return F.call_function("format_number", whole, F.lit("#,##0"))
