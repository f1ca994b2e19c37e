"""Column expressions that clean statement fields.

Every function maps a Column to a Column with built-in Spark SQL expressions, so the
cleaning runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import AMOUNT_TYPE

# The 29 characters Python's str.strip() removes by default (str.isspace()):
# tab, line feed, vertical tab, form feed, carriage return, the four information
# separators U+001C to U+001F, space, U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
STRIP_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens that pandas reads as NaN by default; matched exactly, case included.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The same characters as a Spark SQL string literal body, one \uXXXX escape each.
_STRIP_LITERAL = "".join(f"\\u{ord(ch):04X}" for ch in STRIP_CHARACTERS)

# A signed decimal number with optional fraction and exponent, after commas are removed.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _strip_sql(x: str) -> str:
    return f"btrim({x}, '{_STRIP_LITERAL}')"


def _unquote_sql(x: str) -> str:
    return (
        f"CASE WHEN length({x}) >= 2 AND startswith({x}, '\"') AND endswith({x}, '\"') "
        f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END"
    )


def _missing_sql(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS_SQL}) THEN NULL ELSE {x} END"


_WHITE_SQL = ", ".join(f"'\\u{ord(ch):04X}'" for ch in STRIP_CHARACTERS)


def clean_sql(column: str) -> str:
    """The cleaning of ``clean_field`` as one Spark SQL expression over a column name.

    Most texts have neither white space nor quotes around them, so a look at both ends spares
    them the search for 29 characters. The steps for the others stand in lambdas: these name the
    result of a step for the next one, and keep Spark from joining the code for all fields into
    one method, which would be too long for the JVM to compile.
    """
    x = f"`{column}`"
    bare = f"substring({x}, 1, 1) NOT IN ({_WHITE_SQL}, '\"') AND substring({x}, -1, 1) NOT IN ({_WHITE_SQL})"
    wrapped = f"transform(transform(array({_strip_sql(x)}), s -> {_unquote_sql('s')}), s -> {_missing_sql('s')})[0]"
    return f"CASE WHEN {bare} THEN {_missing_sql(x)} ELSE {wrapped} END"


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean ``columns`` of df and keep the others.

    Expressions are built from SQL text: one call into the JVM per column rather than
    hundreds of small Column calls.
    """
    return df.select(*[F.expr(clean_sql(c)).alias(c) if c in columns else F.col(f"`{c}`") for c in df.columns])


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space exactly as Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(STRIP_CHARACTERS))


def unquote(c: Column | str) -> Column:
    """Drop one pair of wrapping double quotes and turn doubled inner quotes into one."""
    c = _col(c)
    wrapped = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def null_if_missing(c: Column | str) -> Column:
    """NULL for the empty string and the missing-value tokens, else the value."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def clean_field(c: Column | str) -> Column:
    """Strip, unquote, then map missing tokens to NULL: the cleaning every field gets."""
    if isinstance(c, str):
        return F.expr(clean_sql(c))
    return null_if_missing(unquote(strip_text(c)))


def unwrap_stock_code(c: Column | str) -> Column:
    """Drop the first and the last character of a listing code such as [000123]."""
    c = _col(c)
    return F.substring(c, F.lit(2), F.length(c) - 2)


def integer_code(c: Column | str) -> Column:
    """The integer a code spells (so 011 equals 11), or NULL when it spells none."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_amount(c: Column | str) -> Column:
    """Read amount text as an exact decimal rounded half up to four places.

    Thousands separators are dropped first; anything that is not a signed decimal
    number (exponent allowed) or that overflows DECIMAL(38,4) gives NULL.
    """
    plain = F.translate(_col(c), ",", "")
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast(AMOUNT_TYPE))


def is_unreadable_amount(c: Column | str) -> Column:
    """True when cleaned amount text is present but parse_amount cannot read it."""
    c = _col(c)
    return c.isNotNull() & parse_amount(c).isNull()


def null_if_sentinel(c: Column | str, sentinel: str = "nan") -> Column:
    """Show a stored text sentinel (exactly 'nan') as NULL and keep every other value."""
    return F.nullif(_col(c), F.lit(sentinel))


def like_pattern(c: Column | str, pattern: str) -> Column:
    """SQL LIKE without an escape character, ignoring the case of ASCII letters.

    % matches any run of characters and _ exactly one. Only A-Z and a-z are folded,
    so other scripts compare exactly.
    """
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        elif ch.isascii() and ch.isalpha():
            parts.append(f"[{ch.lower()}{ch.upper()}]")
        else:
            parts.append(f"\\x{{{ord(ch):X}}}")
    return _col(c).rlike("(?s)\\A" + "".join(parts) + "\\z")
