"""Text clean-up and product-code rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour, size, season and gender words that tell product variants apart.
# Two descriptions whose remaining words are the same name variants of one
# product.
VARIANT_STOP_WORDS = (
    "RED BLUE GREEN YELLOW PINK WHITE BLACK PURPLE ORANGE BROWN GREY GRAY SILVER GOLD "
    "BRONZE COPPER ROSE LAVENDER PEACH SUMMER SPRING AUTUMN WINTER PASTEL IVORY LIGHT "
    "DARK LT DK SMALL MEDIUM LARGE MINI BIG SET S M L BOYS GIRLS BOY GIRL"
).split()

# Base code and a one- or two-letter variant suffix: five digits (84559A), or
# the shortest run of letters and digits before the suffix (DCGSSBOY -> DCGSSB).
PREFIX_PATTERN = r"^([0-9]{4,5}|[A-Z0-9]+?)[A-Z]{1,2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col: Column | str) -> Column:
    """Remove white space (Unicode included, tabs too) at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def stock_code_prefix(code: Column | str) -> Column:
    """Base product code without its variant suffix, upper case.

    The code is stripped and upper-cased; if it matches ``PREFIX_PATTERN`` the
    prefix is the first group, otherwise the whole upper-cased code.
    """
    u = F.upper(strip_blanks(code))
    group = F.regexp_extract(u, PREFIX_PATTERN, 1)
    return F.when(group == "", u).otherwise(group)


def word_tokens(text: Column | str) -> Column:
    """Upper-cased word tokens (Unicode letters, digits, underscore)."""
    return F.regexp_extract_all(F.upper(_c(text)), F.lit(r"(?U)\w+"), 0)


def product_label(code: Column | str, description: Column | str,
                  missing: str = "UNKNOWN") -> Column:
    """``'<code> - <description>'`` with ``missing`` for an absent part."""
    return F.concat(F.coalesce(_c(code), F.lit(missing)), F.lit(" - "),
                    F.coalesce(_c(description), F.lit(missing)))
