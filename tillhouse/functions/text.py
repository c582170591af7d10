"""String normalization for names and codes.

The ``*_sql`` functions return SQL strings because the staging views are stored in the catalog as SQL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import quoted

_LETTERS = r"\p{L}"
_LETTERS_AND_DIGITS = r"\p{L}\p{N}"


def trim_upper_sql(expr: str) -> str:
    """Trim leading and trailing spaces and convert to uppercase. Tabs are preserved."""
    return f"upper(trim({expr}))"


def capitalize_words_sql(expr: str, word_characters: str = _LETTERS_AND_DIGITS) -> str:
    """Capitalize each sequence of word characters: ``d'água-sul`` becomes ``D'Água-Sul``.

    Spark's ``initcap`` only treats spaces as word boundaries.
    """
    words = (
        f"regexp_extract_all({expr}, r'[{word_characters}]*+[^{word_characters}]*+', 0)"
    )
    return f"array_join(transform({words}, w -> concat(upper(left(w, 1)), lower(substr(w, 2)))), '')"


def format_category_label(column: str) -> Column:
    """Format a category for display. Digits are word boundaries, so ``3d_filament`` becomes ``3D Filament``."""
    return F.expr(
        capitalize_words_sql(f"replace({quoted(column)}, '_', ' ')", _LETTERS)
    )
