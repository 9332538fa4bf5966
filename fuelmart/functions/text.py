"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented uppercase letters used in Portuguese, and their ASCII equivalents.
ACCENTED = "ÁÀÂÃÇÉÊÍÓÔÕÚÜ"
UNACCENTED = "AAAACEEIOOOUU"


def normalize_name(text: Column) -> Column:
    """Uppercase a name and strip Portuguese accents and non-alphanumeric characters."""
    return F.regexp_replace(
        F.translate(F.upper(text), ACCENTED, UNACCENTED), r"[^\p{L}\p{N}]", ""
    )
