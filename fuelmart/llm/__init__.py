"""Text corpus preparation for model training: deduplication, filtering, scoring and tokenization.

Every operator takes a DataFrame with `doc_id` and `text` columns and ignores any columns it does
not reference. Nothing else in the library depends on this package.
"""

from fuelmart.session import enable_pickle_by_value

enable_pickle_by_value()
