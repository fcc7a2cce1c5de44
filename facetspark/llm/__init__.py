"""Operations for preparing language-model training data: deduplication, tokens, packing, filters.

Nothing else in the library imports this subpackage. Every operator takes a
DataFrame with named id and text columns and selects just those, so further
columns of any name are harmless.
"""
