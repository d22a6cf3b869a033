"""Text preprocessing for language-model training: filtering, deduplication, mixing, packing and search.

Nothing else in joblens depends on this package.
"""
