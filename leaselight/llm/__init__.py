"""Text corpus preparation for model training: filtering, scanning, deduplication and mixing.

Each operator has its own module, and ``queries`` applies them to a directory of tables. Nothing
else in the library depends on this package.
"""
