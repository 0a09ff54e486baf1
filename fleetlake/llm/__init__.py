"""Text-corpus operators for preparing language-model training data.

Each module holds one operator with its own interface; `jobs` applies them to
the `documents` table of a folder.
"""
