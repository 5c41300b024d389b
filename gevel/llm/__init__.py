"""Text preprocessing for language models: archiving, extraction, filtering, deduplication, token counts and packing.

Each module defines one DataFrame operator, followed by the query that applies it to a directory of tables. Operators
read only the columns they reference by name, so additional columns may have any name. Nothing else in the library
depends on this package.
"""
