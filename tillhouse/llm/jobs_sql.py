"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_EXPR} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""
