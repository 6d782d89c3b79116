"""Reference SQL for the reports that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_TERM_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

RANKED_DOCUMENTS = f"""
WITH held AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL),
sized AS (SELECT doc_id, sum(tf) AS n FROM held GROUP BY ALL),
stretched AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM sized),
weighed AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM sized) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM held GROUP BY term
), scored AS (
    SELECT item_id, text, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, text, {_TERM_SQL} FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weighed USING (term) JOIN held USING (term) JOIN stretched USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
