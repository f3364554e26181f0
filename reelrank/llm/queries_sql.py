"""DuckDB reference queries that the tests use to check the output of some corpus jobs."""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM compared
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

# Every five hex digits of the digest (20 bits) encode to four base32 characters.
ARCHIVE_RECORDS = r"""
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, i // 4 * 5 + 1, 5))::INT >> 15 - i % 4 * 5) % 32
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       coalesce(nullif(url, ''), 'about:blank') AS url
FROM payloads
"""

# Two words are one edit apart if deleting a letter from one yields the other, or if they differ at exactly one position.
SPELLING_VARIANTS = r"""
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(lower(text), '\pL{7,}')) AS word FROM documents)
    GROUP BY word HAVING n >= 2
), gaps AS (
    SELECT word, n, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS other, b.n AS other_n
    FROM gaps AS a JOIN gaps AS b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM gaps AS a JOIN words AS b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM gaps AS a JOIN words AS b ON a.rest = b.word
), forms AS (
    SELECT word, n, count(other) AS n_near, if(max(other_n) >= 10 * n, max(other_n), NULL) AS form_n,
           if(form_n IS NULL, NULL, first(other ORDER BY other_n DESC, other)) AS form
    FROM words LEFT JOIN pairs USING (word) GROUP BY word, n
), roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
