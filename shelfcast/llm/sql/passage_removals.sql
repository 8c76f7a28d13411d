-- uses: document_words
WITH placed AS (
    SELECT doc_id, place, words[place] AS word,
        CASE WHEN place + 49 <= len(words) THEN array_to_string(words[place:place + 49], ' ') END
            AS passage
    FROM (SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM document_words)
),
judged AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat
    FROM placed
),
covered AS (
    SELECT doc_id, place, word,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
