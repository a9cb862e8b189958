-- Classes and link counts by comparing all documents that share five words in a row.
WITH RECURSIVE ngrams AS (
    SELECT DISTINCT doc_id, unnest([words[n:n + 4] FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS ngram
    FROM (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized AS a JOIN sized AS b USING (ngram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY 1)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY 1) USING (doc_id)
