"""DuckDB SQL that states the results of some plans without any of their methods."""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM texts
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(bits, '.{5}'),
           lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || digit)::INTEGER + 1]), '')
           AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, true AS intact
FROM payloads
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark)
), windows AS (
    SELECT item_id, size, words[start:start + size - 1] AS quote
    FROM (SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT doc_id, start, size, words[start:start + size - 1] AS quote
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
          WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (size, quote))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""
