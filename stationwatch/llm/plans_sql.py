"""DuckDB reference queries for the corpus plan outputs that SQL can express. These queries don't scale."""

_LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TOKENISE_SQL = rf"""
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII_SQL.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

URL_VERDICTS = f"""
    WITH rules(verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
            ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
    parts AS (
        SELECT page_id, regexp_extract(url, '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
    urls AS (
        SELECT page_id, coalesce({_LOWER_ASCII_SQL.format("part.host")}, '') AS host, coalesce(part.path, '') AS path
        FROM parts)
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
        coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY page_id, host, path"""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS html, min(page_id) OVER (PARTITION BY html) AS original
        FROM pages)
    SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
        if(strlen(html) >= 100 AND original < page_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', original, NULL) AS refers_to
    FROM payloads"""

EXACT_DUPLICATES = r"""
    WITH contents AS (
        SELECT doc_id, length(coalesce(text, '')) AS n_chars,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
        sha256(content) AS text_sha256
    FROM contents"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ({_TOKENISE_SQL})),
    runs AS (
        SELECT doc_id, list(word) OVER ahead AS run FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR len(run) = 5),
    sets AS (
        SELECT doc_id, list_distinct(list(array_to_string(run, ' '))) AS shingles
        FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id),
    entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS near, b.doc_id AS far FROM entries a JOIN entries b USING (shingle)
        GROUP BY near, far, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, far FROM reached JOIN links ON other = near)
    SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

# The language model score columns that don't depend on the neural network.
UNIGRAM_BASELINE = f"""
    WITH RECURSIVE checksums(doc_id, digits, bit, crc) AS (
        SELECT doc_id, doc_id::VARCHAR, 0, 4294967295::BIGINT FROM documents
        UNION ALL
        SELECT doc_id, digits, bit + 1,
            xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[bit // 8 + 1]) >> (bit % 8)) & 1))
        FROM checksums WHERE bit < 8 * length(digits)),
    folds AS (
        SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out FROM checksums
        WHERE bit = 8 * length(digits)),
    tokens AS (
        SELECT doc_id, held_out, unnest(list_append(words, '')) AS token
        FROM ({_TOKENISE_SQL}) JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
            AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
