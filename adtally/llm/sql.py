"""Brute-force DuckDB reference queries for the jobs expressible in SQL. Tests compare job output against them."""

from adtally.llm.chat import TURNS_PER_PART
from adtally.llm.sharding import SHARD_BYTES

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN holder END AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS holder,
           strlen(payload) >= 1000 AND page_id < holder AS is_revisit
    FROM pages
)"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id"""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER (equal ORDER BY length DESC, doc_id) AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW equal AS (PARTITION BY text_sha256)"""

_ESCAPE_SPECIAL_TOKENS = (
    "replace(replace({}, '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>')"
)

CHAT_TRANSCRIPTS = f"""
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, sha256(content)) AS position
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said,
               json_object('role', speaker, 'text', said)::VARCHAR AS content
        FROM conversations
    )
),
logged AS (SELECT conv_id, list(content ORDER BY position) AS history FROM turns GROUP BY conv_id),
maximal AS (
    SELECT own.conv_id FROM logged own ANTI JOIN logged other
    ON other.history[1] = own.history[1] AND other.history[:len(own.history)] = own.history
       AND (len(other.history) > len(own.history) OR other.conv_id < own.conv_id)
),
rendered AS (
    SELECT conv_id, position, speaker, (position - 1) // {TURNS_PER_PART} AS part,
           {_ESCAPE_SPECIAL_TOKENS.format("said")} || '<|im_end|>' AS body,
           '<|im_start|>' || {_ESCAPE_SPECIAL_TOKENS.format("speaker")} || chr(10) || body || chr(10) AS whole
    FROM turns SEMI JOIN maximal USING (conv_id)
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(whole, '' ORDER BY position) AS text,
       to_json(coalesce(list(span ORDER BY position) FILTER (speaker = 'assistant'), []))::VARCHAR AS assistant_spans
FROM (
    SELECT *, (sum(length(whole)) OVER (PARTITION BY conv_id, part ORDER BY position) - 1)::INT AS stop,
           struct_pack(start := stop - length(body), stop := stop) AS span
    FROM rendered
)
GROUP BY conv_id, part"""

DOCUMENT_SHARDS = f"""
WITH buckets AS (
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes, depth::INT AS depth,
           's' || left(lpad(bin(('0x' || left(md5(doc_id::VARCHAR), 15))::BIGINT), 60, '0'), depth) AS shard
    FROM (SELECT *, unnest(range(61)) AS depth FROM documents)
    QUALIFY sum(n_bytes) OVER (PARTITION BY shard) <= {SHARD_BYTES} OR count(*) OVER (PARTITION BY shard) = 1
)
SELECT doc_id, n_bytes, arg_min(shard, depth) AS shard, min(depth) AS depth FROM buckets GROUP BY doc_id, n_bytes"""
