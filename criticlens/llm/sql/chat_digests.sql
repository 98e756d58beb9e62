WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), measured AS (
    SELECT *,
           CASE WHEN role = 'assistant' THEN text ELSE '' END AS trained,
           length('<s>[INST][/INST]</s>' || role || text)
               + len(regexp_extract_all(role || chr(10) || text, '\\|</?s>|\[/?INST\]')) AS chars
    FROM turns
)
SELECT conv_id,
       count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
           AS turns_sha256,
       sum(length(trained))::BIGINT AS loss_chars,
       sha256(string_agg(trained, '' ORDER BY turn, role, text)) AS loss_sha256,
       sum(chars)::BIGINT AS formatted_chars
FROM measured
GROUP BY conv_id
