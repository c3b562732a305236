"""DuckDB reference query for the message decoding job."""

CIPHER_DECODE_MESSAGES = r"""
WITH cipher AS (
    SELECT folder, line[1] AS letter, try_cast(line[3:] AS INT) AS value
    FROM dump_lines
    WHERE file_name = 'cipher.txt' AND regexp_full_match(line, '(?s).\|[0-9]{1,9}')),
message AS (
    SELECT folder, try_cast(split_part(line, '|', 1) AS INT) AS seq,
        try_cast(split_part(line, '|', 2) AS INT) AS value
    FROM dump_lines
    WHERE file_name = 'message.txt' AND regexp_full_match(line, '[0-9]{1,9}\|[0-9]{1,9}'))
SELECT folder, string_agg(letter, '' ORDER BY seq, letter) AS plain_text, count(*) AS n_letters
FROM message JOIN cipher USING (folder, value) GROUP BY folder
"""
