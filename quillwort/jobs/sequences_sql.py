"""DuckDB reference queries for the DNA jobs, using an all-pairs comparison."""

_RECORDS = r"""
records AS (
    SELECT *, split_part(description, ' ', 1) AS seq_id
    FROM (
        SELECT line_id, file_name, unnest(regexp_extract(line,
            '^>([^>|<]+)\|([^>|<]+)<([^>|<]+)\z', ['source', 'description', 'bases']))
        FROM sequence_lines)
    WHERE bases <> '')
"""

SEQUENCE_LOAD = (
    f"WITH {_RECORDS} SELECT file_name, source, seq_id, description, bases FROM records"
)

SEQUENCE_NEAREST_REFERENCE = f"""
WITH {_RECORDS},
classes(file_name, ref_class) AS (VALUES ('bacteria.fa', 'Bacteria'), ('clean.fa', 'Clean')),
pairs AS (
    SELECT s.line_id, s.seq_id, ref_class, r.line_id AS match_id,
        CASE WHEN length(r.bases) >= length(s.bases)
            AND regexp_full_match(s.bases || left(r.bases, length(s.bases)), '[ACGT]+')
        THEN hamming(s.bases, left(r.bases, length(s.bases))) END AS distance
    FROM records s, (FROM classes LEFT JOIN records USING (file_name)) r
    WHERE s.file_name = 'samples.fa')
SELECT line_id, seq_id, ref_class, distance::INT AS min_distance, count(match_id) AS n_nearest
FROM pairs GROUP BY line_id, seq_id, ref_class, distance
QUALIFY row_number() OVER (PARTITION BY line_id, ref_class ORDER BY distance NULLS LAST) = 1
"""

SEQUENCE_STREAM_VERDICTS = f"""
SELECT line_id, seq_id, if(count(*) = 1, min(ref_class), 'Not Sure') AS verdict
FROM (
    FROM ({SEQUENCE_NEAREST_REFERENCE})
    QUALIFY rank() OVER (PARTITION BY line_id ORDER BY min_distance NULLS LAST, n_nearest DESC) = 1)
GROUP BY line_id, seq_id
"""

SEQUENCE_CLASSIFY = f"SELECT seq_id, verdict FROM ({SEQUENCE_STREAM_VERDICTS})"

SEQUENCE_VERDICT_COUNTS = f"""
SELECT verdict, count(*) AS n_samples FROM ({SEQUENCE_CLASSIFY}) GROUP BY verdict
"""
