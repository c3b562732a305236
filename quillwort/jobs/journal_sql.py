"""DuckDB reference queries for the jobs that load and encode journal lines."""

_LINE_CTES = r"""
usable AS (
    SELECT line_id, folder, try_cast(file_name[9] AS INT) AS label, line AS text
    FROM journal_lines
    WHERE regexp_full_match(file_name, 'journal_[0-4]\.txt')
        AND regexp_matches(line, '[^\t-\r\x85\p{Z}]')),
padded AS (
    SELECT line_id, label, positions,
        list_resize(repeat([-1], positions - length(text)) || kept, positions, -1) AS codes
    FROM (
        SELECT *, max(length(text)) OVER () AS positions,
            [unicode(c) FOR c IN regexp_extract_all(text, '(?s).') IF unicode(c) < 256] AS kept
        FROM usable))
"""

JOURNAL_LINES_LOAD = f"WITH {_LINE_CTES} SELECT folder, label, text FROM usable"

JOURNAL_CHAR_CODES_PADDED = (
    f"WITH {_LINE_CTES} SELECT line_id, label, codes FROM padded"
)

JOURNAL_ONE_HOT_FEATURES = f"""
WITH {_LINE_CTES}
SELECT line_id, label, 256 * positions AS n_features,
    list_sort([codes[p + 1] * positions + p FOR p IN range(positions) IF codes[p + 1] >= 0])
        AS active
FROM padded
"""
