"""DuckDB reference queries for the prescription jobs at their default settings."""

_VALIDATED_LINES = r"""
SELECT *, len(f) = 10
    AND regexp_full_match(trim(f[6], ' '), '-?[0-9]{1,9}')
    AND regexp_full_match(trim(f[7], ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
    AND regexp_full_match(trim(f[8], ' '), '-?[0-9]{1,12}([.][0-9]{1,2})?')
    AND regexp_full_match(trim(f[9], ' '), '-?[0-9]{1,9}') AS is_valid,
    regexp_full_match(line, '[\t-\r\x85\p{Z}]*') AS is_blank
FROM (
    SELECT *, string_split(regexp_replace(line, '[^\x00-\x7F]', '', 'g'), ',') AS f
    FROM prescription_lines)
"""

PRESCRIPTION_LOAD_CLEAN = f"""
SELECT f[1] AS sha, f[2] AS pct, f[3] AS practice, f[4] AS bnf_code, f[5] AS bnf_name,
    try_cast(f[6] AS INT) AS items, try_cast(f[7] AS DECIMAL(18, 2)) AS nic,
    try_cast(f[8] AS DECIMAL(18, 2)) AS act_cost, try_cast(f[9] AS INT) AS quantity,
    f[10] AS period
FROM ({_VALIDATED_LINES}) WHERE is_valid
"""

PRESCRIPTION_LINE_OUTCOMES = f"""
SELECT file_name,
    CASE WHEN is_valid THEN 'loaded' WHEN is_blank THEN 'blank'
        WHEN len(f) <> 10 THEN 'wrong_field_count' WHEN trim(f[7], ' ') = 'NIC' THEN 'header'
        ELSE 'bad_number' END AS outcome,
    count(*) AS n_lines
FROM ({_VALIDATED_LINES}) GROUP BY ALL
"""

PRESCRIPTION_COST_BY_PERIOD = f"""
SELECT row_number() OVER (ORDER BY period)::INT AS pos, period,
    sum(nic)::DECIMAL(28, 2) AS total_nic
FROM ({PRESCRIPTION_LOAD_CLEAN}) GROUP BY period
"""

PRESCRIPTION_TOP_PRACTICES = f"""
SELECT row_number() OVER (ORDER BY sum(nic) DESC, practice)::INT AS rank_no, practice,
    sum(nic)::DECIMAL(28, 2) AS total_nic
FROM ({PRESCRIPTION_LOAD_CLEAN}) GROUP BY practice QUALIFY rank_no <= 5
"""

PRESCRIPTION_STREAM_TOTALS = f"""
SELECT period, practice, count(*) AS n_lines, sum(nic)::DECIMAL(28, 2) AS total_nic
FROM ({PRESCRIPTION_LOAD_CLEAN}) GROUP BY period, practice
"""

PRESCRIPTION_USER_CHECK_COUNTS = """
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (regexp_full_match(trim(split_part(line, ',', 7), ' '), '-?[0-9]+([.][0-9]+)?'))
        AS n_passed
FROM prescription_lines GROUP BY file_name
"""
