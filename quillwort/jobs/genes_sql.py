"""DuckDB reference queries for the gene jobs with their default parameters."""

_GRAPH_CTES = r"""
node_statements AS (
    SELECT try_cast(parts.id AS BIGINT) AS id,
        replace(nullif(parts.symbol, 'NULL')[2:-2], $$''$$, $$'$$) AS symbol
    FROM (
        SELECT regexp_extract(line,
            $$^INSERT INTO nodes\(id, symbol\) VALUES \((\d{1,18}),(NULL|'(?:[^']|'')*')\); *\z$$,
            ['id', 'symbol']) AS parts
        FROM dump_lines WHERE file_name = 'nodes.sql')
    WHERE parts.id <> ''),
edge_statements AS (
    SELECT try_cast(parts.src AS BIGINT) AS src, try_cast(parts.dst AS BIGINT) AS dst
    FROM (
        SELECT regexp_extract(line,
            '^INSERT INTO edges\(id, refId\) VALUES \((\d{1,18}),(NULL|\d{1,18})\); *\z',
            ['src', 'dst']) AS parts
        FROM dump_lines WHERE file_name = 'edges.sql')
    WHERE parts.src <> ''),
nodes AS MATERIALIZED (SELECT id, min(symbol) AS symbol FROM node_statements GROUP BY id),
edges AS MATERIALIZED (
    FROM edge_statements WHERE src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes))
"""

_COMPONENT_CTES = """
links AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
least_reached(id, component) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT dst, min(changed.component)
    FROM least_reached changed JOIN links ON src = changed.id
        JOIN recurring.least_reached known ON known.id = dst
    WHERE changed.component < known.component GROUP BY dst),
components AS (SELECT *, count(*) OVER (PARTITION BY component) AS n_members FROM least_reached)
"""

_PAGERANK_CTES = """
degrees AS MATERIALIZED (
    SELECT id, count(src) AS degree, count(*) OVER () AS n
    FROM nodes LEFT JOIN edges ON src = id GROUP BY id),
iterations AS (
    SELECT 0 AS round_no, id, degree, n, 1 / n AS score, 1::DOUBLE AS l1_change FROM degrees
    UNION ALL
    SELECT round_no + 1, id, degree, n, next_score, sum(abs(next_score - score)) OVER ()
    FROM (
        SELECT *, if(degree = 0, score, 0) AS stranded,
            coalesce(received, 0) + (sum(if(degree = 0, score, 0)) OVER () - stranded) / (n - 1)
                AS income,
            if(n = 1, 1, 0.15 / n + 0.85 * income) AS next_score
        FROM iterations LEFT JOIN (
            SELECT dst, sum(score / degree) AS received
            FROM iterations JOIN edges ON src = id GROUP BY dst) ON dst = id
        WHERE l1_change >= 0.01)),
scores AS (SELECT id, score FROM iterations QUALIFY round_no = max(round_no) OVER ())
"""

GENE_GRAPH_LOAD = f"""
WITH {_GRAPH_CTES}
SELECT 'nodes' AS table_name, id, symbol, NULL::BIGINT AS ref_id FROM node_statements
UNION ALL SELECT 'edges', src, NULL, dst FROM edge_statements
"""

GENE_OUT_DEGREE = f"""
WITH {_GRAPH_CTES} SELECT src AS id, count(*) AS out_degree FROM edge_statements GROUP BY src
"""

GENE_SINKS = (
    f"WITH {_GRAPH_CTES} FROM nodes WHERE id NOT IN (SELECT src FROM edge_statements)"
)

GENE_ABSENT_FROM_EDGES = f"""
WITH {_GRAPH_CTES}
SELECT id, id NOT IN (SELECT src FROM edge_statements) AS not_in_sources,
    id NOT IN (SELECT dst FROM edge_statements) AS not_in_targets
FROM nodes
"""

GENE_COMPONENTS = f"WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTES} FROM components"

GENE_SMALL_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTES}
SELECT component,
    row_number() OVER (PARTITION BY component ORDER BY symbol NULLS LAST, id)::INT AS pos,
    id, symbol, n_members
FROM components JOIN nodes USING (id) WHERE n_members BETWEEN 5 AND 8
"""

GENE_PAGERANK_SCORES = f"WITH RECURSIVE {_GRAPH_CTES}, {_PAGERANK_CTES} FROM scores"

GENE_PAGERANK_TOP = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PAGERANK_CTES}
SELECT row_number() OVER (ORDER BY round(score, 12) DESC, id)::INT AS rank_no, id, symbol, score
FROM scores JOIN nodes USING (id) QUALIFY rank_no <= 10
"""

GENE_PAGERANK_RESUME = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PAGERANK_CTES}
SELECT round_no, max(l1_change) AS l1_change FROM iterations WHERE round_no > 0 GROUP BY round_no
"""

GENE_COMPONENT_LEADERS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_COMPONENT_CTES}, {_PAGERANK_CTES}
SELECT component, n_members, sum(score) AS total_score,
    first(id ORDER BY round(score, 12) DESC, id) AS leader_id
FROM components JOIN scores USING (id) GROUP BY component, n_members
"""
