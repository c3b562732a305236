"""DuckDB reference queries for the point jobs. Outlier scores use an all-pairs comparison."""

_VALID_POINTS_CTE = """
usable AS (
    FROM points WHERE len(vec) = 100 AND len([x FOR x IN vec IF isfinite(x)]) = 100)
"""

POINT_OUTLIER_SCORES = f"""
WITH {_VALID_POINTS_CTE}
SELECT p.point_id, round(min(list_distance(p.vec, other.vec), 10)[10], 6) AS score
FROM usable p JOIN usable other ON p.point_id <> other.point_id
GROUP BY p.point_id HAVING count(*) >= 10
"""

POINT_OUTLIERS_TOP = f"""
SELECT row_number() OVER (ORDER BY score DESC, point_id DESC)::INT AS rank_no, point_id, score
FROM ({POINT_OUTLIER_SCORES}) QUALIFY rank_no <= 5
"""

_COORDINATE_CTES = f"""
{_VALID_POINTS_CTE},
coordinates AS (SELECT point_id, unnest(range(100))::INT AS dim, unnest(vec) AS x FROM usable)
"""

POINT_COORDINATE_STATS = f"""
WITH {_COORDINATE_CTES}
SELECT dim, sum(x) AS total, avg(x) AS mean, stddev_samp(x) AS deviation
FROM coordinates GROUP BY dim
"""

POINT_CENTRE_DISTANCES = f"""
WITH {_COORDINATE_CTES}
SELECT point_id, sqrt(sum(gap * gap)) AS distance
FROM (SELECT point_id, x - avg(x) OVER (PARTITION BY dim) AS gap FROM coordinates) GROUP BY point_id
"""
