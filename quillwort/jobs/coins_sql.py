"""DuckDB reference queries for the coin jobs with their default parameters.

The formulas are only valid while both rates stay strictly between 0 and 1.
"""

_EM_FIT_CTES = """
draws AS (FROM coin_trials WHERE bag IS NOT NULL AND flips > 0 AND heads BETWEEN 0 AND flips),
fits AS (
    SELECT DISTINCT bag, 0 AS iteration, 0.79::DOUBLE AS rate_a, 0.51::DOUBLE AS rate_b FROM draws
    UNION ALL
    SELECT bag, iteration + 1, sum(a * heads) / sum(a * flips), sum(b * heads) / sum(b * flips)
    FROM (
        SELECT *,
            heads * ln(rate_a / rate_b) + (flips - heads) * ln((1 - rate_a) / (1 - rate_b)) AS odds,
            1 / (1 + exp(-odds)) AS a, 1 / (1 + exp(odds)) AS b
        FROM fits JOIN draws USING (bag) WHERE iteration < 20)
    GROUP BY bag, iteration)
"""

COIN_MIXTURE_EM = f"WITH RECURSIVE {_EM_FIT_CTES} FROM fits WHERE iteration > 0"

COIN_DRAW_ASSIGNMENTS = f"""
WITH RECURSIVE {_EM_FIT_CTES}
SELECT draw_id,
    ways + heads * ln(rate_a) + (flips - heads) * ln(1 - rate_a) AS log_lik_a,
    ways + heads * ln(rate_b) + (flips - heads) * ln(1 - rate_b) AS log_lik_b,
    if(log_lik_b > log_lik_a, 'b', 'a') AS coin
FROM (
    SELECT *, lgamma(flips + 1) - lgamma(heads + 1) - lgamma(flips - heads + 1) AS ways
    FROM draws JOIN fits USING (bag))
WHERE iteration = 20
"""
