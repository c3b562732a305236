"""Binomial mixture jobs for bags of two coins, where the coin flipped in each draw is latent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.numeric import binomial_log_pmf
from quillwort.models.mixture import fit_binomial_mixtures
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import store
from quillwort.sources.tables import TableSource, read_table

INITIAL_RATES = (0.79, 0.51)
ITERATIONS = 20


def coin_mixture_em(
    spark: SparkSession,
    source: TableSource,
    *,
    start: tuple[float, float] = INITIAL_RATES,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Estimate each coin's heads probability with EM, returning one row per bag and iteration."""
    trials = _read_valid_draws(spark, source).selectExpr(
        "bag AS group", "heads AS successes", "flips - heads AS failures"
    )
    return fit_binomial_mixtures(trials, start, iterations).withColumnRenamed(
        "group", "bag"
    )


def coin_draw_assignments(
    spark: SparkSession,
    source: TableSource,
    *,
    start: tuple[float, float] = INITIAL_RATES,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Assign each draw to the more likely coin in its bag and return both log-likelihoods."""
    estimates = coin_mixture_em(spark, source, start=start, iterations=iterations)
    final_rates = store(estimates.filter(F.col("iteration") == iterations))
    log_likelihoods = {
        f"log_lik_{coin}": binomial_log_pmf(
            F.col("heads"), F.col("flips"), F.col(f"rate_{coin}")
        )
        for coin in "ab"
    }
    b_is_more_likely = "coalesce(log_lik_b > log_lik_a, log_lik_b IS NOT NULL)"
    return (
        lookup_join(_read_valid_draws(spark, source), final_rates, "bag")
        .withColumns(log_likelihoods)
        .selectExpr(
            "draw_id", *log_likelihoods, f"if({b_is_more_likely}, 'b', 'a') AS coin"
        )
    )


def _read_valid_draws(spark: SparkSession, source: TableSource) -> DataFrame:
    trials = read_table(spark, source, "coin_trials")
    return trials.filter("bag IS NOT NULL AND flips > 0 AND heads BETWEEN 0 AND flips")
