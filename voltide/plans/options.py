"""Option reports that judge prices: model volatilities, arbitrage, and what followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import curves as C
from voltide.operators import outcomes as O
from voltide.operators import pricing as P
from voltide.plans import curves, stores
from voltide.session import cut, scratch_path
from voltide.sources.sinks import write_by_year
from voltide.sources.tables import read_parquet, read_quotes


def iv_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Implied volatility of each current quote from its own price, to check the vendor's figure."""
    return P.iv_recompute(stores.quotes_latest_upsert(spark, root))


def model_free_vol(spark: SparkSession, root: str) -> DataFrame:
    """Volatility of each expiry from its whole strip of option prices."""
    return P.model_free_vol(read_quotes(spark, root))


def quote_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    """Quotes that would allow a riskless profit, the usual sign of stale or wrong ones."""
    return P.quote_arbitrage(read_quotes(spark, root))


def implied_vs_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Each at-the-money volatility beside the one that the security then showed until expiry."""
    return O.implied_vs_outcome(curves.atm_vol(spark, root), read_quotes(spark, root))


def premium_backtest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Did options earn more when they were dear for their own past year?  By year and band of rank.

    The matched signals and outcomes are stored at ``out_path``, by year, for closer study.
    """
    out_path = out_path or scratch_path(spark, "premiums")
    atm = cut(curves.atm_vol(spark, root))  # read by both sides
    ranks = C.iv_rank_1y(C.constant_maturity_atm(atm).where("tenor_days = 30"))
    matched = cut(O.signals_with_outcomes(O.implied_vs_outcome(atm, read_quotes(spark, root)), ranks))
    write_by_year(matched, out_path, scope=True)
    # With its schema, since a table without rows has no file to tell it.
    return O.premium_by_band(read_parquet(spark, out_path, matched.withColumn("year", F.year("c_date")).schema))
