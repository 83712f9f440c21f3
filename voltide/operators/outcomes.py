"""What followed a quote: volatility realized until expiry, and how signals would have paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.audit import quote_spot
from voltide.operators.curves import SLICE

DAYS_A_YEAR = 365.0
BANDS = (0.2, 0.4, 0.6, 0.8)  # upper bounds of the rank bands but the last


def running_variance(spots: DataFrame, last_day: object) -> DataFrame:
    """Per security and calendar day the state of its price path: ``n`` spots so far, the running
    sum ``sq`` of squared log changes and the day ``spot_day`` of the latest spot.

    ``spots`` has one ``quote_spot`` per security and ``c_date``.  Each state holds until the day
    before the next spot, the last one until ``last_day``.  The path between any two days is then
    a difference of two rows, found by equality.  A security has a row a day at most, so a window
    holds a few thousand rows.
    """
    w = Window.partitionBy("stocks_id").orderBy("c_date")
    change = F.ln(F.col("quote_spot") / F.lag("quote_spot").over(w))
    rows = spots.select("stocks_id", "c_date", change.alias("r"), F.row_number().over(w).alias("n"), F.lead("c_date").over(w).alias("next"))
    rows = rows.withColumn("sq", F.coalesce(F.sum(F.col("r") * F.col("r")).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
    until = F.coalesce(F.date_sub("next", 1), F.lit(last_day).cast("date"))
    return rows.select("stocks_id", F.col("c_date").alias("spot_day"), "n", "sq", F.explode(F.sequence("c_date", until)).alias("day"))


def implied_vs_outcome(atm: DataFrame, quotes: DataFrame) -> DataFrame:
    """At-the-money volatility against the volatility realized from its day until expiry.

    Only expiries up to the last quoted day count, as later outcomes aren't known.  ``realized``
    and ``premium`` are NULL when the security has no later spot until expiry.
    """
    last_day = quotes.agg(F.max("c_date")).first()[0]
    states = running_variance(quote_spot(quotes.where(F.col("c_date").isNotNull())), last_day)
    start = states.where("day = spot_day").select("stocks_id", F.col("day").alias("c_date"), F.col("n").alias("n0"), F.col("sq").alias("sq0"))
    end = states.select("stocks_id", F.col("day").alias("expiration_date"), "n", "sq", "spot_day")
    rows = atm.where(F.col("iv_atm").isNotNull() & (F.col("expiration_date") <= F.lit(last_day).cast("date"))).select(*SLICE, "iv_atm")
    rows = rows.join(start, ["stocks_id", "c_date"], "left").join(end, ["stocks_id", "expiration_date"], "left")
    n_ret = F.greatest(F.coalesce(F.col("n") - F.col("n0"), F.lit(0)), F.lit(0)).cast("bigint")
    variance = F.try_divide(F.greatest(F.col("sq") - F.col("sq0"), F.lit(0.0)), F.datediff("spot_day", "c_date"))
    rows = rows.select(*SLICE, "iv_atm", n_ret.alias("n_ret"), F.when(n_ret > 0, F.sqrt(DAYS_A_YEAR * variance)).alias("realized"))
    return rows.withColumn("premium", F.col("iv_atm") - F.col("realized"))


def signals_with_outcomes(outcomes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Outcomes with the rank that the security's volatility had on the same day.

    The rank looks back only, the outcome only ahead.
    """
    signal = ranks.where(F.col("iv_rank").isNotNull()).select("stocks_id", "c_date", "iv_rank")
    return outcomes.where(F.col("premium").isNotNull()).join(signal, ["stocks_id", "c_date"])


def premium_by_band(matched: DataFrame) -> DataFrame:
    """Mean premium by year and band of rank, 1 for the lowest fifth of the yearly range."""
    band = F.lit(len(BANDS) + 1)
    for i, top in reversed(list(enumerate(BANDS, 1))):
        band = F.when(F.col("iv_rank") < top, i).otherwise(band)
    return matched.groupBy(F.year("c_date").alias("year"), band.cast("int").alias("band")).agg(
        F.count("*").alias("n"), F.count_distinct("stocks_id").alias("n_securities"),
        F.mean("iv_atm").alias("mean_iv"), F.mean("realized").alias("mean_realized"), F.mean("premium").alias("mean_premium"),
        F.mean((F.col("premium") > 0).cast("double")).alias("share_positive"))
