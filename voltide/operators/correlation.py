"""Realized correlation of all pairs of symbols, a day at a time and in blocks of symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 500  # symbols on each side of one task's products
PAIRS = "trade_date date, symbol_a string, symbol_b string, n_ret bigint, cov double, corr double"


def realized_correlation(returns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Covariance and correlation of every two symbols with returns in common buckets of a day.

    ``returns``: one ``r`` per ``symbol``, ``trade_date`` and ``t_bucket``; NULLs take no part.  No
    mean is subtracted, and all sums of a pair run over the buckets that both have.  ``corr`` is
    NULL when one of them didn't move.  ``symbol_a`` is the smaller symbol.

    The symbols of a day are dealt to blocks of about ``block``, and each two blocks meet in a task
    of their own, where the sums of all their pairs are three matrix products.  A task so holds
    twice that many symbols at most on average, whatever the width of the market.
    """
    r = returns.where(F.col("r").isNotNull()).select("trade_date", "symbol", "t_bucket", "r")
    blocks = r.groupBy("trade_date").agg(F.ceil(F.count_distinct("symbol") / F.lit(block)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("symbol"), F.col("blocks")).cast("int")
    dealt = r.join(blocks, "trade_date").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("trade_date", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "symbol", "t_bucket", "r")

    def products(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = rows["i"].iloc[0], rows["j"].iloc[0]
        wide = rows.pivot(index="symbol", columns="t_bucket", values="r")
        side = rows.groupby("symbol")["own"].first().reindex(wide.index).to_numpy()
        values, known = np.nan_to_num(wide.to_numpy(float)), wide.notna().to_numpy().astype(float)
        a, b = side == i, side == j
        n, cov = known[a] @ known[b].T, values[a] @ values[b].T
        square = values**2
        size = np.sqrt((square[a] @ known[b].T) * (known[a] @ square[b].T))
        names = wide.index.to_numpy(dtype=object)
        left, right = np.nonzero(n)
        first, second = names[a][left], names[b][right]
        n, cov, size = n[left, right], cov[left, right], size[left, right]
        # Inside a block each pair is there twice, and every symbol meets itself.
        keep = first < second if i == j else first != second
        smaller = np.where(first < second, first, second)
        corr = np.divide(cov, size, out=np.full(len(cov), np.nan), where=size > 0)
        found = pd.DataFrame({"symbol_a": smaller, "symbol_b": np.where(first < second, second, first), "n_ret": n.astype(np.int64), "cov": cov, "corr": corr})[keep]
        found.insert(0, "trade_date", rows["trade_date"].iloc[0])
        return found

    found = dealt.groupBy("trade_date", "i", "j").applyInPandas(products, PAIRS)
    return found.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))
