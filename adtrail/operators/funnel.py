"""The ad funnel: request -> bid -> win -> impression -> click, with spend and cost.

Every report in the library is one grouped aggregate over the log with the
metrics below computed as conditional counts and sums in a single pass, so
Spark combines partial aggregates on the map side and shuffles only one row
per group and task.

Two rule sets exist and both are business definitions:

* "independent" (the regional reports): every metric is judged on its own,
  so a row that both bids and wins counts as both.
* "exclusive" (the media report): a row that bids is never also a win, and
  requests must have a known process stage (1 to 3).

Money columns are per-mille prices; reports divide them by 1,000. They are
summed as exact decimals, so a total never depends on the order in which
rows meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.text import as_text

RULES = ("independent", "exclusive")

# Metric columns of a funnel report, in report order.
FUNNEL_METRICS = ["raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                  "impressions", "clicks", "spend", "cost"]

# Log columns that the metrics are computed from.
FUNNEL_COLUMNS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
                  "winprice", "adpayment"]


def _c(name: str) -> Column:
    return F.col(name)


def billed() -> Column:
    return (_c("iseffective") == 1) & (_c("isbilling") == 1)


def is_bid() -> Column:
    return billed() & (_c("isbid") == 1) & (_c("adorderid") != 0)


def is_win(rules: str = "independent") -> Column:
    win = billed() & (_c("iswin") == 1)
    return win & ~is_bid() if rules == "exclusive" else win


def is_raw_request(rules: str = "independent") -> Column:
    stage = _c("processnode").isin(1, 2, 3) if rules == "exclusive" else _c("processnode") >= 1
    return (_c("requestmode") == 1) & stage


def is_valid_request(rules: str = "independent") -> Column:
    stage = _c("processnode").isin(2, 3) if rules == "exclusive" else _c("processnode") >= 2
    return (_c("requestmode") == 1) & stage


def is_ad_request() -> Column:
    return (_c("requestmode") == 1) & (_c("processnode") == 3)


def is_impression() -> Column:
    return (_c("requestmode") == 2) & (_c("iseffective") == 1)


def is_click() -> Column:
    return (_c("requestmode") == 3) & (_c("iseffective") == 1)


def money_sum(amount: Column | str, condition: Column) -> Column:
    """sum(amount / 1000) over rows meeting the condition, 0.0 when none do.

    Amounts are added as decimal(20,6), which is exact for prices with up to
    six decimals and independent of row order. What that type leaves out of an
    amount (further decimals, or all of a very large one) is added as a double.
    """
    exact, rest = _money_parts(amount, condition)
    return _money_total(exact, rest)


def _money_parts(amount: Column | str, condition: Column) -> tuple[Column, Column]:
    x = _c(amount) if isinstance(amount, str) else amount
    exact = x.try_cast("decimal(20,6)")
    return (F.sum(F.when(condition, exact)),
            F.sum(F.when(condition, x - F.coalesce(exact.cast("double"), F.lit(0.0)))))


def _money_total(exact: Column, rest: Column) -> Column:
    total = F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
    return total / F.lit(1000.0)


_MONEY = {"spend": "winprice", "cost": "adpayment"}


def _count_conditions(rules: str) -> dict[str, Column]:
    return {
        "raw_requests": is_raw_request(rules),
        "valid_requests": is_valid_request(rules),
        "ad_requests": is_ad_request(),
        "bids": is_bid(),
        "wins": is_win(rules),
        "impressions": is_impression(),
        "clicks": is_click(),
    }


def _check(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}")


def funnel_aggregates(rules: str = "independent", metrics: Sequence[str] = FUNNEL_METRICS) -> list[Column]:
    """The aggregate expressions of the requested metrics, named after them."""
    _check(rules)
    counts = _count_conditions(rules)
    win = is_win(rules)
    return [(F.count_if(counts[m]) if m in counts else money_sum(_MONEY[m], win)).alias(m) for m in metrics]


def funnel(log: DataFrame, by: Sequence[Column | str], rules: str = "independent",
           metrics: Sequence[str] = FUNNEL_METRICS) -> DataFrame:
    """One row per group of `by` with the funnel metrics under the given rules."""
    return log.groupBy(*by).agg(*funnel_aggregates(rules, metrics))


def funnel_partials(log: DataFrame, by: Sequence[Column | str], rules: str = "independent",
                    metrics: Sequence[str] = FUNNEL_METRICS) -> DataFrame:
    """Additive partial funnel per group: counts, and money as exact decimal plus overflow sums.

    Lets a report aggregate the log by a fine key first (for instance the
    raw app id and name) and resolve or regroup that small table afterwards
    with rollup_funnel, instead of joining or regrouping raw rows.
    """
    _check(rules)
    counts = _count_conditions(rules)
    win = is_win(rules)
    aggs = []
    for m in metrics:
        if m in counts:
            aggs.append(F.count_if(counts[m]).alias(m))
        else:
            exact, overflow = _money_parts(_MONEY[m], win)
            aggs += [exact.alias(f"_{m}_exact"), overflow.alias(f"_{m}_overflow")]
    return log.groupBy(*by).agg(*aggs)


def rollup_funnel(partials: DataFrame, by: Sequence[Column | str],
                  metrics: Sequence[str] = FUNNEL_METRICS) -> DataFrame:
    """Merge funnel_partials rows into coarser groups and finish the money columns."""
    aggs = []
    for m in metrics:
        if m in _MONEY:
            aggs += [F.sum(f"_{m}_exact").alias(f"_{m}_exact"), F.sum(f"_{m}_overflow").alias(f"_{m}_overflow")]
        else:
            aggs.append(F.sum(m).cast("long").alias(m))
    merged = partials.groupBy(*by).agg(*aggs)
    keys = [c for c in merged.columns if not c.startswith("_") and c not in metrics]
    return merged.select(*keys, *[
        (_money_total(F.col(f"_{m}_exact"), F.col(f"_{m}_overflow")) if m in _MONEY else F.col(m)).alias(m)
        for m in metrics])


def region_counts(log: DataFrame) -> DataFrame:
    """Rows per (provincename, cityname), null read as ""."""
    return (log.groupBy(as_text("provincename").alias("provincename"), as_text("cityname").alias("cityname"))
            .agg(F.count(F.lit(1)).alias("ct")))


def order_by_region(report: DataFrame) -> DataFrame:
    """Sort by province then city, in code point order (not by pinyin)."""
    return report.orderBy("provincename", "cityname")
