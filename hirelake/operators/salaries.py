"""Pay levels from salary texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.marts import postings_with_company, size_order

#: Paid hours of a full-time month, weekly rest day included, as Korean labour law counts them.
MONTHLY_HOURS = 209
_PERIOD = r"(연봉|월급|월|시급)[\s:：]*"
#: Digits with thousands separators, alone or in units of 10,000 (만) and 100 million (억).
_NUMBER = r"([0-9][0-9,]*\s*(?:억(?:\s*[0-9][0-9,]*\s*만)?|만)?)\s*"
#: A period with two amounts, of which the first may leave its unit to the second, or with one.
_PAY = (rf"{_PERIOD}{_NUMBER}(원?)\s*(?:[~∼～〜–—-]|에서|부터)\s*(?:\1[\s:：]*)?{_NUMBER}원"
        rf"|{_PERIOD}{_NUMBER}원")


def _won(number: Column) -> Column:
    """Won of an amount; NULL if it is empty."""
    parts = [(r"([0-9,]+)\s*억", 100_000_000), (r"([0-9,]+)\s*만", 10_000), (r"^([0-9,]+)\s*$", 1)]
    won = [F.coalesce(F.regexp_replace(F.regexp_extract(number, pattern, 1), ",", "").try_cast("double"), F.lit(0)) * unit
           for pattern, unit in parts]
    return F.when(number != "", won[0] + won[1] + won[2])


def yearly_pay(salary: str, monthly_hours: int = MONTHLY_HOURS, upper: bool = False) -> Column:
    """Won per year that a salary text names first; NULL where it names no amount.

    Monthly and hourly pay count as a full-time year.  Of a range it is the lower or
    the ``upper`` end; "or more" does not change the amount.
    """
    period, low, own_unit, high, single_period, single = [F.regexp_extract(salary, _PAY, i) for i in range(1, 7)]
    bare = (own_unit == "") & ~low.rlike("[억만]")
    unit = (F.when(bare & high.contains("억") & (_won(low) < 100), 100_000_000)
            .when(bare & high.rlike("[억만]"), 10_000).otherwise(1))
    ends = [_won(low) * unit, _won(high)]
    amount = F.coalesce((F.greatest if upper else F.least)(*ends), _won(single))
    period = F.concat(period, single_period)
    times = F.when(period == "연봉", 1).when(period == "시급", 12 * monthly_hours).otherwise(12)
    return F.round(amount * times).cast("long")


def salary_levels(job_posting: DataFrame, company: DataFrame) -> DataFrame:
    """Yearly pay in won by role category and company size.

    ``with_amount`` of ``postings`` name an amount.  Of ranges, the lower end counts for
    the lowest pay, the upper one for the highest and the middle for quartiles, which are
    approximate for very large groups.  Groups without any amount are kept, with NULL levels.
    """
    joined = postings_with_company(job_posting, company, "position_category", "salary")
    pay = F.percentile_approx("pay", [0.25, 0.5, 0.75], 10_000)
    return (joined.withColumn("low", yearly_pay("salary")).withColumn("high", yearly_pay("salary", upper=True))
            .withColumn("pay", F.round((F.col("low") + F.col("high")) / 2).cast("long"))
            .groupBy("position_category", "company_size")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("pay").alias("with_amount"), pay.alias("q"),
                 F.min("low").alias("lowest"), F.max("high").alias("highest"))
            .select("position_category", "company_size", "postings", "with_amount", "lowest",
                    F.col("q")[0].alias("lower_quartile"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("upper_quartile"), "highest")
            .orderBy("position_category", size_order("company_size"), "company_size"))
