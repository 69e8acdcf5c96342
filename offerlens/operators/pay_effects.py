"""What each skill adds to yearly pay when everything else an offer asks for is held equal."""

from __future__ import annotations

import sys

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.fields import pay_bounds
from offerlens.functions.text import clean_list
from offerlens.session import store_for_run

#: Lower yearly salaries are misread daily rates or typing errors.
LEAST_SALARY = 1000


def _value(kind: str, column: str) -> Column:
    """The stored value as a feature name; NULL is a value of its own."""
    return F.coalesce(F.concat(F.lit(f"{kind}="), column), F.lit(kind))


def skill_pay_effects(current: DataFrame) -> DataFrame:
    """``skill``, the ``offers`` that ask for it and the ``factor`` by which it multiplies the lower yearly salary.

    ``current`` has one row per ``job_url``.  The logarithm of the salary is modelled as a base plus one effect for
    each skill, for the category and for the experience level.  The effects minimise the squared errors plus
    their own squares, so that a skill of few offers stays near a factor of 1.

    Each step of the fit is one distributed pass over the stored features.  Spark keeps the feature names and one
    number for each on its driver, so their memory grows with the number of different skills, not with the offers.
    """
    low, _ = pay_bounds("salary")
    skills = F.array_distinct(F.transform(clean_list("skills"), F.lower))
    offers = current.select(skills.alias("skills"), "job_category", "experience", low.cast("double").alias("pay"))
    offers = offers.where((F.col("pay") >= LEAST_SALARY) & (F.col("pay") < float("inf")))
    named = F.transform("skills", lambda s: F.concat(F.lit("skill="), s))
    features = F.concat(named, F.array(_value("category", "job_category"), _value("experience", "experience")))
    offers = store_for_run(offers.select("skills", features.alias("names"), F.log("pay").alias("log_pay")), "pay-features")
    counts = offers.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("offers"))

    total, spread = offers.agg(F.count("*"), F.coalesce(F.stddev("log_pay"), F.lit(0.0))).first()
    if spread < 1e-12:  # no offers, or all pay the same
        return counts.withColumn("factor", F.lit(1.0))
    vocabulary = CountVectorizer(inputCol="names", outputCol="features", binary=True, vocabSize=sys.maxsize >> 32).fit(offers)
    # Spark averages the squared errors over the rows and divides the penalty by the spread of the labels.
    # So small a tolerance lets the fit go on until rounding stops it, which Spark may log as a failed line search.
    fit = LinearRegression(
        labelCol="log_pay", regParam=spread / total, elasticNetParam=0.0, standardization=False, solver="l-bfgs", maxIter=1000, tol=1e-11
    )
    effects = fit.fit(vocabulary.transform(offers)).coefficients
    prefix = "skill="
    factors = [(n[len(prefix) :], float(e)) for n, e in zip(vocabulary.vocabulary, effects) if n.startswith(prefix)]
    table = current.sparkSession.createDataFrame(factors, "skill string, effect double")
    return counts.join(table, "skill").select("skill", "offers", F.exp("effect").alias("factor"))
