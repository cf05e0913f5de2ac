"""The payment-time model and the slow-payment model that builds on it.

Days from posting to payment are approximately log-normal. A linear regression predicts their logarithm from
terms, credit grade and amount. The residuals mostly reflect customer payment habits, so they are averaged per
client and per account, with shrinkage towards zero where there are few invoices. These customer effects are
joined from a table (``habits``), so the model scales to any number of customers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    log1p,
    trim,
    when,
    zeroifnull,
)

from duebook import rules
from duebook.functions.codes import client_id
from duebook.operators.joins import lookup
from duebook.session import run_concurrently
from duebook.sources.files import Location
from duebook.sources.scratch import materialize
from duebook.sources.store import read_folder, write_folder

# Shrinkage priors: the number of paid invoices at which a client's or account's mean residual gets half weight.
_CLIENT_PRIOR = 2.0
_ACCOUNT_PRIOR = 10.0

_HASHED_FEATURES = 512
_RIDGE_PENALTY = 1e-3

# Round predictions because the last digits of floating-point sums depend on row order.
_DECIMALS = 6


def _with_features(invoices: DataFrame) -> DataFrame:
    """Add the model features. None depend on whether or when the invoice is paid, which avoids target leakage."""
    terms = col("terms")
    terms_type = (
        when(terms.isin(*rules.MONTH_END_TERMS), "month_end")
        .when(terms.isin(*rules.STATEMENT_TERMS), "statement")
        .when(terms >= 0, "net_days")
        .otherwise("unknown")
    )
    feature_exprs = {
        "kind_of_terms": terms_type,
        "log_net_days": when(terms_type == "net_days", log1p(terms / 10)).otherwise(
            0.0
        ),
        "credit_grade": coalesce(trim("creditcode"), lit("")),
        "log_amount": log1p("orgval_doc"),
    }
    features_df = invoices.withColumns(
        {
            **feature_exprs,
            "client": client_id("custid"),
            "posting_lag": expr("greatest(datediff(postdate, docdate), 0)"),
        }
    )
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=list(feature_exprs),
        outputCol="features",
    )
    return hasher.transform(features_df).drop(*feature_exprs)


def _log_days_from_posting(days_sql: str) -> str:
    return f"IF({days_sql} IS NULL, NULL, ln(greatest({days_sql} - posting_lag, 1)))"


@dataclass(frozen=True)
class PaymentTimeModel:
    """Predicts the days to pay an invoice.

    Requires the columns ``custid``, ``docdate``, ``postdate``, ``orgval_doc``, ``terms`` and ``creditcode``.
    """

    regression: LinearRegressionModel
    habits: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> PaymentTimeModel:
        """Fit the model on paid invoices, those with a non-null ``known_days``."""
        paid = training_df.filter("known_days IS NOT NULL")
        if paid.isEmpty():
            raise ValueError("there is no paid invoice to learn from")
        labelled = _with_features(paid).withColumn(
            "label", expr(_log_days_from_posting("known_days"))
        )
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            labelled
        )
        by_account = regression.transform(labelled).groupBy("client", "custid")
        account_residuals = by_account.agg(
            expr("count(*) AS invoices"), expr("sum(label - prediction) AS residual")
        )
        return cls(regression, materialize(account_residuals))

    @classmethod
    def load(cls, folder: Location) -> PaymentTimeModel:
        return cls(
            LinearRegressionModel.load((folder / "regression").path),
            read_folder(folder / "habits"),
        )

    def save(self, folder: Location) -> None:
        run_concurrently(
            folder.spark,
            [
                lambda: self.regression.save((folder / "regression").path),
                lambda: write_folder(folder / "habits", self.habits),
            ],
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add the median days from each invoice's date to its payment as ``prediction``."""
        scored = self.with_log_days(invoices)
        return scored.selectExpr(
            *invoices.columns,
            f"round(posting_lag + exp(log_days), {_DECIMALS}) AS prediction",
        )

    def with_log_days(
        self, invoices: DataFrame, leave_out_own: bool = False
    ) -> DataFrame:
        """Add the expected ``log_days`` from posting to payment.

        Set ``leave_out_own`` for leave-one-out scoring of training data: each invoice is excluded from its
        customer's effect, so it is scored as an unseen invoice would be.
        """
        client_residuals = self.habits.groupBy("client").agg(
            F.sum("invoices").alias("client_invoices"),
            F.sum("residual").alias("client_residual"),
        )
        scored = self.regression.transform(_with_features(invoices))
        with_residuals = lookup(
            lookup(scored, client_residuals, ["client"]),
            self.habits.drop("client"),
            ["custid"],
        )

        held_out = (
            expr(f"{_log_days_from_posting('known_days')} - prediction")
            if leave_out_own
            else lit(None)
        )
        held_out_count = held_out.isNotNull().cast("int")
        held_out_residual = zeroifnull(held_out)
        client_effect = (zeroifnull("client_residual") - held_out_residual) / (
            zeroifnull("client_invoices") - held_out_count + _CLIENT_PRIOR
        )
        account_effect = (
            zeroifnull("residual") - held_out_residual + _ACCOUNT_PRIOR * client_effect
        ) / (zeroifnull("invoices") - held_out_count + _ACCOUNT_PRIOR)
        return with_residuals.withColumn(
            "log_days", col("prediction") + account_effect
        ).drop("prediction", "features")


@dataclass(frozen=True)
class SlowPaymentModel:
    """Calibrates an invoice's predicted on-time margin into a probability of slow payment."""

    SLOW_AFTER_DAYS = 45

    payment_time: PaymentTimeModel
    calibration: LogisticRegressionModel

    @classmethod
    def fit(cls, training_df: DataFrame) -> SlowPaymentModel:
        """Fit the model on invoices with a known ``slow`` label. Paid invoices also need ``known_days``."""
        payment_time = PaymentTimeModel.fit(training_df)
        scored = payment_time.with_log_days(training_df, leave_out_own=True)
        outcomes = scored.selectExpr(
            f"round({cls._margin()}, 2) AS margin", "double(slow) AS label"
        )
        histogram = cls._with_features(outcomes.groupBy("margin", "label").count())
        calibration = LogisticRegression(
            weightCol="count", regParam=_RIDGE_PENALTY, family="binomial"
        )
        return cls(payment_time, calibration.fit(histogram))

    @classmethod
    def load(cls, folder: Location) -> SlowPaymentModel:
        return cls(
            PaymentTimeModel.load(folder),
            LogisticRegressionModel.load((folder / "calibration").path),
        )

    def save(self, folder: Location) -> None:
        run_concurrently(
            folder.spark,
            [
                lambda: self.payment_time.save(folder),
                lambda: self.calibration.save((folder / "calibration").path),
            ],
        )

    def predict(self, invoices: DataFrame) -> DataFrame:
        """Add each invoice's probability of slow payment as ``prediction``."""
        margins = self.payment_time.with_log_days(invoices).withColumn(
            "margin", expr(self._margin())
        )
        probability = F.round(vector_to_array(col("probability"))[1], _DECIMALS).alias(
            "prediction"
        )
        return self.calibration.transform(self._with_features(margins)).select(
            *invoices.columns, probability
        )

    @classmethod
    def _margin(cls) -> str:
        return f"{_log_days_from_posting(str(cls.SLOW_AFTER_DAYS))} - log_days"

    @staticmethod
    def _with_features(margins: DataFrame) -> DataFrame:
        # Disputes occur regardless of payment habits, so add a hinge feature that lets the probability level off.
        return margins.withColumn(
            "features",
            array_to_vector(expr("array(margin, greatest(margin - 0.25, 0))")),
        )
