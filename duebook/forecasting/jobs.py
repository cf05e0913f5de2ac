"""Train and save a model, score newer invoices with the saved copy and evaluate the predictions.

The baseline is the mean label of the training invoices with the same terms. Model and baseline errors are
logged and written to the ``<model>_errors`` table alongside the predictions.
"""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    to_date,
    when,
)

from duebook.forecasting.models import PaymentTimeModel, SlowPaymentModel
from duebook.functions.dates import ONE_DAY, DayWindow, timestamp
from duebook.ledger.items import extract_invoices
from duebook.operators.constraints import select_valid_columns
from duebook.operators.joins import lookup
from duebook.schemas import CUSTOMER_MASTER, ITEM_EXTRACT, ITEM_MASTER
from duebook.sources.scratch import materialize
from duebook.sources.store import COMMIT_MARKER, TableStore, DatasetVersions
from duebook.sources.tables import Sources
from duebook.workspace import Workspace

DAYS_TO_PAY = "days_to_pay"
SLOW_PAYMENT = "slow_payment"

_log = logging.getLogger(__name__)


def forecasts(workspace: Workspace) -> TableStore:
    """Return the store holding each model's latest predictions and error metrics, in tables named after the model."""
    return workspace.store("forecasts")


def _load_valid_invoices(sources: Sources, workspace: Workspace) -> DataFrame:
    """Load positive-amount invoices that meet the item master's constraints, with their ``actual_days`` to pay."""
    validated = select_valid_columns(
        extract_invoices(sources),
        ITEM_EXTRACT,
        ["docdate", "postdate", "cleardate", "orgval_doc"],
    )
    invoices = validated.filter("orgval_doc > 0").withColumn(
        "actual_days", datediff(to_date("cleardate"), "docdate")
    )
    customers = workspace.master(CUSTOMER_MASTER).select(
        "custid", "terms", "creditcode"
    )
    return materialize(lookup(invoices, customers, ["custid"]))


def _build_training_set(
    invoices: DataFrame, dated_before: date, paid_before: date
) -> DataFrame:
    """Return invoices dated before ``dated_before``, with ``known_days`` null unless paid before ``paid_before``."""
    paid_before_cutoff = col("cleardate") < timestamp(paid_before)
    training_set = invoices.filter(col("docdate") < lit(dated_before))
    return training_set.withColumn(
        "known_days", when(paid_before_cutoff, col("actual_days"))
    )


def _save_model_and_score(
    workspace: Workspace,
    name: str,
    model: PaymentTimeModel | SlowPaymentModel,
    invoices: DataFrame,
) -> DataFrame:
    folder = DatasetVersions(workspace.root / "models" / name).upcoming()
    model.save(folder)
    folder.write_marker(COMMIT_MARKER)
    return forecasts(workspace).write(name, type(model).load(folder).predict(invoices))


def _errors(
    training_set: DataFrame,
    scored: DataFrame,
    label: Column,
    loss: Callable[[Column], Column],
) -> DataFrame:
    global_mean = training_set.agg(avg(label)).first()[0]
    mean_by_terms = training_set.groupBy("terms").agg(avg(label).alias("baseline"))
    return lookup(scored.filter(label.isNotNull()), mean_by_terms, ["terms"]).agg(
        count("*").alias("invoices"),
        avg(loss(col("prediction") - label)).alias("model_error"),
        avg(loss(coalesce("baseline", lit(global_mean)) - label)).alias(
            "baseline_error"
        ),
    )


def _report(workspace: Workspace, name: str, metrics: DataFrame) -> None:
    saved_metrics = forecasts(workspace).write(f"{name}_errors", metrics)
    _log.info(
        "%s: over %s invoices the model's error is %s and the baseline's %s",
        name,
        *saved_metrics.first(),
    )


def forecast_days_to_pay(
    sources: Sources, workspace: Workspace, cutoff: date, evaluate_before: date
) -> DataFrame:
    """Train on invoices dated and paid before ``cutoff``, and predict days to pay for those dated on or after it.

    Mean absolute error covers only invoices dated before ``evaluate_before``. Later invoices would bias it,
    because only those paid quickly have a label yet.
    """
    invoices = _load_valid_invoices(sources, workspace)
    training_set = _build_training_set(invoices, cutoff, cutoff).filter(
        "known_days IS NOT NULL"
    )
    scoring_set = invoices.filter(col("docdate") >= lit(cutoff))
    scored = _save_model_and_score(
        workspace, DAYS_TO_PAY, PaymentTimeModel.fit(training_set), scoring_set
    )

    evaluation_set = scored.filter(col("docdate") < lit(evaluate_before))
    _report(
        workspace,
        DAYS_TO_PAY,
        _errors(training_set, evaluation_set, col("actual_days"), F.abs),
    )
    return scored.selectExpr(
        *ITEM_MASTER.key, "docdate", "actual_days", "prediction AS predicted_days"
    )


def score_slow_payment(
    sources: Sources, workspace: Workspace, window: DayWindow
) -> DataFrame:
    """Predict the slow-payment probability of each invoice dated in ``window`` and report the mean squared error.

    The model is trained only on invoices old enough for their label to be known at the start of the window.
    """
    threshold_days = SlowPaymentModel.SLOW_AFTER_DAYS
    invoices = _load_valid_invoices(sources, workspace).withColumn(
        "slow", expr(f"(actual_days <= {threshold_days}) IS NOT TRUE")
    )
    training_set = _build_training_set(
        invoices, window.start - threshold_days * ONE_DAY, window.start
    )
    scoring_set = invoices.filter(
        col("docdate").between(window.start, window.end - ONE_DAY)
    )
    scored = _save_model_and_score(
        workspace, SLOW_PAYMENT, SlowPaymentModel.fit(training_set), scoring_set
    )

    _report(
        workspace,
        SLOW_PAYMENT,
        _errors(
            training_set,
            scored,
            col("slow").cast("double"),
            lambda error: error * error,
        ),
    )
    return scored.selectExpr(*ITEM_MASTER.key, "slow", "prediction AS risk")
