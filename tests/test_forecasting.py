"""Evaluate forecasts on held-out invoices against a baseline of the mean outcome per payment terms code."""

from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from duebook.forecasting import jobs
from duebook.forecasting.models import SlowPaymentModel
from duebook.functions.dates import DayWindow, timestamp
from duebook.ledger.sql import ALL_ITEMS
from duebook.operators.merge import update_where
from duebook.rules import OPEN, PAID
from duebook.schemas import ITEM_EXTRACT, ITEM_MASTER
from duebook.sqltext import INVOICE_TYPES, ITEM_KEY, select_distinct_valid_rows
from duebook.workspace import open_temp_workspace
from tests.support import assert_same_rows, connect_duckdb, make_df, values

CUTOFF = date(2016, 2, 1)
EVALUATE_BEFORE = date(2016, 4, 1)
WINDOW = DayWindow.through(date(2016, 2, 15), date(2016, 5, 15))


def outcomes(data_dir, outcome_expr, predicate):
    """Map each invoice key to (payment terms, outcome), computed in DuckDB independently of Spark."""
    query = f"""
        SELECT {ITEM_KEY}, terms, {outcome_expr} FROM ({select_distinct_valid_rows(ALL_ITEMS, ITEM_EXTRACT)})
        LEFT JOIN customer_master USING (custid) WHERE doctype IN {INVOICE_TYPES} AND orgval_doc > 0 AND {predicate}"""
    return {
        row[:4]: row[4:] for row in connect_duckdb(data_dir).execute(query).fetchall()
    }


def compute_model_and_baseline_errors(training, held_out, predictions, loss):
    outcomes_by_terms = defaultdict(list)
    for terms, outcome in training.values():
        outcomes_by_terms[terms].append(outcome)
    global_mean = fmean(outcome for _, outcome in training.values())
    baseline = {
        terms: fmean(group)
        for terms, group in outcomes_by_terms.items()
        if terms is not None
    }
    return (
        fmean(
            loss(predictions[key] - outcome) for key, (_, outcome) in held_out.items()
        ),
        fmean(
            loss(baseline.get(terms, global_mean) - outcome)
            for terms, outcome in held_out.values()
        ),
    )


def drop_payments_since(sources, cutoff):
    paid_since_cutoff = (col("statpay") == PAID) & (col("moddate") >= timestamp(cutoff))
    sources.lines = update_where(
        sources.lines,
        paid_since_cutoff,
        {"statpay": lit(OPEN), "moddate": timestamp(cutoff)},
    )
    return sources


def test_model_uses_client_history_for_new_accounts_and_scores_outliers(folder):
    def make_invoice(custid, days_to_pay=None, **overrides):
        defaults = {
            "docdate": "2015-06-01",
            "postdate": "2015-06-01",
            "orgval_doc": 100,
            "terms": 30,
            "creditcode": "B2",
        }
        return {
            **defaults,
            "custid": custid,
            "known_days": days_to_pay,
            "slow": days_to_pay is None or days_to_pay > 45,
            **overrides,
        }

    schema = """custid string, docdate date, postdate date, orgval_doc decimal(20,2), terms int, creditcode string,
        known_days int, slow boolean"""
    history = [
        make_invoice(custid, base_days + delay)
        for custid, base_days in [("PROMPT", 10), ("TARDY0", 80)]
        for delay in range(9)
    ]
    history += [
        make_invoice("PROMPT", -3),
        make_invoice("OTHER0", None, terms=None),
        make_invoice("OTHER1", 30, orgval_doc=5000),
    ]
    outlier = make_invoice(
        "NOBODY", terms=None, creditcode=None, postdate="2015-05-01", orgval_doc="0.01"
    )
    unpaid_df = make_df(
        schema,
        [
            make_invoice("PROMPT"),
            make_invoice("TARDY0"),
            make_invoice("TARDY0001"),
            outlier,
        ],
    )

    with pytest.raises(ValueError, match="no paid invoice"):
        SlowPaymentModel.fit(unpaid_df)
    SlowPaymentModel.fit(make_df(schema, history)).save(folder)
    model = SlowPaymentModel.load(folder)
    predicted_days = dict(
        values(model.payment_time.predict(unpaid_df), "custid", "prediction")
    )
    risk = dict(values(model.predict(unpaid_df), "custid", "prediction"))
    assert (
        predicted_days["PROMPT"]
        < 20
        < 60
        < predicted_days["TARDY0001"]
        < predicted_days["TARDY0"]
        < 90
    )
    assert 0 < predicted_days["NOBODY"] < 90
    assert 0 <= risk["PROMPT"] < risk["NOBODY"] < risk["TARDY0"] <= 1


def test_days_to_pay_forecast_beats_baseline_without_data_leakage(spark, data_dir):
    sources, workspace = open_temp_workspace(spark, data_dir)
    forecast_df = jobs.forecast_days_to_pay(sources, workspace, CUTOFF, EVALUATE_BEFORE)
    rows = {row[:4]: row for row in forecast_df.collect()}

    days_expr = "cleardate::DATE - docdate"
    actuals = outcomes(data_dir, days_expr, f"docdate >= '{CUTOFF}'")
    assert {key: row.actual_days for key, row in rows.items()} == {
        key: actual for key, (_, actual) in actuals.items()
    }
    assert all(0 <= row.predicted_days < 1000 for row in rows.values())

    training = outcomes(
        data_dir, days_expr, f"docdate < '{CUTOFF}' AND cleardate < '{CUTOFF}'"
    )
    cleared = {key: row for key, row in rows.items() if row.actual_days is not None}
    held_out = {
        key: actuals[key]
        for key, row in cleared.items()
        if row.docdate < EVALUATE_BEFORE
    }
    model_mae, baseline_mae = compute_model_and_baseline_errors(
        training, held_out, {key: row.predicted_days for key, row in rows.items()}, abs
    )
    assert model_mae < 0.85 * baseline_mae
    reported_metrics = (
        jobs.forecasts(workspace).read(f"{jobs.DAYS_TO_PAY}_errors").first()
    )
    assert reported_metrics == pytest.approx((len(held_out), model_mae, baseline_mae))

    point_in_time_df = jobs.forecast_days_to_pay(
        drop_payments_since(sources, CUTOFF), workspace, CUTOFF, EVALUATE_BEFORE
    )
    assert_same_rows(
        point_in_time_df.drop("actual_days"), forecast_df.drop("actual_days")
    )


def test_slow_payment_risk_beats_baseline_without_data_leakage(spark, data_dir):
    sources, workspace = open_temp_workspace(spark, data_dir)
    risk_df = jobs.score_slow_payment(sources, workspace, WINDOW)
    rows = {row[:4]: row for row in risk_df.collect()}

    is_slow_expr = "coalesce(cleardate::DATE - docdate > 45, true)"
    held_out = outcomes(
        data_dir, is_slow_expr, "docdate BETWEEN '2016-02-15' AND '2016-05-15'"
    )
    assert {key: row.slow for key, row in rows.items()} == {
        key: outcome for key, (_, outcome) in held_out.items()
    }
    assert all(0 <= row.risk <= 1 for row in rows.values())

    training = outcomes(data_dir, is_slow_expr, "docdate < '2016-01-01'")
    model_brier, baseline_brier = compute_model_and_baseline_errors(
        training,
        held_out,
        {key: row.risk for key, row in rows.items()},
        lambda error: error**2,
    )
    assert model_brier < 0.85 * baseline_brier
    reported_metrics = (
        jobs.forecasts(workspace).read(f"{jobs.SLOW_PAYMENT}_errors").first()
    )
    assert reported_metrics == pytest.approx(
        (len(held_out), model_brier, baseline_brier)
    )

    point_in_time_df = jobs.score_slow_payment(
        drop_payments_since(sources, WINDOW.start), workspace, WINDOW
    )
    assert_same_rows(
        point_in_time_df.select(*ITEM_MASTER.key, "risk"),
        risk_df.select(*ITEM_MASTER.key, "risk"),
    )
