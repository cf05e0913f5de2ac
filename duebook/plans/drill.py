"""Recovery drill: inject failures at the two riskiest points of a nightly run, then resume it."""

from dataclasses import replace

from duebook.feeds.layouts import FEEDS
from duebook.plans.nightly import NightlyRun


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def _run_until_stage(pipeline: NightlyRun, before_stage: str) -> None:
    def inject_failure(stage: str) -> None:
        if stage == before_stage:
            raise SimulatedFailure(stage)

    try:
        replace(pipeline, on_stage=inject_failure).run()
    except SimulatedFailure:
        return
    raise RuntimeError(f"the run never came to {before_stage}")


def simulate_restart(pipeline: NightlyRun) -> None:
    """Complete a new run in three attempts, injecting a failure into the first two.

    The first fails with items loaded but not customers. The second fails after writing one feed but before advancing
    its watermark. ``NightlyRun`` is stateless, so each attempt relies only on what is persisted in the workspace.
    """
    _run_until_stage(pipeline, "load_customers")
    _run_until_stage(pipeline, f"mark_{FEEDS[0].name}")
    pipeline.run()
