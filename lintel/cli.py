"""Run the batch jobs from the command line: ``python -m lintel <job> <locations> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from lintel.jobs import churn, end_to_end, loading, preparation, pricing, retraining
from lintel.models.boosting import LOSSES, BoostingParams
from lintel.models.validation import METRICS
from lintel.session import build_session

JOBS: dict[str, Callable] = {
    "ingest": preparation.ingest_listings,
    "clean": preparation.clean_listings,
    "clean-strict": preparation.clean_listing_variants,
    "rejects": preparation.quarantine_rejects,
    "export": preparation.export_snapshot,
    "import-lines": loading.import_snapshot_lines,
    "deduplicate": loading.deduplicate_table,
    "copy": loading.copy_table,
    "append-flats": loading.append_new_flats,
    "append-training": loading.append_training_rows,
    "upsert-flats": loading.upsert_flats,
    "refresh-listings": loading.refresh_listings,
    "fit-price": pricing.fit_price_model,
    "evaluate-price": pricing.evaluate_price_model,
    "price": pricing.price_listings,
    "loss-curve": pricing.record_loss_curve,
    "retrain-price": retraining.retrain_price_model,
    "raw-to-scores": end_to_end.raw_to_scores,
    "fit-churn": churn.fit_churn_model,
    "holdout-churn": churn.evaluate_on_holdout,
    "evaluate-churn": churn.cross_validate_churn_model,
    "score-churn": churn.score_subscribers,
}

# A job exposes only the options that match its keyword-only parameters.
OPTIONS: dict[str, dict] = {
    "price_above": {"type": int, "help": "keep only prices strictly above this"},
    "price_below": {"type": int, "help": "keep only prices strictly below this"},
    "key": {"help": "the key column"},
    "keep_order": {
        "action": "store_true",
        "help": "keep the key, so that rows have an order",
    },
    "label": {"help": "the column to predict"},
    "preprocessing": {"choices": ["scaled", "encoded", "indicated"]},
    "loss": {"choices": list(LOSSES)},
    "folds": {"type": int, "help": "number of folds"},
    "metrics": {
        "nargs": "+",
        "choices": METRICS,
        "metavar": "NAME",
        "help": ", ".join(METRICS),
    },
    "parallel": {"type": int, "help": "folds to fit at once"},
    "share": {"type": float, "help": "share of the rows to hold out"},
    "split_seed": {"type": int, "help": "seed of the holdout"},
}

BOOSTING_OPTIONS: dict[str, dict] = {
    "rounds": {"type": int, "help": "number of trees"},
    "depth": {"type": int, "help": "depth of each tree"},
    "step": {"type": float, "help": "learning rate"},
    "seed": {"type": int, "help": "seed of the trees"},
    "tasks": {"type": int, "help": "tasks that share the training rows"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lintel", description="Run a batch job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            job_name,
            help=description.partition("\n")[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        signature = inspect.getfullargspec(job)
        for argument in signature.args[1:]:
            job_parser.add_argument(argument)
        job_options = {
            option: OPTIONS[option]
            for option in signature.kwonlyargs
            if option in OPTIONS
        }
        if "boosting" in signature.kwonlyargs:
            job_options |= BOOSTING_OPTIONS
        for option, spec in job_options.items():
            job_parser.add_argument("--" + option.replace("_", "-"), **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    boosting_args = {
        option: args.pop(option) for option in BOOSTING_OPTIONS if option in args
    }
    if boosting_args:
        args["boosting"] = BoostingParams(**boosting_args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lintel").setLevel(logging.INFO)
    JOBS[job_name](build_session(f"lintel {job_name}"), **args)
