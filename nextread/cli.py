"""Run one job: `python -m nextread JOB --input FOLDER --workspace FOLDER`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nextread.plans.cross_validation import run_cross_validation
from nextread.plans.end_to_end import run_end_to_end
from nextread.plans.features import require_scaled_gaps, run_features
from nextread.plans.model_input import (
    VOCABULARY_SCOPES,
    run_light_input,
    run_model_input,
)
from nextread.plans.ranking import run_ranking
from nextread.plans.recall import (
    CONTENT_SEARCHES,
    RecallSettings,
    run_path_comparison,
    run_recall,
)
from nextread.plans.submission import SUBMISSION_MODES, run_submission
from nextread.plans.two_logit import (
    run_group_loss_comparison,
    run_test_scoring,
    run_training_user_comparison,
    run_two_logit_ranking,
)
from nextread.plans.unsampled_features import (
    run_path_features,
    run_sequence_vector_features,
    stored_sequence_vectors,
)
from nextread.plans.workspace import MODES, Workspace
from nextread.session import build_session
from nextread.sources import deliveries
from nextread.sources.feature_tables import VARIANTS, read_features
from nextread.sources.raw import RawInputs
from nextread.sources.recall_lists import PATH_NAMES
from nextread.sources.store import TableStore
from nextread.streaming.arrivals import Arrivals
from nextread.streaming.jobs import STREAMS


@dataclass(frozen=True)
class _Jobs:
    """CLI jobs, one per method. Each method's docstring is used as its help text."""

    options: argparse.Namespace
    raw: RawInputs
    workspace: Workspace

    def recommend(self) -> None:
        """Run recall, features and ranking, and export five articles per test user."""
        run_end_to_end(
            self.raw,
            self.workspace,
            RecallSettings(content_search=self.options.content_search),
        )

    def recall(self) -> None:
        """Build each user's candidate list."""
        settings = RecallSettings(content_search=self.options.content_search)
        run_recall(self.raw, self.workspace, self.options.mode, settings)

    def compare_paths(self) -> None:
        """Evaluate each offline recall path and their weighted fusion."""
        settings = RecallSettings(content_search=self.options.content_search)
        run_path_comparison(
            self.raw,
            self.workspace,
            dict(zip(PATH_NAMES, self.options.weights)),
            settings,
        )

    def features(self) -> None:
        """Label and sample the recalled candidates and write their feature tables."""
        options = self.options
        run_features(
            self.raw,
            self.workspace,
            options.mode,
            options.variant,
            scale_online_gaps=options.scale_gaps,
            keep_unknown_articles=options.keep_unknown,
        )

    def path_features(self) -> None:
        """Write labeled features for one recall path's offline candidates."""
        run_path_features(
            self.raw, self.workspace, self.options.path, self.options.recent
        )

    def sequence_features(self) -> None:
        """Write labeled features using click-sequence similarity instead of content similarity."""
        run_sequence_vector_features(self.raw, self.workspace)

    def article_vectors(self) -> None:
        """Train article embeddings on click sequences."""
        stored_sequence_vectors(self.raw, self.workspace)

    def model_input(self) -> None:
        """Encode the feature tables for an external trainer."""
        options = self.options
        run_model_input(
            self.raw,
            self.workspace.stage(options.mode),
            self._results(f"model_input/{options.mode}"),
            options.variant,
            options.rank_scores,
            options.content,
            options.vocabulary,
        )

    def light_input(self) -> None:
        """Encode the offline candidates with raw attributes and content vectors only."""
        run_light_input(self.raw, self.workspace)

    def rank(self) -> None:
        """Train the list-wise, boosted and attention rankers and blend their validation scores."""
        run_ranking(
            self._features("offline"), self.raw.train_log, self._results("ranking")
        )

    def two_logit(self) -> None:
        """Train the gated two-logit ranker and keep the best epoch (the last epoch in online mode)."""
        mode = self.options.mode
        run_two_logit_ranking(
            self._features(mode), self.raw.train_log, self._results(f"two_logit/{mode}")
        )

    def submit(self) -> None:
        """Score the online test features with the two-logit ranker of the given mode and export submissions."""
        if self.options.mode == "offline":
            require_scaled_gaps(self.workspace)
        store = self._results(f"two_logit/{self.options.mode}")
        logits = run_test_scoring(
            read_features(self.workspace.stage("online")), self.raw, store
        )
        run_submission(
            logits, store, modes=self.options.score_modes, strict=self.options.strict
        )

    def group_losses(self) -> None:
        """Compare the plain and the balanced group loss."""
        suffix = "_by_user" if self.options.variant == "full_user" else ""
        losses = [f"plain{suffix}", f"balanced{suffix}"]
        run_group_loss_comparison(
            self._features("offline"),
            self.raw.train_log,
            self._results("group_losses"),
            losses,
        )

    def training_users(self) -> None:
        """Compare training on all users with training on those whose target was recalled."""
        run_training_user_comparison(self.raw, self.workspace)

    def cross_validate(self) -> None:
        """Write out-of-fold and fold-averaged scores."""
        run_cross_validation(
            self._features(self.options.mode),
            self._results(f"cross_validation/{self.options.mode}"),
        )

    def ingest(self) -> None:
        """Parse delivered click files, quarantine malformed lines and merge new clicks into the stored log."""
        store = self.workspace.outputs.under("ingest")
        deliveries.init_click_table(self.raw.train_log, store)
        lines = deliveries.read_lines(store.spark, self.options.delivery)
        deliveries.merge_delivery(deliveries.ingest_lines(lines, store), store)

    def stream(self) -> None:
        """Incrementally update a table as click files arrive in the input folder."""
        source = Arrivals(
            [self.raw.folder], self.options.format, interval=self.options.interval
        )
        STREAMS[self.options.table](
            source, self.workspace.outputs.under("streams")
        ).awaitTermination()

    def _features(self, mode: str) -> DataFrame:
        return read_features(self.workspace.stage(mode), self.options.variant)

    def _results(self, name: str) -> TableStore:
        return self.workspace.outputs.under(f"{name}/{self.options.variant}")


_OPTIONS = {
    "--input": {"required": True, "help": "folder with the raw files"},
    "--workspace": {
        "required": True,
        "help": "folder for intermediate tables and results",
    },
    "--test-log": {
        "default": RawInputs.test_log_name,
        "help": "name of the test log, without its extension",
    },
    "--mode": {"choices": MODES, "default": "offline"},
    "--variant": {
        "choices": VARIANTS,
        "default": "baseline",
        "help": "how training negatives are sampled",
    },
    "--content-search": {"choices": CONTENT_SEARCHES, "default": "exact"},
    "--weights": {
        "nargs": len(PATH_NAMES),
        "type": float,
        "metavar": PATH_NAMES,
        "default": [1.0] * len(PATH_NAMES),
    },
    "--path": {"choices": PATH_NAMES, "default": "itemcf"},
    "--recent": {
        "type": int,
        "default": 1,
        "help": "how many of the user's last clicks to compare with",
    },
    "--rank-scores": {
        "action": "store_true",
        "help": "add rank and per-user score features",
    },
    "--content": {"action": "store_true", "help": "add compressed content vectors"},
    "--vocabulary": {
        "choices": VOCABULARY_SCOPES,
        "default": "train",
        "help": "the splits whose ids are indexed",
    },
    "--scale-gaps": {
        "action": "store_true",
        "help": "measure online click gaps as offline, for an offline model",
    },
    "--keep-unknown": {
        "action": "store_true",
        "help": "keep candidates that the catalog lacks",
    },
    "--score-modes": {
        "nargs": "+",
        "choices": SUBMISSION_MODES,
        "default": SUBMISSION_MODES,
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if any user has too few candidates",
    },
    "--delivery": {"required": True, "help": "delivered CSV file or folder"},
    "--table": {"choices": STREAMS, "required": True},
    "--format": {"choices": ("csv", "parquet"), "default": "csv"},
    "--interval": {
        "help": "such as '1 minute'; without it, handle what has arrived and stop"
    },
}

_OPTIONS_BY_JOB: dict[Callable[[_Jobs], None], Sequence[str]] = {
    _Jobs.recommend: ["--content-search"],
    _Jobs.recall: ["--mode", "--content-search"],
    _Jobs.compare_paths: ["--content-search", "--weights"],
    _Jobs.features: ["--mode", "--variant", "--scale-gaps", "--keep-unknown"],
    _Jobs.path_features: ["--path", "--recent"],
    _Jobs.sequence_features: [],
    _Jobs.article_vectors: [],
    _Jobs.model_input: [
        "--mode",
        "--variant",
        "--rank-scores",
        "--content",
        "--vocabulary",
    ],
    _Jobs.light_input: [],
    _Jobs.rank: ["--variant"],
    _Jobs.two_logit: ["--mode", "--variant"],
    _Jobs.submit: ["--mode", "--variant", "--score-modes", "--strict"],
    _Jobs.group_losses: ["--variant"],
    _Jobs.training_users: [],
    _Jobs.cross_validate: ["--mode", "--variant"],
    _Jobs.ingest: ["--delivery"],
    _Jobs.stream: ["--table", "--format", "--interval"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="nextread", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, flags in _OPTIONS_BY_JOB.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in ("--input", "--workspace", "--test-log", *flags):
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("nextread").setLevel(logging.INFO)
    spark = build_session()
    raw = RawInputs(spark, options.input, options.test_log)
    options.job(_Jobs(options, raw, Workspace(spark, options.workspace)))
