"""Searches and their winners, worked out once for each corpus.

Tuning, refitting, evaluating, comparing and predicting all start from the same search.
Its scores and the fitted winner are stored under the session's shared folder, by a digest
of the corpus and the grid. Later jobs and sessions read them; a changed corpus starts a new search.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.operators import corpus as corpus_ops, features, tuning, winners
from hamsift.operators.split import modulo_folds
from hamsift.plans.corpus_jobs import FOLD_MODULUS, HOLDOUT_MODULUS, holdout
from hamsift.session import shared_dir
from hamsift.sources import keyed_table
from hamsift.sources.tables import materialized


def model_inputs(hashed: DataFrame) -> DataFrame:
    """Rows ready for every family: they learn from token hashes alone, so texts need not be stored."""
    return hashed.drop("text")


def corpus_version(labelled: DataFrame) -> str:
    """A digest of the rows (msg_id, x, y) in any order."""
    columns = ["msg_id", "x", "y"]
    # hashes leave nulls out, so what is null counts beside them
    parts = [*columns, *[F.col(c).isNull() for c in columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)")) for seed in (0, 1)]
    return hashlib.sha256(str(tuple(labelled.agg(F.count("*"), *sums).first())).encode()).hexdigest()


class Searches:
    """The searches over one corpus, given as its raw rows (msg_id, x, y).

    Training rows have ``msg_id % 5 != 0``, test rows the rest, and folds are ``msg_id % 3``.
    """

    def __init__(self, labelled: DataFrame, store: str | None = None):
        self.spark = labelled.sparkSession
        self._labelled = labelled
        self._store = store or f"{shared_dir(self.spark)}/hamsift/searches"

    @cached_property
    def _version(self) -> str:
        return corpus_version(self._labelled)

    @cached_property
    def rows(self) -> tuple[DataFrame, DataFrame]:
        """(training rows with ``fold``, test rows), stored once for repeated passes."""
        corpus = features.spread(corpus_ops.corpus_rows(self._labelled), "msg_id")
        train, test = holdout(materialized(model_inputs(features.with_hashes(corpus)), "model-inputs"))
        return modulo_folds(train, FOLD_MODULUS), test

    def _place(self, family: str) -> str:
        made_of = (self._version, HOLDOUT_MODULUS, FOLD_MODULUS, tuning.grid_for(family))
        return f"{self._store}/{family}-{hashlib.sha256(repr(made_of).encode()).hexdigest()[:20]}"

    def scores(self, family: str) -> DataFrame:
        """Weighted F1 of every candidate on every fold, with the candidate's parameters."""
        place = f"{self._place(family)}/scores"
        if keyed_table.latest_path(self.spark, place) is None:
            keyed_table.write_version(tuning.fold_scores(family, self.rows[0]).coalesce(1), place)
        return tuning.candidate_frame(self.spark, tuning.grid_for(family)).join(keyed_table.read(self.spark, place), "grid_index")

    def summary(self, family: str) -> DataFrame:
        """Mean score of every candidate, with ``is_best`` on one row."""
        return tuning.summarize(self.scores(family), self.spark, tuning.grid_for(family))

    def is_stored(self, family: str) -> bool:
        return keyed_table.latest_path(self.spark, f"{self._place(family)}/model/weights") is not None

    def winner(self, family: str) -> winners.Winner:
        """The best candidate, fitted on all training rows."""
        best = tuning.best_candidate(self.summary(family), tuning.grid_for(family))
        place = f"{self._place(family)}/model"
        found = winners.load(self.spark, family, best, place)
        if found is None:
            found = winners.fit(family, best, self.rows[0])
            winners.save(self.spark, found, place)
        return found
