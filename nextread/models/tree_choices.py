"""Expose an MLlib classifier's split thresholds and feature subsets so other code can reproduce its trees.

PySpark has no API for these, so they are fetched from the JVM. Tests compare the resulting scores with MLlib's.
"""

import json
from collections.abc import Iterator

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame


class SplitCandidates:
    """The candidate split `thresholds` that `estimator` uses for `train_df`, and the features sampled at each node."""

    def __init__(self, estimator: GBTClassifier, train_df: DataFrame):
        self._jvm = train_df.sparkSession._jvm
        self._seed = estimator.getSeed()
        n_classes = self._jvm.scala.Some(2)
        instances = self._object("ml.util.DatasetUtils").extractInstances(
            estimator._java_obj, train_df._jdf, n_classes
        )
        strategy = self._object("mllib.tree.configuration.Strategy").defaultStrategy(
            "Regression"
        )
        strategy.setMaxBins(estimator.getMaxBins())
        subset_strategy = estimator.getFeatureSubsetStrategy()
        metadata = self._object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
            instances, strategy, 1, subset_strategy
        )
        splits = self._object("ml.tree.impl.RandomForest").findSplits(
            instances, metadata, self._seed
        )
        self.thresholds = [
            np.array([split.threshold() for split in feature_splits])
            for feature_splits in splits
        ]
        self._n_tried, self._random = (
            metadata.numFeaturesPerNode(),
            self._jvm.java.util.Random,
        )
        self._every = self._object("collection.immutable.Range", "scala").apply(
            0, len(self.thresholds)
        )
        self._kind, self._to_text = (
            self._object("reflect.ClassTag", "scala").Int(),
            self._jvm.java.util.Arrays.toString,
        )
        self._sample = self._object("util.random.SamplingUtils").reservoirSampleAndCount

    def features(self, tree_idx: int) -> Iterator[list[int]]:
        """Yield the sampled feature indices for each node of a tree, in traversal order."""
        rng = self._random(self._seed + tree_idx)
        while True:
            sample_and_count = self._sample(
                self._every.iterator(), self._n_tried, rng.nextLong(), self._kind
            )
            yield json.loads(self._to_text(sample_and_count._1()))

    def _object(self, name: str, package: str = "org.apache.spark") -> JavaObject:
        return getattr(getattr(self._jvm, f"{package}.{name}$"), "MODULE$")
