"""A support vector machine over strings, with the kernel approximated in the span of a few hundred landmarks
(Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001).
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import count, islice

import numpy as np

from supplymart.llm.string_kernel import Landmarks

PENALTY = 30.0
# Fix the bias at the negative-class margin so that strings unlike any landmark are classified as negative.
BIAS = -1.0
# Negatives are added to the training set in batches, hardest first, until no remaining one exceeds this margin.
EASY_NEGATIVE_MARGIN = -0.2
NEGATIVES_PER_BATCH = 1_200
# Landmarks are reselected from the hardest negatives for this many batches, then frozen so that training converges.
LANDMARK_SELECTION_BATCHES = 2


@dataclass(frozen=True)
class Machine:
    """Kernel SVM. A string's margin is ``BIAS`` plus its landmark kernel values weighted by ``coefficients``."""

    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, positives: list[str], negatives: list[str], landmarks: Landmarks
    ) -> "Machine":
        """Minimize the squared hinge loss over Nyström features using Newton's method."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            landmarks.gram_matrix(landmarks.strings).astype(float)
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = landmarks.gram_matrix(positives + negatives) @ whitening.astype(
            np.float32
        )
        labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
        ridge = np.eye(features.shape[1]) / PENALTY
        violating = np.ones(len(labels), bool)
        for _ in range(30):
            support = features[violating]
            weights = np.linalg.solve(
                support.T @ support + ridge, support.T @ (labels[violating] - BIAS)
            )
            prev_violating = violating
            violating = labels * (features @ weights.astype(np.float32) + BIAS) < 1
            if (prev_violating == violating).all():
                break
        return cls(landmarks, whitening @ weights)

    @classmethod
    def fit_against(
        cls,
        positives: list[str],
        negatives: list[str],
        mine_negatives: Callable[["Machine"], Iterable[str]],
        n_landmarks: int,
        window: int | None = None,
    ) -> "Machine":
        """Fit with hard negative mining, for negative sets whose features are too large to hold in memory.

        Training starts from ``negatives``. ``mine_negatives`` returns all negatives that violate the margin, hardest
        first. Half of the landmarks are the first positives, and the rest are the hardest negatives.
        """
        train_negatives, hard_negatives = dict.fromkeys(negatives), negatives
        for n_batches in count():
            landmarks = Landmarks(
                (positives[: max(1, n_landmarks // 2)] + hard_negatives)[:n_landmarks],
                window,
            )
            model = cls.fit(positives, list(train_negatives), landmarks)
            batch = list(
                islice(
                    (s for s in mine_negatives(model) if s not in train_negatives),
                    NEGATIVES_PER_BATCH,
                )
            )
            if not (model.margins(batch) > EASY_NEGATIVE_MARGIN).any():
                return model
            train_negatives |= dict.fromkeys(batch)
            if n_batches < LANDMARK_SELECTION_BATCHES:
                hard_negatives = [
                    s
                    for _, s in sorted(
                        zip(-model.margins(list(train_negatives)), train_negatives)
                    )
                ]

    def margins(self, strings: list[str]) -> np.ndarray:
        return self.landmarks.evaluate(strings, self._collapsed) + BIAS

    def window_margins(self, code_points: np.ndarray) -> np.ndarray:
        """Return the margin of the sliding window at each position in ``code_points``."""
        return self.landmarks.slide(code_points, self._collapsed) + BIAS

    @cached_property
    def _collapsed(self) -> np.ndarray:
        return self.landmarks.collapse(self.coefficients)
