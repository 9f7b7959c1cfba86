"""In-memory reference implementation of gradient-boosted trees using exhaustive split search."""

from dataclasses import replace

import numpy as np

from shelfcast.models.boosting import START_LEAF_ROWS
from shelfcast.settings import TreeSettings


def regularized_mean(residuals: np.ndarray, settings: TreeSettings) -> float:
    """Return the leaf value that minimizes squared error with L1 and L2 penalties."""
    return (
        np.sign(residuals.sum())
        * max(abs(residuals.sum()) - settings.l1, 0)
        / (len(residuals) + settings.l2)
    )


def compute_leaf_masks(
    features: np.ndarray,
    pseudo_residuals: np.ndarray,
    train_mask: np.ndarray,
    settings: TreeSettings,
) -> list[np.ndarray]:
    """Grow one tree level by level and return a boolean row mask for each leaf."""

    def score_node(mask: np.ndarray) -> float:
        node_residuals = pseudo_residuals[mask & train_mask]
        if len(node_residuals) < settings.min_leaf_rows:
            return -np.inf
        return regularized_mean(node_residuals, settings) ** 2 * (
            len(node_residuals) + settings.l2
        )

    def find_best_split(mask: np.ndarray) -> tuple:
        left_masks = [
            mask & (column <= value)
            for column in features.T
            for value in np.unique(column)
        ]
        gains = [
            round(score_node(left) + score_node(mask & ~left) - score_node(mask), 6)
            for left in left_masks
        ]
        return max(gains), mask, left_masks[np.argmax(gains)]

    leaves = []
    frontier = [np.ones(len(pseudo_residuals), bool)]
    for _ in range(settings.depth):
        splits = sorted(map(find_best_split, frontier), key=lambda split: -split[0])
        leaf_budget = (settings.max_leaves or np.inf) - len(leaves) - len(frontier)
        num_splits = int(min(leaf_budget, sum(gain > 0 for gain, _, _ in splits)))
        leaves += [mask for _, mask, _ in splits[num_splits:]]
        frontier = [
            child
            for _, mask, left in splits[:num_splits]
            for child in (left, mask & ~left)
        ]
    return leaves + frontier


def predictions_by_round(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    settings: TreeSettings,
    rounds: int,
) -> np.ndarray:
    """Return the predictions for all rows after each boosting round."""
    min_leaf_rows = max(settings.min_leaf_rows, START_LEAF_ROWS)
    initial_settings = replace(
        settings, rate=1, l1=0, l2=0, min_leaf_rows=min_leaf_rows
    )
    predictions = [np.zeros(len(labels))]
    for round_settings, power in [(initial_settings, 1 / 3), *[(settings, 0)] * rounds]:
        residuals = (labels - predictions[-1]).round(10)
        update = np.zeros(len(labels))
        is_absolute_loss = settings.loss == "absolute"
        pseudo_residuals = (
            np.sign(residuals) * abs(residuals) ** power
            if is_absolute_loss
            else residuals
        )
        for mask in compute_leaf_masks(
            features, pseudo_residuals, train_mask, round_settings
        ):
            leaf_residuals = residuals[mask & train_mask]
            update[mask] = (
                np.median(leaf_residuals)
                if is_absolute_loss
                else regularized_mean(leaf_residuals, round_settings)
            )
        predictions.append(predictions[-1] + round_settings.rate * update)
    return np.array(predictions[2:])
