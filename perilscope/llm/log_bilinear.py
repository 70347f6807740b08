"""A log-bilinear language model over word classes, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). The predicted vector is the position-weighted sum of the embeddings of the two preceding
classes: the far context (two tokens back) and the near context (one token back). A class's score is
the dot product of the predicted vector with its target embedding, plus a bias.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

# Groups per mini-batch, then examples and noise samples per group. A group's examples share its noise samples.
_GROUPS, _EXAMPLES, _NOISE_SAMPLES = 32, 32, 16
_LEARNING_RATE = 0.2
# Initial Adagrad accumulator value, which keeps the first updates for rare classes small.
_DAMPING = 4.0
_INITIAL_SCALE = 0.1


@dataclass(frozen=True)
class LogBilinear:
    """The model's parameters.

    Attributes:
        prior: Each class's relative frequency. It is the noise distribution, and biases are relative to it.
        values: All parameters in one matrix, so that they can be updated and averaged together. Its
            rows are the target embeddings, the context embeddings, and the two position weight
            vectors. The last column holds the target biases.
    """

    prior: np.ndarray
    values: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, embedding_dim: int, seed: int
    ) -> "LogBilinear":
        """Initialise with small random embeddings, so that every context predicts approximately the prior."""
        params = np.random.default_rng(seed).normal(
            0, _INITIAL_SCALE, (2 * len(prior) + 2, embedding_dim + 1)
        )
        params[-2:], params[:, -1] = 1, 0
        return cls(prior, params.astype(np.float32))

    def after_epoch(
        self,
        blocks: Iterable[tuple[np.ndarray, np.ndarray]],
        num_rows: int,
        rng: np.random.Generator,
    ) -> "LogBilinear":
        """Return a copy trained for one epoch on `num_rows` (far, near, target) rows, given in blocks with counts.

        Frequent rows are split into several examples, so that no example has more weight than the average row.
        """
        model = replace(self, values=self.values.copy())
        grad_sq_sum = np.full_like(self.values, _DAMPING)
        remaining = num_rows
        for trigrams, counts in blocks:
            repeats = np.ceil(counts / counts.mean()).astype(int)
            weights = (counts / counts.mean() / repeats).astype(np.float32)
            indices = rng.permutation(np.repeat(np.arange(len(counts)), repeats))
            indices = np.resize(
                indices, (-(-len(indices) // (_GROUPS * _EXAMPLES)), _GROUPS, _EXAMPLES)
            )
            noise_batches = rng.choice(
                len(self.prior), (len(indices), _GROUPS, _NOISE_SAMPLES), p=self.prior
            )
            lr_schedule = (
                np.linspace(remaining, remaining - len(counts), len(indices), False)
                * _LEARNING_RATE
                / num_rows
            )
            remaining -= len(counts)
            for lr, batch_indices, noise in zip(
                lr_schedule, indices, noise_batches, strict=True
            ):
                gradient = model.gradient(
                    trigrams[batch_indices], weights[batch_indices], noise
                )
                grad_sq_sum += gradient**2
                model.values[...] += float(lr) * gradient / np.sqrt(grad_sq_sum)
        return model

    def gradient(
        self, trigrams: np.ndarray, weights: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood, contrasting each group's targets with its `noise` classes."""
        far_rows, near_rows = (
            trigrams[..., position] + len(self.prior) for position in (0, 1)
        )
        target_rows = trigrams[..., 2]
        weights = weights[..., None]
        far_emb, near_emb, target_emb, noise_emb = (
            self.values[rows] for rows in (far_rows, near_rows, target_rows, noise)
        )
        predictions = far_emb * self.values[-2] + near_emb * self.values[-1]
        predictions[..., -1] = 1

        num_noise = noise.shape[-1]
        pos_grad = (
            weights
            * num_noise
            / (
                num_noise
                + np.exp((predictions * target_emb).sum(axis=-1, keepdims=True))
            )
        )
        neg_grad = -weights / (
            1 + num_noise * np.exp(-predictions @ noise_emb.swapaxes(1, 2))
        )
        pred_grad = pos_grad * target_emb + neg_grad @ noise_emb
        pred_grad[..., -1] = 0

        rows = np.concatenate([far_rows, near_rows, target_rows, noise], axis=1)
        row_grads = (
            pred_grad * self.values[-2],
            pred_grad * self.values[-1],
            pos_grad * predictions,
            neg_grad.swapaxes(1, 2) @ predictions,
        )
        flat_indices = rows[..., None] * self.values.shape[1] + np.arange(
            self.values.shape[1]
        )
        gradient = np.bincount(
            flat_indices.ravel(),
            np.concatenate(row_grads, axis=1).ravel(),
            self.values.size,
        )
        gradient = gradient.astype(self.values.dtype).reshape(self.values.shape)
        gradient[-2:] = (pred_grad * far_emb).sum(axis=(0, 1)), (
            pred_grad * near_emb
        ).sum(axis=(0, 1))
        return gradient


class Softmax:
    """Exactly normalised log-probabilities for any two-class context.

    A logit is the sum of one term per context position. Two matrix products therefore give all the
    terms, and a third, of their exponentials, gives the normalising constant for every context at once.
    """

    def __init__(self, model: LogBilinear):
        num_classes = len(model.prior)
        target_emb = model.values[:num_classes]
        context_emb = model.values[num_classes:-2]
        self._far = (context_emb * model.values[-2]) @ target_emb.T
        self._near = (context_emb * model.values[-1]) @ target_emb.T
        self._near += target_emb[:, -1] + np.log(model.prior)
        self._normalisers = np.log(
            np.exp(self._far, dtype=float) @ np.exp(self._near, dtype=float).T
        )

    def log_probabilities(
        self, far_context: np.ndarray, near_context: np.ndarray, target: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its two context classes."""
        return (
            self._far[far_context, target]
            - self._normalisers[far_context, near_context]
            + self._near[near_context, target]
        )
