"""NumPy implementation of a log-bilinear language model (Mnih and Teh, 2012) over symbol sequences.

The embeddings of the context symbols are each multiplied by a position-specific matrix and summed
into a predicted vector. A symbol's logit is the dot product of its output embedding with that
vector, plus a bias and its log unigram frequency. Symbol 0 marks the end of a text, and contexts
never extend back past it.
"""

import numpy as np

END_SYMBOL = 0

# Number of contexts normalised per matrix multiplication, chosen so the result fits in CPU cache.
CONTEXTS_PER_PRODUCT = 128

# Number of tokens that share one set of noise samples.
TOKENS_PER_DRAW = 32


class LogBilinear:
    """Model parameters and Adagrad accumulators, stored as views of the flat ``state`` array."""

    def __init__(
        self,
        frequencies: np.ndarray,
        context_size: int,
        embedding_dim: int,
        state: np.ndarray,
    ):
        self.frequencies = frequencies
        self.context = context_size
        self.width = embedding_dim
        self.state = state.astype(np.float32)
        self._parameters, self._squares = np.split(self.state, 2)
        self._inputs, self._turns, self._outputs, self._biases = self._parts(
            self._parameters
        )

    @staticmethod
    def first_state(
        num_symbols: int, context_size: int, embedding_dim: int, seed: int
    ) -> np.ndarray:
        """Return an initial state in which the model predicts the unigram distribution."""
        input_embeddings = np.random.default_rng(seed).normal(
            0, 0.1, num_symbols * embedding_dim
        )
        context_weights = np.tile(np.eye(embedding_dim).ravel(), context_size)
        parameters = np.concatenate(
            [
                input_embeddings,
                context_weights,
                np.zeros(num_symbols * (embedding_dim + 1)),
            ]
        )
        return np.concatenate([parameters, np.ones_like(parameters)])

    def learn(
        self,
        symbols: np.ndarray,
        rng: np.random.Generator,
        batch_size: int,
        num_noise: int,
        learning_rate: float,
    ) -> None:
        """Run one pass of noise-contrastive estimation (NCE) over ``symbols`` in random order."""
        contexts = self._contexts(symbols)
        order = rng.permutation(len(symbols))
        cdf = np.cumsum(self.frequencies)
        for start in range(0, len(order), batch_size):
            batch_idx = order[start : start + batch_size]
            draws = (
                rng.random((-(-len(batch_idx) // TOKENS_PER_DRAW), num_noise)) * cdf[-1]
            )
            noise_samples = np.searchsorted(cdf, draws, side="right")
            gradient = self.contrast_gradient(
                contexts[:, batch_idx], symbols[batch_idx], noise_samples
            )
            self._squares += gradient * gradient
            self._parameters -= learning_rate * gradient / np.sqrt(self._squares)

    def contrast_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise_samples: np.ndarray
    ) -> np.ndarray:
        """Return the NCE loss gradient for ``targets`` against their row of ``noise_samples``."""
        batch_size, (num_draws, num_noise) = len(targets), noise_samples.shape
        context_vectors = self._inputs.take(contexts, axis=0)
        grouped = np.zeros((num_draws, TOKENS_PER_DRAW, self.width), np.float32)
        predicted = grouped.reshape(-1, self.width)[:batch_size]
        predicted += (context_vectors @ self._turns).sum(axis=0)

        target_vectors = self._outputs.take(targets, axis=0)
        noise_vectors = self._outputs.take(noise_samples, axis=0)
        target_scores = (
            np.einsum("ij,ij->i", predicted, target_vectors) + self._biases[targets]
        )
        noise_scores = (
            grouped @ noise_vectors.transpose(0, 2, 1)
            + self._biases[noise_samples][:, None, :]
        )
        target_error = (_nce_data_probability(target_scores, num_noise) - 1)[:, None]
        noise_error = _nce_data_probability(noise_scores, num_noise)
        noise_error.reshape(-1, num_noise)[batch_size:] = 0
        predicted_grad = (
            target_error * target_vectors
            + (noise_error @ noise_vectors).reshape(-1, self.width)[:batch_size]
        )

        gradient = np.zeros_like(self._parameters)
        input_grad, context_weight_grad, output_grad, bias_grad = self._parts(gradient)
        _scatter_add_rows(
            input_grad, contexts, predicted_grad @ self._turns.transpose(0, 2, 1)
        )
        context_weight_grad += context_vectors.transpose(0, 2, 1) @ predicted_grad
        _scatter_add_rows(output_grad, targets, target_error * predicted)
        _scatter_add_rows(
            output_grad, noise_samples, noise_error.transpose(0, 2, 1) @ grouped
        )
        np.add.at(bias_grad, targets, target_error.ravel())
        np.add.at(bias_grad, noise_samples.ravel(), noise_error.sum(axis=1).ravel())
        return gradient

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability under a full softmax over all symbols."""
        contexts = self._contexts(symbols)
        shape = [len(self.frequencies)] * self.context
        unique_contexts, inverse = np.unique(
            np.ravel_multi_index(contexts, shape), return_inverse=True
        )
        context_vectors = self._inputs.take(
            np.unravel_index(unique_contexts, shape), axis=0
        )
        predicted = np.ones((len(unique_contexts), self.width + 1), np.float32)
        predicted[:, :-1] = (context_vectors @ self._turns).sum(axis=0)
        offsets = self._biases + np.log(self.frequencies)
        outputs = np.column_stack([self._outputs, offsets]).astype(np.float32)
        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), CONTEXTS_PER_PRODUCT):
            block = slice(start, start + CONTEXTS_PER_PRODUCT)
            logits = predicted[block] @ outputs.T
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            log_normalizers[block] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        target_logits = np.einsum(
            "ij,ij->i", predicted.take(inverse, axis=0), outputs.take(symbols, axis=0)
        )
        return target_logits - log_normalizers[inverse]

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        table_size = len(self.frequencies) * self.width
        dim = self.width
        split_points = np.cumsum([table_size, self.context * dim * dim, table_size])
        inputs, context_weights, outputs, biases = np.split(flat, split_points)
        context_weights = context_weights.reshape(-1, dim, dim)
        return (
            inputs.reshape(-1, dim),
            context_weights,
            outputs.reshape(-1, dim),
            biases,
        )

    def _contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a matrix whose row j lags by j + 1, with ``END_SYMBOL`` before each text's start."""
        contexts = np.full((self.context, len(symbols)), END_SYMBOL, np.int32)
        for j in range(self.context):
            contexts[j, j + 1 :] = symbols[: -j - 1]
            if j:
                contexts[j, contexts[j - 1] == END_SYMBOL] = END_SYMBOL
        return contexts


def _nce_data_probability(scores: np.ndarray, num_noise: int) -> np.ndarray:
    """Return the probability that a symbol is data rather than noise.

    The unigram frequency is a factor of both distributions, so it cancels out.
    """
    return 1 / (1 + num_noise * np.exp(-np.maximum(scores, -60)))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = table.shape[1]
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * width + np.arange(width)
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())
