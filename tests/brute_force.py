"""Brute-force reference implementations of the text rules and models, to verify the Spark jobs."""

import string
from collections import Counter

import numpy as np
import regex


def clean(text: str | None) -> str:
    text = regex.sub(r"<[^>]+>", " ", text or "")
    text = regex.sub(r"(https?://|www\.)\P{White_Space}+", " ", text).lower()
    text = "".join(
        " " if c.isdecimal() else c for c in text if c not in string.punctuation
    )
    return " ".join(regex.findall(r"\P{White_Space}+", text))


def clean_any_language(text: str | None) -> str:
    text = regex.sub(
        r"(http|www\.)\P{White_Space}+", "", regex.sub(r"<[^>]+>", "", text or "")
    )
    return " ".join(regex.findall(r"\P{White_Space}+", text)).lower()


def word_pieces(word: str, vocabulary) -> list[str]:
    pieces, prefix = [], ""
    while word:
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return ["[UNK]"]
        pieces.append(prefix + word[: match_ends[-1]])
        word, prefix = word[match_ends[-1] :], "##"
    return pieces


def sentence_vector(tokens: list[str], embeddings: dict, weights: dict) -> np.ndarray:
    outputs = []
    for start in range(0, len(tokens), 256):
        x = np.array(
            [embeddings[token] for token in tokens[start : start + 256]], float
        )
        x += weights["P"][: len(x)]
        attention = np.exp(x @ weights["Q"] @ (x @ weights["K"]).T / np.sqrt(32))
        h = x + attention / attention.sum(axis=1, keepdims=True) @ x @ weights["V"]
        outputs.extend(h + np.maximum(0, h @ weights["A"]) @ weights["B"])
    return np.mean(outputs, axis=0) / np.linalg.norm(np.mean(outputs, axis=0))


def terms(text: str, max_ngram_size: int) -> list[str]:
    tokens = regex.findall(r"[\p{L}\p{N}_]{2,}", text)
    return [
        " ".join(tokens[start : start + length])
        for length in range(1, max_ngram_size + 1)
        for start in range(len(tokens) - length + 1)
    ]


def dense_matrix(texts: list[str], vectoriser) -> np.ndarray:
    """Build the training document-term matrix from a fitted vocabulary, recomputing the weights."""
    term_counts = [Counter(terms(text, vectoriser.longest)) for text in texts]
    counts = np.array(
        [[counter[term] for term in vectoriser.terms] for counter in term_counts], float
    )
    if not vectoriser.use_idf:
        return counts
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))) + 1
    if vectoriser.sublinear:
        counts[counts > 0] = 1 + np.log(counts[counts > 0])
    weights = counts * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


def solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by Gauss-Jordan; NumPy's solver can deadlock after a fork."""
    augmented = np.c_[matrix, vector]
    for i in range(len(matrix)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= np.outer(augmented[:, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, -1]


def fit_ridge(features: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    centred = features - features.mean(axis=0)
    weights = solve(
        centred.T @ centred + np.eye(features.shape[1]), centred.T @ targets
    )
    return targets.mean() - features.mean(axis=0) @ weights, weights


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps and return the fitted probabilities."""
    design = np.c_[np.ones(len(features)), features]
    penalty = np.diag(np.r_[0.0, np.ones(features.shape[1])])
    weights = np.zeros(design.shape[1])
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (sample_weights * (probs - labels)) + penalty @ weights
        hessian = design.T * (sample_weights * probs * (1 - probs)) @ design + penalty
        weights -= solve(hessian, gradient) / 2
    return probs


def standardise(features: np.ndarray) -> np.ndarray:
    imputed = np.nan_to_num(features.astype(float))
    std = np.where(np.ptp(imputed, axis=0) > 0, imputed.std(axis=0), np.inf)
    return (imputed - imputed.mean(axis=0)) / std


def nearest_neighbours(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    return np.argsort((points**2).sum(axis=1) - 2 * queries @ points.T, axis=1)[:, :k]


def mean_recall(retrieved, relevant) -> float:
    return np.mean(
        [
            len(set(a) & set(b)) / len(b)
            for a, b in zip(retrieved, relevant, strict=True)
        ]
    )
