"""All credentials in this file are synthetic test data."""

import hashlib
import re

import numpy as np
import pytest

from emberline.llm import char_net, queries
from emberline.llm.starter_findings import generate_synthetic_findings
from tests.llm.corpora import documents

HEX = "0123456789abcdef" * 2
HIGH_ENTROPY_TOKEN = "Zk3Qv9XbT1mWp7RdL0sYc5HnJ8uEa2Gf"
FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"
RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def test_gradients_match_finite_differences():
    network, (snippets, labels) = char_net.CharCNN(
        dtype=np.float64
    ), generate_synthetic_findings(5)
    char_codes, snippet_indices = char_net.encode(snippets)
    targets = np.array(labels)[snippet_indices]
    rng = np.random.default_rng(0)

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        logits = network.forward(char_codes)[0]
        network.weights[name] -= delta
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(char_codes, targets).items():
        delta = 1e-8 * rng.normal(size=gradient.shape)
        loss_diff = compute_perturbed_loss(name, delta) - compute_perturbed_loss(
            name, -delta
        )
        assert loss_diff == pytest.approx(2 * np.sum(gradient * delta), rel=1e-3)
