"""Networks with three hidden units and sample texts, small enough to verify with NumPy."""

import numpy as np

from quillwort.models.networks.dealing import InputLayout
from quillwort.models.networks.layers import initial_parameters
from quillwort.models.networks.network import Network
from quillwort.operators.sampling import Sampler
from quillwort.plans.sizing import create_df_from_rows

SEQUENCE_LENGTH = 14
TEXTS = ["a", "plain words", "x中ÿy", "中", "fills all 14 p"]


def make_random_parameters(architecture):
    rng = np.random.default_rng(0)
    defaults = initial_parameters(architecture, hidden=3, classes=4, seed=0)
    shapes = {"input": (256 * SEQUENCE_LENGTH, 3)} | {
        name: p.shape for name, p in defaults.items()
    }
    return {name: rng.normal(0, 0.5, shape) for name, shape in shapes.items()}


def make_random_network(spark, architecture):
    return Network.of(
        spark,
        InputLayout(architecture, SEQUENCE_LENGTH),
        make_random_parameters(architecture),
    )


def matrices(network):
    rows = network.rows.toPandas().sort_values("row_no")
    return {name: np.stack(group.weights) for name, group in rows.groupby("parameter")}


def make_population(spark, texts):
    rows = [(index, index % 4, text) for index, text in enumerate(texts)]
    return Sampler(
        create_df_from_rows(spark, "key int, label int, text string", rows),
        "key",
        "label",
    )


def encode_text(text):
    valid_codes = [ord(character) for character in text if ord(character) < 256]
    return (
        [-1] * (SEQUENCE_LENGTH - len(text))
        + valid_codes
        + [-1] * (len(text) - len(valid_codes))
    )


def make_network_inputs(architecture, texts):
    codes = np.array([encode_text(text) for text in texts])
    features = np.where(
        codes < 0, -1, codes * SEQUENCE_LENGTH + np.arange(SEQUENCE_LENGTH)
    )
    return features if architecture == "mlp" else codes


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum(axis=-1, keepdims=True)
