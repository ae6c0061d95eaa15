"""Save and load trained models as single NPZ files of named arrays. Pickle is not used, so loading executes no code."""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike

from emberline import storage


def write_model(path: str, kind: str, **arrays: ArrayLike) -> None:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    storage.write_bytes(path, buffer.getvalue())


def read_model(path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the arrays saved by ``write_model``. Raises ``ValueError`` if the stored ``kind`` does not match."""
    with np.load(io.BytesIO(storage.read_bytes(path)), allow_pickle=False) as archive:
        arrays = dict(archive)
    if str(arrays.pop("kind", "")) != kind:
        raise ValueError(f"{path} holds no {kind} model")
    return arrays
