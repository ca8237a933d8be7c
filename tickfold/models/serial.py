"""Serialise fitted models as JSON and NumPy arrays. Unlike pickle, deserialisation never executes stored code."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Mapping
from dataclasses import is_dataclass
from typing import Any

import numpy as np


def to_bytes(value: Any) -> bytes:
    """Serialise nested named tuples, dataclasses, sequences, arrays and scalars to an ``.npz`` archive."""
    arrays = {}
    structure = json.dumps(_encode_value(value, arrays))
    archive = io.BytesIO()
    np.savez(archive, structure=np.frombuffer(structure.encode(), np.uint8), **arrays)
    return archive.getvalue()


def from_bytes(payload: bytes, types: Iterable[type]) -> Any:
    """Deserialise an archive, allowing only the given ``types``. Sequences are returned as tuples."""
    with np.load(io.BytesIO(payload)) as archive:
        return _decode_value(
            json.loads(archive["structure"].tobytes()),
            archive,
            {cls.__name__: cls for cls in types},
        )


# A recursive closure would create a reference cycle and keep every array alive until the next garbage collection.
def _encode_value(obj: Any, arrays: dict[str, np.ndarray]) -> Any:
    if isinstance(obj, np.ndarray):
        arrays[name := f"array{len(arrays)}"] = obj
        return {"array": name}
    if is_dataclass(obj) or hasattr(obj, "_asdict"):
        fields = vars(obj) if is_dataclass(obj) else obj._asdict()
        return {
            "type": type(obj).__name__,
            "fields": {
                name: _encode_value(field, arrays) for name, field in fields.items()
            },
        }
    if isinstance(obj, (list, tuple)):
        return [_encode_value(item, arrays) for item in obj]
    return obj.item() if isinstance(obj, np.generic) else obj


def _decode_value(
    obj: Any, arrays: Mapping[str, np.ndarray], registry: Mapping[str, type]
) -> Any:
    if isinstance(obj, list):
        return tuple(_decode_value(item, arrays, registry) for item in obj)
    if not isinstance(obj, dict):
        return obj
    if "array" in obj:
        return arrays[obj["array"]]
    return registry[obj["type"]](
        **{
            name: _decode_value(field, arrays, registry)
            for name, field in obj["fields"].items()
        }
    )
