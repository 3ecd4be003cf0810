"""A stub sequence classifier, built as the three files of an exported model.

It only sums word weights, but lets the tests run the full inference path through ONNX Runtime.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tickpulse.market import SENTIMENTS

# ONNX TensorProto data types.
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, so the tests don't need the ``onnx`` package."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    onnx_type, numpy_dtype = (
        (_FLOAT, "<f4") if values.dtype.kind == "f" else (_INT64, "<i8")
    )
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, onnx_type),
        (8, name),
        (9, values.astype(numpy_dtype).tobytes()),
    )


def _encode_node(op_type: str, inputs: Sequence[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, op_type))


def _encode_value_info(name: str, onnx_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, onnx_type)))))
    )


def _build_onnx_model(token_weights: Sequence[int]) -> bytes:
    """Build an ONNX model with logits (1, -s, s), where s is the sum of the token weights divided by 100."""
    nodes = [
        _encode_node("Gather", ["weights", "input_ids"], "token_weights"),
        _encode_node("ReduceSum", ["token_weights", "token_axis"], "total"),
        _encode_node("Div", ["total", "hundred"], "tone"),
        _encode_node("Mul", ["tone", "signs"], "signed"),
        _encode_node("Add", ["signed", "bias"], "logits"),
    ]
    initializers = [
        _encode_tensor("weights", np.array(token_weights, float)),
        _encode_tensor("token_axis", np.array([1])),
        _encode_tensor("hundred", np.array([100.0])),
        # Neutral is the first label, so ties resolve to neutral.
        _encode_tensor("signs", np.array([0.0, -1.0, 1.0])),
        _encode_tensor("bias", np.array([1.0, 0.0, 0.0])),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "word_list"),
        *((5, initializer) for initializer in initializers),
        (11, _encode_value_info("input_ids", _INT64)),
        (12, _encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def build_model_files(word_weights: Mapping[str, int]) -> dict[str, bytes]:
    token_weights = {"[PAD]": 0, "[UNK]": 0, **word_weights}
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(token_weights)}, "[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("[^a-z]+"), "removed")
    return {
        "model.onnx": _build_onnx_model(list(token_weights.values())),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps(
            {"id2label": dict(enumerate(reversed(SENTIMENTS)))}
        ).encode(),
    }
